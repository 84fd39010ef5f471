"""Expose the stored tables and main reports as temporary views for SQL users."""

from __future__ import annotations

from datetime import date

from ledgerloom.bank.reports import (
    build_income_report,
    bank_outcome,
    build_income_and_spending_report,
)
from ledgerloom.bank.rules import DEFAULT_RULES, BankRules
from ledgerloom.market.bonds import compute_traded_accrued_interest
from ledgerloom.market.fx import CurrencyConverter, fx_rates
from ledgerloom.plans.snapshot import INPUT_COLUMNS, SNAPSHOT_TABLE, current_report
from ledgerloom.portfolio import reports
from ledgerloom.portfolio.cash import cash_balances
from ledgerloom.portfolio.ledger import build_daily_ledger
from ledgerloom.portfolio.performance import portfolio_performance
from ledgerloom.schemas import STORED_TABLES
from ledgerloom.storage import Warehouse

# Converts an amount at a given day's closing rate. Spark plans each call as an equi-join. Later dates are clamped to
# the settled date, after which no rate changes.
CONVERT_ON_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION convert_on(source STRING, target STRING, on_day DATE, amount DOUBLE)
    RETURNS DOUBLE
    RETURN amount * if(
        source = target,
        1,
        (
            SELECT max(factor)
            FROM fx_factors
            WHERE pair = concat(source, '/', target)
                AND value_date = if(on_day > DATE '{settled}', DATE '{settled}', on_day)
        )
    )
"""

# Converts an amount at the rate in effect as of a given UTC wall-clock time.
CONVERT_AT_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION convert_at(source STRING, target STRING, at_time TIMESTAMP_NTZ, amount DOUBLE)
    RETURNS DOUBLE
    RETURN amount * if(
        source = target,
        1,
        (
            SELECT max_by(factor, struct(valid_from, NOT opening))
            FROM fx_timed_factors
            WHERE pair = concat(source, '/', target)
                AND value_date = least(date(at_time), DATE '{settled}')
                AND valid_from <= at_time
        )
    )
"""


def register_views(
    warehouse: Warehouse, today: date, rules: BankRules = DEFAULT_RULES
) -> list[str]:
    """Register the views and the `convert_on` and `convert_at` SQL functions, and return the view names.

    Views reflect the tables at registration time. Tables that were never loaded appear empty. The three portfolio
    reports are sorted for display and use the stored snapshot if it exists; otherwise they are computed from trades.
    """
    tables = {name: warehouse.table(name).read() for name in STORED_TABLES}
    bank_inputs = (tables["bank_operations"], tables["bank_mapping"], rules)
    converter = CurrencyConverter.from_prices(tables["prices"])
    settled_date = converter.settled_day() or today
    if warehouse.table(SNAPSHOT_TABLE).exists():
        performance_df = tables[SNAPSHOT_TABLE]
        current_df = current_report(warehouse)
    else:
        performance_df = portfolio_performance(
            *(tables[name] for name in INPUT_COLUMNS), today
        )
        current_df = reports.sort_current_report(
            reports.build_current_report(performance_df, today)
        )
    views = tables | {
        "bank_outcome": bank_outcome(*bank_inputs),
        "bank_income": build_income_report(*bank_inputs),
        "cash_balances": cash_balances(tables["trades"]),
        "daily_ledger": build_daily_ledger(
            build_income_and_spending_report(*bank_inputs), tables["trades"], converter
        ),
        "fx_rates": fx_rates(tables["prices"]),
        "fx_factors": converter.daily_factors(settled_date),
        "fx_timed_factors": converter.timed_factors(settled_date),
        "bond_accrued_interest": compute_traded_accrued_interest(
            tables["trades"], tables["bond_payments"], today
        ),
        SNAPSHOT_TABLE: reports.sort_daily_report(performance_df),
        "portfolio_current": current_df,
        "portfolio_weekly": reports.sort_weekly_report(
            reports.portfolio_weekly(performance_df)
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for ddl in (CONVERT_ON_DDL, CONVERT_AT_DDL):
        warehouse.spark.sql(ddl.format(settled=settled_date))
    return list(views)
