"""Cash balances and income of brokerage accounts. Amounts are exact decimals in the trade currency."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import to_micro_units, sum_or_zero
from ledgerloom.operators.spans import explode_days, with_span_until_next
from ledgerloom.portfolio.trades import is_buy, is_sell
from ledgerloom.schemas import WIDE_TOTAL_TYPE
from ledgerloom.session import get_parallelism


def _bond_cost() -> Column:
    """Return price / 100 * nominal * quantity + fee, rounded in one step from 20 decimal places to six."""
    price, nominal, quantity, fee = (
        to_micro_units(F.col(name)) for name in ("price", "nominal", "quantity", "fee")
    )
    unscaled_cost = F.try_add(
        F.try_multiply(price * nominal, quantity), fee * F.lit(10**14)
    )
    exact_cost = unscaled_cost * F.lit(Decimal(10) ** -20)
    overflow_fallback = F.try_multiply(
        F.col("price") * F.col("nominal"), F.col("quantity") * F.lit(Decimal("0.01"))
    )
    return F.round(F.coalesce(exact_cost, overflow_fallback + F.col("fee")), 6)


def cash_effect() -> Column:
    """Return a trade's signed effect on the account's cash balance, rounded to six decimal places.

    The result is null for a bond sale, an unknown trade type, or a trade with any null operand.
    """
    gross_amount = F.col("price") * F.col("quantity")
    fee = F.col("fee")
    effect = (
        F.when(is_buy("M", "D") | is_sell("S"), F.round(gross_amount - fee, 6))
        .when(is_buy("S") | is_sell("F", "TAX", "M"), -F.round(gross_amount + fee, 6))
        .when(is_buy("B"), -_bond_cost())
    )
    return effect.cast(WIDE_TOTAL_TYPE)


def cash_balances(trades: DataFrame) -> DataFrame:
    """Return the uninvested cash per account and currency, over all trades regardless of date."""
    return trades.groupBy("account_id", "currency").agg(
        F.sum(cash_effect()).alias("balance")
    )


def compute_daily_cash_balances(trades: DataFrame, today: date) -> DataFrame:
    """Return the daily balance of each account and currency, from its first trade through today."""
    balance_key = ["account_id", "currency"]
    running_window = (
        Window.partitionBy(*balance_key)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    trades_by_day = trades.filter(F.col("trade_date") <= F.lit(today)).groupBy(
        *balance_key, "trade_date"
    )
    # These few rows explode into many daily rows, so repartition explicitly to stop AQE from coalescing partitions.
    changes = trades_by_day.agg(F.sum(cash_effect()).alias("change")).repartition(
        get_parallelism(trades.sparkSession), *balance_key
    )
    balances = changes.withColumn("balance", F.sum("change").over(running_window))
    return explode_days(
        with_span_until_next(balances, balance_key, "trade_date", today)
    ).select(*balance_key, "value_date", "balance")


def investment_income_yearly(trades: DataFrame) -> DataFrame:
    """Summarise deposits, withdrawals, payouts, fees, taxes and net income per account, year and currency."""
    gross_amount = F.round(F.col("price") * F.col("quantity"), 6)
    line_items = {
        "deposits": F.when(is_buy("M"), gross_amount),
        "withdrawals": F.when(is_sell("M"), gross_amount),
        "payouts": F.when(is_buy("D"), gross_amount),
        "service_fees": F.when(is_sell("F"), gross_amount),
        "taxes": F.when(is_sell("TAX"), gross_amount),
        "commissions": F.col("fee"),
    }
    yearly_totals = trades.groupBy(
        "account_id", F.year("trade_date").alias("trade_year"), "currency"
    ).agg(
        *(
            sum_or_zero(amount).cast(WIDE_TOTAL_TYPE).alias(name)
            for name, amount in line_items.items()
        ),
        F.count("*").alias("trade_count"),
    )
    net_income = (
        F.col("payouts") - F.col("service_fees") - F.col("taxes") - F.col("commissions")
    )
    return yearly_totals.select(
        "account_id",
        "trade_year",
        "currency",
        *line_items,
        net_income.cast(WIDE_TOTAL_TYPE).alias("net_income"),
        "trade_count",
    )
