"""Named portfolio queries, computed from the trades and market data in the warehouse at `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.bank.queries import monthly_budget
from ledgerloom.bank.rules import DEFAULT_RULES, BankRules
from ledgerloom.conventions import DEFAULT_TODAY
from ledgerloom.functions.dates import shift_months
from ledgerloom.market.fx import CurrencyConverter
from ledgerloom.operators import spans
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.portfolio import (
    cash,
    correlations,
    coupons,
    household,
    lots,
    performance,
    positions,
    reports,
    returns,
)
from ledgerloom.portfolio import trades as trade_rows
from ledgerloom.portfolio.risk import compute_value_at_risk
from ledgerloom.schemas import POSITION_KEY, SERIES_KEY
from ledgerloom.session import reliable_checkpoint
from ledgerloom.storage import read_tables


def _read_valuation_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "trades", "prices", "bond_payments")


def _load_quoted_spans(
    spark: SparkSession,
    data_dir: str,
    today: date,
    since: date | None = None,
    weekly: bool = False,
) -> DataFrame:
    return performance.build_quoted_spans(
        *_read_valuation_inputs(spark, data_dir), today, since, weekly=weekly
    )


def _load_lookback_performance(
    spark: SparkSession, data_dir: str, today: date
) -> DataFrame:
    """Load daily performance for only the dates that the current report compares."""
    recent_spans = _load_quoted_spans(
        spark, data_dir, today, since=shift_months(today, -1)
    )
    return performance.compute_daily_performance(
        spans.restrict_to_days(
            recent_spans, F.array(*reports.get_comparison_dates(F.lit(today)))
        )
    )


def _load_today_performance(
    spark: SparkSession, data_dir: str, today: date
) -> DataFrame:
    return performance.compute_daily_performance(
        _load_quoted_spans(spark, data_dir, today, since=today)
    )


def cash_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uninvested cash per account and currency."""
    return cash.cash_balances(*read_tables(spark, data_dir, "trades"))


def investment_income_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits, withdrawals, payouts, fees and taxes per account, year and currency."""
    return cash.investment_income_yearly(*read_tables(spark, data_dir, "trades"))


def trade_market_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose price is outside the day's market range or cannot be validated."""
    return trade_rows.check_trade_prices(
        *read_tables(spark, data_dir, "trades", "prices")
    )


def reporting_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per position and currency pair it is reported in."""
    return positions.build_reporting_series(*read_tables(spark, data_dir, "trades"))


def date_spine(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return one row per account and day, from the account's first trade through `today`."""
    return spans.date_spine(
        *read_tables(spark, data_dir, "trades"), ["account_id"], "trade_date", today
    )


def series_grid(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return one row per series and day, from the account's first trade through `today`."""
    [trades] = read_tables(spark, data_dir, "trades")
    return positions.series_grid(
        trades, positions.build_reporting_series(trades), today
    )


def attribute_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each trade to its series, matching on ticker or asset."""
    [trades] = read_tables(spark, data_dir, "trades")
    attributed_trades = trade_rows.attribute_trades(trades).select(
        *POSITION_KEY, "id", "trade_date", "trade_type", "operation"
    )
    return null_safe_join(
        attributed_trades, positions.build_reporting_series(trades), POSITION_KEY
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trade count and unconverted effects per account and ticker."""
    return positions.aggregate_daily_activity(*read_tables(spark, data_dir, "trades"))


def trade_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's quantity change and cash flows per series."""
    trades, prices = read_tables(spark, data_dir, "trades", "prices")
    return positions.trade_effects(
        trades,
        positions.build_reporting_series(trades),
        CurrencyConverter.from_prices(prices),
    )


def running_positions(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return cumulative quantity, cost, fees, proceeds and dividends per series and day."""
    trades, prices = read_tables(spark, data_dir, "trades", "prices")
    return positions.running_positions(
        trades,
        positions.build_reporting_series(trades),
        CurrencyConverter.from_prices(prices),
        today,
    )


def accrued_lookup(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the converted close price and accrued interest used to value each series on each day."""
    priced_positions = performance.price_positions(
        _load_quoted_spans(spark, data_dir, today)
    )
    return priced_positions.select(*SERIES_KEY, "value_date", "current_price", "nkd")


def position_valuation(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return daily value and profit per series, computed on the fly rather than read from the stored table."""
    return performance.portfolio_performance(
        *_read_valuation_inputs(spark, data_dir), today
    )


def latest_snapshot(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the visible daily performance rows for `today`."""
    return reports.latest_snapshot(
        _load_today_performance(spark, data_dir, today), today
    )


def portfolio_share(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each series' share of its account's value today, including closed and short positions."""
    return reports.with_portfolio_share(
        reliable_checkpoint(
            _load_today_performance(spark, data_dir, today).select(
                *SERIES_KEY, "current_value"
            )
        )
    )


def value_lookbacks(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each series' value today and one day, one week and one month earlier."""
    return reports.value_lookbacks(
        _load_lookback_performance(spark, data_dir, today), today
    )


def period_returns(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute each series' return on cost and recent value changes, including closed and short positions."""
    return reports.with_period_returns(value_lookbacks(spark, data_dir, today))


def portfolio_current(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return today's holdings with return on cost, portfolio share, and daily, weekly and monthly change."""
    return reports.build_current_report(
        reliable_checkpoint(_load_lookback_performance(spark, data_dir, today)), today
    )


def report_order(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return today's holdings sorted for display, by share descending."""
    return reports.sort_current_report(portfolio_current(spark, data_dir, today))


def week_visibility(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Flag, per series and day, whether the series was held or traded on any day of that week."""
    trades, prices = read_tables(spark, data_dir, "trades", "prices")
    series = positions.build_reporting_series(trades)
    converter = CurrencyConverter.from_prices(prices)
    return performance.week_visibility(
        positions.build_position_spans(trades, series, converter, today), today
    )


def week_last_values(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the end-of-week values of every series, whether or not it was held."""
    return performance.week_last_values(
        _load_quoted_spans(spark, data_dir, today), today
    )


def portfolio_weekly(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the end-of-week values of each series held or traded during the week."""
    return performance.compute_weekly_performance(
        _load_quoted_spans(spark, data_dir, today, weekly=True), today
    )


def net_worth_daily(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each account's daily net worth (securities plus cash) in roubles."""
    return returns.net_worth_daily(*_read_valuation_inputs(spark, data_dir), today)


def portfolio_returns(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute each account's time-weighted daily return, growth and drawdown."""
    return returns.portfolio_returns(
        performance.compute_day_over_day(_load_quoted_spans(spark, data_dir, today))
    )


def fx_gain_split(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Split the rouble profit on USD positions into asset gain and FX gain."""
    converter = CurrencyConverter.from_prices(*read_tables(spark, data_dir, "prices"))
    return returns.fx_gain_split(
        _load_today_performance(spark, data_dir, today), converter, today
    )


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute each portfolio's one-day value at risk by historical simulation over the past year's weekdays."""
    return compute_value_at_risk(
        _load_today_performance(spark, data_dir, today),
        *read_tables(spark, data_dir, "prices"),
        today,
    )


def money_weighted_return(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute the annualised money-weighted return (IRR) of each account's securities."""
    trades, prices = read_tables(spark, data_dir, "trades", "prices")
    return returns.compute_money_weighted_return(
        trades,
        _load_today_performance(spark, data_dir, today),
        CurrencyConverter.from_prices(prices),
        today,
    )


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stock sales to purchase lots in FIFO order, with realised gain and holding period."""
    return lots.fifo_realized_gains(*read_tables(spark, data_dir, "trades"))


def average_cost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average cost of each stock position after every trade, with realised gains."""
    return lots.compute_average_cost_positions(*read_tables(spark, data_dir, "trades"))


def coupon_calendar(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the upcoming coupon payments on the bonds each account holds today."""
    return coupons.build_coupon_calendar(
        *read_tables(spark, data_dir, "trades", "bond_payments"), today
    )


def coupon_reconciliation(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Check that each coupon due was booked with the correct amount."""
    return coupons.coupon_reconciliation(
        *read_tables(spark, data_dir, "trades", "bond_payments"), today
    )


def holding_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns between securities that are bought together."""
    return correlations.holding_correlations(
        *read_tables(spark, data_dir, "trades", "prices")
    )


def household_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    rules: BankRules = DEFAULT_RULES,
) -> DataFrame:
    """Return monthly income, spending, groceries and net worth per owner."""
    is_month_end = F.col("value_date") == F.least(
        F.last_day("value_date"), F.lit(today)
    )
    [receipt_lines] = read_tables(spark, data_dir, "receipt_lines")
    month_end_net_worth = net_worth_daily(spark, data_dir, today).filter(is_month_end)
    return household.household_monthly_summary(
        monthly_budget(spark, data_dir, rules), receipt_lines, month_end_net_worth
    )
