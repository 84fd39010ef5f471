"""Current and weekly reports, built from daily performance that is either freshly computed or read from a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.conventions import REPORTING_CURRENCIES
from ledgerloom.functions.dates import week_start
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.portfolio.performance import MEASURES, WEEKLY_COLUMNS
from ledgerloom.portfolio.positions import ticker_full
from ledgerloom.schemas import SERIES_KEY

# Offset of each lookback period, as (months, days).
LOOKBACKS = {"1_day": (0, 1), "1_week": (0, 7), "1_month": (1, 0)}


def _resolve_report_date(performance: DataFrame, today: date | None) -> Column:
    """Return the report date as a literal, so that filters on it are pushed down to the snapshot scan."""
    return F.lit(today or performance.agg(F.max("value_date")).first()[0]).cast("date")


def latest_snapshot(performance: DataFrame, today: date | None = None) -> DataFrame:
    """Return the visible rows for `today`, which defaults to the latest date in the table."""
    return performance.filter(
        (F.col("value_date") == _resolve_report_date(performance, today))
        & F.col("visible")
    )


def _get_lookback_dates(report_date: Column) -> dict[str, Column]:
    return {
        period: F.date_sub(F.add_months(report_date, -months), days)
        for period, (months, days) in LOOKBACKS.items()
    }


def get_comparison_dates(report_date: Column) -> list[Column]:
    """Return the report date and its lookback dates."""
    return [report_date, *_get_lookback_dates(report_date).values()]


def value_lookbacks(performance: DataFrame, today: date | None = None) -> DataFrame:
    """Return every series on the report date, visible or not, with its value exactly one day, week and month earlier."""
    report_date = _resolve_report_date(performance, today)

    def get_value_on(day: Column, column_name: str) -> Column:
        return F.max(F.when(F.col("value_date") == day, F.col(column_name)))

    snapshot_columns = [
        "value_date",
        "quantity",
        "current_value",
        "outcome",
        "total",
        "visible",
    ]
    grouped_series = performance.filter(
        F.col("value_date").isin(*get_comparison_dates(report_date))
    ).groupBy(*SERIES_KEY)
    return grouped_series.agg(
        *(get_value_on(report_date, name).alias(name) for name in snapshot_columns),
        *(
            get_value_on(day, "current_value").alias(f"value_{period}")
            for period, day in _get_lookback_dates(report_date).items()
        ),
    ).filter(F.col("value_date").isNotNull())


def with_portfolio_share(
    holdings: DataFrame, currencies: Sequence[str] = REPORTING_CURRENCIES
) -> DataFrame:
    """Add each row's `share` of account value to a single day's holdings, for currencies that cover all positions."""
    portfolio_key = ["account_id", "currency"]
    # Sum as decimal so that the result is independent of row order and offsetting positions total exactly zero.
    portfolio_value = (
        F.sum(F.col("current_value").try_cast("decimal(38,12)"))
        .cast("double")
        .alias("_worth")
    )
    holdings_with_total = null_safe_join(
        holdings, holdings.groupBy(*portfolio_key).agg(portfolio_value), portfolio_key
    )
    share = F.when(
        F.col("currency").isin(*currencies), F.try_divide("current_value", "_worth")
    )
    return holdings_with_total.withColumn("share", share).drop("_worth")


def with_period_returns(holdings: DataFrame) -> DataFrame:
    """Add return on cost and each period's absolute and relative change to the output of `value_lookbacks`.

    The changes compare market values, so a purchase appears as an increase.
    """
    current_value = F.col("current_value")
    return_columns = {
        "total_p": F.when(
            F.col("outcome") > 0, F.col("total") / F.col("outcome")
        ).otherwise(0.0)
    }
    for period in LOOKBACKS:
        past_value = F.col(f"value_{period}")
        return_columns[f"diff_{period}"] = current_value - past_value
        return_columns[f"diff_{period}_p"] = F.when(
            past_value > 0, current_value / past_value - 1
        )
    return holdings.withColumns(return_columns)


def build_current_report(
    performance: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the visible holdings on the report date, with return on cost, portfolio share and recent changes."""
    holdings = with_period_returns(
        with_portfolio_share(value_lookbacks(performance, today))
    ).filter("visible")
    change_columns = [
        f"diff_{period}{suffix}" for period in LOOKBACKS for suffix in ("", "_p")
    ]
    return holdings.select(
        *SERIES_KEY,
        "quantity",
        "current_value",
        "total",
        "total_p",
        "share",
        *change_columns,
    )


def week_last_values(performance: DataFrame) -> DataFrame:
    """Return one row per series and week, with the last day's measures (even if null) and `visible_in_week`."""
    grouped_by_week = performance.groupBy(
        *SERIES_KEY, week_start("value_date").alias("wdate")
    )
    return grouped_by_week.agg(
        F.max("value_date").alias("value_date"),
        *(F.max_by(name, "value_date").alias(name) for name in MEASURES),
        F.bool_or("visible").alias("visible_in_week"),
    )


def portfolio_weekly(performance: DataFrame) -> DataFrame:
    """Return the end-of-week values of each series held or traded during the week."""
    return (
        week_last_values(performance)
        .filter("visible_in_week")
        .select("*", ticker_full())
        .select(*WEEKLY_COLUMNS)
    )


def sort_daily_report(performance: DataFrame) -> DataFrame:
    """Sort the daily report by date descending, then by ticker."""
    return performance.orderBy(F.desc("value_date"), "ticker", *SERIES_KEY)


def sort_current_report(report: DataFrame) -> DataFrame:
    """Sort the current report by share descending, with nulls first."""
    return report.orderBy(F.desc_nulls_first("share"), *SERIES_KEY)


def sort_weekly_report(report: DataFrame) -> DataFrame:
    """Sort the weekly report by date descending, then by display name."""
    return report.orderBy(
        F.desc("value_date"), F.asc_nulls_last("ticker_full"), *SERIES_KEY
    )
