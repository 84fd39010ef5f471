"""Daily time series represented as spans: one row per inclusive date range from `first_day` to `last_day`.

Windows and joins operate on the much smaller set of spans. Spans are exploded into days last, inside
the task that consumes them, so the dense series is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start


def with_span(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Add `first_day` and `last_day`, dropping rows whose span is empty or has a null bound."""
    spans = df.withColumns({"first_day": first_day, "last_day": last_day})
    return spans.filter(F.col("first_day") <= F.col("last_day"))


def with_span_until_next(
    df: DataFrame, keys: Sequence[str], date_col: str, end_date: date
) -> DataFrame:
    """Add a span from each row's `date_col` to the day before the key's next row, capped at `end_date`.

    `df` must have one row per key and day, so even a hot key's window is bounded by the number of days.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return with_span(
        df, F.col(date_col), F.least(F.date_sub(next_date, 1), F.lit(end_date))
    )


def clip_span_start(spans: DataFrame, start_date: date) -> DataFrame:
    """Clip spans to exclude days before `start_date`."""
    return with_span(
        spans, F.greatest("first_day", F.lit(start_date)), F.col("last_day")
    )


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and add `month_start`, so that each row covers at most 31 days."""
    first_month = month_start("first_day")
    max_month_offset = F.months_between(month_start("last_day"), first_month).cast(
        "int"
    )
    monthly_spans = spans.withColumn(
        "month_start", F.explode(F.sequence(F.lit(0), max_month_offset))
    )
    monthly_spans = monthly_spans.withColumn(
        "month_start", F.add_months(first_month, "month_start")
    )
    return monthly_spans.withColumns(
        {
            "first_day": F.greatest("first_day", "month_start"),
            "last_day": F.least("last_day", F.last_day("month_start")),
        }
    )


def restrict_to_days(spans: DataFrame, days: Column) -> DataFrame:
    """Return a single-day span for each distinct date in the `days` array that falls within the row's span."""
    days_in_span = F.filter(
        F.array_distinct(days),
        lambda day: day.between(F.col("first_day"), F.col("last_day")),
    )
    return spans.withColumn("first_day", F.explode(days_in_span)).withColumn(
        "last_day", F.col("first_day")
    )


def explode_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day, with the date in `value_date`."""
    daily_df = spans.withColumn(
        "value_date", F.explode(F.sequence("first_day", "last_day"))
    )
    return daily_df.drop("first_day", "last_day")


def date_spine(
    df: DataFrame, keys: Sequence[str], date_col: str, end_date: date
) -> DataFrame:
    """Return one row per key and calendar day, from the key's earliest `date_col` through `end_date`."""
    start_dates = df.groupBy(*keys).agg(F.min(date_col).alias("first_day"))
    return explode_days(with_span(start_dates, F.col("first_day"), F.lit(end_date)))
