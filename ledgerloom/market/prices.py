"""Daily closes and price history statistics.

Every job first reduces candles to one row per ticker and day, so window partitions hold at most one row per day.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import to_utc_date, week_end, weekday_count
from ledgerloom.functions.numbers import safe_divide
from ledgerloom.operators.rows import max_row_per_key, union_all
from ledgerloom.operators.spans import explode_days, with_span_until_next
from ledgerloom.schemas import PRICES

TRADING_DAYS_PER_YEAR = 252

# Sort key for deduplicating candles per ticker and day. Columns are compared in order and the highest row is kept.
CANDLE_PRECEDENCE = ["candle_time", "c", "o", "h", "l", "v"]


def with_candle_date(prices: DataFrame) -> DataFrame:
    """Drop candles with a null `candle_time` and add its UTC date as `candle_date`."""
    return prices.filter(F.col("candle_time").isNotNull()).withColumn(
        "candle_date", to_utc_date("candle_time")
    )


def _get_daily_closes(candles: DataFrame) -> DataFrame:
    """Return the `close_price` of the latest candle per ticker and `candle_date`, even if it is null."""
    closes = candles.select(
        "ticker", "candle_date", "candle_time", F.col("c").alias("close_price")
    )
    return max_row_per_key(
        closes, ["ticker", "candle_date"], ["candle_time", "close_price"]
    )


def price_asof(
    prices: DataFrame, today: date, since: date | None = None, weekly: bool = False
) -> DataFrame:
    """Forward-fill each ticker's close for every day from its first candle, or from `since`, through `today`.

    `weekly` keeps only the last day of each week, so each task shuffles just one candle per ticker and week.
    """
    candles = with_candle_date(prices)
    if since:
        candles = candles.withColumn(
            "candle_date", F.greatest("candle_date", F.lit(since))
        )
    if weekly:
        candles = candles.filter(F.col("candle_date") <= today).withColumn(
            "candle_date", week_end("candle_date", today)
        )
    days = explode_days(
        with_span_until_next(
            _get_daily_closes(candles), ["ticker"], "candle_date", today
        )
    )
    if weekly:
        days = days.filter(F.col("value_date") == week_end("value_date", today))
    return days.select("ticker", "value_date", "close_price", "candle_time")


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute the `daily_return` between consecutive positive daily closes, regardless of the gap between them."""
    closes = _get_daily_closes(with_candle_date(prices.filter(F.col("c") > 0)))
    previous_close = F.lag("close_price").over(
        Window.partitionBy("ticker").orderBy("candle_date")
    )
    daily_return = safe_divide(F.col("close_price"), previous_close) - 1
    return closes.select(
        "ticker", "candle_date", "close_price", daily_return.alias("daily_return")
    )


def price_volatility(prices: DataFrame, days: int = 20) -> DataFrame:
    """Compute daily returns, plus the moving average close and annualised volatility over `days` quoted days."""
    rolling_window = (
        Window.partitionBy("ticker")
        .orderBy("candle_date")
        .rowsBetween(1 - days, Window.currentRow)
    )
    day_number = F.row_number().over(
        Window.partitionBy("ticker").orderBy("candle_date")
    )
    moving_average = F.avg(F.col("close_price").cast("double")).over(rolling_window)
    volatility = F.stddev_samp("daily_return").over(rolling_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return compute_daily_returns(prices).withColumns(
        {
            f"average_{days}": F.when(day_number >= days, moving_average),
            f"volatility_{days}": F.when(day_number > days, volatility),
        }
    )


def find_price_gaps(prices: DataFrame, today: date, min_weekdays: int = 3) -> DataFrame:
    """Find date ranges with no positive close, during which valuations used a stale price."""
    quoted_days = (
        with_candle_date(prices.filter(F.col("c") > 0))
        .select("ticker", "candle_date")
        .distinct()
    )
    gap_start = F.date_add("first_day", 1)
    gap_end = F.col("last_day")
    gaps = with_span_until_next(quoted_days, ["ticker"], "candle_date", today).select(
        "ticker",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        weekday_count(gap_start, gap_end).alias("missing_weekdays"),
        (gap_end == F.lit(today)).alias("is_open"),
    )
    return gaps.filter(F.col("missing_weekdays") >= min_weekdays)


def compute_daily_ranges(prices: DataFrame) -> DataFrame:
    """Compute the lowest low and highest high per ticker and day."""
    grouped = with_candle_date(prices).groupBy("ticker", "candle_date")
    return grouped.agg(F.min("l").alias("day_low"), F.max("h").alias("day_high"))


def merge_candles(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert `fetched` candles into `stored`, keeping one per ticker and day and recording its `origin`."""
    candidates = union_all(
        [
            stored.withColumn("fetched", F.lit(False)),
            fetched.withColumn("fetched", F.lit(True)),
        ]
    )
    precedence = ["fetched", *CANDLE_PRECEDENCE, "candle_interval"]
    deduplicated = max_row_per_key(
        with_candle_date(candidates), ["ticker", "candle_date"], precedence
    )
    origin = F.when(F.col("fetched"), "fetched").otherwise("stored")
    return deduplicated.select(*PRICES, "candle_date", origin.alias("origin"))
