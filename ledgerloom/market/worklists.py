"""Tickers and date ranges to fetch during market-data ingestion, derived from trades."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.conventions import BOND_PREFIX, CASH_TICKER, FX_HISTORY_START, FX_PAIRS


def get_ticker_start_dates(
    trades: DataFrame,
    fx_tickers: Iterable[str] = tuple(FX_PAIRS),
    fx_start: date = FX_HISTORY_START,
) -> DataFrame:
    """Return each ticker's start date: the first trade date for securities, `fx_start` for currency instruments."""
    fx_tickers = list(fx_tickers)
    security_trades = trades.filter(~F.col("ticker").isin(CASH_TICKER, *fx_tickers))
    fx_start_dates = trades.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(fx_tickers).cast("array<string>")).alias("ticker"),
        F.lit(fx_start).alias("started_at"),
    )
    return (
        security_trades.groupBy("ticker")
        .agg(F.min("trade_date").alias("started_at"))
        .unionByName(fx_start_dates)
    )


def get_bond_tickers(trades: DataFrame, prefix: str = BOND_PREFIX) -> DataFrame:
    """Return the distinct traded bonds, identified by ticker prefix rather than trade type."""
    return (
        trades.filter(F.col("ticker").startswith(prefix))
        .select(F.col("ticker").alias("bond"))
        .distinct()
    )


def build_candle_windows(start_dates: DataFrame, today: date) -> DataFrame:
    """Split each ticker's history through `today` into contiguous request ranges of at most one year.

    `range_end` is exclusive. If a history starts on 29 February, subsequent ranges start on 28 February.
    """
    end_date = F.date_add(F.lit(today), 1)
    first_anniversary = F.add_months("started_at", 12)

    def anniversary(years: Column) -> Column:
        return F.when(years == 0, F.col("started_at")).otherwise(
            F.add_months(first_anniversary, (years - 1) * 12)
        )

    year_offsets = F.explode(
        F.sequence(F.lit(0), F.year(end_date) - F.year("started_at"))
    )
    ranges = (
        start_dates.filter(F.col("started_at") < end_date)
        .withColumn("years", year_offsets)
        .select(
            "ticker",
            anniversary(F.col("years")).alias("range_start"),
            F.least(anniversary(F.col("years") + 1), end_date).alias("range_end"),
        )
    )
    return ranges.filter(F.col("range_start") < end_date)
