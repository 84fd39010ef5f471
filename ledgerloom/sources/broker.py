"""Parse the broker's JSON responses: instrument searches by ticker, and candles by instrument ID (`figi`)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_iso_instant, to_utc_date
from ledgerloom.functions.json_text import parse_json_records, quote_decimals
from ledgerloom.functions.numbers import json_whole_number
from ledgerloom.operators.rows import (
    broadcast_if_small,
    null_safe_join,
    with_expensive_columns,
)
from ledgerloom.schemas import AMOUNT_TYPE, PRICES
from ledgerloom.sources.landing import (
    get_latest_documents,
    get_latest_for_parsing,
    with_reject_reason,
)

SEARCH_KIND = "search"
CANDLES_KIND = "candles"

# A candle's open, close, high and low prices.
PRICE_FIELDS = ["o", "c", "h", "l"]


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse the latest response to each request into `instruments` (searches) or `candles` (date ranges)."""
    kind, text = F.col("kind"), F.col("text")
    request_keys = ["kind", "request_key", "range_start"]
    latest_df = get_latest_for_parsing(
        responses_df.filter(kind.isin(SEARCH_KIND, CANDLES_KIND)),
        request_keys,
        "response_id",
    )
    parsed_df = with_expensive_columns(
        with_expensive_columns(latest_df, text=quote_decimals(F.col("body"))),
        instruments=F.when(
            kind == SEARCH_KIND, parse_json_records(text, "instruments", ["figi"])
        ),
        candles=F.when(
            kind == CANDLES_KIND,
            parse_json_records(
                text, "candles", [*PRICE_FIELDS, "v", "time", "interval"]
            ),
        ),
    )
    reason = F.when(
        kind == SEARCH_KIND, "not a JSON object with instruments"
    ).otherwise("not a JSON object with candles")
    validated_df = with_reject_reason(
        parsed_df,
        F.when(F.col("instruments").isNull() & F.col("candles").isNull(), reason),
    )
    return validated_df.drop("range_start", "text")


def lookup_instruments(tickers_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Add the `figi` of each ticker's first search result, or null if there is none."""
    searches_df = parsed_df.filter(F.col("kind") == SEARCH_KIND).withColumn(
        "figi", F.get("instruments", 0)["figi"]
    )
    lookup_df = get_latest_documents(
        searches_df, ["request_key"], "response_id"
    ).select(F.col("request_key").alias("ticker"), "figi")
    return tickers_df.join(lookup_df, "ticker", "left")


def prune_candles(parsed_df: DataFrame, instruments_df: DataFrame) -> DataFrame:
    """Set `candles` to null for instruments not in `instruments_df`, keeping every response and its reject reason."""
    figis_df = instruments_df.select(
        F.col("figi").alias("request_key"), F.lit(True).alias("is_wanted")
    ).distinct()
    flagged_df = parsed_df.join(broadcast_if_small(figis_df), "request_key", "left")
    return flagged_df.withColumn(
        "candles", F.when(F.col("is_wanted"), F.col("candles"))
    ).drop("is_wanted")


def extract_candles(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row per candle, with its instrument's `figi`. Missing or unparseable fields become null."""
    candles_df = parsed_df.select(
        F.col("request_key").alias("figi"), F.inline("candles")
    )
    return with_expensive_columns(
        candles_df, candle_time=parse_iso_instant(F.col("time"))
    ).select(
        "figi",
        *(F.col(name).try_cast(AMOUNT_TYPE).alias(name) for name in PRICE_FIELDS),
        json_whole_number(F.col("v")).alias("v"),
        "candle_time",
        F.col("interval").alias("candle_interval"),
    )


def extract_prices(
    instruments_df: DataFrame, parsed_df: DataFrame, today: date
) -> DataFrame:
    """Return candles for each `lookup_instruments` ticker from `started_at` through `today`, keeping duplicates."""
    matched_df = broadcast_if_small(instruments_df.filter(F.col("figi").isNotNull()))
    candles_df = null_safe_join(extract_candles(parsed_df), matched_df, ["figi"])
    return candles_df.filter(
        to_utc_date("candle_time").between(F.col("started_at"), F.lit(today))
    ).select(*PRICES)
