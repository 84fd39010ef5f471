"""Parse portfolio exports: JSON documents that each hold a full snapshot of an account's trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.conventions import MISSING_TEXT_PLACEHOLDER
from ledgerloom.functions.dates import parse_iso_timestamp_ntz
from ledgerloom.functions.json_text import parse_json_records, quote_decimals
from ledgerloom.functions.numbers import json_whole_number
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.rows import with_expensive_columns
from ledgerloom.schemas import AMOUNT_TYPE, TRADES
from ledgerloom.sources.landing import (
    filter_accepted,
    get_latest_for_parsing,
    with_reject_reason,
)

# Maps each trade column to its source JSON field.
JSON_FIELDS = {name: name for name in TRADES if name != "account_id"} | {
    "trade_date": "date",
    "trade_type": "type",
}


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Parse the `transactions` in each account's latest export.

    Trade IDs are validated within each row, since an export holds all of its account's trades. If the latest
    export is rejected, there is no fallback to an older one.
    """
    latest_df = get_latest_for_parsing(exports_df, ["account_id"], "export_id")
    json_df = with_expensive_columns(
        latest_df, text=quote_decimals(F.col("body"), blank_except="id")
    )
    transactions = parse_json_records(
        F.col("text"), "transactions", list(JSON_FIELDS.values()), allow_object=True
    )
    parsed_df = with_expensive_columns(json_df, transactions=transactions)
    parsed_df = with_expensive_columns(
        parsed_df, ids=F.transform("transactions.id", json_whole_number)
    )
    reason = (
        F.when(F.col("ids").isNull(), "not a JSON object with transactions")
        .when(
            F.exists("ids", lambda trade_id: trade_id.isNull()),
            "a trade has no readable id",
        )
        .when(F.size(F.array_distinct("ids")) < F.size("ids"), "a trade id is repeated")
    )
    return with_reject_reason(parsed_df, reason).select(
        "export_id", "account_id", "transactions", "reason", "body"
    )


def extract_rejected_ids(parsed_df: DataFrame) -> DataFrame:
    """Return the `account_id` and `id` of every trade in the rejected exports. Unparseable IDs become null."""
    ids_df = parsed_df.filter(F.col("reason").isNotNull()).select(
        "account_id", F.explode("transactions.id").alias("id")
    )
    return ids_df.withColumn("id", json_whole_number(F.col("id")))


def extract_export_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row of strings per trade in accepted exports. Empty strings, `false` and an unquoted 0 become null."""
    trades_df = filter_accepted(parsed_df).select(
        "account_id", F.explode("transactions").alias("trade")
    )
    columns = (
        f"nullif(trade.`{field}`, '') as {name}" for name, field in JSON_FIELDS.items()
    )
    return trades_df.selectExpr("account_id", *columns).selectExpr(*TRADES)


def _strip_exchange_suffix(ticker: str) -> Column:
    """Strip the exchange suffix from a ticker, e.g. `AAA:US` becomes `AAA`."""
    return null_if_empty(F.regexp_replace(ticker, "(?s):.+", ""))


def normalize_trades(records_df: DataFrame) -> DataFrame:
    """Cast and clean the output of `extract_export_records`. Unparseable values become null; no rows are dropped."""
    amount_columns = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in TRADES.items()
        if data_type == AMOUNT_TYPE
    }
    cleaned_columns = {
        "id": json_whole_number(F.col("id")),
        "ticker": _strip_exchange_suffix("ticker"),
        "asset": _strip_exchange_suffix("asset"),
        "trade_date": parse_iso_timestamp_ntz(F.col("trade_date")).cast("date"),
    }
    return records_df.withColumns(amount_columns | cleaned_columns).fillna(
        {"note": MISSING_TEXT_PLACEHOLDER}
    )


def extract_trades(parsed_df: DataFrame) -> DataFrame:
    """Return the normalized trades in the accepted exports."""
    return normalize_trades(extract_export_records(parsed_df))
