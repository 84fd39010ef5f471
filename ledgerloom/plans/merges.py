"""Merge-based alternatives to the standard loads, which reconcile incoming data with existing records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.market.prices import merge_candles
from ledgerloom.operators.rows import changed_keys, null_safe_join
from ledgerloom.plans.loads import (
    parse_and_validate_exports,
    parse_and_validate_statements,
    read_landed_candles,
    read_landed_orders,
    store_operations,
)
from ledgerloom.portfolio.trades import diff_trades
from ledgerloom.session import reliable_checkpoint
from ledgerloom.sources.landing import filter_accepted
from ledgerloom.sources.shop_pages import build_order_lines
from ledgerloom.sources.statements import (
    explode_kept_copies,
    deduplicate_across_files,
    extract_statement_operations,
)
from ledgerloom.sources.trade_exports import extract_trades
from ledgerloom.storage import Warehouse


def merge_statements(
    warehouse: Warehouse, files: DataFrame | None = None, account: int | None = None
) -> DataFrame:
    """Reload card operations, deduplicating across files; return each distinct operation with its occurrence counts.

    If `account` is given, the stored operations of other accounts are left unchanged.
    """
    deduplicated_df = reliable_checkpoint(
        deduplicate_across_files(
            extract_statement_operations(
                parse_and_validate_statements(warehouse, files)
            )
        )
    )
    store_operations(warehouse, explode_kept_copies(deduplicated_df), account)
    return deduplicated_df


def merge_trades(warehouse: Warehouse) -> DataFrame:
    """Apply inserts, updates and deletes from the accepted exports to the stored trades, and return the changes.

    Only changed trades are written. Accounts without an accepted export are left unchanged.
    """
    trades_table = warehouse.table("trades").pinned()
    parsed_df = parse_and_validate_exports(warehouse)
    changes = reliable_checkpoint(
        diff_trades(
            trades_table.read(),
            extract_trades(parsed_df),
            accounts=filter_accepted(parsed_df),
        )
    )
    trades_table.upsert(changes.filter(F.col("change_kind") != "delete"), keys=changes)
    return changes


def merge_prices(warehouse: Warehouse, today: date) -> DataFrame:
    """Upsert landed candles into the price history by ticker and day; return the merged candles with their source.

    Only new and updated candles are written, so the next refresh can tell which tickers and days changed.
    """
    prices_table = warehouse.table("prices").pinned()
    merged_df = reliable_checkpoint(
        merge_candles(prices_table.read(), read_landed_candles(warehouse, today))
    )
    versions = (
        df.withColumn("candle", F.struct(*prices_table.key))
        for df in (prices_table.read(), merged_df)
    )
    changed_keys_df = reliable_checkpoint(
        changed_keys(*versions, "candle", list(prices_table.schema)).select("candle.*")
    )
    prices_table.upsert(
        null_safe_join(merged_df, changed_keys_df, prices_table.key, "left_semi"),
        keys=changed_keys_df,
    )
    prices_table.compact_if_costly()
    return merged_df


def replace_orders(warehouse: Warehouse, year: int) -> None:
    """Replace each listed order's lines with those from its latest receipt, to pick up corrections.

    Orders with missing or rejected pages keep their existing lines.
    """
    orders = read_landed_orders(warehouse, year)
    warehouse.table("receipt_lines").upsert(
        build_order_lines(orders), keys=filter_accepted(orders)
    )
