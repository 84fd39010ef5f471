"""Streaming ingestion of bank statements and shop pages from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.rows import null_safe_join, union_all
from ledgerloom.plans.quarantine import get_quarantine_table
from ledgerloom.schemas import ORDER_KEY, RECEIPT_LINES, TOTAL_TYPE
from ledgerloom.session import reliable_checkpoint, ensure_min_partitions
from ledgerloom.sources import shop_pages, statements
from ledgerloom.sources.landing import (
    filter_accepted,
    split_large_documents,
    get_latest_documents,
    to_quarantine_rows,
)
from ledgerloom.storage import Table, Warehouse
from ledgerloom.storage.table import partition_by_bucket
from ledgerloom.streaming.runner import MicroBatch, filter_by_batch_keys, start_stream

_PARSED_PAGES_SCHEMA = {**shop_pages.PARSED_PAGES_SCHEMA, "batch": "string"}


def statement_log_table(warehouse: Warehouse) -> Table:
    file_fields = {"file_id": "bigint", "account_id": "bigint", "load_status": "string"}
    stats_fields = {
        "row_count": "bigint",
        "amount_sum": TOTAL_TYPE,
        "first_time": "timestamp_ntz",
        "last_time": "timestamp_ntz",
    }
    return warehouse.table("statement_log", file_fields | stats_fields)


def _build_log_entries(
    files: DataFrame, parsed_files: DataFrame, operations: DataFrame
) -> DataFrame:
    skipped_files = files.filter(~statements.is_statement()).withColumn(
        "load_status", F.lit("skipped")
    )
    processed_files = parsed_files.withColumn(
        "load_status", F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    )
    statuses = union_all(
        df.select("file_id", "account_id", "load_status")
        for df in (skipped_files, processed_files)
    )
    file_stats = operations.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.sum("payment_amount").alias("amount_sum"),
        F.min("operation_time").alias("first_time"),
        F.max("operation_time").alias("last_time"),
    )
    return statuses.join(file_stats, "file_id", "left").fillna({"row_count": 0})


def load_statement_batch(batch: MicroBatch, warehouse: Warehouse) -> DataFrame:
    """Append and return the operations in a batch of statements, adding blank mapping entries for new merchants."""
    parsed_files = reliable_checkpoint(
        statements.parse_statements(ensure_min_partitions(batch.rows))
    )
    operations = statements.extract_statement_operations(
        split_large_documents(parsed_files, "records")
    )
    batch.append(
        get_quarantine_table(warehouse, "bank_statements"),
        to_quarantine_rows(parsed_files, "bank_statements").hint("rebalance"),
    )
    batch.append(warehouse.table("bank_operations"), operations)
    batch.extend(warehouse.table("bank_mapping"), operations)
    batch.append(
        statement_log_table(warehouse),
        _build_log_entries(batch.rows, parsed_files, operations),
    )
    return operations


def follow_statements(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each statement to `bank_operations` atomically and exactly once, and log every file in `statement_log`."""
    return start_stream(
        files,
        warehouse,
        "statements",
        lambda batch: load_statement_batch(batch, warehouse),
        interval,
    )


def _preexisting_orders_table(warehouse: Warehouse) -> Table:
    """Return the table of order keys that were stored before the receipt stream first started."""
    key_schema = {name: RECEIPT_LINES[name] for name in ORDER_KEY}
    return warehouse.table(
        "orders_before_stream",
        key_schema,
        partitioning=partition_by_bucket("account_id"),
    )


def streamed_receipt_lines(warehouse: Warehouse) -> DataFrame:
    """Return the stored receipt lines that were added by `follow_shop_pages`."""
    return (
        warehouse.table("receipt_lines")
        .read()
        .join(_preexisting_orders_table(warehouse).read(), ORDER_KEY, "left_anti")
    )


def _match_orders_to_receipts(pages: DataFrame) -> DataFrame:
    """Return the receipt `page_id` of each order whose list, order and receipt pages are all in the parsed `pages`."""
    latest_pages = get_latest_documents(pages, shop_pages.PAGE_KEY_COLUMNS, "page_id")
    linked_orders = shop_pages.extract_listed_orders(latest_pages).join(
        shop_pages.extract_receipt_links(latest_pages), ORDER_KEY
    )
    receipts = filter_accepted(shop_pages.extract_receipts(latest_pages))
    return null_safe_join(linked_orders, receipts, ["account_id", "blank_id"]).select(
        *ORDER_KEY, "page_id"
    )


def _find_changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the orders whose receipt differs between two sets of pages, with the new `page_id` (null if removed)."""
    old_matches = _match_orders_to_receipts(before).withColumnRenamed(
        "page_id", "old_page_id"
    )
    joined_df = old_matches.join(_match_orders_to_receipts(after), ORDER_KEY, "full")
    return joined_df.filter(~F.col("page_id").eqNullSafe(F.col("old_page_id"))).select(
        *ORDER_KEY, "page_id"
    )


def record_preexisting_orders(warehouse: Warehouse) -> None:
    """Snapshot the stored order keys before the page stream first starts. The stream never modifies these orders."""
    preexisting_table = _preexisting_orders_table(warehouse)
    if not preexisting_table.exists():
        order_keys = (
            warehouse.table("receipt_lines").read().select(*ORDER_KEY).distinct()
        )
        preexisting_table.replace(preexisting_table.clustered(order_keys))


def load_page_batch(batch: MicroBatch, warehouse: Warehouse, year: int) -> None:
    """Upsert or delete the orders changed by a batch of pages, and add blank mapping entries for new products.

    Each page is parsed once and stored in `parsed_shop_pages`, so it can be joined with pages that arrive later. Only
    the buckets of the batch's accounts are read, and receipt lines are fetched only for the changed orders.
    """
    pages_table = warehouse.table(
        "parsed_shop_pages",
        _PARSED_PAGES_SCHEMA,
        partitioning=partition_by_bucket("account_id"),
    )
    parsed_pages = reliable_checkpoint(
        shop_pages.parse_shop_pages(shop_pages.get_latest_pages(batch.rows, year), year)
    )
    batch.append(
        get_quarantine_table(warehouse, "shop_pages"),
        to_quarantine_rows(parsed_pages, "shop_pages").hint("rebalance"),
    )
    batch.append(
        pages_table, parsed_pages.withColumn("batch", F.lit(batch.tag)), "account_id"
    )

    partition_filter = pages_table.partitions_of(parsed_pages)
    stored_pages = filter_by_batch_keys(
        pages_table.read(partition_filter), parsed_pages, ["account_id"]
    )
    preexisting_orders = filter_by_batch_keys(
        _preexisting_orders_table(warehouse).read(partition_filter),
        parsed_pages,
        ["account_id"],
    )
    changed_orders = _find_changed_orders(
        before=stored_pages.filter(F.col("batch") != batch.tag), after=stored_pages
    )
    changed_orders = reliable_checkpoint(
        changed_orders.join(preexisting_orders, ORDER_KEY, "left_anti")
    )
    receipts = filter_by_batch_keys(
        shop_pages.extract_receipts(stored_pages), changed_orders, ["page_id"]
    ).drop("account_id")
    order_lines = reliable_checkpoint(
        shop_pages.build_order_lines(
            changed_orders.join(receipts.hint("merge"), "page_id")
        )
    )
    batch.upsert(warehouse.table("receipt_lines"), order_lines, keys=changed_orders)
    batch.extend(warehouse.table("product_mapping"), order_lines)


def follow_shop_pages(
    pages: DataFrame, warehouse: Warehouse, year: int, interval: str | None = None
) -> StreamingQuery:
    """Add each new order to `receipt_lines` once its list, order and receipt pages have all arrived.

    A newer page replaces or deletes lines added by this job. Orders stored before its first run are never modified.
    """
    record_preexisting_orders(warehouse)
    return start_stream(
        pages,
        warehouse,
        "shop_pages",
        lambda batch: load_page_batch(batch, warehouse, year),
        interval,
    )
