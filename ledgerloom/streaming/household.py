"""A single streaming job that ingests statements and shop pages and updates both mapping tables and daily spending."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.bank.rules import BankRules, is_settled
from ledgerloom.conventions import HOME_CURRENCY
from ledgerloom.functions.numbers import sum_or_zero
from ledgerloom.operators.rows import union_all
from ledgerloom.schemas import MERCHANT_KEY, TOTAL_TYPE
from ledgerloom.session import reliable_checkpoint
from ledgerloom.storage import Table, Warehouse
from ledgerloom.streaming import documents
from ledgerloom.streaming.operations import add_daily_spending, daily_spending_table
from ledgerloom.streaming.runner import MicroBatch, start_stream

_MAPPING_TABLES = ("bank_mapping", "product_mapping")


def _preexisting_entries_table(warehouse: Warehouse, mapping_name: str) -> Table:
    """Return the table of keys that a mapping table had before the job first started."""
    return warehouse.table(
        f"{mapping_name}_before_stream",
        dict.fromkeys(warehouse.table(mapping_name).key, "string"),
    )


def _merchant_usage_table(warehouse: Warehouse) -> Table:
    """Return the table of operation counts and rouble spending per batch and merchant, before filtering by category."""
    return warehouse.table(
        "merchant_use",
        dict.fromkeys(MERCHANT_KEY, "string")
        | {"row_count": "bigint", "spent": TOTAL_TYPE},
    )


def follow_household(
    files: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    year: int,
    rules: BankRules,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest statements and orders as they arrive, add new keys to both mapping tables, and update `daily_spending`.

    Run this job instead of the separate statement, receipt and daily spending streams. Each operation is categorized
    using its merchant's mapping at load time.
    """
    documents.record_preexisting_orders(warehouse)
    for mapping_name in _MAPPING_TABLES:
        if not (
            preexisting_table := _preexisting_entries_table(warehouse, mapping_name)
        ).exists():
            preexisting_table.replace(warehouse.table(mapping_name).read())

    is_debit = (F.col("payment_amount") < 0) & (
        F.col("payment_currency") == HOME_CURRENCY
    )
    is_spending = (
        is_debit
        & is_settled()
        & ~rules.is_excluded_card()
        & ~rules.is_excluded_spending()
    )
    usage_aggs = [
        F.count("*").alias("row_count"),
        F.sum(F.when(is_spending, -F.col("payment_amount"))).alias("spent"),
    ]

    def process_batch(batch: MicroBatch) -> None:
        def get_sub_batch(kind: str) -> MicroBatch:
            return MicroBatch(
                batch.rows.filter(F.col("kind") == kind).select(f"{kind}.*"), batch.tag
            )

        operations = reliable_checkpoint(
            documents.load_statement_batch(get_sub_batch("file"), warehouse)
        )
        batch.append(
            _merchant_usage_table(warehouse),
            operations.dropna(subset=MERCHANT_KEY)
            .groupBy(*MERCHANT_KEY)
            .agg(*usage_aggs),
        )
        mapping = warehouse.read("bank_mapping")
        add_daily_spending(
            MicroBatch(operations, batch.tag),
            daily_spending_table(warehouse),
            mapping,
            rules,
        )
        documents.load_page_batch(get_sub_batch("page"), warehouse, year)

    combined_stream = union_all(
        df.select(F.lit(kind).alias("kind"), F.struct("*").alias(kind))
        for kind, df in [("file", files), ("page", pages)]
    )
    return start_stream(
        combined_stream, warehouse, "household", process_batch, interval
    )


def get_mapping_usage(warehouse: Warehouse, rules: BankRules) -> DataFrame:
    """Return usage totals and an `is_new` flag for each mapping entry used by rows that `follow_household` loaded."""

    def summarize_usage(mapping_name: str, usage_df: DataFrame) -> DataFrame:
        table = warehouse.table(mapping_name)
        totals = usage_df.groupBy(*table.key).agg(
            *(sum_or_zero(name).alias(name) for name in ("row_count", "spent"))
        )
        preexisting_keys = (
            _preexisting_entries_table(warehouse, mapping_name)
            .read()
            .withColumn("is_new", F.lit(False))
        )
        entries = (
            totals.join(table.read(), table.key)
            .join(preexisting_keys, table.key, "left")
            .fillna({"is_new": True})
        )
        return entries.withColumn("table_name", F.lit(mapping_name)).withColumnRenamed(
            table.key[-1], "entry_name"
        )

    is_reportable = F.col("custom_category_group") != rules.own_transfer_group
    merchant_usage = summarize_usage(
        "bank_mapping", _merchant_usage_table(warehouse).read()
    )
    merchant_usage = merchant_usage.withColumn(
        "spent", F.when(is_reportable, F.col("spent")).otherwise(0)
    )
    receipt_lines = documents.streamed_receipt_lines(warehouse).selectExpr(
        "product_name", "1 as row_count", "total as spent"
    )
    return union_all(
        [merchant_usage, summarize_usage("product_mapping", receipt_lines)]
    ).select(
        "table_name",
        "category",
        "entry_name",
        "is_new",
        "custom_category",
        "row_count",
        F.col("spent").cast(TOTAL_TYPE).alias("spent_rub"),
    )
