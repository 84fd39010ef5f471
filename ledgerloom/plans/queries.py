"""Named entry points for dry runs of the jobs.

Each runs a complete job, including its writes, on a branch of the warehouse at `data_dir` and returns the
result. The branch is stored in the session's shared directory, so `data_dir` is never modified.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.bank.rules import DEFAULT_RULES, BankRules
from ledgerloom.conventions import DEFAULT_TODAY, DEFAULT_YEAR
from ledgerloom.curation.backup import read_backup, write_backup
from ledgerloom.curation.dictionaries import with_insert_order
from ledgerloom.plans import (
    dictionaries,
    loads,
    merges,
    quarantine,
    refresh,
    restatements,
    snapshot,
)
from ledgerloom.session import new_scratch_path
from ledgerloom.storage import Warehouse
from ledgerloom.views import register_views


def bank_statement_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the card operations from the landed statements."""
    warehouse = Warehouse(spark, data_dir).branch()
    loads.load_statements(warehouse)
    return warehouse.read("bank_operations")


def trade_export_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the trades from the landed exports."""
    warehouse = Warehouse(spark, data_dir).branch()
    loads.load_trades(warehouse)
    return warehouse.read("trades")


def price_history_sync(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Reload and return the candles from the landed broker responses."""
    warehouse = Warehouse(spark, data_dir).branch()
    loads.load_prices(warehouse, today)
    return warehouse.read("prices")


def bond_schedule_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload and return the schedules of traded bonds from the landed pages."""
    warehouse = Warehouse(spark, data_dir).branch()
    loads.load_bond_schedules(warehouse)
    return warehouse.read("bond_payments")


def receipt_sync(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Append new orders and return all receipt lines."""
    warehouse = Warehouse(spark, data_dir).branch()
    loads.load_receipts(warehouse, year)
    return warehouse.read("receipt_lines")


def portfolio_performance(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Fully rebuild and return the snapshot of daily value and profit per series."""
    warehouse = Warehouse(spark, data_dir).branch()
    snapshot.refresh_performance(warehouse, today)
    return warehouse.read(snapshot.SNAPSHOT_TABLE)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Run all loads, rebuild the snapshot, and return each stored table's row count and control total."""
    warehouse = Warehouse(spark, data_dir).branch()
    refresh.run_full_refresh(warehouse, today, year)
    return refresh.compute_control_totals(warehouse)


def performance_incremental_refresh(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Build the snapshot, merge the trade exports, and return the snapshot with the affected accounts recomputed."""
    warehouse = Warehouse(spark, data_dir).branch()
    snapshot.refresh_performance(warehouse, today)
    merges.merge_trades(warehouse)
    snapshot.refresh_incrementally(warehouse, today)
    return warehouse.read(snapshot.SNAPSHOT_TABLE)


def performance_daily_append(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Build yesterday's snapshot, append today's rows without rewriting history, and return the result."""
    warehouse = Warehouse(spark, data_dir).branch()
    snapshot.refresh_performance(warehouse, today - timedelta(days=1))
    snapshot.refresh_incrementally(warehouse, today)
    return warehouse.read(snapshot.SNAPSHOT_TABLE)


def performance_restatement(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Reload trades, prices and bond schedules in order, and return how each load restates each account's history."""
    warehouse = Warehouse(spark, data_dir).branch()
    snapshot.refresh_performance(warehouse, today)
    loads.load_trades(warehouse)
    digests = restatements.refresh_and_log(warehouse, today, "trade_export_sync")
    loads.load_prices(warehouse, today)
    digests = restatements.refresh_and_log(
        warehouse, today, "price_history_sync", digests
    )
    loads.load_bond_schedules(warehouse)
    restatements.refresh_and_log(warehouse, today, "bond_schedule_sync", digests)
    return restatements.restatement_log(warehouse).read().drop("snapshot_version")


def sql_daily_ledger(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    rules: BankRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each owner's daily card and brokerage activity via SQL views, which stay registered in the session."""
    register_views(Warehouse(spark, data_dir), today, rules)
    return spark.table("daily_ledger")


def statement_overlap_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping statements and return each distinct operation with its source and stored row counts."""
    return merges.merge_statements(Warehouse(spark, data_dir).branch())


def trade_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed exports and return the inserted, updated and deleted trades."""
    changes = merges.merge_trades(Warehouse(spark, data_dir).branch())
    return changes.select("account_id", "id", "change_kind", "changed_columns")


def price_history_upsert(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Upsert the landed candles into the price history and return one candle per ticker and day."""
    return merges.merge_prices(Warehouse(spark, data_dir).branch(), today)


def receipt_order_replace(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Replace each listed order's lines with those from its latest receipt and return all receipt lines."""
    warehouse = Warehouse(spark, data_dir).branch()
    merges.replace_orders(warehouse, year)
    return warehouse.read("receipt_lines")


def document_rejects(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return every current landed document that fails validation, with its rejection reason."""
    return quarantine.audit_documents(Warehouse(spark, data_dir).branch(), year).drop(
        "body"
    )


def bank_mapping_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unlabelled entries for new merchants in the stored operations and return the merchant dictionary."""
    warehouse = Warehouse(spark, data_dir).branch()
    dictionaries.extend_bank_mapping(warehouse)
    return warehouse.read("bank_mapping")


def product_mapping_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unlabelled entries for new products and return the dictionary, with new entries numbered in name order."""
    warehouse = Warehouse(spark, data_dir).branch()
    new_entries = with_insert_order(
        dictionaries.extend_product_mapping(warehouse).select("product_name")
    )
    return warehouse.read("product_mapping").join(new_entries, "product_name", "left")


def dictionary_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank labels from approved entries with the same normalized name and return the merchant dictionary."""
    return dictionaries.fill_blank_labels(Warehouse(spark, data_dir).branch())


def bank_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each merchant entry, storing the suggestions separately from the dictionary."""
    return dictionaries.suggest_labels(
        Warehouse(spark, data_dir).branch(), "bank_mapping"
    )


def product_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product entry, storing the suggestions separately from the dictionary."""
    return dictionaries.suggest_labels(
        Warehouse(spark, data_dir).branch(), "product_mapping"
    )


def dictionary_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up both dictionaries as INSERT statements and read the backup back."""
    backup_dir = new_scratch_path(spark, "backup")
    write_backup(Warehouse(spark, data_dir), backup_dir)
    return read_backup(spark, backup_dir)
