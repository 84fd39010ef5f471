"""Named entry points for dry runs of the streaming jobs.

Each streams the Parquet files in `data_dir` into a branch of that warehouse until all available data
is processed, and returns the resulting table. `data_dir` is never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.bank.rules import DEFAULT_RULES, BankRules
from ledgerloom.conventions import DEFAULT_TODAY, DEFAULT_YEAR
from ledgerloom.storage import Warehouse
from ledgerloom.streaming import documents, household, market, operations
from ledgerloom.streaming.runner import read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, f"{data_dir}/{name}.parquet", name)


def stream_statement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bank statements and return the load log with the status of each file."""
    warehouse = Warehouse(spark, data_dir).branch()
    documents.follow_statements(
        _read_table_stream(spark, data_dir, "bank_statements"), warehouse
    ).awaitTermination()
    return documents.statement_log_table(warehouse).read()


def stream_receipt_sync(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Stream shop pages and return the receipt lines of the new orders."""
    warehouse = Warehouse(spark, data_dir).branch()
    documents.follow_shop_pages(
        _read_table_stream(spark, data_dir, "shop_pages"), warehouse, year
    ).awaitTermination()
    return documents.streamed_receipt_lines(warehouse)


def stream_household_sync(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    rules: BankRules = DEFAULT_RULES,
) -> DataFrame:
    """Stream statements and shop pages in one job and return the mapping entries used by the loaded rows."""
    warehouse = Warehouse(spark, data_dir).branch()
    files = _read_table_stream(spark, data_dir, "bank_statements")
    pages = _read_table_stream(spark, data_dir, "shop_pages")
    household.follow_household(files, pages, warehouse, year, rules).awaitTermination()
    return household.get_mapping_usage(warehouse, rules)


def stream_daily_spending(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Stream operations and return daily spending per category group."""
    warehouse = Warehouse(spark, data_dir).branch()
    operations.keep_daily_spending(
        _read_table_stream(spark, data_dir, "bank_operations"), warehouse, rules
    ).awaitTermination()
    return operations.daily_spending_table(warehouse).read()


def stream_operation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream operations and return them deduplicated."""
    warehouse = Warehouse(spark, data_dir).branch()
    operations.keep_distinct_operations(
        _read_table_stream(spark, data_dir, "bank_operations"), warehouse
    ).awaitTermination()
    return operations.distinct_operations_table(warehouse).read()


def stream_new_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream operations and return the merchants added to the mapping table, with their usage statistics."""
    warehouse = Warehouse(spark, data_dir).branch()
    operations.keep_new_merchants(
        _read_table_stream(spark, data_dir, "bank_operations"), warehouse
    ).awaitTermination()
    return operations.new_merchants_table(warehouse).read()


def stream_failed_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream operations and return each card's bursts of three or more failed payments in quick succession."""
    warehouse = Warehouse(spark, data_dir).branch()
    operations.keep_failure_runs(
        _read_table_stream(spark, data_dir, "bank_operations"), warehouse
    ).awaitTermination()
    return operations.failed_payment_bursts(warehouse)


def stream_weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily candles and return their weekly rollup."""
    warehouse = Warehouse(spark, data_dir).branch()
    market.keep_weekly_candles(
        _read_table_stream(spark, data_dir, "prices"), warehouse
    ).awaitTermination()
    return market.weekly_candles_table(warehouse).read()


def stream_holdings_value(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Stream trades and candles and return each position's quantity and market value."""
    warehouse = Warehouse(spark, data_dir).branch()
    trades = _read_table_stream(spark, data_dir, "trades")
    prices = _read_table_stream(spark, data_dir, "prices")
    market.keep_holdings(trades, prices, warehouse, today).awaitTermination()
    return market.holdings_table(warehouse).read()
