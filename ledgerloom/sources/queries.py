"""Read-only queries that expose each parsing stage for the landing tables of the warehouse at `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.conventions import DEFAULT_YEAR
from ledgerloom.market.worklists import get_ticker_start_dates
from ledgerloom.session import reliable_checkpoint, ensure_min_partitions
from ledgerloom.sources import (
    bond_pages,
    broker,
    checks,
    shop_pages,
    statements,
    trade_exports,
)
from ledgerloom.storage import read_tables


def _load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.parse_statements(
        ensure_min_partitions(*read_tables(spark, data_dir, "bank_statements"))
    )


def _load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade_exports.parse_exports(*read_tables(spark, data_dir, "trade_exports"))


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return broker.parse_responses(*read_tables(spark, data_dir, "broker_responses"))


def _load_bond_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return bond_pages.parse_bond_pages(*read_tables(spark, data_dir, "bond_pages"))


def _load_shop_pages(
    spark: SparkSession, data_dir: str, year: int, kind: str
) -> DataFrame:
    [pages_df] = read_tables(spark, data_dir, "shop_pages")
    return shop_pages.parse_shop_pages(
        shop_pages.get_latest_pages(pages_df, year, kind), year
    )


def bank_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all accepted statements as string columns, aligned by header."""
    return statements.extract_statement_records(_load_statements(spark, data_dir))


def bank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all accepted statements as typed operations, each with its `file_id`."""
    return statements.normalize_operations(bank_csv_scan(spark, data_dir))


def trades_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades in each account's latest export as string columns."""
    return trade_exports.extract_export_records(_load_exports(spark, data_dir))


def trades_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned trades in each account's latest export."""
    return trade_exports.extract_trades(_load_exports(spark, data_dir))


def candles_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candles in the latest broker responses, with their instrument IDs."""
    return broker.extract_candles(_load_responses(spark, data_dir))


def instrument_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each required ticker with its history start date and instrument ID."""
    tickers_df = get_ticker_start_dates(*read_tables(spark, data_dir, "trades"))
    return broker.lookup_instruments(tickers_df, _load_responses(spark, data_dir))


def coupon_schedule_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coupon table rows from each bond's latest page."""
    return bond_pages.extract_coupon_rows(_load_bond_pages(spark, data_dir))


def bond_anchor_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first trading date from each bond's latest page."""
    return bond_pages.extract_first_trading_dates(_load_bond_pages(spark, data_dir))


def bond_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full payment schedule of every bond that has a page, whether or not it was traded."""
    return bond_pages.build_bond_schedules(
        reliable_checkpoint(_load_bond_pages(spark, data_dir))
    )


def order_ids_extract(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the orders on each account's list page for `year`."""
    return shop_pages.extract_listed_orders(
        _load_shop_pages(spark, data_dir, year, shop_pages.LIST_PAGE)
    )


def new_orders(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the listed orders that are not yet in `receipt_lines`."""
    return shop_pages.filter_new_orders(
        order_ids_extract(spark, data_dir, year),
        *read_tables(spark, data_dir, "receipt_lines"),
    )


def receipt_link_extract(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the receipt ID that each order page links to."""
    return shop_pages.extract_receipt_links(
        _load_shop_pages(spark, data_dir, year, shop_pages.ORDER_PAGE)
    )


def order_receipt_links(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the listed orders for `year` with their receipt IDs and an `already_stored` flag."""
    orders_df = order_ids_extract(spark, data_dir, year)
    links_df = receipt_link_extract(spark, data_dir, year)
    return shop_pages.join_receipt_links(
        orders_df, links_df, *read_tables(spark, data_dir, "receipt_lines")
    )


def receipt_date_extract(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each receipt's issue date, or null if it is missing or invalid."""
    receipts_df = shop_pages.extract_receipts(
        _load_shop_pages(spark, data_dir, year, shop_pages.RECEIPT_PAGE)
    )
    return receipts_df.select("account_id", "blank_id", "order_date")


def receipt_lines_extract(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the typed line items of every accepted receipt, with the order date."""
    receipts_df = shop_pages.extract_receipts(
        _load_shop_pages(spark, data_dir, year, shop_pages.RECEIPT_PAGE)
    )
    return shop_pages.receipt_lines(receipts_df, "account_id", "blank_id")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming rows that would violate the primary key of `trades` or of a mapping table."""
    tables = read_tables(
        spark, data_dir, "trade_exports", "bank_operations", "receipt_lines"
    )
    return checks.find_incoming_key_violations(*tables)
