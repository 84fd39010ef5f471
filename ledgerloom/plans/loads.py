"""The five jobs that load landed documents into warehouse tables.

Each job parses its documents once and quarantines the invalid ones before writing to its target table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.market.worklists import get_bond_tickers, get_ticker_start_dates
from ledgerloom.plans.dictionaries import extend_bank_mapping, extend_product_mapping
from ledgerloom.plans.quarantine import quarantine_rejects, report_gaps
from ledgerloom.schemas import ORDER_KEY
from ledgerloom.session import reliable_checkpoint, ensure_min_partitions
from ledgerloom.sources import bond_pages, broker, shop_pages, statements, trade_exports
from ledgerloom.sources.landing import split_large_documents
from ledgerloom.storage import Warehouse


def parse_and_validate_statements(
    warehouse: Warehouse, files: DataFrame | None = None
) -> DataFrame:
    """Parse the statements in `files` (by default, the landed statements) and quarantine the rejected ones."""
    files = warehouse.read("bank_statements") if files is None else files
    parsed_df = reliable_checkpoint(
        statements.parse_statements(ensure_min_partitions(files))
    )
    quarantine_rejects(warehouse, "bank_statements", parsed_df)
    return split_large_documents(parsed_df, "records")


def store_operations(
    warehouse: Warehouse, operations: DataFrame, account: int | None = None
) -> None:
    """Overwrite the stored card operations for `account`, or for all accounts if it is None."""
    table = warehouse.table("bank_operations")
    if account is None:
        table.replace(operations)
    else:
        account_key_df = warehouse.spark.range(1).select(
            F.lit(account).alias("account_id")
        )
        table.upsert(
            operations.filter(F.col("account_id") == account), keys=account_key_df
        )


def load_statements(
    warehouse: Warehouse, files: DataFrame | None = None, account: int | None = None
) -> None:
    """Reload card operations for one `account` or all accounts, then add unlabelled entries for new merchants.

    Pass `files` to override the landed statements, for example with a folder read by `read_statement_files`.
    """
    store_operations(
        warehouse,
        statements.extract_statement_operations(
            parse_and_validate_statements(warehouse, files)
        ),
        account,
    )
    extend_bank_mapping(warehouse)


def parse_and_validate_exports(warehouse: Warehouse) -> DataFrame:
    """Parse each account's latest export and quarantine those that are malformed or violate the trade key."""
    parsed_df = reliable_checkpoint(
        trade_exports.parse_exports(warehouse.read("trade_exports"))
    )
    quarantine_rejects(warehouse, "trade_exports", parsed_df)
    return split_large_documents(parsed_df, "transactions")


def load_trades(warehouse: Warehouse) -> None:
    """Reload all trades from each account's latest export."""
    warehouse.table("trades").replace(
        trade_exports.extract_trades(parse_and_validate_exports(warehouse))
    )


def read_landed_candles(warehouse: Warehouse, today: date) -> DataFrame:
    """Return the landed candles for all traded tickers and exchange rates, recording rejects and unmatched tickers."""

    def read_responses(kind: str) -> DataFrame:
        return broker.parse_responses(
            warehouse.read("broker_responses").filter(F.col("kind") == kind)
        )

    search_responses = read_responses(broker.SEARCH_KIND)
    instruments = reliable_checkpoint(
        broker.lookup_instruments(
            get_ticker_start_dates(warehouse.read("trades")), search_responses
        )
    )
    candle_responses = reliable_checkpoint(
        broker.prune_candles(read_responses(broker.CANDLES_KIND), instruments)
    )
    quarantine_rejects(
        warehouse, "broker_responses", search_responses.unionByName(candle_responses)
    )
    report_gaps(
        warehouse,
        "tickers_without_instrument",
        instruments.filter(F.col("figi").isNull()),
    )
    return broker.extract_prices(instruments, candle_responses, today)


def load_prices(warehouse: Warehouse, today: date) -> None:
    """Reload all candles. The stored trades determine which tickers to load and their start dates."""
    warehouse.table("prices").replace(read_landed_candles(warehouse, today))


def load_bond_schedules(warehouse: Warehouse) -> None:
    """Reload the coupon schedules of the bonds in the stored trades."""
    bonds = get_bond_tickers(warehouse.read("trades"))
    pages = warehouse.read("bond_pages")
    parsed_df = reliable_checkpoint(bond_pages.parse_bond_pages(pages, bonds))
    quarantine_rejects(warehouse, "bond_pages", parsed_df)
    report_gaps(
        warehouse, "bonds_without_page", bonds.join(parsed_df, "bond", "left_anti")
    )
    warehouse.table("bond_payments").replace(bond_pages.build_bond_schedules(parsed_df))


def read_landed_orders(
    warehouse: Warehouse, year: int, stored_lines: DataFrame | None = None
) -> DataFrame:
    """Return the year's listed orders joined to their receipts, and report the incomplete orders.

    Orders already in `stored_lines` are filtered out first to avoid reparsing their pages.
    """
    pages = warehouse.read("shop_pages")

    def parse_pages(kind: str, keys_df: DataFrame, key_col: str) -> DataFrame:
        page_keys = keys_df.select("account_id", F.col(key_col).alias("page_key"))
        return shop_pages.parse_shop_pages(
            shop_pages.get_latest_pages(pages, year, kind, only=page_keys), year
        )

    list_pages = shop_pages.parse_shop_pages(
        shop_pages.get_latest_pages(pages, year, shop_pages.LIST_PAGE), year
    )
    listed_orders = shop_pages.extract_listed_orders(list_pages)
    orders = reliable_checkpoint(
        listed_orders
        if stored_lines is None
        else shop_pages.filter_new_orders(listed_orders, stored_lines)
    )
    receipt_links = shop_pages.extract_receipt_links(
        parse_pages(shop_pages.ORDER_PAGE, orders, "order_id")
    )
    orders_with_links = reliable_checkpoint(
        orders.join(receipt_links, ORDER_KEY, "left")
    )
    receipt_pages = reliable_checkpoint(
        parse_pages(shop_pages.RECEIPT_PAGE, orders_with_links, "blank_id")
    )
    quarantine_rejects(warehouse, "shop_pages", receipt_pages)

    orders_with_receipts = shop_pages.join_receipts(
        orders_with_links, shop_pages.extract_receipts(receipt_pages)
    )
    report_gaps(
        warehouse,
        "incomplete_orders",
        orders_with_receipts.filter(F.col("reason").isNotNull()),
    )
    return orders_with_receipts


def load_receipts(warehouse: Warehouse, year: int) -> None:
    """Append receipt lines for the year's new orders, then add unlabelled entries for new products."""
    lines_table = warehouse.table("receipt_lines").pinned()
    lines_table.append(
        shop_pages.build_order_lines(
            read_landed_orders(warehouse, year, stored_lines=lines_table.read())
        )
    )
    extend_product_mapping(warehouse)
