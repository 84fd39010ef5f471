"""Quarantine tables for rejected documents, and reports of missing data."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.operators.rows import union_all
from ledgerloom.schemas import LANDING_TABLES, Schema
from ledgerloom.session import reliable_checkpoint, ensure_min_partitions
from ledgerloom.sources.bond_pages import parse_bond_pages
from ledgerloom.sources.broker import parse_responses
from ledgerloom.sources.landing import QUARANTINE_SCHEMA, to_quarantine_rows
from ledgerloom.sources.shop_pages import (
    RECEIPT_PAGE,
    get_latest_pages,
    parse_shop_pages,
)
from ledgerloom.sources.statements import parse_statements
from ledgerloom.sources.trade_exports import parse_exports
from ledgerloom.storage import Table, Warehouse

logger = logging.getLogger(__name__)

# Schemas for reports of records that could not be loaded because a required document is missing or invalid.
GAP_REPORTS: dict[str, Schema] = {
    "tickers_without_instrument": {"ticker": "string"},
    "bonds_without_page": {"bond": "string"},
    "incomplete_orders": {
        "account_id": "bigint",
        "order_id": "string",
        "blank_id": "string",
        "reason": "string",
    },
}


def get_quarantine_table(warehouse: Warehouse, source_table: str) -> Table:
    """Return a source's quarantine table. Each source has its own table so that loads can run concurrently."""
    return warehouse.table(f"quarantine/{source_table}", QUARANTINE_SCHEMA)


def _replace_and_log(table: Table, df: DataFrame) -> None:
    table.replace(df)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%d entries in %s", table.read().count(), table.log.path)


def quarantine_rejects(
    warehouse: Warehouse, source_table: str, parsed_df: DataFrame
) -> None:
    """Overwrite a source's quarantine table with the rejected documents in `parsed_df`."""
    _replace_and_log(
        get_quarantine_table(warehouse, source_table),
        to_quarantine_rows(parsed_df, source_table).hint("rebalance"),
    )


def report_gaps(warehouse: Warehouse, report_name: str, gaps: DataFrame) -> None:
    """Overwrite one of the `GAP_REPORTS` tables with `gaps`."""
    _replace_and_log(
        warehouse.table(f"quarantine/{report_name}", GAP_REPORTS[report_name]), gaps
    )


def read_quarantined_documents(
    warehouse: Warehouse, sources: Sequence[str] = tuple(LANDING_TABLES)
) -> DataFrame:
    """Return the documents rejected by the latest load of each source."""
    return union_all(
        get_quarantine_table(warehouse, source).read() for source in sources
    )


def audit_documents(warehouse: Warehouse, year: int) -> DataFrame:
    """Validate all current documents, even those no load needs, and store the invalid ones with their bodies."""
    parsed_by_source = {
        "bank_statements": parse_statements(
            ensure_min_partitions(warehouse.read("bank_statements"))
        ),
        "trade_exports": parse_exports(warehouse.read("trade_exports")),
        "broker_responses": parse_responses(warehouse.read("broker_responses")),
        "bond_pages": parse_bond_pages(warehouse.read("bond_pages")),
        "shop_pages": parse_shop_pages(
            get_latest_pages(warehouse.read("shop_pages"), year, RECEIPT_PAGE), year
        ),
    }
    # Checkpoint the sources sequentially; as branches of a union, each would get only a fifth of the tasks.
    rejected_df = union_all(
        reliable_checkpoint(to_quarantine_rows(documents, source))
        for source, documents in parsed_by_source.items()
    )
    return warehouse.store("quarantine/audit", rejected_df.hint("rebalance"))
