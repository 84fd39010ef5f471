"""Parquet tables with atomic commits."""

from ledgerloom.storage.table import Table
from ledgerloom.storage.warehouse import Warehouse, read_tables

__all__ = ["Table", "Warehouse", "read_tables"]
