"""A catalog of named tables under one root directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import MERCHANT_KEY, ORDER_KEY, TABLES, Schema, to_ddl
from ledgerloom.session import new_scratch_path
from ledgerloom.storage.commits import escape_glob, path_exists, get_path_fingerprint
from ledgerloom.storage.table import Table, partition_by_month

# Upsert key of each table: the granularity at which rows are replaced without rewriting the whole table.
CHANGE_KEYS = {
    "bank_operations": ["account_id"],
    "bank_mapping": MERCHANT_KEY,
    "product_mapping": ["product_name"],
    "trades": ["account_id", "id"],
    "prices": ["ticker", "candle_time"],
    "receipt_lines": ORDER_KEY,
    "portfolio_performance": ["account_id"],
}
PARTITIONINGS = {"portfolio_performance": partition_by_month("value_date")}
DENSE_TABLES = {"portfolio_performance"}


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


class Warehouse:
    """The tables under one root directory.

    A table's initial data is the plain Parquet dataset `<root>/<name>.parquet`, if it exists, which is
    never modified. Commits are written under `<root>/<name>/`. A warehouse with a `base` takes its
    initial data from the base warehouse's tables instead, and never modifies those either.
    """

    def __init__(
        self, spark: SparkSession, root: str, base: Warehouse | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.base = base

    def branch(self, root: str | None = None) -> Warehouse:
        """Create a zero-copy branch that starts from this warehouse's tables and stores its own commits.

        `root` defaults to a new path in the session's shared scratch directory.
        """
        return Warehouse(
            self.spark, root or new_scratch_path(self.spark, "warehouse"), base=self
        )

    def table(
        self,
        name: str,
        schema: Schema | None = None,
        key: Sequence[str] | None = None,
        partitioning: str | None = None,
    ) -> Table:
        """Return a table for reading and writing. Tables not in `TABLES` need an explicit layout until first written."""
        if schema is None and name not in TABLES:
            existing_table = Table.open(self.spark, f"{self.root}/{name}")
            if existing_table is None:
                raise MissingTableError(f"No table {name} under {self.root}.")
            return existing_table
        schema = schema or TABLES[name]
        key = CHANGE_KEYS.get(name, ()) if key is None else key
        path = f"{self.root}/{name}"
        partitioning = partitioning or PARTITIONINGS.get(name)
        is_dense = name in DENSE_TABLES
        return Table(
            self.spark,
            path,
            schema,
            key,
            partitioning,
            lambda: self._initial(name, schema, key),
            is_dense,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, raising if it does not exist so that a mistyped path is not mistaken for empty data."""
        table = self.table(name)
        if not table.exists():
            raise MissingTableError(f"No table {name} under {self.root}.")
        return table.read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and return the stored rows."""
        table = self.table(name, dict(df.dtypes))
        table.replace(df)
        return table.read()

    def origin_of(self, name: str) -> str:
        """Return a fingerprint of the table's initial data, which its own version numbers do not track."""
        if self.base is not None:
            return f"version {self.base.table(name).log.version()} of {self.base.origin_of(name)}"
        parquet_path = f"{self.root}/{name}.parquet"
        return (
            get_path_fingerprint(self.spark, parquet_path)
            if path_exists(self.spark, parquet_path)
            else "nothing"
        )

    def _initial(
        self, name: str, schema: Schema, key: Sequence[str]
    ) -> DataFrame | None:
        if self.base is not None:
            base_table = self.base.table(name, schema, key)
            return base_table.read() if base_table.exists() else None
        parquet_path = f"{self.root}/{name}.parquet"
        if not path_exists(self.spark, parquet_path):
            return None
        return self.spark.read.schema(to_ddl(schema)).parquet(escape_glob(parquet_path))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the warehouse at `root`, in the order given."""
    warehouse = Warehouse(spark, root)
    return [warehouse.read(name) for name in names]
