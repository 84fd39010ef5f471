"""Stream from a directory or table and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ledgerloom.curation.dictionaries import build_missing_entries
from ledgerloom.operators.rows import broadcast_if_small, null_safe_join, union_all
from ledgerloom.schemas import TABLES, to_ddl
from ledgerloom.session import reliable_checkpoint
from ledgerloom.storage import Table, Warehouse
from ledgerloom.storage.commits import (
    APPEND,
    REPLACE,
    ConcurrentWriteError,
    escape_glob,
)

# State is unbounded without a watermark, so store it on disk. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20

# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files landing at `path`, using the schema of `table_name`."""
    reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(_to_glob_pattern(path))


def _to_glob_pattern(path: str) -> str:
    """Convert `path` to a glob pattern, since Spark otherwise requires the source directory to exist."""
    return escape_glob(path).rstrip("/") + "{}"


@dataclass(frozen=True)
class TableFeed:
    """Change feed for a table, covering files landed in its plain Parquet directory and commits published by jobs."""

    warehouse: Warehouse
    name: str

    def stream(self) -> DataFrame:
        """Stream landed rows plus one row per `_manifest` version. Each batch consumes all available input."""
        path = f"{self.warehouse.root}/{self.name}"

        def build_reader(schema: str) -> DataStreamReader:
            return self.warehouse.spark.readStream.schema(schema).option(
                "maxFileAge", _MAX_FILE_AGE
            )

        manifests = (
            build_reader("number bigint")
            .json(_to_glob_pattern(f"{path}/published"))
            .toDF("_manifest")
        )
        return union_all(
            [
                build_reader(to_ddl(TABLES[self.name])).parquet(
                    _to_glob_pattern(f"{path}.parquet")
                ),
                manifests,
            ]
        )

    def rows_of(self, batch_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return `(new rows, False)` for an append-only micro-batch, or `(full table, True)` if rows were replaced."""
        table = self.warehouse.table(self.name)
        min_version, max_version = (
            batch_df.agg(F.min("_manifest"), F.max("_manifest")).fillna(0).first()
        )
        commits = (
            list(table.log.changes(min_version - 1, max_version))
            if min_version > 1
            else table.log.manifest(max_version).live
        )
        if any(commit.kind != APPEND for commit in commits):
            return table.read_version(max_version), True
        include_landed_rows = all(
            commit.kind != REPLACE for commit in table.log.live_commits()
        )
        landed_df = batch_df.filter(
            F.col("_manifest").isNull() & include_landed_rows
        ).drop("_manifest")
        return landed_df.unionByName(table.written_by(commits)), False


Source = DataFrame | TableFeed


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults. A query copies the session config on start, so reverting is safe."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind `rows` to `spark`. A stateful query's own session disables AQE, so skewed keys are not split there."""
    return (
        spark.range(0).drop("id").limit(0).unionByName(rows, allowMissingColumns=True)
    )


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `stored_df` to the keys in `batch_df`. Small batches are broadcast to avoid a shuffle."""
    return null_safe_join(
        stored_df,
        broadcast_if_small(batch_df.select(*keys).distinct()),
        keys,
        "left_semi",
    )


class MicroBatch:
    """A micro-batch with idempotent writes. Each write is tagged, so a replay skips those already committed."""

    def __init__(self, rows: DataFrame, tag: str) -> None:
        self.rows = rows
        self.tag = tag

    def append(self, table: Table, rows: DataFrame, *sort_columns: str) -> None:
        if not table.has_tag(self.tag):
            table.append(table.clustered(rows, *sort_columns), self.tag)

    def upsert(
        self, table: Table, rows: DataFrame, keys: DataFrame | None = None
    ) -> None:
        if not table.has_tag(self.tag):
            table.upsert(table.clustered(rows), keys, self.tag)

    def empty(self, *tables: Table) -> None:
        """Truncate tables that this batch is about to rebuild."""
        tag = self.tag.replace(":", " emptied:")
        for table in tables:
            if not table.has_tag(tag):
                table.replace(table.read().limit(0), tag)

    def extend(self, dictionary: Table, facts_df: DataFrame) -> None:
        """Append a blank entry for each key in `facts_df` missing from the dictionary, retrying on write conflicts."""
        keys_df = reliable_checkpoint(facts_df.select(*dictionary.key).distinct())
        while not (snapshot := dictionary.pinned()).has_tag(self.tag):
            with suppress(ConcurrentWriteError):
                existing_df = filter_by_batch_keys(
                    snapshot.read(), keys_df, snapshot.key
                )
                self.append(
                    snapshot, build_missing_entries(keys_df, existing_df, snapshot.key)
                )


def start_stream(
    source: Source,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    has_state: bool = False,
    derived: Sequence[Table] = (),
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch's new or changed rows, checkpointing in the warehouse under `name`.

    With a trigger `interval` such as "1 minute", the query runs until stopped; otherwise it stops once caught up.
    When a `TableFeed` source is reloaded, the `derived` tables are truncated and rebuilt from the full table.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # State is committed only when the batch is fully evaluated. Do that once, even if every write is skipped.
        rows = (
            _rebind_to_session(warehouse.spark, reliable_checkpoint(rows))
            if has_state
            else rows
        )
        rows, is_reload = (
            source.rows_of(rows) if isinstance(source, TableFeed) else (rows, False)
        )
        batch = MicroBatch(rows, f"{query_id}:{batch_id}")
        if is_reload:
            batch.empty(*derived)
        write_batch(batch)

    stream_df = source.stream() if isinstance(source, TableFeed) else source
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(warehouse.spark):
        return writer.option(
            "checkpointLocation", f"{warehouse.root}/streams/{name}"
        ).start()
