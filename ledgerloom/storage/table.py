"""A Parquet table with atomic overwrite, append and upsert operations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from copy import copy
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.rows import null_safe_join, union_all
from ledgerloom.schemas import Schema, to_ddl
from ledgerloom.session import using_setting
from ledgerloom.storage.commits import (
    APPEND,
    REPLACE,
    UPSERT,
    Commit,
    CommitLog,
    Manifest,
    escape_glob,
    path_exists,
)

PARTITION_COLUMN = "part"

# Broadcast up to this many delete keys, so that merge-on-read does not shuffle the table's rows.
MAX_BROADCAST_KEYS = 500_000

# A write that leaves more live commits than this triggers a minor compaction of the newest ones.
MAX_LIVE_COMMITS = 12

# Concurrent partition writers per task for dense tables. Above this limit, the task sorts its remaining rows.
MAX_OPEN_FILES = 48
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Row groups are small because each open file buffers one. Dictionary encoding is disabled because it would hide
# numeric runs from the compressor.
DENSE_FORMAT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
}


def partition_by_month(column: str) -> str:
    """Return a SQL expression that partitions by the year and month of a date or timestamp column."""
    return f"coalesce(100 * year({column}) + month({column}), 0)"


def partition_by_bucket(*columns: str, buckets: int = 32) -> str:
    """Return a SQL expression that partitions by a hash bucket of the columns."""
    return f"int(pmod(xxhash64({', '.join(columns)}), {buckets}))"


class Table:
    """A merge-on-read table stored as one directory per commit.

    A commit writes only its new rows and its delete keys; readers filter out the superseded rows.

    `key` lists the upsert key columns, which need not be unique. `partitioning` is a SQL expression that computes
    each row's integer partition value. `initial` returns the table's rows before its first commit, or None if there
    were none. A `dense` table holds daily time series that are far larger than their inputs. It uses stronger
    compression and is written without sorting by partition, which would spill to disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str] = (),
        partitioning: str | None = None,
        initial: Callable[[], DataFrame | None] = lambda: None,
        dense: bool = False,
    ) -> None:
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.schema = schema
        self.key = list(key)
        self.partitioning = partitioning
        self.dense = dense
        self._initial = cache(initial)
        self._pin: Manifest | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table | None:
        """Open the table at `path`, or return None if none has been written there."""
        layout = CommitLog(spark, path).latest().layout
        return cls(spark, path, **layout) if layout else None

    def pinned(self) -> Table:
        """Return a copy pinned to the current version for read-modify-write. Its write fails on a commit conflict."""
        snapshot = copy(self)
        snapshot._pin = self.log.latest()
        return snapshot

    def exists(self) -> bool:
        return bool(self._manifest().live) or self._initial() is not None

    def read(self, only: Column | None = None) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame.

        The `only` filter may also reference `PARTITION_COLUMN` to prune partitions.
        """
        return self._rows_of(self._manifest().live, only=only)

    def partitions_of(self, rows: DataFrame) -> Column:
        """Return a `read` filter for the partitions of `rows`. The partitioning bounds the number of values collected."""
        return F.col(PARTITION_COLUMN).isin(
            rows.selectExpr(f"collect_set({self.partitioning})").first()[0]
        )

    def read_version(self, version: int) -> DataFrame | None:
        """Read the table at an earlier version, or return None if a retention job has deleted its files."""
        live_commits = self.log.manifest(version).live
        return self._rows_of(live_commits) if self._are_kept(live_commits) else None

    def written_by(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows that result from applying only these commits, excluding the initial data."""
        return self._rows_of(commits, with_initial=False)

    def keys_changed(self, after: int, through: int) -> DataFrame | None:
        """Return the keys written or deleted between two versions, or None if the commits alone cannot determine them."""
        commits = list(self.log.changes(after, through))
        if any(commit.kind == REPLACE for commit in commits) or not self._are_kept(
            commits
        ):
            return None
        return union_all([self.written_by(commits), *self._superseded(commits)]).select(
            *self.key
        )

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the whole table."""
        self._publish(
            REPLACE, lambda commit_dir: self._write_rows(rows, commit_dir), tag
        )

    def append(self, rows: DataFrame, tag: str = "") -> None:
        self._publish(
            APPEND, lambda commit_dir: self._write_rows(rows, commit_dir), tag
        )

    def upsert(
        self, rows: DataFrame, keys: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Delete all rows with the given keys and insert `rows`.

        `keys` defaults to the keys of `rows`. A key with no new rows is simply deleted.
        """
        if not self.exists():
            self.replace(rows, tag)
            return

        def write_commit(commit_dir: str) -> int:
            self._write_rows(rows, commit_dir)
            return self._write_keys(
                self._scan(f"{commit_dir}/rows", self.schema) if keys is None else keys,
                commit_dir,
            )

        self._publish(UPSERT, write_commit, tag)

    def clustered(self, rows: DataFrame, *sort_columns: str) -> DataFrame:
        """Rebalance `rows` by partition and sort them to avoid writing small files. Large partitions are split."""
        if not self.partitioning:
            return rows
        rebalanced_df = rows.withColumn(
            PARTITION_COLUMN, F.expr(self.partitioning)
        ).hint("rebalance", PARTITION_COLUMN)
        return rebalanced_df.sortWithinPartitions(PARTITION_COLUMN, *sort_columns)

    def compact(self) -> None:
        """Rewrite the table as a single commit. Safe to run concurrently with the table's writer."""
        live_commits = self.log.live_commits()
        if any(commit.kind != REPLACE for commit in live_commits):
            self.log.restate(
                live_commits,
                REPLACE,
                lambda commit_dir: self._write_rows(
                    self._rows_of(live_commits), commit_dir
                ),
            )

    def is_cheap_to_read(self) -> bool:
        """Return whether the delete keys are few enough to broadcast, including those committed since pinning."""
        return _can_broadcast_keys(self.log.live_commits())

    def compact_if_costly(self) -> None:
        """Compact the table if reading it would shuffle its rows."""
        if not self.is_cheap_to_read():
            self.compact()

    def has_tag(self, tag: str) -> bool:
        """Return whether `tag` is the tag of its writer's latest commit."""
        return tag in self._manifest().tags

    def last_tag(self) -> str:
        """Return the latest commit tag, or an empty string if there is none."""
        return next(reversed(self._manifest().tags), "")

    def _manifest(self) -> Manifest:
        return self._pin or self.log.latest()

    def _are_kept(self, commits: Sequence[Commit]) -> bool:
        return all(
            path_exists(self.spark, self.log.folder_of(commit)) for commit in commits
        )

    def _publish(
        self, kind: str, write_commit: Callable[[str], int | None], tag: str
    ) -> None:
        layout = {
            "schema": self.schema,
            "key": self.key,
            "partitioning": self.partitioning,
        }
        self.log.publish(
            kind, write_commit, tag, self._pin and self._pin.version, layout
        )
        live_commits = self.log.live_commits()
        if len(live_commits) > MAX_LIVE_COMMITS:
            self._fold(live_commits)

    def _fold(self, live_commits: Sequence[Commit]) -> None:
        """Compact the newest commits, starting from the oldest one that is no larger than all later ones combined.

        A row is then rewritten only when its commit at least doubles in size, so the cost scales with the volume of
        changes rather than the table size.
        """
        sizes = [commit.bytes for commit in live_commits]
        to_merge = live_commits[
            next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                -2,
            ) :
        ]
        delete_key_dfs = (
            [] if to_merge[0].kind == REPLACE else self._superseded(to_merge)
        )

        def write_commit(commit_dir: str) -> int | None:
            self._write_rows(self.written_by(to_merge), commit_dir)
            return (
                self._write_keys(union_all(delete_key_dfs), commit_dir)
                if delete_key_dfs
                else None
            )

        self.log.restate(
            to_merge, UPSERT if delete_key_dfs else to_merge[0].kind, write_commit
        )

    def _rows_of(
        self,
        commits: Sequence[Commit],
        only: Column | None = None,
        with_initial: bool = True,
    ) -> DataFrame:
        read_schema = self.schema | (
            {PARTITION_COLUMN: "int"} if self.partitioning else {}
        )
        dfs_by_seq = {
            seq: self._scan(f"{self.log.folder_of(commit)}/rows", read_schema)
            for seq, commit in enumerate(commits, 1)
        }
        initial_df = (
            self._initial()
            if with_initial and not (commits and commits[0].kind == REPLACE)
            else None
        )
        if initial_df is not None:
            dfs_by_seq[0] = (
                initial_df.withColumn(PARTITION_COLUMN, F.expr(self.partitioning))
                if self.partitioning
                else initial_df
            )
        elif not commits:
            null_exprs = (
                f"cast(null as {data_type}) as `{name}`"
                for name, data_type in read_schema.items()
            )
            dfs_by_seq[0] = self.spark.range(1).selectExpr(*null_exprs).limit(0)

        df = union_all(
            commit_df.withColumn("_version", F.lit(seq))
            for seq, commit_df in dfs_by_seq.items()
        )
        df = df if only is None else df.filter(only)
        if delete_key_dfs := self._superseded(commits):
            latest_deletes = (
                union_all(delete_key_dfs)
                .groupBy(*self.key)
                .agg(F.max("_changed").alias("_changed"))
            )
            latest_deletes = (
                F.broadcast(latest_deletes)
                if _can_broadcast_keys(commits)
                else latest_deletes
            )
            df = null_safe_join(df, latest_deletes, self.key, "left").filter(
                "_version >= coalesce(_changed, 0)"
            )
        return df.selectExpr(*(f"`{name}`" for name in self.schema))

    def _superseded(self, commits: Sequence[Commit]) -> list[DataFrame]:
        """Return the delete keys of each commit that has any, with its 1-based position in `commits` as `_changed`."""
        return [
            self._scan(
                f"{self.log.folder_of(commit)}/keys", self._key_schema()
            ).withColumn("_changed", F.lit(seq))
            for seq, commit in enumerate(commits, 1)
            if commit.keys
        ]

    def _scan(self, path: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(escape_glob(path))

    def _write_rows(self, rows: DataFrame, commit_dir: str) -> None:
        select_exprs = _cast_expressions(self.schema)
        if self.partitioning:
            select_exprs.append(
                PARTITION_COLUMN
                if PARTITION_COLUMN in rows.columns
                else f"{self.partitioning} as {PARTITION_COLUMN}"
            )
        writer = rows.selectExpr(*select_exprs).write.options(
            **(DENSE_FORMAT if self.dense else {})
        )
        with (
            using_setting(rows.sparkSession, OPEN_FILES_SETTING, str(MAX_OPEN_FILES))
            if self.dense
            else nullcontext()
        ):
            writer.parquet(
                f"{commit_dir}/rows",
                partitionBy=PARTITION_COLUMN if self.partitioning else None,
            )

    def _write_keys(self, keys: DataFrame, commit_dir: str) -> int:
        keys.selectExpr(
            *_cast_expressions(self._key_schema())
        ).distinct().write.parquet(f"{commit_dir}/keys")
        return self._scan(f"{commit_dir}/keys", self._key_schema()).count()

    def _key_schema(self) -> Schema:
        if not self.key:
            raise ValueError(f"{self.log.path} has no key to change rows by.")
        return {name: self.schema[name] for name in self.key}


def _can_broadcast_keys(commits: Sequence[Commit]) -> bool:
    return sum(commit.keys for commit in commits) <= MAX_BROADCAST_KEYS


def _cast_expressions(schema: Schema) -> list[str]:
    return [
        f"cast(`{name}` as {data_type}) as `{name}`"
        for name, data_type in schema.items()
    ]
