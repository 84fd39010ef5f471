"""Intermediate tables materialised on shared storage, so that they survive executor loss.

Unlike a checkpoint, a Parquet table is compressed, supports column pruning and gives Spark size statistics.
"""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()
_saved_settings: dict[SparkSession, list[str]] = defaultdict(list)


class ScratchDir:
    """A scratch directory for one job's intermediate tables. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "corpus")

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back. Its shuffle files are deleted as soon as the write finishes."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with freeing_shuffles(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` without deleting its files afterwards, for results that are read after the operator returns."""
    return ScratchDir(df.sparkSession).store(df)


def write_bucketed_table(
    spark: SparkSession,
    batches: Iterable[DataFrame],
    bucket_column: str,
    num_buckets: int,
) -> DataFrame:
    """Write `batches` to a single bucketed table that Spark can group by `bucket_column` without a shuffle.

    Each batch is written before the next is requested. The catalog entry is dropped on return, but the files are kept.
    """
    table_name = f"buckets_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "corpus")
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    try:
        for batch in batches:
            batch.write.bucketBy(num_buckets, bucket_column).saveAsTable(
                table_name, "parquet", "append", path=path, compression="zstd"
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"drop table if exists {table_name}")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files on completion instead of waiting for garbage collection.

    Threads may share a session, so the last one to exit restores the original setting.
    """
    with _cleanup_lock:
        _saved_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())
