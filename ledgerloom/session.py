"""Spark session setup and the shared directory for checkpoints and intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temp_dir_lock = threading.Lock()
_setting_lock = threading.Lock()
_saved_settings: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def using_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Threads may share a session, so the last to exit restores the original."""
    with _setting_lock:
        _saved_settings[spark, name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _setting_lock:
            spark.conf.set(name, _saved_settings[spark, name].pop())


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory
    that is removed when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _temp_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores, so that expensive per-row work uses every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *keys)
    )
