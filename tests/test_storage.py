from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.scratch import ScratchDir, stored
from ledgerloom.session import CHECKPOINT_SETTING, get_shared_dir
from ledgerloom.storage import Warehouse
from ledgerloom.storage.commits import (
    APPEND,
    CommitLog,
    ConcurrentWriteError,
    Manifest,
    path_exists,
)
from ledgerloom.storage.table import partition_by_bucket
from ledgerloom.storage.warehouse import MissingTableError
from tests.helpers import make_arrow_table, assert_same_rows, rows, settings, table
from tests.test_query_plans import NO_AUTO_BROADCAST_CONF, get_query_plan


@pytest.fixture
def notes(warehouse):
    return warehouse.table("notes", {"topic": "string", "number": "int"}, ["topic"])


@pytest.fixture
def frame(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "topic string, number int"
    ).coalesce(1)


def test_commits_apply_in_order(warehouse, notes, frame):
    assert not notes.exists() and notes.read().isEmpty()
    notes.replace(frame(("gone", 0)))
    notes.replace(frame(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)))
    notes.upsert(frame(("b", 5), ("b", 6), (None, 7)))
    notes.append(frame(("b", 8), ("c", 9)))
    notes.upsert(frame(), keys=frame(("c", 0)))
    expected = [("a", 1), ("a", 1), ("b", 5), ("b", 6), ("b", 8), (None, 7)]
    assert_same_rows(notes.read(), expected)
    assert_same_rows(notes.read(F.col("topic") > "a"), expected[2:5])

    warehouse.table("notes").compact()
    assert (
        len(notes.log.live_commits()) == 1
        and len(list(notes.log.superseded_folders())) == 5
    )
    assert_same_rows(notes.read(), expected)


def test_failed_write_preserves_existing_rows(notes, frame):
    notes.replace(frame(("a", 1)))
    failing_df = frame(("a", 2)).withColumn(
        "topic", F.raise_error("stopped").cast("string")
    )
    for write in (
        notes.replace,
        notes.append,
        lambda keys: notes.upsert(frame(("a", 3)), keys),
    ):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    assert_same_rows(notes.read(), [("a", 1)])


def test_overwriting_table_from_itself_preserves_reader_snapshot(notes, frame):
    notes.replace(frame(("a", 1)))
    snapshot_df = notes.read()
    notes.replace(snapshot_df.withColumn("number", F.col("number") + 1))
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(notes.read(), [("a", 2)])


def test_concurrent_write_is_rejected(notes, frame):
    with pytest.raises(ConcurrentWriteError):
        notes.log.publish(APPEND, lambda _: notes.append(frame(("first", 1))))
    assert_same_rows(notes.read(), [("first", 1)])


def test_write_from_stale_snapshot_is_rejected(notes, frame):
    notes.append(frame(("a", 1)))
    stale_snapshot = notes.pinned()
    notes.upsert(frame(("b", 2)))
    assert_same_rows(stale_snapshot.read(), [("a", 1)])
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.append(frame(("b", None)))

    pre_compaction_snapshot = notes.pinned()
    notes.compact()
    pre_compaction_snapshot.append(frame(("c", 3)))
    assert_same_rows(notes.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_versions_are_unique_and_latest_is_found_without_listing(spark, tmp_path):
    for version in range(1, 40):
        CommitLog(spark, str(tmp_path))._claim(Manifest(version))
        assert CommitLog(spark, str(tmp_path)).latest().number == version
    with pytest.raises(ConcurrentWriteError):
        CommitLog(spark, str(tmp_path))._claim(Manifest(39))


def test_small_commits_are_compacted_without_rewriting_base_commit(
    spark, warehouse, frame, monkeypatch
):
    monkeypatch.setattr("ledgerloom.storage.table.MAX_LIVE_COMMITS", 3)
    notes = warehouse.table(
        "notes",
        {"topic": "string", "number": "int"},
        ["topic"],
        partition_by_bucket("topic", buckets=2),
    )
    notes.replace(
        spark.range(0, 20_000, numPartitions=1).selectExpr(
            "string(id) as topic", "0 as number"
        ),
        "old:1",
    )
    base_commit = notes.log.live_commits()[0]
    expected = {str(topic): 0 for topic in range(20_000)}
    for number in range(1, 7):
        notes.upsert(
            frame((str(number % 4), number)),
            keys=frame((str(number % 4), 0), (str(100 + number), 0)),
        )
        expected[str(number % 4)] = number
        del expected[str(100 + number)]
        assert (
            notes.log.live_commits()[0] == base_commit
            and len(notes.log.live_commits()) <= 3
        )
    assert dict(
        rows(warehouse.read("notes"))
    ) == expected and notes.read().count() == len(expected)
    assert notes.has_tag("old:1")


def test_read_after_upsert_does_not_shuffle_table_rows(
    spark, notes, frame, monkeypatch
):
    notes.replace(frame(("a", 1), ("b", 2)))
    notes.upsert(frame(("a", 3), ("c", 4)))
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_query_plan(notes.read())
        assert plan.rindex("number#") < plan.index("Exchange")
        monkeypatch.setattr("ledgerloom.storage.table.MAX_BROADCAST_KEYS", 1)
        assert (
            "Broadcast" not in get_query_plan(notes.read())
            and not notes.is_cheap_to_read()
        )
        assert_same_rows(notes.read(), [("a", 3), ("b", 2), ("c", 4)])


def test_upsert_during_compaction_is_preserved(notes, frame, monkeypatch):
    notes.append(frame(("a", 1), ("b", 2)), tag="first")
    original_restate = notes.log.restate

    def upsert_then_restate(*args):
        notes.upsert(frame(("a", 3)), tag="second")
        original_restate(*args)

    monkeypatch.setattr(notes.log, "restate", upsert_then_restate)
    notes.compact()
    assert_same_rows(notes.read(), [("a", 3), ("b", 2)])
    assert notes.has_tag("first") and notes.last_tag() == "second"


def test_earlier_version_is_readable_while_its_files_are_retained(
    notes, frame, monkeypatch
):
    notes.replace(frame(("a", 1)))
    notes.upsert(frame(("a", 2)))
    notes.replace(frame(("a", 3)))
    assert [rows(notes.read_version(version)) for version in range(4)] == [
        [],
        [("a", 1)],
        [("a", 2)],
        [("a", 3)],
    ]

    deleted_paths = list(notes.log.superseded_folders())
    monkeypatch.setattr(
        "ledgerloom.storage.table.path_exists",
        lambda _, path: path not in deleted_paths,
    )
    assert notes.read_version(2) is None and notes.read_version(3) is not None


def test_branch_reads_plain_parquet_without_modifying_source(spark, tmp_path):
    records = [{"product_name": "хлеб"}, {"product_name": "сыр"}]
    pq.write_table(
        make_arrow_table("product_mapping", records),
        tmp_path / "product_mapping.parquet",
    )
    branch = Warehouse(spark, str(tmp_path)).branch()
    branch.table("product_mapping").upsert(
        table(spark, "product_mapping", records[:1], custom_category="Хлеб")
    )
    assert_same_rows(branch.read("product_mapping"), [("хлеб", "Хлеб"), ("сыр", None)])
    assert [path.name for path in Path(tmp_path).iterdir()] == [
        "product_mapping.parquet"
    ]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read("trades")


def test_scratch_dir_cleans_up_only_its_own_tables(spark):
    original_cleanup_setting = spark.conf.getAll.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false"
    )
    with ScratchDir(spark) as scratch:
        scratch_df = scratch.store(spark.range(5))
        result_df = stored(scratch_df.repartition(2))
        scratch_files = scratch_df.inputFiles()
    assert scratch_files and not any(path_exists(spark, file) for file in scratch_files)
    assert result_df.count() == 5
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_cleanup_setting
    )


def make_mock_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_uses_configured_shared_dir_without_local_fallback():
    session, checkpoint_dirs = make_mock_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert get_shared_dir(session) == "hdfs:///shared" and checkpoint_dirs == [
        "hdfs:///shared"
    ]
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_mock_cluster_session({})[0])
