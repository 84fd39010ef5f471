"""Manifest-based commit log for atomic table writes.

Each write goes to its own directory and becomes visible only once a manifest references it, so readers never see
partial output from a failed job. Manifests are numbered consecutively and never overwritten, so if two writers commit
the same number, one fails. Each manifest is a full snapshot of the table, so readers need only the latest.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits a change during a write."""


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the cluster's URI schemes and credentials."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, on any file system that Spark can read."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the file or directory at `path`, or 0 if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or under `path` is added, removed or replaced."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return f"{get_size_bytes(spark, path)} bytes at {file_system.getFileStatus(hadoop_path).getModificationTime()}"


@dataclass(frozen=True)
class Commit:
    """Metadata for one write: its data directory, its size and the number of keys it supersedes."""

    folder: str
    kind: str
    bytes: int = 0
    keys: int = 0


@dataclass(frozen=True)
class Manifest:
    """Snapshot of the `live` commits, oldest first, after a `change`. A compaction has no `change` and keeps `version`.

    Writers may tag a change as "writer:value"; `tags` holds each writer's latest tag, in commit order. `layout` is
    table-defined metadata.
    """

    number: int = 0
    version: int = 0
    change: Commit | None = None
    live: Sequence[Commit] = ()
    tags: Sequence[str] = ()
    layout: dict = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        data = json.loads(text)
        change = data["change"] and Commit(**data["change"])
        return cls(
            **data
            | {"change": change, "live": [Commit(**commit) for commit in data["live"]]}
        )


class CommitLog:
    """Commit log for one table path. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = Manifest()

    def folder_of(self, commit: Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def manifest(self, number: int) -> Manifest:
        if number in (0, self._last_seen.number):
            return self._last_seen if number else Manifest()
        stream = self._file_system.open(self._file(f"{number}.json"))
        try:
            return Manifest.from_json(stream.readAllBytes())
        finally:
            stream.close()

    def latest(self) -> Manifest:
        """Return the latest manifest, found by exponential search in O(log n) steps for n new manifests."""
        number, step = self._last_seen.number, 1
        while step:
            exists = self._file_system.exists(self._file(f"{number + step}.json"))
            number, step = (
                (number + step, 2 * step)
                if exists
                else (number, step // 4 or min(step - 1, 1))
            )
        self._last_seen = self.manifest(number)
        return self._last_seen

    def live_commits(self) -> Sequence[Commit]:
        return self.latest().live

    def version(self) -> int:
        """Return the current table version, which increases with every change."""
        return self.latest().version

    def changes(self, after: int, through: int) -> Iterator[Commit]:
        """Return the commits between versions `after` (exclusive) and `through` (inclusive)."""
        return filter(
            None,
            (self.manifest(number).change for number in range(after + 1, through + 1)),
        )

    def superseded_folders(self) -> Iterator[str]:
        """Yield obsolete data directories, which a retention job can delete once older readers and streams finish."""
        previous_live: Sequence[Commit] = ()
        for number in range(1, self.latest().number + 1):
            live = self.manifest(number).live
            yield from (
                self.folder_of(commit) for commit in previous_live if commit not in live
            )
            previous_live = live

    def publish(
        self,
        kind: str,
        write_fn: Callable[[str], int | None],
        tag: str = "",
        expected_version: int | None = None,
        layout: dict | None = None,
    ) -> None:
        """Call `write_fn` with a new directory, then commit it. `write_fn` returns the superseded key count, if any.

        Raises `ConcurrentWriteError` if the table has changed since `expected_version` (default: the current version).
        """
        expected_version = (
            self.version() if expected_version is None else expected_version
        )
        commit = self._written(kind, write_fn)
        latest = self.latest()
        if latest.version != expected_version:
            raise ConcurrentWriteError(
                f"{self.path} changed after it was read; nothing was published."
            )
        other_tags = [
            existing_tag
            for existing_tag in latest.tags
            if existing_tag.partition(":")[0] != tag.partition(":")[0]
        ]
        live = [commit] if kind == REPLACE else [*latest.live, commit]
        self._claim(
            Manifest(
                latest.number + 1,
                latest.number + 1,
                commit,
                live,
                [*other_tags, tag],
                layout or {},
            )
        )
        logger.info(
            "Published version %d of %s (%s)", latest.number + 1, self.path, kind
        )

    def restate(
        self,
        source_commits: Sequence[Commit],
        kind: str,
        write_fn: Callable[[str], int | None],
    ) -> None:
        """Replace the consecutive `source_commits` with one compacted commit. Later commits still apply on top."""
        compacted = self._written(kind, write_fn)
        latest = self.latest()
        if all(commit in latest.live for commit in source_commits):
            live = [
                compacted if commit == source_commits[0] else commit
                for commit in latest.live
                if commit not in source_commits[1:]
            ]
            self._claim(
                replace(latest, number=latest.number + 1, change=None, live=live)
            )

    @cached_property
    def _file_system(self) -> JavaObject:
        return _get_fs_and_path(self.spark, self.path)[0]

    def _file(self, name: str) -> JavaObject:
        return _get_java_class(self.spark, "org.apache.hadoop.fs.Path")(
            f"{self.path}/published/{name}"
        )

    def _written(self, kind: str, write_fn: Callable[[str], int | None]) -> Commit:
        commit = Commit(
            f"{self._last_seen.number + 1:08d}-{uuid.uuid4().hex[:12]}", kind
        )
        key_count = write_fn(self.folder_of(commit))
        return replace(
            commit,
            bytes=get_size_bytes(self.spark, self.folder_of(commit)),
            keys=key_count or 0,
        )

    def _claim(self, manifest: Manifest) -> None:
        """Write the manifest to a hidden temp file, then rename it to its numbered path. Fail if that path exists."""
        temp_path = self._file(f".{uuid.uuid4().hex}")
        final_path = self._file(f"{manifest.number}.json")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(manifest)).encode())
        finally:
            stream.close()
        if self._file_system.exists(final_path) or not self._file_system.rename(
            temp_path, final_path
        ):
            raise ConcurrentWriteError(
                f"Another writer published to {self.path} at the same time; this one did not."
            )
        self._last_seen = manifest
