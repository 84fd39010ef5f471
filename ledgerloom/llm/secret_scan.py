"""Incrementally scan every version of every file for credentials, without rescanning identical content.

The text of a file version is a *blob*, addressed by its SHA-256. A rule's version is a hash of its definition. The
ledger records which blobs were scanned with which rule versions, along with the findings. Each run scans only the
(blob, rule version) pairs missing from the ledger, so new history requires scanning only new content, and changing a
rule reruns only that rule.

The ledger stores match positions, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import split_batches_by_bytes
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.scratch import ScratchDir, freeing_shuffles
from ledgerloom.storage import Table

LEDGER_SCHEMA = {
    "blob": "binary",
    "rules": "array<string>",
    "findings": "array<struct<rule:string,start:int,end:int>>",
}

_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost non-overlapping matches of `pattern` whose capture `group` has at least `min_chars`."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0

    @property
    def version(self) -> str:
        definition = f"{self.pattern}\n{self.group}\n{self.min_chars}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_chars
        ]


# Assignments to credential-like variable names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*(?:-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


class SecretLedger:
    """Scan history and findings, stored as a table at `path`. Each run's results are committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    ) -> None:
        self.table = Table(spark, path, LEDGER_SCHEMA)
        self.rules = {rule.version: rule for rule in rules}

    def scan(
        self, versions_df: DataFrame, path: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return the `secrets` found in each row of `versions_df`.

        `versions_df` has a `text` column and the location columns listed in `path`, such as a file name and a commit.
        The result has the location columns, the `blob` hash, and `secrets`: the `kind`, `start` and `end` of each full
        match. Offsets are in code points with `end` exclusive. Matches are sorted by start, then by rule order.

        Texts are not truncated. Duplicate rows and null paths are preserved.
        """
        self._record_unseen(
            versions_df.select(
                _content_hash(), F.xxhash64(*path).alias("place"), "text"
            )
        )
        rule_versions = F.lit(list(self.rules))
        findings_df = (
            self.table.read()
            .select("blob", F.inline("findings"))
            .filter(F.array_contains(rule_versions, F.col("rule")))
        )
        kind = F.substring_index("rule", "@", 1).alias("kind")
        sortable_finding = F.struct(
            "start", F.array_position(rule_versions, F.col("rule")), "end", kind
        )
        secrets = F.transform(
            F.sort_array(F.collect_set(sortable_finding)),
            lambda secret: F.struct(
                *(secret[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        blob_secrets_df = findings_df.groupBy("blob").agg(secrets.alias("secrets"))
        joined_df = null_safe_join(
            versions_df.select(F.struct(*path).alias("path"), _content_hash()),
            blob_secrets_df,
            ["blob"],
            "left",
        )
        return joined_df.select(
            "path.*", "blob", F.coalesce("secrets", F.array()).alias("secrets")
        )

    def _record_unseen(self, versions_df: DataFrame) -> None:
        """Scan the (blob, rule version) pairs missing from the ledger and append the results.

        Each blob is read from only one of its locations, so heavily duplicated blobs do not cause skew.
        """
        spark = versions_df.sparkSession
        rules = self.rules

        def scan_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                findings = [
                    [
                        (version, *span)
                        for version in pending_versions
                        for span in rules[version].spans(text or "")
                    ]
                    for text, pending_versions in zip(
                        batch["text"].to_pylist(), batch["rules"].to_pylist()
                    )
                ]
                yield batch.select(["blob", "rules"]).append_column(
                    "findings", pa.array(findings, _FINDINGS_TYPE)
                )

        scanned_df = (
            self.table.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        missing_rules = F.array_except(
            F.lit(list(rules)), F.coalesce("seen", F.array())
        )
        blobs_df = (
            versions_df.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scanned_df, "blob", "left")
        )
        with ScratchDir(spark) as scratch, freeing_shuffles(spark):
            # Materialise the pending blobs so Spark knows their size and can broadcast a small set, which avoids
            # shuffling already-scanned content.
            pending_df = scratch.store(
                blobs_df.select("blob", "place", missing_rules.alias("rules")).filter(
                    "size(rules) > 0"
                )
            )
            if not pending_df.isEmpty():
                contents_df = versions_df.join(
                    pending_df, ["blob", "place"]
                ).dropDuplicates(["blob", "place"])
                self.table.append(
                    contents_df.mapInArrow(scan_blobs, self.table.read().schema)
                )


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob")
