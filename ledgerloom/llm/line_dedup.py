"""Exact and fuzzy (edit distance 1) line deduplication using only DataFrame functions.

Near-duplicates are found with a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). A *variant* of a line is
the line with a gap at which zero or one characters were deleted. Two lines are within one edit if and only if they
share a variant. All lines sharing a variant are within one edit of each other, so each is compared only with the first.

A line of n characters has 2n + 1 variants, almost none of which match, so join keys are generated from coarse to fine.
A *region* represents the variants whose gap falls in a given range: its key hashes the text outside that range, and
its `core` is the text inside. Lines that share a variant also share every enclosing region, so a region that occurs
in only one line can be pruned without losing matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    WHITESPACE_CHARS,
    has_length_column,
    text_hash,
    join_document_results,
    remove_lines,
)
from ledgerloom.operators.rows import (
    broadcast_if_small,
    null_safe_join,
    with_expensive_columns,
)
from ledgerloom.scratch import ScratchDir, stored
from ledgerloom.session import ensure_min_partitions

_LINE_KEY = [*DOCUMENT_KEY, "number"]
_DIGEST_COLUMNS = ["hash", "check"]


def find_duplicate_lines(docs: DataFrame, min_fuzzy_chars: int = 10) -> DataFrame:
    """Return `doc_id`, `text_hash`, zero-based line `number` and edit `distance` for each duplicate of an earlier line.

    Texts are split on line feeds and lines are trimmed before comparison; blank lines are never duplicates. An edit
    inserts, deletes or replaces one code point. Lines shorter than `min_fuzzy_chars` must match exactly, because one
    edit can change their meaning. The earlier line may itself be a duplicate.

    Lines are ordered by `doc_id` (nulls first) and then by line number. Different texts with the same id are ordered
    by hash, and duplicate rows count as one document. There is no limit on line length.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        texts = docs.select("doc_id", text_hash(), "text")
        region_keys = F.when(
            F.col("length") >= min_fuzzy_chars,
            F.array(*(region["key"] for region in _initial_regions())),
        )
        digests = scratch.store(
            _explode_lines(ensure_min_partitions(texts)).select(
                *_LINE_KEY, *_line_digest(), region_keys.alias("keys")
            )
        )

        first_occurrence = F.min(F.struct(*_LINE_KEY)).alias("first")
        occurrences = digests.groupBy(*_DIGEST_COLUMNS).agg(
            first_occurrence, F.count("*").alias("count")
        )
        repeated_lines = null_safe_join(
            digests.drop("keys"), occurrences.filter("count > 1"), _DIGEST_COLUMNS
        )
        exact_duplicates = repeated_lines.filter(
            F.struct(*_LINE_KEY) != F.col("first")
        ).select(*_LINE_KEY, F.lit(0).alias("distance"))

        regions = digests.select(*_DIGEST_COLUMNS, F.explode("keys").alias("key"))
        candidates = null_safe_join(
            occurrences,
            _filter_shared_regions(regions, "hash").select(*_DIGEST_COLUMNS),
            _DIGEST_COLUMNS,
            "left_semi",
        )
        line_numbers = scratch.store(
            candidates.select("first.*")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_list("number").alias("numbers"))
        )
        near_duplicates = _find_near_duplicates(
            scratch.store(_fetch_lines(texts, line_numbers)), scratch
        )
        return stored(exact_duplicates.unionByName(near_duplicates).distinct())


def dedup_lines(docs: DataFrame, min_fuzzy_chars: int = 10) -> DataFrame:
    """Return each row of `docs` as a `row` struct with its duplicate lines removed, plus counts of the removed lines.

    The counts are `n_exact` and `n_near`. Null texts and texts without duplicates are unchanged.
    """
    duplicates_by_doc = (
        find_duplicate_lines(docs, min_fuzzy_chars)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.count_if(F.col("distance") == 0).alias("n_exact"),
            F.count_if(F.col("distance") > 0).alias("n_near"),
        )
    )
    cleaned = remove_lines(F.col("row"), F.col("numbers"), has_length_column(docs))
    return with_expensive_columns(
        join_document_results(docs, duplicates_by_doc, "left"), cleaned=cleaned
    ).select(
        F.col("cleaned").alias("row"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_exact", "n_near")),
    )


def drop_duplicate_lines(docs: DataFrame, min_fuzzy_chars: int = 10) -> DataFrame:
    """Remove duplicate lines from `docs`, and drop documents that become blank as a result."""
    deduped = dedup_lines(docs, min_fuzzy_chars)
    return deduped.filter(
        (F.col("n_exact") + F.col("n_near") == 0) | F.col("row.text").rlike(r"\S")
    ).select("row.*")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `number` and `length`."""
    raw_lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    lines = with_expensive_columns(
        raw_lines, line=F.btrim("raw", F.lit(WHITESPACE_CHARS))
    ).filter("line != ''")
    return with_expensive_columns(lines.drop("raw"), length=F.length("line"))


def _line_digest() -> list[Column]:
    return [
        F.xxhash64("line").alias("hash"),
        F.xxhash64("length", "line").alias("check"),
    ]


def _initial_regions() -> list[Column]:
    """Build a line's four top-level regions: zero or one deletions, in either the first or the second half."""
    line = F.col("line")
    regions = []
    for n_deleted in (0, 1):
        gaps = F.col("length") + 1 - n_deleted
        middle = F.shiftright(gaps, 1)
        for start, end in ((F.lit(0), middle), (middle, gaps)):
            regions.append(_build_subregion(gaps, line, F.lit(n_deleted), start, end))
    return regions


def _build_subregion(
    key: Column, core: Column, n_deleted: Column, start: Column, end: Column
) -> Column:
    """Build the subregion whose gap offset within `core` lies in the range [`start`, `end`)."""
    surrounding_text = [core.substr(F.lit(1), start), F.substr(core, end + n_deleted)]
    return F.struct(
        F.xxhash64(key, start, end, *surrounding_text).alias("key"),
        core.substr(start + 1, end - start - 1 + n_deleted).alias("core"),
        (end - start).alias("gaps"),
        n_deleted.alias("deleted"),
    )


def _split_regions(regions: DataFrame, step: Column) -> DataFrame:
    """Split each region into subregions of at most `step` gap positions."""
    gaps = F.col("gaps")
    subregions = F.transform(
        F.sequence(F.lit(0), gaps - 1, step),
        lambda start: _build_subregion(
            F.col("key"),
            F.col("core"),
            F.col("deleted"),
            start,
            F.least(start + step, gaps),
        ),
    )
    return regions.filter(gaps > 0).select("place", F.inline(subregions))


def _filter_shared_regions(regions: DataFrame, line_id: str | Column) -> DataFrame:
    """Keep the regions whose key occurs with at least two distinct `line_id` values."""
    shared_keys = (
        regions.groupBy("key")
        .agg((F.min(line_id) != F.max(line_id)).alias("is_shared"))
        .filter("is_shared")
    )
    return null_safe_join(regions, shared_keys.select("key"), ["key"], "left_semi")


def _fetch_lines(texts: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Fetch `place`, `line` and `length` for `line_numbers`, which is broadcast if small to avoid shuffling the texts."""
    split_texts = with_expensive_columns(
        null_safe_join(texts, broadcast_if_small(line_numbers), DOCUMENT_KEY),
        lines=F.split("text", "\n"),
    )
    selected_lines = F.transform(
        "numbers", lambda number: F.struct(number, F.col("lines")[number])
    )
    lines = split_texts.select(
        *DOCUMENT_KEY, F.inline(selected_lines).alias("number", "raw")
    )
    keyed_lines = lines.select(
        F.struct(*_LINE_KEY).alias("place"),
        F.btrim("raw", F.lit(WHITESPACE_CHARS)).alias("line"),
    )
    return keyed_lines.distinct().withColumn("length", F.length("line"))


def _find_near_duplicates(lines: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Given distinct `lines`, return those within one edit of an earlier line."""
    regions = ensure_min_partitions(lines).select(
        "place", F.inline(F.array(*_initial_regions()))
    )
    line_id = F.xxhash64("place")
    # Use windows of about sqrt(line length) to limit the cost of hashing very long lines.
    windows = _split_regions(
        _filter_shared_regions(regions, line_id), F.ceil(F.sqrt("gaps")).cast("int")
    )
    variants = _split_regions(
        ensure_min_partitions(scratch.store(_filter_shared_regions(windows, line_id))),
        F.lit(1),
    ).select("place", "key")

    first_occurrences = variants.groupBy("key").agg(
        F.min("place").alias("earliest"), F.count("*").alias("count")
    )
    candidates = null_safe_join(
        variants, first_occurrences.filter("count > 1"), ["key"]
    ).filter("place != earliest")
    # Force a sort-merge join: near-duplicate lines compress so well that their on-disk size could trigger a broadcast.
    pairs = (
        candidates.select("place", "earliest")
        .distinct()
        .join(lines.hint("merge"), "place")
    )
    line_pairs = pairs.join(
        lines.selectExpr("place as earliest", "line as earlier_line").hint("merge"),
        "earliest",
    )
    distance = F.levenshtein("line", "earlier_line", threshold=1)
    return line_pairs.filter(distance == 1).select(
        "place.*", F.lit(1).alias("distance")
    )
