"""Quality filters for repetition within a document and boilerplate lines shared across a host's documents.

Menus, footers and notices recur across a site. Each normalised line is hashed, its document frequency is computed per
host, and lines above the host's threshold are removed. Documents that lose too much content are rejected. Documents
are deduplicated by text before counting, so copies of an article do not cause it to be classified as boilerplate.

Texts are read once and only line hashes are shuffled. Counts are partially aggregated within each task, so large hosts
and very common lines do not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    has_length_column,
    compute_text_metrics,
    text_hash,
    join_document_results,
    remove_lines,
)
from ledgerloom.llm.words import (
    EncodedWords,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
    mix64,
    hash_strings,
    hash_ngrams,
)
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.scratch import ScratchDir, stored

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_PROFILE_SCHEMA = (
    ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    + ", lines array<struct<number: int, hash: long, words: int>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than `line_documents` documents of a host and in more than a
    `line_share` fraction of them. Above `any_share_documents` documents, it is boilerplate regardless of host size.

    A document must have at least `min_words` words, both before and after cleaning. At most `repeat_percent` percent
    of its words may be in repeated passages, and at most `removed_percent` percent in boilerplate.
    """

    line_documents: int = 5
    line_share: float = 0.005
    min_words: int = 20
    repeat_percent: int = 30
    removed_percent: int = 50
    any_share_documents: int = 100


def evaluate_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per input row with its quality metrics, zero-based `removed_lines` and a `kept` flag.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in 8-word windows that occur at least twice). `base_failed`
    is derived from these metrics; `depleted` flags documents that lose too much content to boilerplate removal.

    Boilerplate matching lowercases lines, treats all numbers as equal and ignores whitespace; blank lines are skipped.
    Null hosts are treated as one host. Identical texts within a host, including duplicate rows, count as one document
    and get the same result. Empty texts have all metrics 0 and are rejected. Long texts are not truncated.
    """
    key_cols = ["host", "text_hash", "lines_hash"]
    with ScratchDir(docs.sparkSession) as scratch:
        texts_df = docs.select(
            "doc_id", text_hash(), F.col(host_col).alias("host"), "text"
        )
        profiles_df = scratch.store(
            compute_text_metrics(texts_df, _profile_texts, _PROFILE_SCHEMA).withColumn(
                "lines_hash", F.xxhash64("lines")
            )
        )
        distinct_docs = profiles_df.select(*key_cols, "lines").dropDuplicates(key_cols)
        lines_df = distinct_docs.select(*key_cols, F.inline("lines"))
        removed_lines_df = (
            null_safe_join(
                lines_df,
                _find_boilerplate_lines(distinct_docs, thresholds),
                ["host", "hash"],
                "left_semi",
            )
            .groupBy(*key_cols)
            .agg(
                F.sort_array(F.collect_list("number")).alias("numbers"),
                F.sum("words").alias("words"),
            )
        )

        n_words = F.col("n_words")
        n_removed_words = F.coalesce("words", F.lit(0))
        base_failed = (n_words < thresholds.min_words) | (
            100 * F.col("n_repeat_words") > thresholds.repeat_percent * n_words
        )
        is_depleted = (n_removed_words > 0) & (
            (n_words - n_removed_words < thresholds.min_words)
            | (100 * n_removed_words > thresholds.removed_percent * n_words)
        )
        results_df = null_safe_join(
            profiles_df.drop("lines"), removed_lines_df, key_cols, "left"
        ).select(
            *DOCUMENT_KEY,
            "host",
            *METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            F.coalesce("numbers", F.array()).alias("removed_lines"),
            n_removed_words.alias("n_removed_words"),
            is_depleted.alias("depleted"),
            (~base_failed & ~is_depleted).alias("kept"),
        )
        return stored(results_df)


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality_rules`, with boilerplate lines removed."""
    passed_df = (
        evaluate_quality_rules(docs, host_col, thresholds)
        .filter("kept")
        .select(*DOCUMENT_KEY, "host", "removed_lines")
        .distinct()
    )
    joined_df = join_document_results(docs, passed_df, "inner", host=F.col(host_col))
    return joined_df.select(
        F.inline(
            F.array(
                remove_lines(
                    F.col("row"), F.col("removed_lines"), has_length_column(docs)
                )
            )
        )
    )


def _find_boilerplate_lines(
    distinct_docs: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the `host` and `hash` of each line whose document frequency exceeds the thresholds."""
    host_sizes_df = distinct_docs.groupBy("host").agg(
        F.count("lines").alias("host_documents")
    )
    line_hashes_df = distinct_docs.select(
        "host", F.explode(F.array_distinct("lines.hash")).alias("hash")
    )
    exceeds_absolute_limit = F.col("count") > thresholds.any_share_documents
    frequent_lines_df = (
        line_hashes_df.groupBy("host", "hash")
        .count()
        .filter((F.col("count") > thresholds.line_documents) | exceeds_absolute_limit)
    )
    exceeds_host_share = F.col("count") > thresholds.line_share * F.col(
        "host_documents"
    )
    return (
        null_safe_join(frequent_lines_df, host_sizes_df, ["host"])
        .filter(exceeds_host_share | exceeds_absolute_limit)
        .select("host", "hash")
    )


def _profile_texts(texts: pa.Array) -> dict[str, object]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_counts = lines_by_text.value_lengths().to_numpy()
    words = EncodedWords.of(lines)
    n_words = segment_sums(words.counts, line_counts)
    has_word = words.counts > 0
    nonblank_line_counts = segment_sums(has_word.astype(np.int64), line_counts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocab_values.to_numpy().astype(np.int64)[words.codes], n_words
        )

    line_fields = {
        "number": concat_ranges(0, line_counts)[has_word].astype(np.int32),
        "hash": _hash_lines(words)[has_word].view(np.int64),
        "words": words.counts[has_word].astype(np.int32),
    }
    return {
        "n_words": n_words,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": _count_duplicate_lines(
            lines.filter(has_word), nonblank_line_counts
        ),
        "n_repeat_words": _count_repeated_words(words.codes, n_words),
        "lines": pa.ListArray.from_arrays(
            counts_to_offsets(nonblank_line_counts),
            pa.record_batch(line_fields).to_struct_array(),
        ),
    }


def _hash_lines(words: EncodedWords) -> np.ndarray:
    normalised_vocab = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), "[0-9]+", "0"
    )
    positional_hashes = hash_strings(normalised_vocab)[words.codes] + concat_ranges(
        0, words.counts
    ).astype(np.uint64)
    return segment_sums(mix64(positional_hashes), words.counts)


def _combine_with_text_index(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build 64-bit composite keys with the text index in the high 32 bits and the code in the low 32 bits."""
    return np.repeat(
        np.arange(len(counts), dtype=np.uint64) << 32, counts
    ) | codes.astype(np.uint64)


def _count_duplicate_lines(lines: pa.Array, line_counts: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(
        _combine_with_text_index(
            lines.dictionary_encode().indices.to_numpy(), line_counts
        )
    )
    return line_counts - segment_sums(
        run_start_mask(sorted_keys).astype(np.int64), line_counts
    )


def _count_repeated_words(codes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    ngram_starts = concat_ranges(
        counts_to_offsets(word_counts)[:-1],
        np.maximum(word_counts - REPEAT_WINDOW + 1, 0),
    )
    ngram_hashes = hash_ngrams(
        _combine_with_text_index(codes, word_counts), REPEAT_WINDOW
    )[ngram_starts]
    sort_order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~run_start_mask(ngram_hashes[sort_order]))
    repeated_starts = ngram_starts[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices - 1])]
    ]
    repeated_mask = np.zeros(len(codes), np.int64)
    for offset in range(REPEAT_WINDOW):
        repeated_mask[repeated_starts + offset] = 1
    return segment_sums(repeated_mask, word_counts)
