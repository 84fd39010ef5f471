"""Helpers for computing per-document results and joining them back to the source documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.words import (
    MAX_SLICE_BYTES,
    to_string_array,
    split_batches_by_bytes,
)
from ledgerloom.session import ensure_min_partitions

DOCUMENT_KEY = ["doc_id", "text_hash"]
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_hash() -> Column:
    """Hash the `text` column to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def compute_text_metrics(
    df: DataFrame,
    metrics_fn: Callable[[pa.Array], dict[str, object]],
    metrics_schema: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Replace `text` with the `metrics_schema` columns, computed by `metrics_fn` on size-limited Arrow batches."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, max_bytes):
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols}
                | metrics_fn(to_string_array(batch["text"]))
            )

    return ensure_min_partitions(df).mapInArrow(
        process_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(metrics_schema)]),
    )


def join_document_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    how: str,
    once: bool = False,
    **extra_keys: Column,
) -> DataFrame:
    """Join one result per document to `docs_df`, nesting its columns in a `row` struct to avoid name collisions.

    With `once`, rows are deduplicated on the join key. The text is shuffled only once either way.
    """
    key_cols = [*DOCUMENT_KEY, *extra_keys]
    join_key = F.struct(
        "doc_id",
        text_hash(),
        *(column.alias(name) for name, column in extra_keys.items()),
    )
    keyed_df = docs_df.select(join_key.alias("document"), F.struct("*").alias("row"))
    if once:
        keyed_df = keyed_df.dropDuplicates(["document"])
    return keyed_df.join(
        results_df.withColumn("document", F.struct(*key_cols)).drop(*key_cols),
        "document",
        how,
    )


def remove_lines(row: Column, line_numbers: Column, update_length: bool) -> Column:
    """Remove the lines at `line_numbers` (zero-based, ascending) from the text of the document struct `row`.

    The segments between removed lines are copied as slices, so the runtime is linear however many lines are
    removed. With `update_length`, `n_chars` is recomputed from the new text.
    """

    def join_remaining_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(line_numbers, -1)
        upper_bounds = F.array_append(line_numbers, F.size(lines))
        segments = F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
        )
        return F.array_join(F.flatten(segments), "\n")

    def replace_text(text: Column) -> Column:
        updated_row = row.withField("text", text)
        return (
            updated_row.withField("n_chars", F.length(text))
            if update_length
            else updated_row
        )

    return F.when(
        F.size(line_numbers) > 0,
        _let(_let(F.split(row["text"], "\n"), join_remaining_lines), replace_text),
    ).otherwise(row)


def has_length_column(docs_df: DataFrame) -> bool:
    """Return whether `docs_df` has an integer `n_chars` column for the text length."""
    return dict(docs_df.dtypes).get("n_chars") in ("int", "bigint")


def _let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply `fn` to `value`, evaluating `value` only once however often `fn` references it."""
    return F.transform(F.array(value), fn)[0]
