"""Shared helpers for the landing tables of raw documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import max_row_per_key
from ledgerloom.schemas import LANDING_TABLES, Schema
from ledgerloom.session import ensure_min_partitions, get_parallelism

QUARANTINE_SCHEMA: Schema = {
    "source_table": "string",
    "document_id": "bigint",
    "reason": "string",
    "body": "binary",
}


def get_id_column(source_table: str) -> str:
    return next(iter(LANDING_TABLES[source_table]))


def get_latest_documents(
    documents_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the most recently fetched document per key, breaking ties by highest ID."""
    return max_row_per_key(documents_df, keys, ["fetched_at", id_column])


def get_latest_for_parsing(
    documents_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Run `get_latest_documents` with enough partitions for parsing, which is expensive relative to compressed size."""
    return get_latest_documents(
        ensure_min_partitions(documents_df, *keys), keys, id_column
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull())


def split_large_documents(
    parsed_df: DataFrame, array_column: str, size: int = 5_000
) -> DataFrame:
    """Split documents with more than `size` elements in `array_column` into chunks and repartition the chunks.

    A document is split by a single task, but its chunks can be cast and written in parallel. Smaller documents
    are not shuffled. `parsed_df` is read twice, so it should be materialized.
    """
    is_large = F.coalesce(F.size(array_column) > size, F.lit(False))
    slices = F.expr(
        f"explode(transform(sequence(1, size({array_column}), {size}), start -> slice({array_column}, start, {size})))"
    )
    chunks_df = (
        parsed_df.filter(is_large)
        .withColumn(array_column, slices)
        .repartition(get_parallelism(parsed_df.sparkSession))
    )
    return parsed_df.filter(~is_large).unionByName(chunks_df)


def to_quarantine_rows(parsed_df: DataFrame, source_table: str) -> DataFrame:
    """Return the rejected documents in the quarantine schema."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        F.lit(source_table).alias("source_table"),
        F.col(get_id_column(source_table)).alias("document_id"),
        "reason",
        "body",
    )


def with_reject_reason(parsed_df: DataFrame, reason: Column) -> DataFrame:
    """Add the `reason` column, which is null for accepted documents. Only rejected documents keep `body`, as binary."""
    validated_df = parsed_df.withColumn("reason", reason)
    return validated_df.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body").cast("binary"))
    )
