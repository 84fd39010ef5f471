"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized before the next stage starts.
All stages follow the `ledgerloom.llm` conventions for nulls, duplicate rows, empty tables and extra columns, and
process texts of any length without truncation. Ties are broken by the lowest `doc_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.jaccard_join import drop_near_duplicates
from ledgerloom.llm.line_dedup import drop_duplicate_lines
from ledgerloom.llm.mixing import assign_cyclic_weights, mix_documents
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.quality_rules import apply_quality_rules
from ledgerloom.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_table,
    training_pieces,
)
from ledgerloom.scratch import ScratchDir, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop empty, too short, repetitive or heavily stripped documents."""
    return apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left with no words as a result."""
    return drop_duplicate_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on 5-word shingles).

    All empty texts are kept.
    """
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, dropping empty texts.

    Each document appears at most twice and keeps its original id.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token chunks and their sequence positions, including duplicate rows and empty texts."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchDir(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
