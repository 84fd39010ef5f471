"""Mix data sources to target weights using capped water-filling.

The word budget is allocated in proportion to source weights. A source that would exceed the maximum number of epochs
is capped, and its excess is redistributed to the others by weight until no source exceeds its cap. Each document is
then included once per full epoch of its source. For the fractional epoch, documents are sampled in a seeded order
until the source is as close to its target as whole documents allow.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY,
    compute_text_metrics,
    text_hash,
    join_document_results,
)
from ledgerloom.llm.ordering import with_exclusive_prefix_sum
from ledgerloom.llm.words import segment_sums
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.operators.scans import PrefixScan
from ledgerloom.scratch import ScratchDir, stored


@dataclass(frozen=True)
class MixBudget:
    """Word budget for a mix: `share` times the corpus word count, with each source capped at `max_epochs`."""

    share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code-point order with nulls last."""
    sources_df = stored(docs.select(F.col(source_col).alias("source")).distinct())
    numbered_df = (
        PrefixScan.over(sources_df, [], [F.asc_nulls_last("source")])
        .sums(number=F.lit(1))
        .result()
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return numbered_df.select(
        "source", weights[(F.col("number") - 1) % len(weight_cycle)].alias("weight")
    )


def build_mix_plan(
    docs: DataFrame,
    weights_df: DataFrame,
    budget: MixBudget = MixBudget(),
    source_col: str = "source",
) -> DataFrame:
    """Return one row per input row with its word count (`size`), sampled `copies` and total words sampled (`taken`).

    `weights_df` has a `weight` per `source`; sources without a positive weight are not sampled. Each row also includes
    its source's `source_size` and `target`. A source's sampled word count is within half a document of its target.

    Null sources are treated as one source. Empty texts have size 0 and are never sampled. Duplicate rows all count
    and are sampled together. The plan is deterministic for the same rows and seed, regardless of partitioning.
    """
    key_cols = ["source", *DOCUMENT_KEY]
    with ScratchDir(docs.sparkSession) as scratch:
        texts_df = docs.select(
            F.col(source_col).alias("source"), "doc_id", text_hash(), "text"
        )
        sizes_df = (
            compute_text_metrics(texts_df, _count_words, "size long")
            .groupBy(*key_cols, "size")
            .agg(F.count("*").alias("rows"))
        )
        sizes_df, word_count = scratch.store(sizes_df), F.col("size") * F.col("rows")
        source_sizes_df = sizes_df.groupBy("source").agg(
            F.sum(word_count).alias("source_size")
        )
        deduped_weights_df = weights_df.groupBy("source").agg(
            F.max("weight").alias("weight")
        )
        weighted_df = null_safe_join(
            source_sizes_df, deduped_weights_df, ["source"], "left"
        )
        targets_df = _allocate_by_water_filling(
            scratch.store(
                weighted_df.withColumn("weight", F.greatest("weight", F.lit(0.0)))
            ),
            budget,
        )

        hashed_df = sizes_df.withColumn(
            "draw", F.xxhash64(F.lit(budget.seed), *DOCUMENT_KEY)
        )
        cumulative_df = null_safe_join(
            with_exclusive_prefix_sum(
                hashed_df, word_count, ["source"], [], DOCUMENT_KEY
            ),
            targets_df,
            ["source"],
        )
        full_epochs = F.floor(F.try_divide("target", "source_size"))
        is_sampled = F.col("before") + word_count / 2 < F.col(
            "target"
        ) - full_epochs * F.col("source_size")
        copies = F.when(
            F.col("size") > 0, full_epochs + is_sampled.cast("long")
        ).otherwise(0)
        plan_df = cumulative_df.select(
            *key_cols, "size", "source_size", "target", "rows", copies.alias("copies")
        )
        return stored(
            _replicate_rows(plan_df, "rows").withColumn(
                "taken", F.col("copies") * F.col("size")
            )
        )


def mix_documents(
    docs: DataFrame,
    weights_df: DataFrame,
    budget: MixBudget = MixBudget(),
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row of `docs` by the number of copies that `build_mix_plan` assigns to it."""
    plan_df = (
        build_mix_plan(docs, weights_df, budget, source_col)
        .filter("copies > 0")
        .select("source", *DOCUMENT_KEY, "copies")
        .distinct()
    )
    return _replicate_rows(
        join_document_results(docs, plan_df, "inner", source=F.col(source_col)),
        "copies",
    ).select("row.*")


def _count_words(texts: pa.Array) -> dict[str, object]:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return {
        "size": segment_sums(is_word.astype("int64"), tokens.value_lengths().to_numpy())
    }


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times (must be at least 1), exploding in chunks to cap arrays at 65,536 elements."""
    chunks_df = df.withColumn(
        "from", F.explode(F.sequence(F.lit(1), F.col(count_col), F.lit(1 << 16)))
    )
    chunk_end = F.least(F.col(count_col), F.col("from") + (1 << 16) - 1)
    return chunks_df.withColumn("from", F.explode(F.sequence("from", chunk_end))).drop(
        "from", count_col
    )


def _allocate_by_water_filling(sources_df: DataFrame, budget: MixBudget) -> DataFrame:
    """Compute each source's `target`. Each iteration caps more sources and collects only three values to the driver."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(budget.max_epochs)
    water_level, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * water_level >= cap
        capped_count, remaining_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget.share
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources_df.select(
                "source",
                "source_size",
                F.least(weight * water_level, cap).alias("target"),
            )
        water_level = max(water_level, remaining_words / uncapped_weight)
        prev_capped_count = capped_count
