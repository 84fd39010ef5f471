"""Text similarity join using MinHash LSH, with exact Jaccard verification of candidate pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import trigrams
from ledgerloom.operators.rows import null_safe_join, union_all, with_expensive_columns
from ledgerloom.session import reliable_checkpoint, get_parallelism

# Use many hashes per band to avoid bucket collisions between texts that only share common words.
HASHES_PER_BAND = 10
TILE = 256

_TILE_KEY = ["bucket", "left_tile", "right_tile"]


def _band_keys(token_hashes: Column, bands: int) -> Column:
    """Compute one LSH key per band. Two sets collide in a band with probability similarity ** HASHES_PER_BAND."""
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 63, size=(bands, HASHES_PER_BAND), dtype=np.uint64
        )
        * 2
        + 1
    )

    def compute_band_keys(token_sets: pa.Array) -> pa.Array:
        tokens = token_sets.flatten().to_numpy().view(np.uint64)
        offsets = token_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((bands, len(token_sets)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[band] += np.minimum.reduceat(tokens * multiplier, starts) * multiplier
        return pa.ListArray.from_arrays(
            np.arange(len(token_sets) + 1) * bands, keys.T.ravel().view(np.int64)
        )

    return F.arrow_udf(compute_band_keys, "array<bigint>")(token_hashes)


def _build_minhash_signatures(texts: DataFrame, bands: int) -> DataFrame:
    """Compute the trigrams and band `keys` of each text, deduplicating first so duplicates cannot skew a bucket."""
    distinct_texts = texts.toDF("text").filter(F.length("text") >= 3).distinct()
    partitioned_texts = distinct_texts.repartition(
        get_parallelism(texts.sparkSession), F.xxhash64("text")
    )
    trigram_sets = with_expensive_columns(
        partitioned_texts.withColumn("id", F.xxhash64("text")),
        trigrams=trigrams("text"),
    )
    trigram_hashes = F.transform("trigrams", lambda trigram: F.xxhash64(trigram))
    return reliable_checkpoint(
        trigram_sets.withColumn("keys", _band_keys(trigram_hashes, bands))
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return the unique (`left_id`, `right_id`) pairs that share a bucket and pass the set size filter.

    Each bucket is split into tiles of about `TILE` texts per side, so a large cluster of similar texts is distributed
    across many tasks. A pair is emitted only for the first band in which it collides.
    """
    signatures = {"left": left, "right": right}
    bucket_entries = {
        side: df.select("id", F.posexplode("keys").alias("band", "bucket"))
        for side, df in signatures.items()
    }
    tagged_entries = union_all(
        df.select("bucket", F.lit(1).alias(side)) for side, df in bucket_entries.items()
    )
    tile_counts = tagged_entries.groupBy("bucket").agg(
        *(F.ceil(F.count(side) / TILE).alias(side) for side in signatures)
    )
    tile_counts = reliable_checkpoint(
        tile_counts.filter((F.col("left") > 0) & (F.col("right") > 0))
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        keys_df = signatures[side].select(
            "id", "keys", F.size("trigrams").alias("size")
        )
        # Spark's size estimates ignore the bands and trigrams, so force sort-merge joins to prevent a broadcast.
        joined_df = null_safe_join(
            bucket_entries[side], tile_counts.hint("merge"), ["bucket"]
        ).join(keys_df.hint("merge"), "id")
        return joined_df.select(
            "bucket",
            F.pmod("id", side).alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)).alias(
                f"{other_side}_tile"
            ),
            F.col("id").alias(f"{side}_id"),
            F.col("size").alias(f"{side}_size"),
            F.slice("keys", 1, F.col("band")).alias(f"{side}_earlier"),
        ).repartition(get_parallelism(left.sparkSession), *_TILE_KEY)

    passes_size_filter = (
        F.least("left_size", "right_size") / F.greatest("left_size", "right_size")
        >= threshold
    )
    collisions = assign_tiles("left", "right").join(
        assign_tiles("right", "left").hint("merge"), _TILE_KEY
    )
    is_first_collision = ~F.arrays_overlap("left_earlier", "right_earlier")
    return collisions.filter(passes_size_filter & is_first_collision).select(
        "left_id", "right_id"
    )


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    false_negative_rate: float = 0.002,
) -> DataFrame:
    """Return the (`left_text`, `right_text`) pairs whose trigram Jaccard `similarity` is at least `threshold`.

    Each input must have a single text column. A pair exactly at the threshold is missed with probability
    `false_negative_rate`; more similar pairs are missed far less often.
    """
    band_collision_prob = min(threshold**HASHES_PER_BAND, 1 - false_negative_rate)
    bands = math.ceil(math.log(false_negative_rate) / math.log1p(-band_collision_prob))
    signatures = {
        "left": _build_minhash_signatures(left, bands),
        "right": _build_minhash_signatures(right, bands),
    }
    pairs = _find_candidate_pairs(*signatures.values(), threshold)
    for side, df in signatures.items():
        prefixed_df = df.toDF(*(f"{side}_{name}" for name in df.columns))
        pairs = null_safe_join(pairs, prefixed_df.hint("merge"), [f"{side}_id"])

    intersection_size = F.size(F.array_intersect("left_trigrams", "right_trigrams"))
    similarity = intersection_size / (
        F.size("left_trigrams") + F.size("right_trigrams") - intersection_size
    )
    scored_pairs = with_expensive_columns(pairs, similarity=similarity).select(
        "left_text", "right_text", "similarity"
    )
    return scored_pairs.filter(F.col("similarity") >= threshold)
