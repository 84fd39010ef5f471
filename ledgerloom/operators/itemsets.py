"""Exact frequent itemset mining by prefix projection.

Unlike MLlib's FP-growth, this keeps the list of frequent items distributed and builds no in-memory
tree, so it scales to low absolute support thresholds and arbitrarily large baskets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import broadcast_if_small, null_safe_join, union_all
from ledgerloom.session import reliable_checkpoint, get_parallelism

_MASK_BITS = 62

# Large baskets are hash-partitioned into parts of about this many items, so no row or task holds a whole basket.
_ITEMS_PER_PART = 256

# Once the suffixes have at most this many subsets per item, all remaining itemsets are counted in one pass.
_SUBSETS_PER_ITEM = 16
_MAX_ENUMERATED_SUFFIX_LENGTH = 16


def frequent_itemsets(
    df: DataFrame,
    basket_key: Sequence[str],
    item: str,
    min_count: int,
    max_size: int | None = None,
) -> DataFrame:
    """Find the itemsets of two or more items that occur in at least `min_count` baskets.

    Returns the sorted `items`, their `basket_count`, and their `lift` relative to independent items.

    Each projection is an item prefix plus the suffix (`tail`) of items that can extend it within one
    basket. Each pass counts the candidate extensions and prunes infrequent ones from the suffixes.
    Items are sorted by ascending frequency, so the most frequent items have the shortest suffixes.
    """
    non_null_df = df.filter(F.col(item).isNotNull())
    basket_items = reliable_checkpoint(
        non_null_df.select(
            F.struct(*basket_key).alias("basket"), F.col(item).alias("item")
        ).distinct()
    )
    projections = reliable_checkpoint(
        _build_initial_projections(basket_items, min_count)
    )

    itemset_dfs = []
    for size in count(2):
        if max_size is None and _has_few_subsets(projections):
            itemset_dfs.append(
                _filter_frequent(_generate_all_candidates(projections), min_count)
            )
            break
        candidates = _generate_pair_candidates(projections)
        if size == max_size:
            itemset_dfs.append(_filter_frequent(candidates, min_count))
            break
        itemset_dfs.append(reliable_checkpoint(_filter_frequent(candidates, min_count)))
        projections = reliable_checkpoint(
            _build_next_projections(candidates, itemset_dfs[-1])
        )

    num_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("basket_count")
        * F.pow(num_baskets, F.size("items") - 1)
        / F.col("count_product")
    )
    return union_all(itemset_dfs).select(
        F.sort_array("items").alias("items"), "basket_count", lift.alias("lift")
    )


def _build_initial_projections(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Build empty-prefix projections from each distinct basket's frequent items, with one row per `part`.

    The `min_count - 1` largest baskets (at most `_MASK_BITS`) are never collected or expanded, since
    every frequent itemset also occurs in another basket. Instead, each item carries a bitmask of the
    large baskets containing it, and an itemset's mask is the bitwise AND of its items' masks.
    """
    basket_sizes = basket_items.groupBy("basket").count()
    largest_baskets = basket_sizes.orderBy(F.desc("count"), "basket").limit(
        min(min_count - 1, _MASK_BITS)
    )
    basket_bits = largest_baskets.agg(
        F.sort_array(F.collect_list("basket")).alias("baskets")
    )
    basket_bits = basket_bits.select(F.posexplode("baskets").alias("bit", "basket"))
    with_bits = basket_items.join(F.broadcast(basket_bits), "basket", "left")

    mask = F.coalesce(F.bit_or(F.expr("shiftleft(1L, bit)")), F.lit(0))
    item_stats = with_bits.groupBy("item").agg(
        F.count("*").alias("count"), mask.alias("mask")
    )
    frequent_items = null_safe_join(
        with_bits.filter(F.col("bit").isNull()),
        item_stats.filter(F.col("count") >= min_count),
        ["item"],
    )
    split_baskets = basket_sizes.select(
        "basket", F.ceil(F.col("count") / _ITEMS_PER_PART).alias("parts")
    ).filter("parts > 1")
    partitioned = null_safe_join(
        frequent_items, broadcast_if_small(split_baskets), ["basket"], "left"
    ).fillna({"parts": 1})
    partitioned = partitioned.withColumn("part", F.pmod(F.xxhash64("item"), "parts"))
    deduplicated = (
        _collect_suffixes(partitioned, F.struct("count", "item", "mask"))
        .groupBy(
            "tail",
            "parts",
            "part",
            F.when(F.col("parts") > 1, F.col("basket")).alias("divided"),
        )
        .agg(F.min("basket").alias("basket"), F.count("*").alias("weight"))
        .drop("divided")
    )
    empty_prefix = _prefix_struct(
        F.slice(F.col("tail.item"), 1, 0), F.lit(-1).cast("bigint"), F.lit(1.0)
    )
    return deduplicated.withColumn("prefix", empty_prefix)


def _collect_suffixes(partitioned: DataFrame, member: Column, *keys: str) -> DataFrame:
    """Collect each part's items into a sorted suffix. Unsplit single-item suffixes yield no pairs and are dropped."""
    suffixes = partitioned.groupBy("basket", *keys, "parts", "part").agg(
        F.sort_array(F.collect_list(member)).alias("tail")
    )
    return suffixes.filter("size(tail) > 1 or parts > 1")


def _prefix_struct(items: Column, mask: Column, count_product: Column) -> Column:
    return F.struct(
        items.alias("items"), mask.alias("mask"), count_product.alias("count_product")
    )


def _extend_prefix(prefix: Column, member: Column) -> Column:
    return _prefix_struct(
        F.concat(prefix["items"], F.array(member["item"])),
        prefix["mask"].bitwiseAND(member["mask"]),
        prefix["count_product"] * member["count"],
    )


def _has_few_subsets(projections: DataFrame) -> bool:
    length = F.size("tail")
    within_limits = (F.sum(F.pow(2, length)) <= _SUBSETS_PER_ITEM * F.sum(length)) & (
        F.max(length) <= _MAX_ENUMERATED_SUFFIX_LENGTH
    )
    return projections.agg(
        F.coalesce(within_limits & (F.max("parts") == 1), F.lit(True))
    ).first()[0]


def _tile_projections(projections: DataFrame) -> DataFrame:
    """Self-join the parts of each suffix into all (`firsts`, `tail`) pairs, repartitioned across tasks."""
    num_partitions = get_parallelism(projections.sparkSession)
    tile_keys = ["basket", "items", "first_part", "part"]
    single_part = (
        projections.filter("parts = 1")
        .repartition(num_partitions, "basket", "prefix")
        .withColumn("firsts", F.col("tail"))
    )
    multi_part = projections.filter("parts > 1").withColumn(
        "items", F.col("prefix.items")
    )
    part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    first_parts = (
        multi_part.select("basket", "items", "part", part_ids, "tail")
        .toDF(*tile_keys, "firsts")
        .repartition(num_partitions, *tile_keys)
    )
    last_parts = multi_part.withColumn("first_part", part_ids).repartition(
        num_partitions, *tile_keys
    )
    return single_part.unionByName(
        last_parts.join(first_parts.hint("merge"), tile_keys).select(
            single_part.columns
        )
    )


def _generate_pair_candidates(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix item, then form a `candidate` with each later item as `last`."""
    first_items = _tile_projections(projections).withColumn(
        "first", F.explode("firsts")
    )
    extended = first_items.withColumn(
        "prefix", _extend_prefix(F.col("prefix"), F.col("first"))
    )
    pairs = extended.withColumn("last", F.explode("tail")).filter(
        F.col("first") < F.col("last")
    )
    extensions = pairs.select("basket", "weight", "prefix", "parts", "part", "last")
    return extensions.withColumn(
        "candidate", _extend_prefix(F.col("prefix"), F.col("last"))
    )


def _generate_all_candidates(projections: DataFrame) -> DataFrame:
    """Extend each prefix with every subset of two or more suffix items."""
    subsets = projections.withColumn(
        "choice",
        F.explode(F.sequence(F.lit(3), F.expr("shiftleft(1, size(tail)) - 1"))),
    )
    subset_items = F.filter(
        "tail", lambda _, position: F.getbit("choice", position) == 1
    )
    return subsets.filter(F.bit_count("choice") > 1).select(
        "weight",
        F.aggregate(subset_items, F.col("prefix"), _extend_prefix).alias("candidate"),
    )


def _filter_frequent(candidates: DataFrame, min_count: int) -> DataFrame:
    support_counts = candidates.groupBy("candidate.items").agg(
        (F.sum("weight") + F.bit_count(F.max("candidate.mask"))).alias("basket_count"),
        F.max("candidate.count_product").alias("count_product"),
    )
    return support_counts.filter(F.col("basket_count") >= min_count)


def _build_next_projections(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    frequent_candidates = candidates.withColumn("items", F.col("candidate.items")).join(
        frequent, "items", "left_semi"
    )
    return _collect_suffixes(frequent_candidates, F.col("last"), "weight", "prefix")
