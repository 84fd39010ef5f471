"""Exact Jaccard similarity join on word shingles with grouped prefix filtering (Bouros, Ge and Mamoulis, VLDB 2012).

1. Count shingles across the corpus and sort each set by ascending document frequency. Two sets that meet the
   threshold share a shingle in their prefixes. A shingle that occurs in only one document cannot match, so it is
   dropped from the prefix, which leaves most documents with an empty prefix.
2. Deduplicate identical sets into one member, and group members that have the same prefix and size.
3. Join groups on their prefix shingles, and prune the candidate pairs with size and positional filters.
4. Expand the surviving group pairs to member pairs and compute their exact overlap.

Steps 3 and 4 run twice. The first pass compares each group only with the pivot group of each shingle, which connects
a cluster of near-duplicates in linear time. The second compares it with all groups still in other components. Every
matching pair is thus either verified or already in one component, and a cluster's pairs are never all enumerated.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import DOCUMENT_KEY, text_hash, join_document_results
from ledgerloom.llm.shards import (
    RESPONSE_SCHEMA,
    ShardedLookup,
    TextBlocks,
    build_responses,
    unpack,
)
from ledgerloom.llm.words import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
    mix64,
    hash_words,
)
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.rows import null_safe_join, with_expensive_columns
from ledgerloom.scratch import ScratchDir, stored
from ledgerloom.session import get_parallelism

_SHINGLE_SET_SCHEMA = (
    "n_shingles long, member binary, prefix array<long>, shared array<long>"
)
_TILE_SIZE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in `words`, and the minimum Jaccard similarity in `percent` for two documents to match."""

    words: int = 5
    percent: int = 80

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def find_similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `n_shingles` and `component_id` (the connected component's minimum `doc_id`) for each row of `docs`.

    ASCII letters are lowercased. A text shorter than the shingle width yields one shingle. A text with no words yields
    none and never matches, even another empty text. Long texts are not truncated; shingles are compared by 64-bit hash.

    `is_first` flags one document per component: the first when ordered by id (nulls last) and then by text hash.
    Duplicate rows get the same result.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sets, members, postings = _build_prefix_index(docs, config, scratch)
        components = members.selectExpr("member", "group", "member as component")
        pivot_edges = _verify_pairs(
            _generate_pivot_pairs(postings, components, config), members, config
        )
        components = scratch.store(_merge_components(components, pivot_edges))
        remaining_edges = _verify_pairs(
            _generate_remaining_pairs(postings, components, config, scratch),
            members,
            config,
        )
        components = _merge_components(components, remaining_edges)

        doc_members = sets.select(*DOCUMENT_KEY, "n_shingles", "member")
        isolated_docs = doc_members.filter("member is null").selectExpr(
            "*", "doc_id as component_id", "true as is_first"
        )
        clustered_docs = doc_members.join(
            components.select("member", "component"), "member"
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *DOCUMENT_KEY)
        first_docs = clustered_docs.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        clustered_docs = null_safe_join(
            clustered_docs, first_docs, ["component"]
        ).withColumns(
            {
                "component_id": F.col("first.doc_id"),
                "is_first": sort_key == F.col("first"),
            }
        )
        return stored(
            isolated_docs.unionByName(
                clustered_docs.select(isolated_docs.columns)
            ).drop("member")
        )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the `representative` of each row of `docs`.

    Documents with identical sets are represented by their minimum `doc_id`; a document with no words represents itself.
    Each pair has its two representatives, ordered as `left_id` and `right_id`, and their `jaccard` similarity. Pairs
    grow quadratically with cluster size, so use `find_similarity_components` if only the clusters are needed.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sets, members, postings = _build_prefix_index(docs, config, scratch)
        singleton_components = members.selectExpr(
            "member", "group", "member as component"
        )
        edges = _verify_pairs(
            _generate_remaining_pairs(postings, singleton_components, config, scratch),
            members,
            config,
        )
        min_ids = (
            sets.filter("member is not null")
            .groupBy("member")
            .agg(F.min("doc_id").alias("least"))
        )
        edges = edges.join(min_ids.toDF("a", "a_id"), "a").join(
            min_ids.toDF("b", "b_id"), "b"
        )
        isolated_docs = sets.filter("member is null").selectExpr(
            "doc_id", "doc_id as representative"
        )
        indexed_docs = null_safe_join(
            sets.filter("member is not null"), min_ids, ["member"]
        ).select("doc_id", "least")
        ordered_pairs = edges.selectExpr(
            "least(a_id, b_id) as left_id",
            "greatest(a_id, b_id) as right_id",
            "jaccard",
        )
        return stored(ordered_pairs), stored(isolated_docs.union(indexed_docs))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each component, returning it once even if its row is duplicated."""
    first_docs = (
        find_similarity_components(docs, config)
        .filter("is_first")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_document_results(docs, first_docs, "left_semi", once=True).select(
        "row.*"
    )


def _build_prefix_index(
    docs: DataFrame, config: SimilarityConfig, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle set, the distinct candidate sets with their group ids, and the groups' postings."""
    sets = scratch.store(
        _build_ordered_sets(docs.select("doc_id", text_hash(), "text"), config)
    )
    candidate_sets = sets.filter("member is not null").selectExpr(
        "member", "n_shingles as size", "prefix", "shared"
    )
    members = scratch.store(
        candidate_sets.dropDuplicates(["member"]).withColumn(
            "group", F.xxhash64("size", "prefix")
        )
    )
    return sets, members, scratch.store(_build_postings(members))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, sorted within the text, and the number of hashes per text."""
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    offsets = counts_to_offsets(word_counts)
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = mix64(
            shingles
            + word_hashes.take(starts + step, mode="clip") * (starts + step < ends)
        )
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_new = run_start_mask(shingles)
    is_new[offsets[:-1][counts > 0]] = True
    return shingles[is_new], segment_sums(is_new.astype(np.int64), counts)


def _build_ordered_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's set size and, if its `prefix` is non-empty, its `shared` shingles and set digest `member`."""

    def build_request(
        keys: np.ndarray, doc_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        # Truncate hashes to 32 bits within a shard. A collision only inflates a count, and any fixed order is correct.
        return {"marks": keys.astype(np.uint32), "holders": doc_counts}

    def sum_doc_frequencies(requests: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            unpack(requests["marks"], np.uint32), return_inverse=True
        )
        doc_freqs = np.bincount(inverse, unpack(requests["holders"], np.uint32))
        # A one-byte log scale preserves frequency order well enough, and is 0 only for a document frequency of 1.
        log_freqs = np.ceil(6 * np.log2(doc_freqs)).clip(max=255).astype(np.uint8)
        return build_responses(
            requests, log_freqs[inverse], requests["entries"].to_numpy()
        )

    def serve_requests(requests: DataFrame) -> DataFrame:
        return requests.groupBy("shard").applyInArrow(
            sum_doc_frequencies, RESPONSE_SCHEMA
        )

    def build_set_columns(batch: pa.Array, log_freqs: np.ndarray) -> dict[str, object]:
        shingles, sizes = _hash_shingles(batch, config.words)
        log_freqs = log_freqs[np.unique(shingles, return_inverse=True)[1]]
        n_unshared = segment_sums((log_freqs == 0).astype(np.int64), sizes)
        offsets = counts_to_offsets(sizes)
        prefix_sizes = np.minimum(sizes, sizes * (100 - config.percent) // 100 + 1)
        member, prefix, shared = ([None] * len(sizes) for _ in range(3))
        for row in np.flatnonzero(n_unshared < prefix_sizes):
            row_slice = slice(offsets[row], offsets[row + 1])
            ordered = shingles[row_slice][
                np.argsort(log_freqs[row_slice], stable=True)
            ].view(np.int64)
            member[row] = hashlib.blake2b(ordered, digest_size=16).digest()
            prefix[row], shared[row] = (
                ordered[n_unshared[row] : prefix_sizes[row]],
                ordered[n_unshared[row] :],
            )
        list_columns = {
            name: pa.array(rows, pa.list_(pa.int64()))
            for name, rows in (("prefix", prefix), ("shared", shared))
        }
        return {
            "n_shingles": sizes,
            "member": pa.array(member, pa.binary()),
        } | list_columns

    blocks = TextBlocks.of(texts)
    lookup = ShardedLookup(
        blocks.count,
        "marks binary, holders binary",
        build_request,
        serve_requests,
        np.dtype(np.uint8),
    )
    return blocks.consult(
        lookup,
        lambda batch: _hash_shingles(batch, config.words)[0],
        build_set_columns,
        _SHINGLE_SET_SCHEMA,
    )


def _build_postings(members: DataFrame) -> DataFrame:
    """Explode each group's prefix to one row per `shingle`; `rest` counts the set's shingles from that one onward."""
    groups = members.select(
        "group", "size", "prefix", F.size("shared").alias("n_shared")
    ).distinct()
    exploded = groups.select(
        "group", "size", "n_shared", F.posexplode("prefix").alias("position", "shingle")
    )
    return exploded.selectExpr(
        "shingle", "group", "size", "bigint(n_shared - position) as rest"
    )


def _passes_positional_filter(config: SimilarityConfig) -> Column:
    """Check the overlap upper bound: at two sets' first common shingle, the overlap is at most the smaller `rest`."""
    return config.reached(
        F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
    )


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _generate_pivot_pairs(
    postings: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each group's members with one member of each prefix shingle's pivot, the group where it occurs earliest."""
    pivot_order = F.struct(
        (F.col("size") - F.col("rest")).alias("position"), "group", "size", "rest"
    )
    pivots = (
        postings.groupBy("shingle")
        .agg(F.min(pivot_order).alias("centre"))
        .select("shingle", "centre.*")
    )
    candidates = null_safe_join(
        postings, _add_other_prefix(pivots, "shingle"), ["shingle"]
    ).filter(_passes_positional_filter(config))
    group_pairs = (
        candidates.select("group", "other_group")
        .union(components.select("group", "group"))
        .distinct()
    )
    representatives = (
        components.groupBy("group")
        .agg(F.min("member").alias("member"))
        .withColumn("component", F.col("member"))
    )
    return null_safe_join(
        components.join(group_pairs, "group"),
        _add_other_prefix(representatives),
        ["other_group"],
    )


def _generate_remaining_pairs(
    postings: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Generate all pairs of members in different components that pass the prefix filter.

    The filter depends only on `size` and `rest`, so it runs on equivalence classes of postings that share these values
    and a component. Each shingle's classes are compared in tiles, which bounds task size for skewed shingles.
    """
    class_keys = ["shingle", "component", "size", "rest"]
    labeled_postings = postings.join(
        components.select("group", "component").distinct(), "group"
    )
    shingle_flags = labeled_postings.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_contested")
    )
    labeled_postings = scratch.store(
        null_safe_join(
            labeled_postings,
            shingle_flags.filter("is_contested"),
            ["shingle"],
            "left_semi",
        )
    )

    classes = labeled_postings.select(*class_keys).distinct()
    tile_keys = ["shingle", "row", "column"]
    can_be_smaller_side = config.reached(F.col("rest"), F.col("size"), F.col("size"))
    n_rows = F.ceil(F.count("*") / _TILE_SIZE)
    n_columns = F.ceil(F.count_if(can_be_smaller_side) / _TILE_SIZE)
    grids = classes.groupBy("shingle").agg(
        F.struct(n_rows.alias("row"), n_columns.alias("column")).alias("grid")
    )
    classes = null_safe_join(classes, grids.filter("grid.column > 0"), ["shingle"])

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        hash_index = F.pmod(F.xxhash64(*class_keys), F.col("grid")[hash_axis]).alias(
            hash_axis
        )
        replica_index = F.explode(
            F.sequence(F.lit(0), F.col("grid")[replicate_axis] - 1)
        ).alias(replicate_axis)
        return df.select(*class_keys, hash_index, replica_index).repartition(
            get_parallelism(df.sparkSession), *tile_keys
        )

    smaller_side = _add_other_prefix(
        assign_tiles(classes.filter(can_be_smaller_side), "column", "row"), *tile_keys
    )
    class_pairs = (
        assign_tiles(classes, "row", "column")
        .join(smaller_side.hint("merge"), tile_keys)
        .filter(
            (F.col("component") != F.col("other_component"))
            & (
                F.struct("size", "component")
                > F.struct("other_size", "other_component")
            )
            & _passes_positional_filter(config)
        )
    )

    other_postings = _add_other_prefix(labeled_postings, "shingle")
    group_pairs = class_pairs.join(labeled_postings, class_keys).join(
        other_postings,
        [name for name in other_postings.columns if name != "other_group"],
    )
    group_pairs = group_pairs.select(
        "group", "component", "other_group", "other_component"
    ).distinct()
    expanded = group_pairs.join(components, ["group", "component"])
    return expanded.join(
        _add_other_prefix(components), ["other_group", "other_component"]
    )


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return an edge between components `a` and `b` for each candidate pair whose exact similarity meets the threshold."""
    # Force a sort-merge join: near-duplicate sets compress so well that their on-disk size could trigger a broadcast.
    sets = members.select("member", "size", "shared").hint("merge")
    joined = (
        pairs.filter("member != other_member")
        .join(sets, "member")
        .join(_add_other_prefix(sets), "other_member")
    )
    overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
    scored = with_expensive_columns(joined, overlap=overlap).selectExpr(
        "*", "overlap / (size + other_size - overlap) jaccard"
    )
    matches = scored.filter(
        config.reached(F.col("overlap"), F.col("size"), F.col("other_size"))
    )
    return matches.selectExpr("component as a", "other_component as b", "jaccard")


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and update each member's `component` label."""
    label_mapping = connected_components(edges).selectExpr(
        "node as component", "component as merged"
    )
    joined = null_safe_join(components, label_mapping, ["component"], "left")
    return joined.select(
        "member", "group", F.coalesce("merged", "component").alias("component")
    )
