"""Exact top-k inner product search, pruned with segment means and standard deviations (Hwang, Han and Ahn, CVPR 2012).

When two vectors are split into segments of l components, their squared distance is at least the sum over segments of
l × ((difference of means)² + (difference of deviations)²), and the bound tightens as the segments shrink. Since
2 q·x = |q|² + |x|² − |q − x|², this also gives an upper bound on the score. Pairs are tested from coarse to fine
against the query's current k-th best score, and only the pairs that are not pruned are scored exactly.

Queries and candidates are both hash-partitioned into blocks, and each task compares one block from each side. A vector
is shuffled once per block of the other side, so blocks are as large as task memory allows. No vectors are broadcast or
collected, and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import concat_ranges, run_start_mask
from ledgerloom.operators.rows import top_n_per_key

SEGMENT_LENGTHS = (16, 4, 2)

# A block and its statistics use about 20 bytes per component.
BLOCK_COMPONENTS = 1 << 21

_QUERY_BATCH_SIZE = 1024
_TILE_SIZE = 256
_INT64_INFO = np.iinfo(np.int64)


def quantize_vectors(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each `id` with its `vector` quantized to floor(scale × x), clamped to the range of a long.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector.
    """
    components = F.col(vector_column).cast("array<double>")
    is_valid = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantized = F.transform(components, lambda x: F.floor(x * scale))
    valid_df = vectors.filter(F.col(id_column).isNotNull() & is_valid)
    quantized_df = valid_df.select(
        F.col(id_column).alias("id"), quantized.alias("vector")
    )
    return quantized_df.groupBy("id").agg(F.max("vector").alias("vector"))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int | None = None,
    candidate_block_size: int | None = None,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs come from `quantize_vectors`. A query never matches its own id, and gets all candidates if there are
    fewer than `k`. Ties go to the smaller id. Shorter vectors are zero-padded, and scores are clamped to the range of
    a long.

    Block sizes do not affect the result. By default, a block holds as many vectors as fit in `BLOCK_COMPONENTS`.
    """
    shape_aggs = [F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))]
    (query_count, candidate_count), lengths = zip(
        queries.agg(*shape_aggs).first(), candidates.agg(*shape_aggs).first()
    )
    default_block_size = max(1, BLOCK_COMPONENTS // _padded_length(max(lengths)))
    query_blocks = math.ceil(query_count / (query_block_size or default_block_size))
    candidate_blocks = math.ceil(
        candidate_count / (candidate_block_size or default_block_size)
    )

    def assign_block(block_count: int) -> Column:
        return F.pmod(F.xxhash64("id"), max(block_count, 1)).cast("int")

    def explode_blocks(block_count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(block_count, 1) - 1)))

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return pa.table(
            dict(
                zip(
                    ["query_id", "vec_id", "score"],
                    _search_block(query_rows, candidate_rows, k),
                )
            )
        )

    columns = [F.col("id").cast("long"), "vector"]
    left = queries.select(
        *columns,
        assign_block(query_blocks).alias("row"),
        explode_blocks(candidate_blocks).alias("column"),
    )
    right = candidates.select(
        *columns,
        explode_blocks(query_blocks).alias("row"),
        assign_block(candidate_blocks).alias("column"),
    )
    block_pairs = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    block_matches = block_pairs.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_matches = top_n_per_key(
        block_matches, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled so their distances lower-bound the vector distances."""
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length).astype(
        np.float64
    )
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _padded_length(length: int) -> int:
    """Round `length` up to a positive multiple of the longest segment length."""
    return SEGMENT_LENGTHS[0] * max(1, math.ceil(length / SEGMENT_LENGTHS[0]))


class _VectorBlock:
    """Vectors sorted by id, with their segment statistics at every resolution."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        rows = rows.sort_by("id")
        lists = rows["vector"].combine_chunks()
        self.ids = rows["id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), np.int64)
        self.vectors[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
            lists.flatten().to_numpy()
        )
        self.squares = np.square(self.vectors.astype(np.float64)).sum(axis=1)
        self.levels = [
            compute_segment_statistics(self.vectors, length)
            for length in SEGMENT_LENGTHS
        ]


def _search_block(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> np.ndarray:
    """Return each query's top `k` candidates in this block as three array rows: query ids, candidate ids and scores."""
    if not len(query_rows) or not len(candidate_rows):
        return np.empty((3, 0), np.int64)
    width = _padded_length(
        max(
            pc.max(pc.list_value_length(rows["vector"])).as_py()
            for rows in (query_rows, candidate_rows)
        )
    )
    candidates = _VectorBlock(candidate_rows, width)
    batches = (
        query_rows.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE)
    )
    return np.hstack(
        [_select_top_k(_VectorBlock(batch, width), candidates, k) for batch in batches]
    )


def _select_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> np.ndarray:
    query, candidate, score = np.empty((3, 0), np.int64)
    # Candidates are scanned in id order and ties go to the smaller id, so a later one must exceed the k-th score.
    thresholds = np.full(len(queries.ids), -np.inf)
    start, tile_size = 0, k + 1
    while start < len(candidates.ids):
        pairs = _prune_candidates(
            queries, candidates, slice(start, start + tile_size), thresholds
        )
        scores = _scores(queries, candidates, *pairs)
        new_matches = np.stack([*pairs, scores])[
            :, scores + 1.0 >= thresholds[pairs[0]]
        ]
        query, candidate, score = np.hstack([(query, candidate, score), new_matches])
        order = np.lexsort((candidate, ~score, query))
        rank = concat_ranges(
            0, np.diff(np.flatnonzero(run_start_mask(query[order])), append=len(order))
        )
        thresholds[query[order[rank == k - 1]]] = score[order[rank == k - 1]] + 1.0
        query, candidate, score = (
            values[order[rank < k]] for values in (query, candidate, score)
        )
        start = start + tile_size
        tile_size = min(2 * tile_size, _TILE_SIZE)
    return np.stack([queries.ids[query], candidates.ids[candidate], score])


def _prune_candidates(
    queries: _VectorBlock, candidates: _VectorBlock, tile: slice, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose distance lower bound, at every resolution, still allows the query's threshold score.

    The threshold allows a squared distance of |q|² + |x|² − 2 × threshold. The statistics s preserve a vector's norm,
    so the lower bound is |q|² + |x|² − 2 × s(q)·s(x), and the norms cancel in the comparison.
    """
    tolerance = 1e-12 * np.sqrt(queries.squares * candidates.squares[tile].max())
    is_active = queries.ids[:, None] != candidates.ids[tile]
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        active_rows = np.flatnonzero(is_active.any(axis=1))
        is_active[active_rows] &= (
            query_level[active_rows] @ candidate_level[tile].T
            >= (thresholds - tolerance)[active_rows, None]
        )
    query, candidate = np.nonzero(is_active)
    return query, candidate + tile.start


def _scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    query: np.ndarray,
    candidate: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner products of the given pairs, in chunks to bound memory use."""
    scores = np.empty(len(query), np.int64)
    may_overflow = queries.squares.max() * candidates.squares.max() >= 2.0**124
    chunk_size = max(1, (1 << 18) // queries.vectors.shape[1])
    for start in range(0, len(query), chunk_size):
        chunk = slice(start, start + chunk_size)
        left = queries.vectors[query[chunk]]
        right = candidates.vectors[candidate[chunk]]
        if may_overflow:
            scores[chunk] = (
                (left.astype(object) * right)
                .sum(axis=1)
                .clip(_INT64_INFO.min, _INT64_INFO.max)
            )
        else:
            scores[chunk] = np.einsum("ij,ij->i", left, right)
    return scores
