import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries, vector_search
from ledgerloom.llm.vector_search import (
    SEGMENT_LENGTHS,
    quantize_vectors,
    compute_segment_statistics,
    find_top_k_matches,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import run_reference_sql


def make_embeddings_df(spark, pairs):
    df = spark.createDataFrame(list(pairs), "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*",
        *(f"'extra' as `{name}`" for name in ("id", "vector", "row", "score", "rank")),
    )


@pytest.mark.parametrize(("width", "reach"), [(3, 2), (37, 3), (64, 300)])
def test_top_k_matches_brute_force_with_ties_and_multiple_blocks(spark, width, reach):
    matrix = np.random.default_rng(width).integers(-reach, reach, (700, width))
    matrix[::3] = matrix[0]
    vectors = quantize_vectors(
        make_embeddings_df(spark, enumerate((matrix + 0.5).tolist())), scale=1
    )
    expected = [
        (query_id, rank, match_id, int(-neg_score))
        for query_id in range(0, 700, 10)
        for ranking in [
            sorted(
                (-score, match_id)
                for match_id, score in enumerate(matrix @ matrix[query_id])
                if match_id != query_id
            )
        ]
        for rank, (neg_score, match_id) in enumerate(ranking[:5], 1)
    ]
    assert_same_rows(
        find_top_k_matches(vectors.filter("id % 10 = 0"), vectors, 5, 30, 300), expected
    )


def test_default_block_size_shrinks_with_dimension_without_changing_results(
    spark, monkeypatch
):
    matrix = np.random.default_rng(2).integers(-9, 9, (300, 40))
    vectors = quantize_vectors(
        make_embeddings_df(spark, enumerate((matrix + 0.5).tolist())), scale=1
    )
    single_block_rows = rows(find_top_k_matches(vectors, vectors, 5))
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 48 * 100)
    multi_block_df = find_top_k_matches(vectors, vectors, 5)
    assert (
        multi_block_df._jdf.queryExecution()
        .analyzed()
        .toString()
        .count("sequence(0, 2")
        == 2
    )
    assert rows(multi_block_df) == single_block_rows


def test_large_query_block_is_searched_in_batches():
    matrix = np.random.default_rng(3).integers(-3, 3, (2500, 8))
    block = pa.table({"id": range(2500), "vector": list(matrix)})
    scores = matrix @ matrix[:400].T
    np.fill_diagonal(scores, -999)
    _, match_ids, _ = vector_search._search_block(block, block.slice(0, 400), 5)
    assert (
        match_ids.reshape(-1, 5) == np.argsort(-scores, axis=1, stable=True)[:, :5]
    ).all()


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid = [
        (0, [1.0, -0.5]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [1e30, 1e30, 7.0]),
        (4, [-1e30, 1e30]),
    ]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = quantize_vectors(make_embeddings_df(spark, valid + invalid), scale=1)
    matches = rows(find_top_k_matches(vectors.filter("id in (0, 5, 7)"), vectors, 5))
    assert matches == [(0, 1, 1, 2), (0, 2, 2, 0), (0, 3, 3, 0), (0, 4, 4, -(2**63))]
    for input_dfs in [
        (vectors.limit(0), vectors),
        (vectors, vectors.limit(0)),
        (vectors.filter("id = 0"),) * 2,
    ]:
        assert rows(find_top_k_matches(*input_dfs, 5)) == []


def test_lower_bounds_tighten_from_coarse_to_fine_and_never_exceed_distance():
    left, right = np.random.default_rng(1).integers(-99, 99, (2, 500, 32))
    segment_diffs = [
        compute_segment_statistics(left, length)
        - compute_segment_statistics(right, length)
        for length in SEGMENT_LENGTHS
    ]
    distances = [
        np.square(difference).sum(axis=1)
        for difference in [*segment_diffs, left - right]
    ]
    assert (np.diff(distances, axis=0) > -1e-6).all()


def test_most_pairs_are_pruned_before_scoring():
    matrix = np.random.default_rng(1).integers(-99, 99, (4000, 32))
    block = pa.table({"id": range(4000), "vector": list(matrix)})
    with patch.object(
        vector_search, "_scores", side_effect=vector_search._scores
    ) as scores_spy:
        vector_search._search_block(block.slice(0, 50), block, 5)
    assert (
        sum(len(call.args[2]) for call in scores_spy.call_args_list) < 0.25 * 50 * 4000
    )


def test_nearest_vectors_query_matches_reference_sql(spark, large_data):
    assert_same_rows(
        queries.nearest_vectors(spark, large_data),
        run_reference_sql(large_data, "nearest_vectors"),
    )
