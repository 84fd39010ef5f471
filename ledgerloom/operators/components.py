"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import null_safe_join
from ledgerloom.scratch import ScratchDir, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` ID (the component's smallest node) and the component's `size`.

    `edges` must have columns `a` and `b`. Nodes that only have self-loops are omitted.

    Each iteration contracts every node into the lowest-hash node reachable within one batch of
    edges, which removes a constant fraction of the nodes for any graph topology. The number of
    iterations is therefore logarithmic in path length, each is cheaper than the last, and no
    adjacency list is ever collected.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        mappings = []
        graph = scratch.store(_canonicalize_edges(edges))
        while not graph.isEmpty():
            mappings.append(
                scratch.store(_find_merge_targets(graph, seed=len(mappings)))
            )
            graph = scratch.store(
                _canonicalize_edges(
                    _merged(_merged(graph, mappings[-1], "a"), mappings[-1], "b")
                )
            )

        roots = mappings.pop() if mappings else graph.toDF("node", "into")
        for mapping in reversed(mappings):
            roots = _merged(mapping, roots, "into")
        components = roots.groupBy("into").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return stored(null_safe_join(roots, components, ["into"]).drop("into"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _find_batch_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run union-find on one batch of edges, using the lowest-hash node of each set as its root."""
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for a_hash, a, b_hash, b in zip(*edges.to_pydict().values()):
        min_root, max_root = sorted([find_root((a_hash, a)), find_root((b_hash, b))])
        parents[max_root] = min_root
    columns = {
        "node": [node[1] for node in parents],
        "into": [find_root(node)[1] for node in parents],
    }
    return pa.record_batch(
        {name: pa.array(nodes, edges["a"].type) for name, nodes in columns.items()}
    )


def _find_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its merge target (`into`), the lowest-hash root found for it in any batch."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_batch_roots, batches)

    hashed_edges = graph.select(
        F.xxhash64("a", F.lit(seed)), "a", F.xxhash64("b", F.lit(seed)), "b"
    )
    candidates = hashed_edges.mapInArrow(
        process_batches, graph.toDF("node", "into").schema
    )
    return candidates.groupBy("node").agg(
        F.min_by("into", F.xxhash64("into", F.lit(seed))).alias("into")
    )


def _merged(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in `column` with their merge targets, leaving unmapped nodes unchanged."""
    joined = null_safe_join(df, mapping.toDF(column, "_into"), [column], "left")
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")
