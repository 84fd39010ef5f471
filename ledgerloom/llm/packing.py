"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed one sequence.

Pieces are sorted by length and assigned round-robin to bounded-size pools, so each pool has the same length
distribution as the corpus and packs about as efficiently. Each pool is optimised by an island-model grouping genetic
algorithm. Each island is one group in a Spark stage; between stages, its best packing migrates to the next island in
a ring topology.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.bin_evolution import ItemPool
from ledgerloom.llm.ordering import with_exclusive_prefix_sum
from ledgerloom.llm.vocabularies import ByteLevelBpe
from ledgerloom.llm.words import (
    counts_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from ledgerloom.operators.rows import top_n_per_key
from ledgerloom.scratch import ScratchDir, stored
from ledgerloom.session import ensure_min_partitions, get_parallelism

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_POPULATION_SCHEMA = (
    "pool long, island int, bins int, evenness long, lengths binary, packing binary"
)


@dataclass(frozen=True)
class IslandModelConfig:
    """Genetic algorithm settings: `count` islands per pool of `pool_size` pieces, each with `children` per epoch."""

    pool_size: int = 8192
    count: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 20
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row, append `end_id` and split into pieces of `capacity` tokens; only the first may be shorter.

    Each output row has the `doc_id`, a zero-based `piece` index, its `start` token offset in the document, its
    `length`, and the token `ids` as little-endian 32-bit integers. An empty text yields one piece containing only
    `end_id`. Duplicate rows each produce their own pieces.
    """
    tokenizer = ByteLevelBpe(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            token_ids, token_counts = tokenizer.encode(
                batch["text"].cast(pa.string()).fill_null("")
            )
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                "<u4"
            )
            piece_counts = token_counts // capacity + 1
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.where(
                piece_indices == 0, token_counts[row_indices] % capacity + 1, capacity
            )
            offsets = counts_to_offsets(lengths)
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": offsets[:-1]
                - counts_to_offsets(token_counts + 1)[row_indices],
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(row_indices), buffers),
            }
            yield pa.record_batch(columns)

    texts_df = docs.select("doc_id", "text")
    return ensure_min_partitions(texts_df).mapInArrow(
        tokenize_batches,
        StructType([texts_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, config: IslandModelConfig = IslandModelConfig()
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset` within that sequence.

    Pieces are placed contiguously from offset 0, and a full-length piece gets its own sequence. No pool uses more
    sequences than best-fit decreasing would. Ties in length are broken by a seeded hash, so the packing is
    deterministic regardless of partitioning.
    """
    indexed_df = stored(
        pieces_df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")
        )
    )
    sort_hash = F.xxhash64(F.lit(config.seed), "row.doc_id", "row.piece")
    items_df = indexed_df.select("item", "row.length", sort_hash.alias("draw"))
    with ScratchDir(pieces_df.sparkSession) as scratch:
        ranked_df = with_exclusive_prefix_sum(
            items_df, F.lit(1), [], ["length"], ["item"]
        )
        ranked_df = scratch.store(
            ranked_df.selectExpr("item", "length", "before as rank")
        )
        full_pieces_df = ranked_df.filter(F.col("length") >= capacity).selectExpr(
            "item", "rank as sequence_id", "0L as offset"
        )
        placements_df = stored(
            _evolve_packings(
                ranked_df.filter(F.col("length") < capacity), capacity, config
            ).unionByName(full_pieces_df)
        )
    return indexed_df.join(placements_df, "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `offsets` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _evolve_packings(
    items_df: DataFrame, capacity: int, config: IslandModelConfig
) -> DataFrame:
    """Return each item's placement in the best packing found across its pool's islands."""
    pool_count = max(1, math.ceil(items_df.count() / config.pool_size))
    num_partitions = min(
        get_parallelism(items_df.sparkSession), pool_count * config.count
    )
    items_by_rank = F.sort_array(F.collect_list(F.struct("rank", "item", "length")))
    pools_df = items_df.groupBy((F.col("rank") % pool_count).alias("pool")).agg(
        items_by_rank.alias("items")
    )

    population_df = pools_df.select(
        "pool",
        F.explode(F.lit(list(range(config.count)))).alias("island"),
        "items.length",
    )
    for epoch in range(config.epochs):
        # Islands are small but compute-heavy, so AQE must not coalesce their partitions.
        grouped = population_df.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        population_df = grouped.applyInArrow(
            _make_island_epoch_fn(capacity, config, epoch), _POPULATION_SCHEMA
        )
    best_packings_df = top_n_per_key(
        population_df,
        ["pool"],
        [F.col("bins"), F.col("evenness"), F.col("packing")],
        1,
        "place",
    )
    packed_pools_df = pools_df.join(best_packings_df, "pool").select(
        "items.rank", "items.item", "items.length", "packing"
    )
    return packed_pools_df.mapInArrow(
        _decode_placements, "item long, sequence_id long, offset long"
    )


def _make_island_epoch_fn(
    capacity: int, config: IslandModelConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the `applyInArrow` function that evolves one island for one epoch.

    It takes the island's population (the pool's item lengths in epoch 0) and returns the survivors plus one migrant.
    """

    def run_epoch(table: pa.Table) -> pa.Table:
        pool_id = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        if epoch == 0:
            pool = ItemPool(
                table["length"][0].values.to_numpy().astype(np.int32), capacity
            )
            population = pool.founders(config.population, rng)
        else:
            pool = ItemPool(
                np.frombuffer(table["lengths"][0].as_py(), np.int32), capacity
            )
            population = [
                np.frombuffer(packing, np.int32)
                for packing in sorted(table["packing"].to_pylist())
            ]
        population = pool.evolve(population, config.population, config.children, rng)

        assignments = [(island_id, packing) for packing in population] + [
            ((island_id + 1) % config.count, population[0])
        ]
        bins, evenness = zip(*(pool.cost(packing) for _, packing in assignments))
        columns = {
            "pool": pa.array([pool_id] * len(assignments), pa.int64()),
            "island": pa.array(
                [target_island for target_island, _ in assignments], pa.int32()
            ),
            "bins": pa.array(bins, pa.int32()),
            "evenness": pa.array(evenness, pa.int64()),
            "lengths": [pool.lengths.tobytes()] * len(assignments),
            "packing": [packing.tobytes() for _, packing in assignments],
        }
        return pa.table(columns)

    return run_epoch


def _decode_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode packings into one row per item. A sequence's ID is its minimum item rank, which is globally unique."""
    for batch in batches:
        for row_index in range(len(batch)):
            packing = np.frombuffer(batch["packing"][row_index].as_py(), np.int32)
            sort_order, items_per_bin = np.argsort(packing, stable=True), np.bincount(
                packing
            )
            ranks, item_ids, lengths = (
                batch[name][row_index].values.to_numpy()[sort_order]
                for name in ("rank", "item", "length")
            )
            bin_starts = np.repeat(counts_to_offsets(items_per_bin)[:-1], items_per_bin)
            token_offsets = counts_to_offsets(lengths)[:-1]
            yield pa.record_batch(
                {
                    "item": item_ids,
                    "sequence_id": ranks[bin_starts],
                    "offset": token_offsets - token_offsets[bin_starts],
                }
            )
