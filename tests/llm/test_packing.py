import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.llm import queries
from ledgerloom.llm.bin_evolution import ItemPool
from ledgerloom.llm.packing import (
    IslandModelConfig,
    _make_island_epoch_fn,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from ledgerloom.llm.vocabularies import resolve_tokenizer_path
from tests.helpers import assert_same_rows, collect_records, rows, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_tokens import BYTES, get_reference_token_ids


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def generate_triplet_lengths(count):
    """Generate triplets that exactly fill `count` bins of capacity 1,000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, count)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second]).astype(np.int32)


def test_packing_query_matches_reference_token_ids_and_is_near_optimal(
    spark, medium_data
):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    expected = []
    for doc_id, ids in zip(
        docs["doc_id"], get_reference_token_ids(BYTES, docs["text"])
    ):
        ids = np.array([*ids, 2], "<u4")
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = queries.sequence_packing(spark, medium_data)
    assert_same_rows(
        packed.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    lengths = get_sequence_lengths(collect_records(packed))
    assert max(lengths) <= 1024
    assert (
        len(lengths)
        <= ItemPool(np.array([piece[3] for piece in expected]), 1024).fewest_bins() + 2
    )


def test_packing_round_trips_documents_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127)),
        *(generate_text(n, n % 40) for n in range(300)),
    ]
    texts.append(generate_text(1, 50_000))
    pieces = tokenize_into_pieces(
        documents(spark, texts), resolve_tokenizer_path(BYTES), capacity=64, end_id=2
    )
    island_config = IslandModelConfig(pool_size=50)
    packed = pack_pieces(pieces, 64, island_config)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in collect_records(assemble_sequences(packed))
    }
    restored = defaultdict(list)
    for piece in sorted(collect_records(packed), key=lambda piece: piece["piece"]):
        restored[piece["doc_id"]] += sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert restored == {
        doc_id: [*ids, 2]
        for doc_id, ids in enumerate(get_reference_token_ids(BYTES, texts))
    }
    assert max(map(len, sequences.values())) == 64
    with settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert rows(pack_pieces(pieces.repartition(3), 64, island_config)) == rows(
            packed
        )


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(60)
    pool = ItemPool(lengths, 1000)
    baseline_bins, _ = pool.cost(pool.founders(1, np.random.default_rng(0))[0])
    pieces = spark.createDataFrame(
        pa.table({"doc_id": range(180), "piece": [0] * 180, "length": lengths})
    )
    sequence_lengths = get_sequence_lengths(collect_records(pack_pieces(pieces, 1000)))
    assert max(sequence_lengths) <= 1000
    assert pool.fewest_bins() == 60 <= len(sequence_lengths) <= baseline_bins - 4


def test_crossover_assigns_each_item_once_within_bin_capacity():
    rng = np.random.default_rng(2)
    pool = ItemPool(rng.integers(1, 100, 500), 100)
    parents = [pool.best_fit(np.full(500, -1), rng, noise) for noise in (0.3, 0.6)]
    for _ in range(50):
        parents = [parents[1], pool.crossover(*parents, rng)]
        bin_loads = pool.fills(parents[1])
        assert (
            bin_loads.min() > 0
            and bin_loads.max() <= 100
            and len(bin_loads) >= pool.fewest_bins()
        )


def test_best_packing_migrates_to_next_island():
    island = pa.table(
        {"pool": [0], "island": [2], "length": [generate_triplet_lengths(20)]}
    )
    population = _make_island_epoch_fn(1000, IslandModelConfig(count=3), epoch=0)(
        island
    ).to_pylist()
    [migrant] = [member for member in population if member["island"] == 0]
    assert (
        migrant["packing"]
        == min(population, key=lambda member: (member["bins"], member["evenness"]))[
            "packing"
        ]
    )
