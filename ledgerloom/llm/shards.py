"""Join document n-grams to corpus-wide statistics without shuffling one row per n-gram.

Documents are hash-partitioned into blocks of bounded size. Each block requests each of its distinct keys once, in one
packed row per shard of the key space. The shards respond in the same order, and the responses are joined to the block.

The numbers of blocks and shards both grow with the corpus. At large scale, a row would hold a single key, and the shard
of a common word would get a request for it from every block. Requests are then routed through *relays*. A relay merges
the requests from a group of blocks for one range of shards, queries the shards as a block would, and distributes the
responses. With n shards, each stage sends about sqrt(n) rows, and a shard gets about that many requests for a key.
The results are the same with or without relays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.words import (
    MAX_SLICE_BYTES,
    to_string_array,
    counts_to_offsets,
    run_start_mask,
    segment_sums,
)

BLOCK_BYTES_CONF = "spark.ledgerloom.textBytesPerBlock"
MAX_DIRECT_SHARDS_CONF = "spark.ledgerloom.maxDirectShards"

# Up to this many shards, each request row holds enough keys that relays are not worth the extra shuffle.
DEFAULT_MAX_DIRECT_SHARDS = 16_384

# Process the input in waves to save scratch space, but only if each wave gets about this many blocks.
BLOCKS_PER_WAVE = 4

RESPONSE_SCHEMA = "block int, shard int, answers binary"


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Map each unsigned 64-bit key to a shard by its top 31 bits, so sorted keys have sorted shard ids."""
    return (((keys >> 33) * np.uint64(shards)) >> 31).astype(np.int32)


def pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each consecutive run of `values`, with lengths given by `counts`, into one binary value."""
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpack(column: pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Unpack all rows of a binary column into one flat array."""
    rows = column.combine_chunks()
    row_list = pa.LargeListArray.from_arrays([0, len(rows)], rows)
    return np.frombuffer(
        pc.binary_join(row_list, pa.scalar(b"", rows.type))[0].as_buffer(), dtype
    )


def delta_encode(keys: np.ndarray, shards: int) -> np.ndarray:
    """Delta-encode sorted keys for compression. Pack with `partition_by_shard` and read back with `delta_decode`.

    The deltas of each shard are byte-transposed so that their leading zero bytes are contiguous.
    """
    runs = np.split(
        keys, np.flatnonzero(run_start_mask(get_shard_ids(keys, shards)))[1:]
    )
    deltas = (np.diff(run, prepend=np.uint64(0)) for run in runs)
    return np.concatenate(
        [run.view(np.uint8).reshape(-1, 8).T.ravel() for run in deltas]
    ).view(np.uint64)


def delta_decode(rows: Iterable[bytes]) -> np.ndarray:
    """Decode rows encoded with `delta_encode` into one flat array of keys."""
    deltas = (
        np.frombuffer(row, np.uint8).reshape(8, -1).T.ravel().view(np.uint64)
        for row in rows
    )
    return np.concatenate([np.empty(0, np.uint64), *map(np.cumsum, deltas)])


def compress_rows(rows: Iterable[bytes]) -> pa.Array:
    """Compress each row to a size-prefixed zstd frame. The shuffle codec is faster but compresses packed numbers less."""
    return pa.array(
        [len(row).to_bytes(4) + pa.compress(row, "zstd", asbytes=True) for row in rows],
        pa.binary(),
    )


def decompress_rows(column: pa.ChunkedArray) -> list[bytes]:
    """Decompress rows produced by `compress_rows`."""
    return [
        pa.decompress(row[4:], int.from_bytes(row[:4]), "zstd", asbytes=True)
        for row in column.to_pylist()
    ]


def partition_by_shard(
    keys: np.ndarray, shards: int, /, **columns: np.ndarray
) -> pa.Table:
    """Group sorted keys into one row per `shard`, with its key count (`entries`) and a packed slice of each column."""
    shard_ids = get_shard_ids(keys, shards)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    entry_counts = np.diff(starts, append=len(keys))
    packed = {name: pack(values, entry_counts) for name, values in columns.items()}
    return pa.table({"shard": shard_ids[starts], "entries": entry_counts} | packed)


def build_responses(
    questions: pa.Table, values: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one response row per request in `questions`, packing the number of `values` given by `counts` into each."""
    return questions.select(["block", "shard"]).append_column(
        "answers", pack(values, counts)
    )


def lookup_keys(questions: pa.Table, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """Build responses to the requests in `questions` from distinct `keys` and their `values`, omitting unmatched keys."""
    requested_keys = unpack(questions["keys"], np.uint64)
    sort_order = np.argsort(keys, stable=True)
    sorted_keys = keys[sort_order]
    positions = np.searchsorted(sorted_keys, requested_keys)
    is_found = (positions < len(sorted_keys)) & (
        np.append(sorted_keys, np.uint64(0))[positions] == requested_keys
    )
    counts = segment_sums(is_found.astype(np.int32), questions["entries"].to_numpy())
    return build_responses(
        questions, values.take(sort_order[positions[is_found]]), counts
    )


def get_relay_range_count(spark: SparkSession, shards: int) -> int | None:
    """Return the number of relay key ranges, or None if there are few enough shards to query directly."""
    is_direct = shards <= int(
        spark.conf.get(MAX_DIRECT_SHARDS_CONF, str(DEFAULT_MAX_DIRECT_SHARDS))
    )
    return None if is_direct else math.ceil(math.sqrt(shards))


@dataclass(frozen=True)
class ShardedLookup:
    """A lookup of per-key statistics, partitioned into `count` shards.

    `question` builds the request `columns` from distinct keys and their occurrence counts. `serve` maps request rows
    to response rows whose values have dtype `answer`: either one value per key, or records with a `key` field.
    `read` decodes the values, and can be overridden for shards that use a more compact encoding.
    """

    count: int
    columns: str
    question: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]
    serve: Callable[[DataFrame], DataFrame]
    answer: np.dtype
    read: Callable[[pa.ChunkedArray, np.dtype], np.ndarray] = unpack

    def asked_by(
        self,
        groups: GroupedData,
        count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return the responses for each group. `count_keys` returns a group's sorted keys and their counts."""
        shard_count = self.count
        build_columns = self.question

        def build_requests(group_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            keys, counts = count_keys(rows)
            requests = partition_by_shard(
                keys, shard_count, **build_columns(keys, counts)
            )
            return requests.append_column(
                "block", pa.repeat(group_key[0], len(requests))
            )

        return self.serve(
            groups.applyInArrow(
                build_requests, f"shard int, entries long, {self.columns}, block int"
            )
        )


def _relay_requests(
    questions: DataFrame, ranges: int, shards: ShardedLookup
) -> DataFrame:
    """Serve the requests in `questions` through relays. Each relay handles one key range for `ranges` blocks."""
    value_dtype, decode = shards.answer, shards.read

    def merge_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(
            unpack(requests["keys"], np.uint64), return_inverse=True
        )
        return keys, np.bincount(inverse, unpack(requests["counts"], np.uint32)).clip(
            max=2**32 - 1
        ).astype(np.uint32)

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        values = decode(_sort_responses(responses), value_dtype)
        return lookup_keys(
            requests,
            values["key"] if value_dtype.names else merge_requests(requests)[0],
            values,
        )

    relay_id = F.col("block") - F.col("block") % ranges + F.col("shard")
    relays = questions.withColumn("relay", relay_id).groupBy("relay")
    return relays.cogroup(
        shards.asked_by(relays, merge_requests).groupBy("block")
    ).applyInArrow(route_responses, RESPONSE_SCHEMA)


def _wrap_with_relays(shards: ShardedLookup, ranges: int) -> ShardedLookup:
    """Wrap `shards` in a lookup that routes requests through relays and exposes each key range as one shard."""

    def build_columns(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        return {"keys": keys, "counts": counts}

    serve = partial(_relay_requests, ranges=ranges, shards=shards)
    return ShardedLookup(
        ranges, "keys binary, counts binary", build_columns, serve, shards.answer
    )


def _sort_responses(responses: pa.Table) -> pa.ChunkedArray:
    return responses.sort_by("shard")["answers"]


def _required_block_count(texts: DataFrame) -> Column:
    """Return an aggregate expression for the number of blocks needed. Every row adds an overhead, even without text."""
    total_bytes = F.sum(F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + 32)
    return F.ceil(
        total_bytes
        / int(texts.sparkSession.conf.get(BLOCK_BYTES_CONF, str(MAX_SLICE_BYTES)))
    )


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a `text` column, partitioned into `count` blocks."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, texts: DataFrame, count: int | None = None) -> TextBlocks:
        """Assign rows to blocks by hashing all columns, so the assignment is deterministic across task retries."""
        count = count or texts.agg(_required_block_count(texts)).first()[0] or 1
        return cls(
            texts.withColumn(
                "block", F.pmod(F.xxhash64(*texts.columns), count).cast("int")
            ),
            count,
        )

    @classmethod
    def in_waves(cls, texts: DataFrame, max_waves: int) -> list[TextBlocks]:
        """Split rows into up to `max_waves` ranges of `doc_id`, so each scan can skip the files of the other ranges."""
        quantiles = F.percentile_approx(
            "doc_id", [wave / max_waves for wave in range(max_waves)]
        )
        doc_id = F.col("doc_id")
        bounds = sorted(set(texts.agg(quantiles).first()[0] or []))[1:]
        below_bound = [
            F.lit(False),
            *((doc_id < bound) | doc_id.isNull() for bound in bounds),
            F.lit(True),
        ]
        wave_filters = [~low & high for low, high in pairwise(below_bound)]
        block_counts = (
            texts.groupBy(F.array_position(F.array(*wave_filters), True) - 1)
            .agg(_required_block_count(texts))
            .collect()
        )
        if all(count < BLOCKS_PER_WAVE for _, count in block_counts):
            return [cls.of(texts)]
        return [
            cls.of(texts.filter(wave_filters[wave]), count)
            for wave, count in block_counts
        ]

    def consult(
        self,
        shards: ShardedLookup,
        extract_keys: Callable[[pa.Array], np.ndarray],
        compute_metrics: Callable[..., dict],
        columns: str,
    ) -> DataFrame:
        """Query `shards` for the keys that `extract_keys` returns for each block's texts.

        `text` is replaced by the `columns` that `compute_metrics` derives from the texts and the lookup values in key
        order. The two callbacks may see a block's rows in different orders, so a text's keys must not depend on
        neighbouring rows.
        """
        passthrough_schema = self.rows.drop("text", "block").schema
        ranges = get_relay_range_count(self.rows.sparkSession, shards.count)
        lookup = _wrap_with_relays(shards, ranges) if ranges else shards
        passthrough_columns = passthrough_schema.names
        value_dtype = lookup.answer
        decode = lookup.read

        def count_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = np.unique(
                extract_keys(to_string_array(rows["text"])), return_counts=True
            )
            return keys, counts.astype(np.uint32)

        def compute_block_metrics(rows: pa.Table, responses: pa.Table) -> pa.Table:
            metrics = compute_metrics(
                to_string_array(rows["text"]),
                decode(_sort_responses(responses), value_dtype),
            )
            return pa.table(
                {name: rows[name] for name in passthrough_columns} | metrics
            )

        blocks = self.rows.groupBy("block")
        responses_df = lookup.asked_by(blocks, count_keys)
        schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(columns)]
        ).toNullable()
        return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
            compute_block_metrics, schema
        )
