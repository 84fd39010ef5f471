"""Quality classifier based on perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model is trained on the full trusted corpus and stored as a Spark table. For a word w following the context h,

    p(w | h) = (kept(hw) + reserved(h) * p(w | h without its first word)) / total(h)

where `kept` is an n-gram's discounted count, `total` is the sum of counts for a context, and `reserved` is the
discounted mass left for backoff. Lower orders use continuation counts: the number of distinct preceding words.

The model is not pruned. Most n-grams are *singletons*: sequences of two or more words seen only once. A singleton has
one predecessor and one successor, so all singletons of a length share their statistics and only their keys are stored.
Their contribution to a context is derived from its count and its repeated n-grams, so training never joins them.

The model is written once, bucketed by shard. Scoring sends lookup requests to the shards to avoid shuffling the model.

Words are lowercased. Each text ends with an end-of-sequence (EOS) token and is left-padded with order - 1 of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shards import (
    BLOCKS_PER_WAVE,
    RESPONSE_SCHEMA,
    ShardedLookup,
    TextBlocks,
    delta_encode,
    partition_by_shard,
    compress_rows,
    decompress_rows,
    delta_decode,
    get_relay_range_count,
    get_shard_ids,
    unpack,
)
from ledgerloom.llm.words import (
    to_string_array,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
    mix64,
    split_batches_by_bytes,
    hash_words,
)
from ledgerloom.operators.rows import null_safe_join, union_all
from ledgerloom.scratch import ScratchDir, stored, write_bucketed_table
from ledgerloom.session import ensure_min_partitions

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_EOS_KEY = np.uint64(0x9E3779B97F4A7C15)
_STATISTIC_COLUMNS = ["kept", "reserved", "total"]
_NGRAM_DTYPE = np.dtype(
    [("key", np.uint64), *((name, np.float32) for name in _STATISTIC_COLUMNS)]
)
_RESPONSE_DTYPE = np.dtype((np.void, 4 * len(_STATISTIC_COLUMNS)))
_PACKED_SCHEMA = "shard int, entries long, ngrams binary, single_length long"
_SHARDS_PER_BUCKET = 4
_BATCHES_PER_ROW = 25

# Response tags for non-singleton keys. A singleton is tagged with its n-gram length.
_UNSEEN, _REPEATED = 0, 1

# Size of each counting pass relative to the previous one. Passes shrink because earlier counts also use scratch space.
_PASS_SHRINK_RATIO = 0.72

_Counts = tuple[np.ndarray, dict[str, np.ndarray]]


@dataclass(frozen=True)
class NgramModel:
    """A model of `size` n-grams packed into `rows`, each belonging to one of `shards` shards.

    Rows with a `single_length` of 0 hold keys with their statistics. Other rows hold only delta-encoded singleton keys,
    and `singles` maps their length to their statistics. `unknown` is the probability of an out-of-vocabulary word.
    """

    rows: DataFrame
    shards: int
    size: int
    order: int
    total: float
    unknown: float
    singles: dict[int, tuple[float, float, float]]


@dataclass(frozen=True)
class _NgramLevel:
    """The non-singleton `ngrams` of one length, and the discount for singletons of that length."""

    ngrams: DataFrame
    single_discount: float


def train_model(trusted_docs: DataFrame, order: int = 3, waves: int = 4) -> NgramModel:
    """Train a model on all texts in `trusted_docs`, including duplicates. Empty input gives every word probability 1.

    N-grams are counted in up to `waves` passes, which reduces peak scratch usage without affecting the result.
    """
    spark = trusted_docs.sparkSession
    with ExitStack() as stack:
        with ScratchDir(spark) as input_scratch:
            texts = input_scratch.store(trusted_docs.select("text"))
            documents = texts.count()
            shards = TextBlocks.of(texts).count
            passes = {
                stack.enter_context(ScratchDir(spark)): shard_range
                for shard_range in _plan_shard_passes(shards, waves)
            }
            counts_by_dir = {
                pass_dir: pass_dir.store(
                    _count_ngrams(texts, order, shards, shard_range)
                )
                for pass_dir, shard_range in passes.items()
            }
        counts = union_all(counts_by_dir.values())
        scratch = stack.enter_context(ScratchDir(spark))
        n_buckets = math.ceil(shards / _SHARDS_PER_BUCKET)
        packed_levels, singleton_stats, higher_level = [], {}, None
        for length in range(order, 0, -1):
            level = _apply_discounts(
                counts.filter(F.col("length") == length), higher_level, scratch
            )
            packed = _pack_statistics(
                _compute_ngram_statistics(
                    level, higher_level, _start_key(length), documents
                ),
                shards,
            )
            packed_levels.append(scratch.store(packed.repartition(n_buckets, "shard")))
            singleton_stats[length] = (
                1 - level.single_discount,
                *((higher_level.single_discount, 1) if higher_level else (0, 0)),
            )
            higher_level = level
        vocab_size, total, discounted_total = higher_level.ngrams.agg(
            F.count("*"), F.sum("adjusted"), F.sum("kept")
        ).first()
        rows = write_bucketed_table(
            spark,
            chain(_drain_singletons(counts_by_dir), [union_all(packed_levels)]),
            "shard",
            n_buckets,
        )
    oov_probability = (
        (1 - discounted_total / total) / (vocab_size + 1) if vocab_size else 1.0
    )
    return NgramModel(
        rows,
        shards,
        rows.agg(F.sum("entries")).first()[0] or 0,
        order,
        total or 1,
        oov_probability,
        singleton_stats,
    )


def compute_perplexities(
    docs: DataFrame, model: NgramModel, language_col: str = "lang", waves: int = 8
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_words` and `perplexity` (over the words and EOS token) for each row of `docs`.

    Texts are not truncated; an empty text is scored on its EOS token alone. The corpus is scored in up to `waves`
    passes, which reduces peak scratch usage without affecting the result.
    """
    order = model.order
    total = model.total
    oov_probability = model.unknown
    singleton_stats = model.singles
    passes = TextBlocks.in_waves(
        docs.select("doc_id", F.col(language_col).alias("lang"), "text"), waves
    )
    shards = max(model.shards, *(blocks.count for blocks in passes))

    def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, length in zip(
                batch["ngrams"].to_pylist(), batch["single_length"].to_pylist()
            ):
                ngrams = (
                    delta_decode([row]) if length else np.frombuffer(row, _NGRAM_DTYPE)
                )
                yield from _pack_shard_rows(ngrams, shards, length).to_batches()

    def serve_requests(questions: DataFrame) -> DataFrame:
        # Reshard a model trained on less text than one scoring pass, or each shard would receive too many requests.
        model_rows = (
            model.rows
            if shards == model.shards
            else model.rows.mapInArrow(reshard, _PACKED_SCHEMA)
        )
        return (
            questions.groupBy("shard")
            .cogroup(model_rows.groupBy("shard"))
            .applyInArrow(_encode_responses, RESPONSE_SCHEMA)
        )

    def decode(responses: pa.ChunkedArray, response_dtype: np.dtype) -> np.ndarray:
        return (
            _decode_responses(responses, singleton_stats).ravel().view(response_dtype)
        )

    def extract_keys(texts: pa.Array) -> np.ndarray:
        return _compute_ngram_keys(texts, order)[0]

    def score_texts(texts: pa.Array, lookup_results: np.ndarray) -> dict[str, object]:
        keys, counts = _compute_ngram_keys(texts, order)
        statistics = (
            lookup_results.view(np.float32)
            .reshape(-1, len(_STATISTIC_COLUMNS))
            .take(_dense_rank(keys), axis=0)
        )
        discounted, backoff_mass, totals = np.moveaxis(statistics, -1, 0)
        targets = _get_target_positions(counts, order)
        context = targets - 1
        probability = (
            discounted[0][targets].astype(np.float64) / total + oov_probability
        )
        for length in range(1, order):
            mass = (
                discounted[length][targets]
                + backoff_mass[length - 1][context] * probability
            )
            context_totals = totals[length - 1][context]
            np.divide(mass, context_totals, out=probability, where=context_totals > 0)
        return {
            "n_words": counts - 1,
            "perplexity": np.exp(-segment_sums(np.log(probability), counts) / counts),
        }

    lookup = ShardedLookup(
        shards,
        "keys binary",
        lambda keys, _: {"keys": delta_encode(keys, shards)},
        serve_requests,
        _RESPONSE_DTYPE,
        decode,
    )
    return union_all(
        stored(
            blocks.consult(
                lookup, extract_keys, score_texts, "n_words long, perplexity double"
            )
        )
        for blocks in passes
    )


def with_language_threshold(scores: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add a per-language perplexity `threshold` and a `kept` flag to the output of `compute_perplexities`.

    The threshold is the exact quantile over the language's documents that have words, with log perplexity rounded to
    four decimal places. Documents at the threshold are kept; documents with no words are not. Null languages form one
    group. Only a histogram of each language is aggregated in a single task.
    """
    binned = scores.withColumn(
        "grade", F.round(F.log("perplexity") * 10_000).cast("long")
    )
    cutoff = F.expr(
        f"percentile_disc({float(quantile)}) within group (order by grade)"
    ).alias("limit")
    cutoffs = binned.filter("n_words > 0").groupBy("lang").agg(cutoff)
    return null_safe_join(binned, cutoffs, ["lang"], "left").select(
        *scores.columns,
        F.exp(F.col("limit") / 10_000).alias("threshold"),
        ((F.col("n_words") > 0) & (F.col("grade") <= F.col("limit"))).alias("kept"),
    )


def _get_target_positions(counts: np.ndarray, order: int) -> np.ndarray:
    """Return the positions of the target tokens (words and EOS) in the padded sequence, given their `counts` per text."""
    return np.arange(counts.sum()) + np.repeat(
        (order - 1) * np.arange(1, len(counts) + 1), counts
    )


def _combine_ngram_keys(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Compute an n-gram's key from the keys of its first and last n - 1 tokens. The empty context has key 0."""
    return mix64(context) + suffix


def _start_key(length: int) -> int:
    """Return the key of `length` consecutive EOS tokens, which is the context of a text's first word."""
    key = np.array([_EOS_KEY])
    for _ in range(length - 1):
        key = _combine_ngram_keys(key, key)
    return int(key.view(np.int64)[0])


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix whose row n - 1 has the n-gram key ending at each padded token, and each text's target count.

    Keys never span a text boundary, so a block produces the same keys regardless of row order.
    """
    word_hashes, word_counts = hash_words(pc.utf8_lower(texts))
    offsets = counts_to_offsets(word_counts + order)
    keys = np.full((order, offsets[-1]), _EOS_KEY)
    keys[0][concat_ranges(offsets[:-1] + order - 1, word_counts)] = word_hashes
    for length in range(1, order):
        keys[length, 1:] = _combine_ngram_keys(
            keys[length - 1, :-1], keys[length - 1, 1:]
        )
        keys[length, offsets[:-1]] = _EOS_KEY
    return keys, word_counts + 1


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order, along with their original indices.

    A plain sort is several times faster than `argsort`, so each key's index is packed into its low bits.
    A second sort over the nearly sorted result orders the keys that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    nearly_sorted = keys.take(indices)
    final_order = np.argsort(nearly_sorted, stable=True)
    return nearly_sorted.take(final_order), indices.take(final_order)


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key in ascending order."""
    sorted_keys, sort_indices = _sort_with_indices(keys.ravel())
    ranks = np.empty(keys.size, np.int32)
    ranks[sort_indices] = np.cumsum(run_start_mask(sorted_keys), dtype=np.int32) - 1
    return ranks.reshape(keys.shape)


def _aggregate_counts(
    keys: np.ndarray, context: np.ndarray, count: np.ndarray
) -> _Counts:
    """Group n-grams by key and return the sorted distinct keys with their contexts and summed counts."""
    sorted_keys, sort_indices = _sort_with_indices(keys)
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    first_indices = sort_indices[starts]
    sums = segment_sums(count[sort_indices], np.diff(starts, append=len(keys)))
    return sorted_keys[starts], {"context": context[first_indices], "count": sums}


def _plan_shard_passes(shards: int, waves: int) -> list[range]:
    """Split the shards into at most `waves` contiguous ranges, one per counting pass."""
    ends = np.cumsum(
        _PASS_SHRINK_RATIO ** np.arange(min(waves, math.ceil(shards / BLOCKS_PER_WAVE)))
    )
    return [
        range(*bounds)
        for bounds in pairwise(
            sorted({0, *(round(shards * end / ends[-1]) for end in ends)})
        )
    ]


def _count_ngrams(
    texts: DataFrame, order: int, shards: int, shard_range: range
) -> DataFrame:
    """Compute the raw `count` of each n-gram in `shard_range`. Rows with a null `count` hold packed singletons.

    Highest-order n-grams are never joined on `key`, so it is left null and derived later from `context` and `suffix`.
    With very many shards, a relay stage first pre-aggregates the counts of each group of tasks by key range.
    """
    n_relay_ranges = get_relay_range_count(texts.sparkSession, shards)

    def partition_counts(ngrams: _Counts, length: int, n_partitions: int) -> pa.Table:
        keys, columns = ngrams
        rows = partition_by_shard(
            keys, n_partitions, keys=delta_encode(keys, n_partitions), **columns
        )
        compressed = {
            name: compress_rows(rows[name].to_pylist()) for name in ("keys", *columns)
        }
        return pa.table(
            {
                "shard": rows["shard"],
                **compressed,
                "length": pa.repeat(length, len(rows)),
            }
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            keys, counts = _compute_ngram_keys(to_string_array(batch["text"]), order)
            targets = _get_target_positions(counts, order)
            for length in range(order):
                shard_ids = get_shard_ids(keys[length][targets], shards)
                positions = targets[
                    (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
                ]
                context = (
                    keys[length - 1][positions - 1]
                    if length
                    else np.zeros(len(positions), np.uint64)
                )
                ngrams = _aggregate_counts(
                    keys[length][positions], context, np.ones(len(positions), np.uint32)
                )
                yield from partition_counts(
                    ngrams, length + 1, n_relay_ranges or shards
                ).to_batches()

    def merge_partial_counts(rows: pa.Table, count_dtype: type) -> _Counts:
        context = np.frombuffer(b"".join(decompress_rows(rows["context"])), np.uint64)
        count = np.frombuffer(
            b"".join(decompress_rows(rows["count"])), count_dtype
        ).astype(np.int64)
        return _aggregate_counts(
            delta_decode(decompress_rows(rows["keys"])), context, count
        )

    def pre_aggregate(rows: pa.Table) -> pa.Table:
        return partition_counts(
            merge_partial_counts(rows, np.uint32), rows["length"][0].as_py(), shards
        )

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        keys, columns = merge_partial_counts(
            rows, np.int64 if n_relay_ranges else np.uint32
        )
        columns = {"suffix": keys - mix64(columns["context"]), **columns}
        length = rows["length"][0].as_py()
        # The all-EOS n-gram is never a singleton: whatever its own count, it is the context of every text's first word.
        is_singleton = (
            (columns["count"] == 1)
            & (length > 1)
            & (keys.view(np.int64) != _start_key(length))
        )
        key = (
            keys[~is_singleton].view(np.int64)
            if length < order
            else pa.nulls(np.count_nonzero(~is_singleton), pa.int64())
        )
        ngrams = pa.table(
            {"key": key}
            | {
                name: values[~is_singleton].view(np.int64)
                for name, values in columns.items()
            }
        )
        ngrams = pa.concat_tables(
            [ngrams, _pack_shard_rows(keys[is_singleton], shards, length)],
            promote_options="default",
        )
        return ngrams.append_column("length", pa.repeat(rows["length"][0], len(ngrams)))

    partial_schema = "shard int, keys binary, context binary, count binary, length long"
    partial_counts = ensure_min_partitions(texts).mapInArrow(
        count_batches, partial_schema
    )
    if n_relay_ranges:
        grouped = partial_counts.withColumn(
            "tasks", F.spark_partition_id() % n_relay_ranges
        )
        partial_counts = grouped.groupBy("tasks", "length", "shard").applyInArrow(
            pre_aggregate, partial_schema
        )
    output_schema = f"key long, suffix long, context long, count long, {_PACKED_SCHEMA}, length long"
    return partial_counts.groupBy("length", "shard").applyInArrow(
        aggregate_shard, output_schema
    )


def _drain_singletons(
    counts_by_dir: dict[ScratchDir, DataFrame],
) -> Iterator[DataFrame]:
    """Yield each pass's packed singletons, then delete its scratch directory so the model is never on disk twice."""
    for pass_dir, counts in counts_by_dir.items():
        with pass_dir:
            yield counts.filter("count is null").select(
                "shard", "entries", "ngrams", "single_length"
            )


def _apply_discounts(
    counts: DataFrame, higher_level: _NgramLevel | None, scratch: ScratchDir
) -> _NgramLevel:
    """Compute the `adjusted` count and the discounted count, `kept`, for the n-grams of one length."""
    ngrams = counts.filter("count is not null").selectExpr(
        "key", "context", "suffix", "count", "count as adjusted"
    )
    if higher_level is not None:
        repeats = higher_level.ngrams.groupBy(F.col("suffix").alias("key")).agg(
            F.sum(F.col("count") - 1).alias("repeats")
        )
        adjusted = ngrams.join(repeats, "key", "left").withColumn(
            "adjusted", F.expr("count - coalesce(repeats, 0)")
        )
        ngrams = scratch.store(adjusted.drop("repeats"))
    n_singletons = counts.agg(F.sum("entries")).first()[0] or 0
    n1, *n2_to_n4 = ngrams.agg(
        *(F.count_if(F.col("adjusted") == k) for k in (1, 2, 3, 4))
    ).first()
    discounts = estimate_discounts(n1 + n_singletons, *n2_to_n4)
    discount = F.lit(list(discounts))[F.least("adjusted", F.lit(3)) - 1]
    return _NgramLevel(
        ngrams.withColumn("kept", F.col("adjusted") - discount), discounts[0]
    )


def estimate_discounts(*count_of_counts: int) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * base * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _compute_ngram_statistics(
    level: _NgramLevel, higher_level: _NgramLevel | None, start_key: int, documents: int
) -> DataFrame:
    """Compute each n-gram's discounted count and its statistics as a context for `higher_level`.

    Every occurrence of a context is first counted as a singleton. Each non-singleton n-gram then adds a correction
    that replaces the contribution of its occurrences with its actual values.
    """
    ngrams = level.ngrams
    statistics = ngrams.selectExpr(
        "context", "suffix", "kept", "0D as reserved", "0L as total"
    )
    if higher_level is not None:
        context_count = F.when(F.col("key") != start_key, F.col("count"))
        start_context = ngrams.sparkSession.range(1).select(
            F.lit(start_key).alias("key"), F.lit(documents).alias("total")
        )
        discount = higher_level.single_discount
        backoff_correction = (
            F.col("adjusted") - F.col("kept") - discount * F.col("count")
        ).alias("reserved")
        contributions = [
            ngrams.select(
                "key",
                "kept",
                (discount * context_count).alias("reserved"),
                context_count.alias("total"),
            ),
            start_context.select(
                "key",
                F.lit(0).alias("kept"),
                (discount * F.col("total")).alias("reserved"),
                "total",
            ),
            higher_level.ngrams.select(
                F.col("context").alias("key"),
                backoff_correction,
                F.expr("adjusted - count as total"),
            ),
        ]
        statistics = (
            union_all(contributions)
            .groupBy("key")
            .agg(*(F.sum(name).alias(name) for name in _STATISTIC_COLUMNS))
        )
    return statistics.withColumns(
        {name: F.col(name).cast("float") for name in _STATISTIC_COLUMNS}
    )


def _pack_statistics(statistics: DataFrame, shards: int) -> DataFrame:
    """Pack n-gram statistics into binary rows of bounded size, each sorted by key."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_ROW)):
            rows = pa.Table.from_batches(chunk)
            key_columns = [
                column.to_numpy().view(np.uint64)
                for column in rows.drop_columns(_STATISTIC_COLUMNS).columns
            ]
            keys = (
                key_columns[0]
                if "key" in rows.column_names
                else _combine_ngram_keys(*key_columns)
            )
            records = np.rec.fromarrays(
                [keys, *(rows[name].to_numpy() for name in _STATISTIC_COLUMNS)],
                _NGRAM_DTYPE,
            )
            yield from _pack_shard_rows(
                records.take(np.argsort(records["key"])), shards
            ).to_batches()

    return statistics.mapInArrow(pack_batches, _PACKED_SCHEMA)


def _pack_shard_rows(
    ngrams: np.ndarray, shards: int, single_length: int = 0
) -> pa.Table:
    """Pack `ngrams`, which must be sorted by key, into one row per shard. Singletons are passed as keys only."""
    keys, packed = (
        (ngrams, delta_encode(ngrams, shards))
        if single_length
        else (ngrams["key"], ngrams)
    )
    rows = partition_by_shard(keys, shards, ngrams=packed)
    return rows.append_column("single_length", pa.repeat(single_length, len(rows)))


def _encode_responses(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Encode one response per request: the key count, a tag byte per key, and the statistics of repeated n-grams."""

    def filter_by_length(length: int) -> pa.ChunkedArray:
        return shard["ngrams"].filter(pc.equal(shard["single_length"], length))

    repeated = unpack(filter_by_length(0), _NGRAM_DTYPE)
    statistics = np.column_stack([repeated[name] for name in _STATISTIC_COLUMNS])
    lengths = set(shard["single_length"].to_pylist()) - {0}
    singleton_keys = {
        length: delta_decode(filter_by_length(length).to_pylist()) for length in lengths
    }
    # Append the maximum key as a sentinel, tagged unseen, so the binary search always returns a valid index.
    keys_by_tag = {
        _REPEATED: repeated["key"],
        **singleton_keys,
        _UNSEEN: np.array([2**64 - 1], np.uint64),
    }
    keys = np.concatenate(list(keys_by_tag.values()))
    requested_keys = delta_decode(questions["keys"].to_pylist())
    tags = np.array(list(keys_by_tag), np.uint8).repeat(
        [len(tag_keys) for tag_keys in keys_by_tag.values()]
    )
    sort_indices = np.argsort(keys, stable=True)
    positions = sort_indices[np.searchsorted(keys[sort_indices], requested_keys)]
    result_tags = np.where(
        keys[positions] == requested_keys, tags[positions], np.uint8(_UNSEEN)
    )

    def encode_response(start: np.int64, end: np.int64) -> bytes:
        row_tags = result_tags[start:end]
        return (
            (end - start).tobytes()
            + row_tags.tobytes()
            + statistics[positions[start:end][row_tags == _REPEATED]].tobytes()
        )

    responses = [
        encode_response(*bounds)
        for bounds in pairwise(counts_to_offsets(questions["entries"].to_numpy()))
    ]
    return questions.select(["block", "shard"]).append_column(
        "answers", compress_rows(responses)
    )


def _decode_responses(
    responses: pa.ChunkedArray, singleton_stats: dict[int, tuple[float, float, float]]
) -> np.ndarray:
    """Decode a block's `_encode_responses` output into one row of statistics per requested key; zeros if unseen."""
    rows = [np.frombuffer(row, np.uint8) for row in decompress_rows(responses)]
    tags, repeated = map(
        np.concatenate,
        zip(*(np.split(row[8:], row[:8].view(np.int64)) for row in rows)),
    )
    stats_by_tag = np.array(
        [
            singleton_stats.get(tag, (0, 0, 0))
            for tag in range(max(singleton_stats) + 1)
        ],
        np.float32,
    )
    statistics = stats_by_tag.take(tags, axis=0)
    statistics[tags == _REPEATED] = repeated.view(np.float32).reshape(
        -1, len(_STATISTIC_COLUMNS)
    )
    return statistics
