"""Vectorised word tokenisation and hashing on flat arrays, avoiding per-word Python loops in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 4 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def to_string_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert a column to a contiguous string array, replacing nulls with empty strings."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.cast(pa.string()).fill_null("")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`, not counting each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(run_start_mask(end_offsets // max_bytes))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + count - 1` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values` with lengths `counts`. Empty segments sum to 0."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values, so every output bit depends on all input bits."""
    # Shifts and multipliers are from the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their zero-based offsets, including the end offset."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    data, offsets = get_utf8_buffers(strings)
    return _hash_byte_spans(data, offsets[:-1], np.diff(offsets).astype(np.int64))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, matching `hash_strings`, and the word count of each text."""
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise(texts, "", " "))
    ends = np.flatnonzero((data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09))
    lengths = np.diff(ends, prepend=-1) - 1
    ends = ends[lengths > 0]
    lengths = lengths[lengths > 0]
    return _hash_byte_spans(data, ends - lengths, lengths), np.diff(
        np.searchsorted(ends, offsets)
    )


def _hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans by mixing each 8-byte block with the remaining length and summing the results."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, extra_blocks)
    hashes[long_spans] += segment_sums(
        hash_blocks(
            starts[long_spans].repeat(extra_blocks) + offsets,
            lengths[long_spans].repeat(extra_blocks) - offsets,
        ),
        extra_blocks,
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `width` consecutive hashes."""
    ngram_hashes = hashes
    for step in range(1, width):
        ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[step:]
    return ngram_hashes


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, in order, dictionary-encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        counts = segment_sums(
            is_word.astype(np.int64), token_lists.value_lengths().to_numpy()
        )
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], counts)
