"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling.

Each word is represented by its word embedding and the pooled embeddings of its character n-grams, which also cover
spellings not seen in training. The network scores overlapping windows of a text, and the text gets the maximum window
score, so toxic content counts equally wherever it appears.

Labels are per document, so training also uses the highest-scoring window of each example. Training runs on the driver
on a bounded sample; scoring runs on the executors without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import compute_text_metrics
from ledgerloom.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from ledgerloom.llm.words import (
    EncodedWords,
    to_string_array,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    hash_strings,
)
from ledgerloom.operators.rows import union_all
from ledgerloom.scratch import ScratchDir

WINDOW_SIZE = 64
WINDOW_STRIDE = 48

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»¡¿“”„‘’…"
_NGRAM_BYTES = 4
_STANDARD_ERRORS = 4
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    For each label, training uses a seeded sample of at most `documents` full texts and `characters` characters in
    total. A word or character n-gram gets an embedding if it occurs in at least `min_documents` sampled texts.
    """

    documents: int = 1500
    characters: int = 6_000_000
    min_documents: int = 2
    embedding_size: int = 8
    hidden_size: int = 12
    steps: int = 250
    batch_per_label: int = 12
    rate: float = 0.02
    embedding_rate: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class Embedding:
    """An embedding table with one vector per sorted key, plus a final zero vector for out-of-vocabulary keys."""

    keys: np.ndarray
    vectors: np.ndarray

    def rows(self, keys: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(keys, pa.array(self.keys)).fill_null(len(self.keys)).to_numpy()
        )


class _EncodedBatch:
    """A batch of texts encoded for the network: word windows, and the keys of each distinct word and its n-grams."""

    def __init__(self, texts: pa.Array) -> None:
        words = EncodedWords.of(texts)
        normalised = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary), _PUNCTUATION
        ).dictionary_encode()
        self.codes = normalised.indices.to_numpy()[words.codes]
        self.bounds = counts_to_offsets(words.counts)
        self.word_keys = hash_strings(normalised.dictionary)

        padded_words = pc.binary_join_element_wise(" ", normalised.dictionary, " ", "")
        lengths = pc.binary_length(padded_words).to_numpy()
        content = padded_words.buffers()[2].to_pybytes() + bytes(_NGRAM_BYTES)
        self.gram_counts = np.maximum(lengths - _NGRAM_BYTES + 1, 0)
        self.gram_starts = counts_to_offsets(self.gram_counts)[:-1]
        grams = np.ndarray(len(content) - _NGRAM_BYTES, "<u4", content, strides=(1,))
        self.gram_keys = grams[
            concat_ranges(counts_to_offsets(lengths)[:-1], self.gram_counts)
        ]

        self.window_counts = np.where(
            words.counts > 0,
            1 - np.minimum(WINDOW_SIZE - words.counts, 0) // WINDOW_STRIDE,
            0,
        )
        text_idx = np.repeat(np.arange(len(texts)), self.window_counts)
        self._ends = self.bounds[text_idx + 1]
        last_start = np.maximum(words.counts[text_idx] - WINDOW_SIZE, 0)
        self._starts = self.bounds[text_idx] + np.minimum(
            WINDOW_STRIDE * concat_ranges(0, self.window_counts), last_start
        )

    def grams_of(self, words: np.ndarray) -> np.ndarray:
        """Return the indices into `gram_keys` of the given words' n-grams."""
        return concat_ranges(self.gram_starts[words], self.gram_counts[words])

    def windows(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word code at each time step of the given windows, and a mask that is False for padding."""
        positions = self._starts[indices] + np.arange(WINDOW_SIZE)[:, None]
        return (
            self.codes[np.minimum(positions, self._ends[indices] - 1)],
            positions < self._ends[indices],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier whose size is bounded by the size of the training sample."""

    words: Embedding
    grams: Embedding
    network: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        encoded = _EncodedBatch(texts)
        word_rows = self.words.rows(encoded.word_keys)
        gram_rows = self.grams.rows(encoded.gram_keys)
        vectors = self.inputs(word_rows, gram_rows, encoded.gram_counts)
        logits = np.empty(encoded.window_counts.sum())
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            chunk = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[chunk] = self.run(vectors, *encoded.windows(chunk)).logits
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            np.repeat(np.arange(len(texts)), encoded.window_counts),
            sigmoid(logits),
        )
        return scores

    def inputs(
        self, word_rows: np.ndarray, gram_rows: np.ndarray, gram_counts: np.ndarray
    ) -> np.ndarray:
        """Build each distinct word's input vector from its word embedding and pooled n-gram embeddings."""
        pooled_grams = segment_sums(
            self.grams.vectors.take(gram_rows, axis=0), gram_counts
        ) * _ngram_scale(gram_counts)
        return np.hstack([self.words.vectors.take(word_rows, axis=0), pooled_grams])

    def run(
        self,
        vectors: np.ndarray,
        codes: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ) -> ForwardPass:
        inputs = vectors.take(codes, axis=0)
        inputs[~mask] = 0
        return ForwardPass(
            self.network,
            np.ascontiguousarray(inputs.swapaxes(1, 2)),
            mask,
            for_training,
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Null labels and ids are ignored, and an id with both labels is treated as toxic. Identical texts are deduplicated.
    With no training examples, every text containing a word scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    hashed_labels = matched_labels.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id")
    )

    def limit_per_label(rows: DataFrame, *order_by: str) -> list[DataFrame]:
        return [
            rows.filter(F.col("toxic") == label)
            .orderBy(*order_by)
            .limit(config.documents)
            for label in (0, 1)
        ]

    with ScratchDir(docs.sparkSession) as scratch:
        sampled_labels = F.broadcast(union_all(limit_per_label(hashed_labels, "draw")))
        texts = (
            docs.select("doc_id", "text")
            .filter(F.length("text") <= config.characters)
            .join(sampled_labels, "doc_id")
        )
        examples = texts.groupBy("toxic", "text").agg(F.min("draw").alias("draw"))
        examples = scratch.store(
            examples.selectExpr(
                "*", "length(text) as length", "xxhash64(toxic, text) as example"
            )
        )
        selected_ids = []
        for label_examples in limit_per_label(examples.drop("text"), "draw", "example"):
            sizes = label_examples.toArrow()
            selected_ids += (
                sizes["example"]
                .filter(np.cumsum(sizes["length"].to_numpy()) <= config.characters)
                .to_pylist()
            )
        sample = examples.filter(
            F.array_contains(F.lit(np.array(selected_ids, np.int64)), F.col("example"))
        ).toArrow()
    sample = sample.sort_by("example")
    return fit_toxicity(
        to_string_array(sample["text"]), sample["toxic"].to_numpy() == 1, config
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for each row of `docs`. The score depends only on that row's full text."""
    return compute_text_metrics(
        docs.select("doc_id", "text"),
        lambda texts: {"score": model.score(texts)},
        "score double",
    )


def fit_toxicity(
    texts: pa.Array, toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Train on in-memory examples using class-balanced mini-batches."""
    rng = np.random.default_rng(config.seed)
    encoded = _EncodedBatch(texts)
    example_words = [
        np.unique(encoded.codes[start:end])
        for start, end in zip(encoded.bounds, encoded.bounds[1:])
    ]
    example_grams = [
        np.unique(encoded.gram_keys[encoded.grams_of(words)]) for words in example_words
    ]
    model = ToxicityModel(
        _init_embedding(
            [encoded.word_keys[words] for words in example_words],
            toxic,
            np.uint64,
            config,
        ),
        _init_embedding(example_grams, toxic, np.uint32, config),
        init_weights(2 * config.embedding_size, config.hidden_size, rng),
    )
    word_rows = model.words.rows(encoded.word_keys)
    gram_rows = model.grams.rows(encoded.gram_keys)
    optimisers = {name: Adam(values) for name, values in model.network.items()}
    word_optimiser, gram_optimiser = (
        Adam(embedding.vectors, damping=1e-3)
        for embedding in (model.words, model.grams)
    )
    by_label = [
        np.flatnonzero((toxic == label) & (encoded.window_counts > 0))
        for label in (False, True)
    ]
    by_label = [examples for examples in by_label if len(examples)]

    for step in range(config.steps if by_label else 0):
        batch = np.concatenate(
            [rng.choice(examples, config.batch_per_label) for examples in by_label]
        )
        words = np.unique(np.concatenate([example_words[example] for example in batch]))
        grams = gram_rows[encoded.grams_of(words)]
        gram_counts = encoded.gram_counts[words]
        vectors = model.inputs(word_rows[words], grams, gram_counts)
        codes, mask = _select_max_score_windows(model, encoded, batch, words, vectors)

        forward = model.run(vectors, codes, mask, for_training=True)
        gradients, d_inputs = forward.backward(
            (sigmoid(forward.logits) - toxic[batch]) / len(batch)
        )
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, codes[mask], d_inputs.swapaxes(1, 2)[mask])
        d_words, d_pooled_grams = np.hsplit(d_vectors, 2)
        d_grams = np.repeat(
            d_pooled_grams * _ngram_scale(gram_counts), gram_counts, axis=0
        )

        lr_decay = 1 - step / config.steps
        for name, gradient in gradients.items():
            optimisers[name].step(gradient, config.rate * lr_decay)
        _update_embedding_rows(
            word_optimiser, word_rows[words], d_words, config.embedding_rate * lr_decay
        )
        _update_embedding_rows(
            gram_optimiser, grams, d_grams, config.embedding_rate * lr_decay
        )
    return model


def _ngram_scale(gram_counts: np.ndarray) -> np.ndarray:
    return np.maximum(gram_counts, 1).astype(np.float32)[:, None] ** -0.5


def _init_embedding(
    example_keys: list[np.ndarray],
    toxic: np.ndarray,
    dtype: type,
    config: TrainingConfig,
) -> Embedding:
    """Build an embedding for the keys in `example_keys`, initialising the first component from label counts.

    That component reflects how far the toxic rate of examples containing the key exceeds the base rate, using the
    Wilson interval's lower bound. One word in a thousand may determine a label, and gradient descent alone would need
    a very large number of examples to find it.
    """
    is_toxic = np.repeat(toxic, list(map(len, example_keys)))
    all_keys = np.concatenate([np.empty(0, dtype), *example_keys])
    keys, doc_freq = np.unique(all_keys, return_counts=True)
    toxic_rate = (
        np.bincount(np.searchsorted(keys, all_keys[is_toxic]), minlength=len(keys))
        / doc_freq
    )
    base_rate = max(is_toxic.mean(), toxic.mean()) if len(all_keys) else 0
    z2_over_n = _STANDARD_ERRORS**2 / doc_freq
    lower_bound = (
        toxic_rate
        + z2_over_n / 2
        - np.sqrt(z2_over_n * (toxic_rate * (1 - toxic_rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    is_frequent = doc_freq >= config.min_documents
    vectors = np.zeros(
        (np.count_nonzero(is_frequent) + 1, config.embedding_size), np.float32
    )
    vectors[:-1, 0] = (
        4 * (toxic_rate**2 * np.maximum(lower_bound - base_rate, 0))[is_frequent]
    )
    return Embedding(keys[is_frequent], vectors)


def _select_max_score_windows(
    model: ToxicityModel,
    encoded: _EncodedBatch,
    batch: np.ndarray,
    words: np.ndarray,
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's highest-scoring window as indices into `words`, along with its mask."""
    counts = encoded.window_counts[batch]
    codes, mask = encoded.windows(
        concat_ranges(counts_to_offsets(encoded.window_counts)[batch], counts)
    )
    codes = np.searchsorted(words, codes)
    chunks = [
        slice(start, start + _WINDOW_BATCH_SIZE)
        for start in range(0, counts.sum(), _WINDOW_BATCH_SIZE)
    ]
    logits = np.concatenate(
        [model.run(vectors, codes[:, chunk], mask[:, chunk]).logits for chunk in chunks]
    )
    top_windows = [
        start + logits[start : start + count].argmax()
        for start, count in zip(counts_to_offsets(counts), counts)
    ]
    return codes[:, top_windows], mask[:, top_windows]


def _update_embedding_rows(
    optimiser: Adam, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
) -> None:
    """Update the embedding rows that have a non-zero gradient. The out-of-vocabulary row stays zero."""
    should_update = gradients.any(axis=1) & (rows < len(optimiser.values) - 1)
    distinct_rows, inverse = np.unique(rows[should_update], return_inverse=True)
    summed_gradients = np.zeros((len(distinct_rows), gradients.shape[1]), np.float32)
    np.add.at(summed_gradients, inverse, gradients[should_update])
    optimiser.step(summed_gradients, learning_rate, distinct_rows)
