import math
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from ledgerloom.llm import kneser_ney, queries
from ledgerloom.llm.kneser_ney import (
    estimate_discounts,
    compute_perplexities,
    train_model,
    with_language_threshold,
)
from ledgerloom.llm.shards import TextBlocks
from ledgerloom.scratch import stored
from tests.helpers import collect_records, rows
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, split_words

END_TOKEN = None


class ReferenceKneserNeyModel:
    """In-memory reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(order)
        )
        adjusted_counts = Counter(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
        adjusted_counts.update(
            {ngram: count for ngram, count in raw_counts.items() if len(ngram) == order}
        )
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in adjusted_counts.items()
        )
        self.kept = defaultdict(dict)
        self.total = Counter()
        for ngram, count in adjusted_counts.items():
            discounts = estimate_discounts(
                *(counts_of_counts[len(ngram), frequency] for frequency in (1, 2, 3, 4))
            )
            self.total[ngram[:-1]] += count
            self.kept[ngram[:-1]][ngram[-1]] = count - discounts[min(count, 3) - 1]
        self.reserved = {
            context: total - sum(self.kept[context].values())
            for context, total in self.total.items()
        }

    def ngrams(self, text):
        tokens = (
            [END_TOKEN] * (self.order - 1)
            + split_words((text or "").lower())
            + [END_TOKEN]
        )
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.kept[()]) + 1)
        )
        if context not in self.total:
            return lower_order_prob
        return (
            self.kept[context].get(word, 0) + self.reserved[context] * lower_order_prob
        ) / self.total[context]

    def perplexity(self, text):
        return math.exp(
            -np.mean(
                [
                    math.log(self.probability(ngram[:-1], ngram[-1]))
                    for ngram in self.ngrams(text)
                ]
            )
        )


def generate_zipf_texts(seed, count):
    rng = np.random.default_rng(seed)
    return [
        " ".join(f"W{rank}" for rank in rng.zipf(1.4, rng.integers(40)))
        for _ in range(count)
    ]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(10, 1, 50, 1)
        == (0.5, 1.0, 1.5)
    )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceKneserNeyModel(generate_zipf_texts(1, 200), 3)
    for context in [
        (END_TOKEN, END_TOKEN),
        ("w1", "w1"),
        ("w9", "w2"),
        ("unseen", "w1"),
        ("w1", "unseen"),
    ]:
        assert sum(
            model.probability(context, word) for word in [*model.kept[()], "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexities_match_reference_model(spark, small_blocks, order):
    train_texts = [*generate_zipf_texts(1, 200), None, "", "É é"]
    texts = [
        *generate_zipf_texts(2, 300),
        *train_texts[:20],
        None,
        " ",
        "é É unseen",
        " ".join(generate_zipf_texts(3, 100)),
    ]
    model = train_model(documents(spark, train_texts), order, waves=2)
    scores = collect_by_doc_id(
        compute_perplexities(documents(spark, texts), model, waves=2)
    )
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert [scores[doc_id]["n_words"] for doc_id in range(len(texts))] == [
        len(split_words(text)) for text in texts
    ]
    expected = pytest.approx(list(map(reference.perplexity, texts)), rel=1e-5)
    assert [scores[doc_id]["perplexity"] for doc_id in range(len(texts))] == expected


@pytest.mark.parametrize(("order", "empty_texts"), [(2, 0), (3, 1)])
def test_singleton_ngrams_keep_discounted_count(spark, order, empty_texts):
    train_texts = ["a b c d e", *[""] * empty_texts]
    texts = ["a b c d e", "e d c b a", "a b e", ""]
    model = train_model(documents(spark, train_texts), order)
    reference = ReferenceKneserNeyModel(train_texts, order)
    scores = collect_by_doc_id(compute_perplexities(documents(spark, texts), model))
    actual = [scores[doc_id]["perplexity"] for doc_id in range(len(texts))]
    assert 2 * actual[0] < actual[1]
    assert actual == pytest.approx(list(map(reference.perplexity, texts)), rel=1e-5)


def test_relay_routing_preserves_perplexities(spark, relays):
    train_texts = [*generate_zipf_texts(1, 400), None]
    texts = [*generate_zipf_texts(2, 600), None, " "]
    model = train_model(documents(spark, train_texts), waves=1)
    reference = ReferenceKneserNeyModel(train_texts, 3)
    scores = collect_by_doc_id(
        compute_perplexities(documents(spark, texts), model, waves=1)
    )
    expected = pytest.approx(list(map(reference.perplexity, texts)), rel=1e-5)
    assert [scores[doc_id]["perplexity"] for doc_id in range(len(texts))] == expected


@pytest.mark.parametrize("order", [3, 4])
def test_row_order_may_differ_between_lookup_and_scoring(spark, monkeypatch, order):
    original_consult = TextBlocks.consult
    train_texts = ["a b c d", "a b e d", "c d", ""]

    def consult_reversed(blocks, shards, key_fn, score_fn, columns):
        return original_consult(
            blocks, shards, lambda texts: key_fn(texts[::-1]), score_fn, columns
        )

    monkeypatch.setattr(TextBlocks, "consult", consult_reversed)
    model = train_model(documents(spark, train_texts), order)
    reference = ReferenceKneserNeyModel(train_texts, order)
    for texts in (["a b", "c d", "e d"], ["a b", None, "e", "c d"]):
        scores = collect_by_doc_id(compute_perplexities(documents(spark, texts), model))
        expected = pytest.approx(list(map(reference.perplexity, texts)), rel=1e-5)
        assert [
            scores[doc_id]["perplexity"] for doc_id in range(len(texts))
        ] == expected


@pytest.mark.parametrize("count", [0, 1, 1024, 5000])
def test_sort_and_rank_distinguish_keys_differing_only_in_low_bits(count):
    rng = np.random.default_rng(count)
    keys = rng.choice(np.array([0, 2**63, 2**64 - 64], np.uint64), count)
    keys += rng.integers(64, size=count, dtype=np.uint64)
    sorted_keys, indices = kneser_ney._sort_with_indices(keys)
    assert sorted_keys.tolist() == sorted(keys.tolist())
    assert indices.tolist() == np.argsort(keys, stable=True).tolist()
    assert (
        kneser_ney._dense_rank(keys).tolist()
        == np.unique(keys, return_inverse=True)[1].tolist()
    )


def test_stored_model_is_smaller_than_uncompressed_keys(spark):
    word_ids = np.random.default_rng(1).integers(2000, size=(100, 2000))
    train_texts = [" ".join(map(str, row)) for row in word_ids]
    model = train_model(documents(spark, train_texts))
    reference = ReferenceKneserNeyModel(train_texts[:1], 3)
    ngrams = {
        ngram[start:]
        for text in train_texts
        for ngram in reference.ngrams(text)
        for start in range(3)
    }
    assert model.size == len(ngrams | {(END_TOKEN, END_TOKEN)})
    assert (
        sum(
            Path(urlparse(file).path).stat().st_size for file in model.rows.inputFiles()
        )
        < 7 * model.size
    )


def test_scoring_does_not_shuffle_model(spark, small_blocks, monkeypatch, capsys):
    train_texts = generate_zipf_texts(1, 400)
    texts = [*train_texts[:50], *generate_zipf_texts(2, 100)]
    model = train_model(documents(spark, train_texts), waves=2)
    reference = ReferenceKneserNeyModel(train_texts, 3)
    monkeypatch.setattr(kneser_ney, "stored", lambda df: df.explain() or stored(df))
    scores = collect_by_doc_id(
        compute_perplexities(documents(spark, texts), model, waves=1)
    )
    assert capsys.readouterr().out.count("Exchange hashpartitioning(shard") == 1
    expected = pytest.approx(list(map(reference.perplexity, texts)), rel=1e-5)
    assert [scores[doc_id]["perplexity"] for doc_id in range(len(texts))] == expected


def test_waves_cover_every_row_exactly_once(spark, small_blocks):
    ids = [None, None, -(2**63), *range(50), *[50] * 100, 2**63 - 1]
    docs = documents(
        spark, [{"doc_id": doc_id, "text": "x" * 500} for doc_id in ids]
    ).select("doc_id", "text")
    waves = TextBlocks.in_waves(docs, 8)
    assert len(waves) > 2
    assert sorted(
        row for wave in waves for row in map(str, rows(wave.rows, "doc_id"))
    ) == sorted(map(str, zip(ids)))


def test_long_text_is_scored_without_truncation(spark):
    train_texts = generate_zipf_texts(1, 50)
    prefix = "w1 " * 200_000
    texts = [prefix, prefix + generate_text(1, 1000)]
    scores = collect_by_doc_id(
        compute_perplexities(
            documents(spark, texts), train_model(documents(spark, train_texts))
        )
    )
    assert scores[1]["perplexity"] == pytest.approx(
        ReferenceKneserNeyModel(train_texts, 3).perplexity(texts[1]), rel=1e-5
    )
    assert scores[1]["perplexity"] > 1.01 * scores[0]["perplexity"]


def test_threshold_is_computed_per_language(spark):
    perplexities_by_lang = {
        "en": [*range(1, 11)],
        "de": [100, 200, 200, 200, 900],
        None: [7, 8],
    }
    scores = [
        (lang, 5, float(value))
        for lang, values in perplexities_by_lang.items()
        for value in values
    ]
    scores += [("en", 0, 1.0), ("fr", 0, 1.0)]
    records = collect_records(
        with_language_threshold(
            spark.createDataFrame(scores, ["lang", "n_words", "perplexity"]), 0.5
        )
    )
    kept_by_lang = {
        lang: sorted(
            row["perplexity"] for row in records if row["lang"] == lang and row["kept"]
        )
        for lang in perplexities_by_lang
    }
    assert kept_by_lang == {
        "en": [1, 2, 3, 4, 5],
        "de": [100, 200, 200, 200],
        None: [7],
    }
    assert [row["kept"] for row in records if not row["n_words"]] == [False, False]


def test_filter_separates_held_out_documents_by_quality(spark, large_data):
    docs, labels = (
        queries.read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    model = train_model(
        docs.join(labels.filter("quality = 1 and doc_id % 2 = 0"), "doc_id")
    )
    held_out_df = with_language_threshold(compute_perplexities(docs, model)).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    retention_by_quality = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_quality[1] > 0.95 and retention_by_quality[0] < 0.6
