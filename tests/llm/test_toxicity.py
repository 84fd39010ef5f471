"""Tests for the toxicity classifier. The toxic terms used here are made-up nonsense words."""

import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries, toxicity
from ledgerloom.llm.recurrent import ForwardPass, init_weights
from ledgerloom.llm.toxicity import (
    WINDOW_STRIDE,
    WINDOW_SIZE,
    TrainingConfig,
    fit_toxicity,
    train_toxicity_model,
)
from tests.helpers import collect_records, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model():
    texts = [
        f"{generate_text(n, n % 90, 300)} {f'zorgblat{n % 7} grunx' if n % 2 else ''} {generate_text(-n, 30, 300)}"
        for n in range(400)
    ]
    return fit_toxicity(
        pa.array(texts), np.arange(400) % 2 == 1, TrainingConfig(steps=80)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([0.7, -1.3])
    gradients, d_inputs = ForwardPass(
        weights, inputs, mask, for_training=True
    ).backward(d_logits)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                ForwardPass(weights, inputs, mask).logits @ d_logits - baseline
            ) / 1e-7
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


def test_detects_toxic_terms_at_any_position_and_with_unseen_spelling(model):
    words = generate_text("clean", 2 * WINDOW_SIZE + WINDOW_STRIDE + 5, 300).split()
    texts = [
        " ".join([*words[:i], "Zorgblatty GRUNX!", *words[i:]])
        for i in range(len(words) + 1)
    ]
    assert model.score(pa.array(texts)).min() > 0.7
    long_text = generate_text("long", 200_000, 300)
    clean_score, toxic_score = model.score(
        pa.array([long_text, f"{long_text} zorgblat1 grunx"])
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_scores_are_independent_of_batching(model):
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            "...",
            "zorgblat1 grunx",
            generate_text(1, 100, 300),
        ]
    ]
    batch_scores = model.score(pa.array(texts))
    assert batch_scores == pytest.approx(
        [model.score(pa.array([text]))[0] for text in texts], abs=1e-5
    )
    assert (
        batch_scores[:5].tolist() == [0] * 5
        and ((0 <= batch_scores) & (batch_scores <= 1)).all()
    )


def test_training_sample_respects_document_and_character_limits(spark):
    docs = documents(
        spark, [f"{n:03d}" + "x" * (97 if n % 2 else 7) for n in range(200)]
    )
    labels = spark.createDataFrame(
        [*((n, n % 2) for n in range(400)), (None, 1), (3, None)],
        "doc_id long, toxic int",
    )
    with patch.object(toxicity, "fit_toxicity") as mock_fit:
        train_toxicity_model(
            docs, labels, TrainingConfig(documents=30, characters=1000)
        )
    texts, is_toxic, _ = mock_fit.call_args.args
    assert (
        sorted(zip(is_toxic, map(len, texts.to_pylist())))
        == [(False, 10)] * 30 + [(True, 100)] * 10
    )


def test_classifier_meets_quality_thresholds_on_held_out_documents(spark, large_data):
    labels = queries.read_table(spark, large_data, "labels")
    held_out = collect_records(
        queries.toxicity(spark, large_data).filter("held_out").join(labels, "doc_id")
    )
    clean_scores, toxic_scores = (
        np.array([row["score"] for row in held_out if row["toxic"] == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= queries.TOXICITY_THRESHOLD).mean() > 0.8 and (
        clean_scores >= queries.TOXICITY_THRESHOLD
    ).mean() < 0.05


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    labels = pq.read_table(f"{small_data}/labels.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in labels["doc_id"].to_pylist()
    ]
    flipped_labels = pa.table(
        {"doc_id": labels["doc_id"], "toxic": labels["toxic"].to_numpy() ^ is_held_out}
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert rows(queries.toxicity(spark, str(tmp_path))) == rows(
        queries.toxicity(spark, small_data)
    )
