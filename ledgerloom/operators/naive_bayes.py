"""Multinomial naive Bayes with the model stored as a DataFrame, so it scales to any vocabulary size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import broadcast_if_small, null_safe_join
from ledgerloom.session import reliable_checkpoint

SMOOTHING = 0.5


def _to_decimal(log_weight: Column) -> Column:
    """Cast a log weight to decimal, so sums are order-independent and ties break deterministically."""
    return log_weight.cast("decimal(12,8)")


def classify(train: DataFrame, entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `prediction` and `confidence` columns to `entries`, which must be unique by `key`.

    Both inputs have an array of distinct `tokens`; `train` also has a `label`. An entry is scored
    only against labels it shares a token with, and the confidence is the top label's posterior
    among those. Entries with no known tokens fall back to the most common label, with confidence 0.
    """
    token_counts = (
        train.select("label", F.explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
    )
    label_stats = train.groupBy("label").agg(
        F.count("*").alias("examples"), F.sum(F.size("tokens")).alias("mass")
    )
    vocab_size = token_counts.agg(F.count_distinct("token")).scalar()

    # Each label's baseline score treats all tokens as unseen; tokens seen with the label add a log-likelihood term.
    token_weights = token_counts.select(
        "token",
        "label",
        _to_decimal(F.log1p(F.col("count") / SMOOTHING)).alias("evidence"),
    )
    baselines = label_stats.select(
        "label",
        _to_decimal(F.log("examples")).alias("prior"),
        _to_decimal(-F.log(F.col("mass") / SMOOTHING + vocab_size)).alias("unseen"),
    )
    tokens = entries.select(
        *key, F.size("tokens").alias("length"), F.explode("tokens").alias("token")
    )
    model = reliable_checkpoint(null_safe_join(token_weights, baselines, ["label"]))
    matched = null_safe_join(tokens, broadcast_if_small(model), ["token"])
    score = F.max(F.col("prior") + F.col("length") * F.col("unseen")) + F.sum(
        "evidence"
    )
    scores = matched.groupBy(*key, "label").agg(score.cast("double").alias("score"))

    ranked = scores.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("score", "label")), asc=False).alias(
            "ranked"
        )
    )
    best = F.col("ranked")[0]
    softmax_denominator = F.aggregate(
        "ranked", F.lit(0.0), lambda acc, x: acc + F.exp(x["score"] - best["score"])
    )
    predictions = ranked.select(
        *key,
        best["label"].alias("prediction"),
        (1 / softmax_denominator).alias("confidence"),
    )

    most_common_label = label_stats.agg(
        F.max(F.struct("examples", "label"))["label"]
    ).scalar()
    predicted = entries.join(predictions, list(key), "left")
    predicted = predicted.withColumn(
        "prediction", F.coalesce("prediction", most_common_label)
    )
    confidence = F.when(
        F.col("prediction").isNotNull(), F.coalesce("confidence", F.lit(0.0))
    )
    return predicted.withColumn("confidence", confidence)
