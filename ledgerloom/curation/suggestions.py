"""Label suggestions for unlabelled mapping entries. Suggestions are never written to the mapping tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import code_point_sum, plain_form, words
from ledgerloom.operators.naive_bayes import classify
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.operators.similarity import find_similar_texts
from ledgerloom.schemas import MERCHANT_KEY
from ledgerloom.session import reliable_checkpoint, ensure_min_partitions

# Hold out one in N labelled entries as a test set for measuring accuracy.
HOLD_OUT_ONE_IN = 5

# Russian words are inflected; a prefix of this length usually covers the stem.
STEM_LENGTH = 5


def _word_tokens() -> Column:
    """Build tokens from `words`. The first word indicates the item type, so it and its stem are added as extra tokens."""
    first_word = F.get("words", 0)
    first_word_tokens = F.array(
        F.concat(F.lit("head:"), first_word),
        F.concat(F.lit("stem:"), first_word.substr(1, STEM_LENGTH)),
    )
    return F.array_union("words", F.array_compact(first_word_tokens))


def _suggest_categories(
    mapping: DataFrame, key_cols: Sequence[str], text_col: str, tokens: Column
) -> DataFrame:
    data_split = (
        F.when(F.col("custom_category").isNull(), "unlabelled")
        .when(code_point_sum(text_col) % HOLD_OUT_ONE_IN == 0, "test")
        .otherwise("train")
    )
    tokenized_df = ensure_min_partitions(mapping).withColumn("words", words(text_col))
    features_df = reliable_checkpoint(
        tokenized_df.select(
            *key_cols,
            "custom_category",
            data_split.alias("data_split"),
            tokens.alias("tokens"),
        )
    )
    train_df = features_df.filter(F.col("data_split") == "train").select(
        "tokens", F.col("custom_category").alias("label")
    )
    return (
        classify(train_df, features_df, key_cols)
        .withColumnRenamed("prediction", "suggested_category")
        .drop("tokens")
    )


def bank_label_suggestions(mapping: DataFrame) -> DataFrame:
    """Predict a `suggested_category` for every merchant entry from its bank category and description."""
    tokens = F.array_append(_word_tokens(), F.concat(F.lit("category:"), "category"))
    return _suggest_categories(mapping, MERCHANT_KEY, "description", tokens)


def product_label_suggestions(mapping: DataFrame) -> DataFrame:
    """Predict a `suggested_category` for every product entry from its name."""
    return _suggest_categories(
        mapping, ["product_name"], "product_name", _word_tokens()
    )


def compute_suggestion_accuracy(suggestions_df: DataFrame) -> DataFrame:
    """Return one row with the test set size and the prediction accuracy on it."""
    is_correct = F.col("suggested_category").eqNullSafe(F.col("custom_category"))
    test_df = suggestions_df.filter(F.col("data_split") == "test")
    return test_df.agg(
        F.count("*").alias("test_count"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def find_similar_products(mapping: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Match each unlabelled product name to labelled names by trigram similarity."""
    is_unlabelled = F.col("custom_category").isNull()
    normalized_name = plain_form("product_name")
    unlabelled_df = mapping.filter(is_unlabelled).select(
        "product_name", normalized_name.alias("left_text")
    )
    labelled_df = mapping.filter(~is_unlabelled).select(
        F.col("product_name").alias("labelled_name"),
        "custom_category",
        normalized_name.alias("right_text"),
    )
    pairs_df = find_similar_texts(
        unlabelled_df.select("left_text"), labelled_df.select("right_text"), threshold
    )
    matches_df = null_safe_join(
        null_safe_join(pairs_df, unlabelled_df, ["left_text"]),
        labelled_df,
        ["right_text"],
    )
    return matches_df.select(
        "product_name", "labelled_name", "custom_category", "similarity"
    )
