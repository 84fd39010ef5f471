"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.jaccard_join import SimilarityConfig, find_similarity_components
from ledgerloom.llm.kneser_ney import (
    compute_perplexities,
    train_model,
    with_language_threshold,
)
from ledgerloom.llm.line_dedup import dedup_lines
from ledgerloom.llm.mixing import assign_cyclic_weights, build_mix_plan
from ledgerloom.llm.packing import pack_pieces, tokenize_into_pieces
from ledgerloom.llm.quality_rules import METRIC_COLUMNS, evaluate_quality_rules
from ledgerloom.llm.secret_scan import BASE_RULES, SecretLedger
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerloom.llm.vector_search import quantize_vectors, find_top_k_matches
from ledgerloom.llm.vocabularies import resolve_tokenizer_path
from ledgerloom.operators.rows import broadcast_if_small
from ledgerloom.scratch import stored
from ledgerloom.session import new_scratch_path
from ledgerloom.storage.commits import escape_glob

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise `docs` into pieces and add an `ids_crc32` checksum of each piece's token IDs."""
    pieces_df = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and `kept` flag."""
    results_df = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    n_removed_lines = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return results_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_words",
        n_removed_lines,
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence ID and offset."""
    pieces_df = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Scan each document for credentials. Starts from an empty ledger if `ledger_path` is not given."""
    ledger = SecretLedger(
        spark, ledger_path or new_scratch_path(spark, "secret-ledger")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding."""
    vectors_df = stored(
        quantize_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    )
    return find_top_k_matches(vectors_df.filter("id % 50 = 0"), vectors_df, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = build_mix_plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    docs = read_table(spark, data_dir, "documents")
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(docs, model_path).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scores_df = score_toxicity(
        docs, train_toxicity_model(docs, labels_df.filter(~is_held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document lines, removing those within edit distance 1 of an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("row.*", "n_exact", "n_near")


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter result, using a model trained on all documents labelled good."""
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    good_doc_ids_df = broadcast_if_small(
        labels_df.filter("quality = 1").select("doc_id")
    )
    model = train_model(
        docs.select("doc_id", "text").join(good_doc_ids_df, "doc_id", "left_semi")
    )
    return with_language_threshold(compute_perplexities(docs, model))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, at 85% Jaccard similarity over 4-word shingles."""
    components_df = find_similarity_components(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=4, percent=85)
    )
    return components_df.select("doc_id", "n_shingles", "component_id")
