"""Named curation queries. Each reads its input tables from the warehouse at `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.bank.rules import DEFAULT_RULES, BankRules
from ledgerloom.curation import dictionaries, merchants, suggestions
from ledgerloom.storage import read_tables


def label_backlog(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Rank unlabelled merchants by the amount excluded from the reports."""
    return dictionaries.rank_unlabelled_merchants(
        *read_tables(spark, data_dir, "bank_operations", "bank_mapping"), rules
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unlabelled product names to labelled ones."""
    return suggestions.find_similar_products(
        *read_tables(spark, data_dir, "product_mapping")
    )


def merchant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each merchant's branches, abbreviations and spellings, and suggest shared labels."""
    return merchants.resolve_merchant_names(
        *read_tables(spark, data_dir, "bank_operations", "bank_mapping")
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapping entries whose category differs from their merchant's majority category."""
    return merchants.find_label_conflicts(merchant_name_resolution(spark, data_dir))
