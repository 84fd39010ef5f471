"""Find missing mapping table entries, propagate labels, and prioritize unlabelled merchants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.bank.reports import LABEL_COLUMNS, filter_reportable_operations
from ledgerloom.bank.rules import BankRules
from ledgerloom.conventions import HOME_CURRENCY
from ledgerloom.functions.numbers import safe_divide, sum_or_zero
from ledgerloom.functions.text import plain_form
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.operators.scans import PrefixScan
from ledgerloom.schemas import BANK_MAPPING, MERCHANT_KEY, TOTAL_TYPE
from ledgerloom.session import reliable_checkpoint


def build_missing_entries(
    facts_df: DataFrame, mapping_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return an unlabelled entry for each distinct fact key missing from the mapping. Keys with nulls are skipped."""
    missing_keys_df = (
        facts_df.select(*key_cols)
        .dropna()
        .distinct()
        .join(mapping_df, list(key_cols), "left_anti")
    )
    return missing_keys_df.to(mapping_df.schema.toNullable())


def new_merchants(operations_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return an unlabelled entry for each (category, description) in the operations that is not in the mapping."""
    return build_missing_entries(operations_df, mapping_df, MERCHANT_KEY)


def find_new_products(receipt_lines_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Return an unlabelled entry for each product name on the receipts that is not in the mapping."""
    return build_missing_entries(receipt_lines_df, mapping_df, ["product_name"])


def with_insert_order(entries_df: DataFrame) -> DataFrame:
    """Add a 1-based `insert_order`, sorting product names in byte order so that similar names are adjacent."""
    return (
        PrefixScan.over(entries_df, [], ["product_name"])
        .sums(insert_order=F.lit(1))
        .result()
    )


def propagate_merchant_labels(mapping_df: DataFrame) -> DataFrame:
    """Fill unlabelled merchant entries from approved ones whose key differs only in description case or spacing.

    `donor_description` identifies the source entry. If several match, the smallest description is used.
    """
    category, category_group = (F.col(name) for name in LABEL_COLUMNS)
    join_keys = ["category", "plain_description"]
    normalized_df = mapping_df.withColumn(
        "plain_description", plain_form("description")
    )
    approved_labels_df = (
        normalized_df.filter(
            F.col("approved") & category.isNotNull() & category_group.isNotNull()
        )
        .groupBy(*join_keys)
        .agg(F.min(F.struct("description", *LABEL_COLUMNS)).alias("donor"))
    )
    joined_df = null_safe_join(normalized_df, approved_labels_df, join_keys, "left")
    joined_df = joined_df.withColumn(
        "donor", F.when(category.isNull() & category_group.isNull(), F.col("donor"))
    )
    filled_df = joined_df.withColumns(
        {name: F.coalesce(name, f"donor.{name}") for name in LABEL_COLUMNS}
    )
    return filled_df.select(
        *BANK_MAPPING, F.col("donor.description").alias("donor_description")
    )


def rank_unlabelled_merchants(
    operations_df: DataFrame, mapping_df: DataFrame, rules: BankRules
) -> DataFrame:
    """Rank unlabelled merchants by the rouble amount that their missing label excludes from both reports.

    `covered_share` is the cumulative share of the total excluded amount, up to and including each row.
    """
    abs_amount_rub = F.when(
        F.col("payment_currency") == HOME_CURRENCY, F.abs("payment_amount")
    )
    lookup_df = mapping_df.select(
        *MERCHANT_KEY, "custom_category_group", F.lit(True).alias("in_dictionary")
    )
    unlabelled_df = null_safe_join(
        filter_reportable_operations(operations_df, rules),
        lookup_df,
        MERCHANT_KEY,
        "left",
    ).filter(F.col("custom_category_group").isNull())
    backlog_df = reliable_checkpoint(
        unlabelled_df.groupBy(
            *MERCHANT_KEY, F.col("in_dictionary").isNotNull().alias("in_dictionary")
        ).agg(
            F.count("*").alias("operation_count"),
            F.count_distinct("account_id").alias("account_count"),
            sum_or_zero(abs_amount_rub).cast(TOTAL_TYPE).alias("hidden_rub"),
        )
    )
    ranking_scan = PrefixScan.over(
        backlog_df, [], [F.desc("hidden_rub"), *MERCHANT_KEY]
    ).sums(backlog_rank=F.lit(1), covered=F.col("hidden_rub"))
    total_excluded_rub = backlog_df.agg(F.sum("hidden_rub")).scalar()
    return (
        ranking_scan.result()
        .withColumn("covered_share", safe_divide(F.col("covered"), total_excluded_rub))
        .drop("covered")
    )
