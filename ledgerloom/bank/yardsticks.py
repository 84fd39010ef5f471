"""Statistics across all accounts. Each uses a mergeable aggregate, so skewed categories stay cheap to process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.bank.rules import filter_debits
from ledgerloom.functions.dates import month_start
from ledgerloom.schemas import MERCHANT_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most 1 / 5,000 of the group size.
QUANTILE_ACCURACY = 5_000

# Theta sketches are exact up to 2**14 distinct values, with a standard error of 0.8% beyond that.
SKETCH_SIZE_BITS = 14


def compute_spending_quantiles(operations: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 payment amounts per category, currency and month."""
    grouped_debits = filter_debits(operations).groupBy(
        "category",
        "payment_currency",
        month_start("operation_time").alias("month_start"),
    )
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return grouped_debits.agg(
        F.count("*").alias("debit_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_category_reach(operations: DataFrame) -> DataFrame:
    """Estimate distinct accounts and merchants per category, both monthly and overall (null `month_start`).

    The monthly sketches are merged into the overall one, so the operations are scanned once. A theta
    sketch depends only on the set of values, not on their order or on duplicates.
    """

    def build_sketch(col_name: str) -> Column:
        return F.theta_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), SKETCH_SIZE_BITS
        )

    def estimate_distinct(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_SIZE_BITS))

    monthly_sketches = (
        filter_debits(operations, "operation_time")
        .groupBy("category", month_start("operation_time").alias("month"))
        .agg(
            F.count("*").alias("debits"),
            build_sketch("account_id").alias("accounts"),
            build_sketch("description").alias("merchants"),
        )
    )
    period_sketches = monthly_sketches.withColumn(
        "month_start", F.explode(F.array("month", F.lit(None)))
    )
    return period_sketches.groupBy("category", "month_start").agg(
        F.sum("debits").alias("debit_count"),
        estimate_distinct("accounts").alias("account_estimate"),
        estimate_distinct("merchants").alias("merchant_estimate"),
    )


def heavy_merchants(
    operations: DataFrame, inverse_min_support: int = 1_000
) -> DataFrame:
    """Return merchants that account for at least 1 / `inverse_min_support` of operations, with exact counts.

    Operations with a null description are ignored.
    """
    valid_operations = operations.filter(F.col("description").isNotNull())
    merchant_counts = valid_operations.groupBy(*MERCHANT_KEY).agg(
        F.count("*").alias("operation_estimate")
    )
    with_total = merchant_counts.withColumn(
        "total_count", valid_operations.agg(F.count("*")).scalar()
    )
    return with_total.filter(
        F.col("operation_estimate") * inverse_min_support >= F.col("total_count")
    )
