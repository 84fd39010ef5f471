"""Repurchase intervals, market basket analysis and next-basket recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import day_gaps
from ledgerloom.operators.itemsets import frequent_itemsets
from ledgerloom.operators.rows import null_safe_join, top_n_per_key, union_all
from ledgerloom.schemas import ORDER_KEY
from ledgerloom.session import reliable_checkpoint

PURCHASE_KEY = ["account_id", "product_id"]

# Weight of a purchase relative to one made on the next shopping day.
RECENCY_DECAY = 0.95


def _select_dated_purchases(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(*PURCHASE_KEY, "order_date").filter(
        F.col("product_id").isNotNull() & F.col("order_date").isNotNull()
    )


def compute_repurchase_intervals(
    lines_df: DataFrame, today: date, min_days: int = 3
) -> DataFrame:
    """Compute the median interval and next due date for products a household bought on at least `min_days` days."""
    purchase_days_df = (
        _select_dated_purchases(lines_df)
        .groupBy(*PURCHASE_KEY)
        .agg(F.sort_array(F.collect_set("order_date")).alias("days"))
    )
    repeat_purchases_df = purchase_days_df.filter(F.size("days") >= min_days).select(
        *PURCHASE_KEY,
        F.size("days").cast("bigint").alias("day_count"),
        F.array_max("days").alias("last_day"),
        F.sort_array(day_gaps(F.col("days"))).alias("gaps"),
    )
    median_low, median_high = (
        F.get("gaps", F.shiftright(F.size("gaps") - offset, 1)) for offset in (1, 0)
    )
    next_due = F.date_add("last_day", F.ceil("median_gap").cast("int"))
    medians_df = repeat_purchases_df.withColumn(
        "median_gap", (median_low + median_high) / 2
    ).drop("gaps")
    return medians_df.withColumns(
        {"next_due": next_due, "is_due": next_due <= F.lit(today)}
    )


def find_frequent_itemsets(lines_df: DataFrame, min_orders: int = 10) -> DataFrame:
    """Find the product sets that appear in at least `min_orders` orders, with their exact support count and lift."""
    return frequent_itemsets(lines_df, ORDER_KEY, "product_id", min_orders).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "basket_count",
        "lift",
    )


def _with_purchase_age(purchases_df: DataFrame) -> DataFrame:
    """Deduplicate purchases and add `age`, the number of later shopping days for the same account."""
    shopping_days_df = purchases_df.select("account_id", "order_date").distinct()
    age = (
        F.row_number().over(
            Window.partitionBy("account_id").orderBy(F.desc("order_date"))
        )
        - 1
    )
    return null_safe_join(
        purchases_df.distinct(),
        shopping_days_df.withColumn("age", age),
        ["account_id", "order_date"],
    )


def _rank_recommendations(history_df: DataFrame, count: int) -> DataFrame:
    """Rank each account's products by purchase frequency and recency, blended with the global best sellers.

    Best sellers are scored by their share of all shopping days and act as a cold-start fallback. Only the top
    `count` are added to each account, so the number of candidates stays linear in the size of the history.
    """
    total_shopping_days = history_df.agg(F.count_distinct("account_id", "age")).scalar()
    top_products_df = (
        history_df.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
        .limit(count)
    )
    best_sellers = top_products_df.agg(
        F.collect_list(F.struct("product_id", "count"))
    ).scalar()
    popularity_df = (
        history_df.select("account_id")
        .distinct()
        .withColumn("best_sellers", best_sellers)
    )
    popularity_df = popularity_df.select(
        "account_id", F.inline("best_sellers")
    ).withColumn("score", F.col("count") / total_shopping_days)
    recency_df = history_df.withColumn("score", F.pow(F.lit(RECENCY_DECAY), "age"))

    # Decimal sums do not depend on row order, which keeps the ranking deterministic across runs.
    scores_df = (
        union_all([recency_df, popularity_df])
        .groupBy(*PURCHASE_KEY)
        .agg(F.sum(F.col("score").cast("decimal(8,6)")).alias("score"))
    )
    ranked_df = top_n_per_key(
        scores_df,
        ["account_id"],
        [F.desc("score"), F.asc("product_id")],
        count,
        "suggestion_rank",
    )
    return ranked_df.select("account_id", "suggestion_rank", "product_id")


def predict_next_basket(lines_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` products most likely to be in each household's next order."""
    return _rank_recommendations(
        reliable_checkpoint(_with_purchase_age(_select_dated_purchases(lines_df))),
        count,
    )


def backtest_next_basket(lines_df: DataFrame, count: int = 10) -> DataFrame:
    """Backtest `predict_next_basket` by holding out each household's latest shopping day.

    `is_hit` marks the recommended products that were bought on that day.
    """
    purchases_df = reliable_checkpoint(
        _with_purchase_age(_select_dated_purchases(lines_df))
    )
    holdout_df = purchases_df.filter(F.col("age") == 0).select(
        *PURCHASE_KEY, F.lit(True).alias("is_hit")
    )
    history_df = purchases_df.filter(F.col("age") > 0).withColumn(
        "age", F.col("age") - 1
    )
    return null_safe_join(
        _rank_recommendations(history_df, count), holdout_df, PURCHASE_KEY, "left"
    ).fillna({"is_hit": False})
