"""Household grocery spending and reconciliation of receipts with card payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.bank.rules import is_settled
from ledgerloom.conventions import GROCERY_MERCHANT, HOME_CURRENCY
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import safe_divide, sum_or_zero
from ledgerloom.operators.rows import null_safe_join, union_all
from ledgerloom.schemas import ORDER_KEY, TOTAL_TYPE
from ledgerloom.session import reliable_checkpoint


def grocery_category_spending(lines_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Sum the printed line totals per month and curated product category, including uncategorized lines."""
    month_keys = ["account_id", "month_start"]
    categorized_df = lines_df.join(mapping_df, "product_name", "left").withColumn(
        "month_start", month_start("order_date")
    )
    totals_df = categorized_df.groupBy(*month_keys, "custom_category").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_or_zero("total").cast(TOTAL_TYPE).alias("spent"),
    )
    return totals_df.withColumn(
        "month_share",
        safe_divide(
            F.col("spent"), F.sum("spent").over(Window.partitionBy(*month_keys))
        ),
    )


def _compute_order_totals(lines_df: DataFrame) -> DataFrame:
    agg_exprs = [
        F.min("order_date").alias("order_date"),
        F.sum("total").cast(TOTAL_TYPE).alias("order_total"),
    ]
    return lines_df.groupBy(*ORDER_KEY).agg(*agg_exprs)


def match_receipts_to_payments(
    lines_df: DataFrame,
    operations_df: DataFrame,
    merchant: str = GROCERY_MERCHANT,
    max_days: int = 3,
) -> DataFrame:
    """For each order, count the payments of its exact total within `max_days` and return the nearest one's time.

    Payments are pre-aggregated for every order date they could match, so each order joins to at most
    one row, regardless of how many orders and payments share an amount.
    """
    payments_df = operations_df.filter(
        is_settled()
        & (F.col("description") == merchant)
        & (F.col("payment_currency") == HOME_CURRENCY)
    ).dropna(subset=["operation_time", "payment_amount"])
    daily_payments_df = payments_df.groupBy(
        "account_id",
        (-F.col("payment_amount")).cast(TOTAL_TYPE).alias("order_total"),
        F.to_date("operation_time").alias("day"),
    ).agg(F.count("*").alias("count"), F.min("operation_time").alias("time"))

    join_keys = ["account_id", "order_total", "order_date"]
    exploded_df = daily_payments_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
    )
    candidates_df = (
        exploded_df.withColumn("order_date", F.date_add("day", F.col("offset")))
        .groupBy(*join_keys)
        .agg(
            F.sum("count").alias("candidate_count"),
            F.min(F.struct(F.abs("offset"), "time"))["time"].alias("payment_time"),
        )
    )
    return null_safe_join(
        _compute_order_totals(lines_df), candidates_df, join_keys, "left"
    ).fillna({"candidate_count": 0})


def itemized_spending(
    spending_df: DataFrame,
    lines_df: DataFrame,
    mapping_df: DataFrame,
    merchant: str = GROCERY_MERCHANT,
    max_days: int = 3,
) -> DataFrame:
    """Aggregate monthly spending per category, splitting each grocery payment by the product categories on its receipt.

    A payment matches the nearest order of the same amount within `max_days`, with ties broken by the lowest order id.
    One order may match several payments. All other payments keep their own category with `source` set to "card", so
    monthly totals are preserved. Identical payments are aggregated before the join, and each matches at most one order.
    """
    is_grocery = F.col("description").eqNullSafe(merchant) & F.col(
        "payment_currency"
    ).eqNullSafe(HOME_CURRENCY)
    group_keys = ["account_id", "month_start", "payment_currency", "custom_category"]
    join_keys = ["account_id", "worth", "day"]
    payments_df = spending_df.withColumns(
        {
            "month_start": month_start("operation_time"),
            "day": F.to_date("operation_time"),
            "worth": (-F.col("payment_amount")).cast(TOTAL_TYPE),
        }
    )
    day_offsets = F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
    candidates_df = (
        _compute_order_totals(lines_df).dropna().withColumn("offset", day_offsets)
    )
    candidates_df = candidates_df.withColumns(
        {
            "worth": F.col("order_total"),
            "day": F.date_add("order_date", F.col("offset")),
        }
    )
    nearest_orders_df = candidates_df.groupBy(*join_keys).agg(
        F.min(F.struct(F.abs("offset"), "order_id"))["order_id"].alias("order_id")
    )
    grocery_payments_df = (
        payments_df.filter(is_grocery).groupBy(*group_keys, "worth", "day").count()
    )
    grocery_payments_df = reliable_checkpoint(
        null_safe_join(
            grocery_payments_df, nearest_orders_df.hint("merge"), join_keys, "left"
        )
    )

    payments_by_order = grocery_payments_df.dropna(subset="order_id").groupBy(
        *ORDER_KEY, "month_start", "payment_currency"
    )
    lines_by_category = (
        lines_df.dropna(subset="total")
        .join(mapping_df, "product_name", "left")
        .groupBy(*ORDER_KEY, "custom_category")
    )
    matched_df = null_safe_join(
        lines_by_category.agg(
            F.sum("total").alias("worth"), F.count("*").alias("items")
        ),
        payments_by_order.agg(F.sum("count").alias("count")),
        ORDER_KEY,
    )
    unmatched_df = union_all(
        [
            grocery_payments_df.filter("order_id is null"),
            payments_df.filter(~is_grocery).withColumn("count", F.lit(1)),
        ]
    )
    items_df = matched_df.selectExpr(
        *group_keys, "'receipt' as source", "worth", "count", "items"
    ).union(
        unmatched_df.selectExpr(
            *group_keys, "'card' as source", "worth", "count", "1 as items"
        )
    )
    return items_df.groupBy(
        "account_id", "month_start", "payment_currency", "source", "custom_category"
    ).agg(
        F.sum(F.col("worth") * F.col("count")).cast(TOTAL_TYPE).alias("spent"),
        F.sum(F.col("items") * F.col("count")).alias("item_count"),
    )
