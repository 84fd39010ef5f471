"""Shelf price history and inflation, derived from the receipts of all households."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import safe_divide


def _filter_priced_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("order_date").isNotNull() & (F.col("price") > 0))


def build_price_history(lines_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product. `valid_to` is exclusive, and null for the current price.

    The daily price is the maximum paid that day, since discounts are customer-specific.
    """
    by_product_day = (
        _filter_priced_lines(lines_df)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_date")
    )
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    daily_prices_df = by_product_day.agg(F.max("price").alias("price")).withColumns(
        {
            "previous_price": F.lag("price").over(product_window),
            "day_number": F.row_number().over(product_window),
            "all_days": F.count("*").over(Window.partitionBy("product_id")),
        }
    )
    next_change_day = F.coalesce(
        F.lead("day_number").over(product_window), F.col("all_days") + 1
    )
    return daily_prices_df.filter(
        ~F.col("price").eqNullSafe(F.col("previous_price"))
    ).select(
        "product_id",
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(product_window).alias("valid_to"),
        "price",
        (next_change_day - F.col("day_number")).alias("day_count"),
        (safe_divide(F.col("price"), F.col("previous_price")) - 1).alias("change_rate"),
    )


def grocery_price_index(lines_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Compute a chained monthly Jevons price index per category, starting at 100.

    Each monthly factor is the geometric mean of the price ratios of products bought in both that
    month and the previous one, so changes in product mix do not affect the index.
    """
    by_product_month = _filter_priced_lines(lines_df).groupBy(
        "product_name", month_start("order_date").alias("month_start")
    )
    mean_prices_df = by_product_month.agg(
        safe_divide(F.sum("price"), F.count("*")).alias("price")
    )
    categorized_df = mean_prices_df.join(
        mapping_df.filter(F.col("custom_category").isNotNull()), "product_name"
    )

    product_window = Window.partitionBy("product_name").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    log_change = F.when(
        is_consecutive_month,
        F.log(F.col("price") / F.lag("price").over(product_window)),
    )
    factors_df = (
        categorized_df.withColumn("log_change", log_change)
        .groupBy("custom_category", "month_start")
        .agg(
            F.count("log_change").alias("matched_count"),
            F.coalesce(F.exp(F.avg("log_change")), F.lit(1.0)).alias("monthly_factor"),
        )
    )
    category_window = Window.partitionBy("custom_category").orderBy("month_start")
    return factors_df.withColumn(
        "price_index", 100 * F.product("monthly_factor").over(category_window)
    )
