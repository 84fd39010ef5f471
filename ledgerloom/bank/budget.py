"""Aggregations over the income and spending reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.conventions import HOME_CURRENCY
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import safe_divide, sum_or_zero
from ledgerloom.market.fx import CurrencyConverter
from ledgerloom.operators.rows import top_n_per_key
from ledgerloom.schemas import MERCHANT_KEY, TOTAL_TYPE


def _spending_aggregates() -> list[Column]:
    return [
        (-F.sum("payment_amount")).cast(TOTAL_TYPE).alias("spent"),
        F.count("*").alias("operation_count"),
    ]


def daily_spending(spending: DataFrame) -> DataFrame:
    """Aggregate spending by account, day, category group and currency."""
    grouped_by_day = spending.filter(F.col("operation_time").isNotNull()).groupBy(
        "account_id",
        F.to_date("operation_time").alias("spend_date"),
        "custom_category_group",
        "payment_currency",
    )
    return grouped_by_day.agg(
        *_spending_aggregates(), (-F.min("payment_amount")).alias("largest_payment")
    )


def monthly_spending_rollup(spending: DataFrame) -> DataFrame:
    """Roll up monthly spending at category, group and total `grain`, with each row's share of the monthly total."""
    month_keys = ["account_id", "month_start", "payment_currency"]
    group_keys = [*month_keys, "custom_category_group"]
    category_keys = [*group_keys, "custom_category"]
    grain = (
        F.when(F.grouping("custom_category_group") == 1, "total")
        .when(F.grouping("custom_category") == 1, "group")
        .otherwise("category")
    )
    rollup = (
        spending.withColumn("month_start", month_start("operation_time"))
        .groupingSets([category_keys, group_keys, month_keys], *category_keys)
        .agg(grain.alias("grain"), *_spending_aggregates())
    )
    month_total = F.max(F.when(F.col("grain") == "total", F.col("spent"))).over(
        Window.partitionBy(*month_keys)
    )
    return rollup.select(
        *month_keys,
        "grain",
        "custom_category_group",
        "custom_category",
        "spent",
        "operation_count",
        safe_divide(F.col("spent"), month_total).alias("month_share"),
    )


def top_merchants(spending: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` merchants by spending per account and currency, with their share of the total.

    The account total is aggregated in the same pass and ranked first, so it survives the early
    per-partition limit and no window has to hold all of an account's merchants.
    """
    account_keys = ["account_id", "payment_currency"]
    totals = spending.groupingSets(
        [[*account_keys, *MERCHANT_KEY], account_keys], *account_keys, *MERCHANT_KEY
    ).agg(F.grouping("description").alias("is_total"), *_spending_aggregates())
    sort_order = [
        F.desc("is_total"),
        F.desc("spent"),
        F.asc("category"),
        F.asc("description"),
    ]
    top_rows = top_n_per_key(totals, account_keys, sort_order, count + 1, "place")
    account_total = F.max("spent").over(Window.partitionBy(*account_keys))
    return top_rows.select(
        *account_keys,
        (F.col("place") - 1).alias("merchant_rank"),
        *MERCHANT_KEY,
        "spent",
        "operation_count",
        safe_divide(F.col("spent"), account_total).alias("spent_share"),
    ).filter(F.col("merchant_rank") > 0)


def compute_monthly_budget(
    income_and_spending: DataFrame, converter: CurrencyConverter
) -> DataFrame:
    """Compute income and spending in roubles for every month from an account's first active month to its last.

    `income_and_spending` holds the rows of both reports. Rows that cannot be converted are counted
    in `unconverted_count` and excluded from the sums.
    """
    converted = converter.at_time(
        income_and_spending.filter(F.col("operation_time").isNotNull()),
        F.col("payment_currency"),
        F.lit(HOME_CURRENCY),
        F.col("operation_time"),
        value=F.col("payment_amount"),
    )
    is_income = F.col("payment_amount") >= 0
    converted_amount = F.col("value")
    active_months = converted.groupBy(
        "account_id", month_start("operation_time").alias("active_month")
    ).agg(
        sum_or_zero(F.when(is_income, converted_amount)).alias("income"),
        sum_or_zero(F.when(~is_income, -converted_amount)).alias("outcome"),
        F.count_if(converted_amount.isNull()).alias("unconverted_count"),
    )

    account_window = Window.partitionBy("account_id").orderBy("active_month")
    savings = F.col("income") - F.col("outcome")
    gap_months = F.coalesce(
        F.months_between(F.lead("active_month").over(account_window), "active_month")
        - 1,
        F.lit(0),
    )
    gap_filled = (
        active_months.withColumns(
            {
                "saved_to_date": F.sum(savings).over(account_window),
                "empty_months": gap_months.cast("int"),
            }
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_months")))
        .withColumns(
            {
                col_name: F.when(F.col("offset") == 0, F.col(col_name)).otherwise(0)
                for col_name in ("income", "outcome", "unconverted_count")
            }
        )
    )
    return gap_filled.select(
        "account_id",
        F.add_months("active_month", "offset").alias("month_start"),
        "income",
        "outcome",
        savings.alias("saved"),
        F.when(F.col("income") > 0, savings / F.col("income")).alias("savings_rate"),
        "saved_to_date",
        "unconverted_count",
    )
