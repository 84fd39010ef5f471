"""Monthly summary per account across card, grocery and portfolio data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.operators.rows import union_all
from ledgerloom.schemas import TOTAL_TYPE


def household_monthly_summary(
    budget: DataFrame, order_lines: DataFrame, net_worth: DataFrame
) -> DataFrame:
    """Return income, spending, grocery spending and last reported net worth per account and month.

    A column is null where its source has no row. Groceries are paid by card, so they are reported
    separately and not added to spending, to avoid double counting.
    """
    dated_lines = order_lines.filter(F.col("order_date").isNotNull())
    combined = union_all(
        [
            budget.select("account_id", "month_start", "income", "outcome"),
            dated_lines.select(
                "account_id", month_start("order_date").alias("month_start"), "total"
            ),
            net_worth.select(
                "account_id",
                month_start("value_date").alias("month_start"),
                "value_date",
                "net_worth_rub",
            ),
        ]
    )
    monthly_summary = combined.groupBy("account_id", "month_start").agg(
        F.max("income").alias("income"),
        F.max("outcome").alias("outcome"),
        F.sum("total").cast(TOTAL_TYPE).alias("grocery_spent"),
        F.max_by("net_worth_rub", "value_date").alias("net_worth_rub"),
    )
    # Net worth has no gaps once it starts, so where both values exist, the previous row is the previous month.
    previous_net_worth = F.lag("net_worth_rub").over(
        Window.partitionBy("account_id").orderBy("month_start")
    )
    return monthly_summary.withColumn(
        "worth_change", F.col("net_worth_rub") - previous_net_worth
    )
