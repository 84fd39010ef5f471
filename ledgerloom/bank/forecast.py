"""Forecast next month's spending per account and bank category.

The forecast is a weighted average of the account's long-run baseline and last month's spending.
The weight on last month is fitted per category, by least squares over all accounts and prior months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.bank.rules import filter_debits
from ledgerloom.conventions import HOME_CURRENCY
from ledgerloom.functions.dates import month_start, shift_months
from ledgerloom.functions.numbers import safe_divide
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.schemas import TOTAL_TYPE
from ledgerloom.session import reliable_checkpoint

SERIES_KEY = ["account_id", "category"]

# Avoid extrapolating an account's first few days to a full month.
_MIN_OBSERVED_DAYS = 28


def _build_spending_history(operations: DataFrame, cutoff_date: date) -> DataFrame:
    """Return monthly spending before `cutoff_date` per account and category, with the account's first debit date."""
    debits = filter_debits(operations).withColumn("day", F.to_date("operation_time"))
    debits = debits.filter(
        (F.col("payment_currency") == HOME_CURRENCY)
        & (F.col("day") < F.lit(cutoff_date))
    )
    monthly_totals = debits.groupBy(*SERIES_KEY, month_start("day").alias("month")).agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("spent"), F.min("day").alias("first_day")
    )
    series = monthly_totals.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("month", "spent"))).alias("months"),
        F.min("first_day").alias("first_day"),
    )
    return series.withColumn(
        "opened_on", F.min("first_day").over(Window.partitionBy("account_id"))
    )


def _spending_in_month(month: Column) -> Column:
    return F.coalesce(F.map_from_entries("months")[month], F.lit(0))


def _baseline_forecast(month: Column) -> Column:
    """Return the series' average daily spending before `month`, multiplied by the number of days in that month."""
    prior_months = F.filter("months", lambda entry: entry["month"] < month)
    total = F.aggregate(
        prior_months, F.lit(0.0), lambda acc, entry: acc + entry["spent"].cast("double")
    )
    observed_days = F.greatest(
        F.datediff(month, "opened_on"), F.lit(_MIN_OBSERVED_DAYS)
    )
    return total / observed_days * F.dayofmonth(F.last_day(month))


def _fit_momentum_weights(histories: DataFrame, test_month: date) -> DataFrame:
    """Fit, per category, the fraction of last month's deviation from the baseline that persists, clamped to [0, 1].

    `test_weight` is fitted on the months before `test_month`; `next_weight` also includes that month.
    """
    first_month = month_start("first_day")
    month = F.col("month")
    month_offsets = F.sequence(
        F.lit(1), F.months_between(F.lit(test_month), first_month).cast("int")
    )
    samples = histories.withColumn("age", F.explode(month_offsets)).withColumn(
        "month", F.add_months(first_month, "age")
    )
    samples = samples.select(
        "category",
        "month",
        _baseline_forecast(month).alias("level"),
        _spending_in_month(F.add_months(month, -1)).cast("double").alias("previous"),
        _spending_in_month(month).cast("double").alias("actual"),
    )

    def fit_slope(is_training_row: Column) -> Column:
        # Divide by the baseline so the biggest spenders don't dominate. Decimal sums are independent of row order.
        def sum_cross_products(col_name: str) -> Column:
            product = (
                (F.col("previous") - F.col("level"))
                * (F.col(col_name) - F.col("level"))
                / F.col("level")
            )
            return F.sum(F.when(is_training_row, product.try_cast("decimal(28,4)")))

        slope = F.coalesce(
            safe_divide(sum_cross_products("actual"), sum_cross_products("previous")),
            F.lit(0.0),
        )
        return F.least(F.greatest(slope, F.lit(0.0)), F.lit(1.0))

    return samples.groupBy("category").agg(
        fit_slope(month < F.lit(test_month)).alias("test_weight"),
        fit_slope(F.lit(True)).alias("next_weight"),
    )


def forecast_spending(operations: DataFrame, today: date) -> DataFrame:
    """Forecast next month's spending and backtest the model on the current month, both relative to `today`.

    Returns one row per account and category with rouble spending before the current month. Each row has
    the current month's `actual` spending, its `test_forecast` based only on earlier operations, and the
    `next_forecast`.
    """
    test_month = today.replace(day=1)
    next_month = shift_months(test_month, 1)
    histories = reliable_checkpoint(
        _build_spending_history(operations, next_month).filter(
            F.col("first_day") < F.lit(test_month)
        )
    )

    def forecast_month(month: date, weight_col: str) -> Column:
        previous_spending = _spending_in_month(F.lit(shift_months(month, -1))).cast(
            "double"
        )
        return (1 - F.col(weight_col)) * _baseline_forecast(F.lit(month)) + F.col(
            weight_col
        ) * previous_spending

    return null_safe_join(
        histories, _fit_momentum_weights(histories, test_month), ["category"]
    ).select(
        *SERIES_KEY,
        _spending_in_month(F.lit(test_month)).alias("actual"),
        forecast_month(test_month, "test_weight").alias("test_forecast"),
        forecast_month(next_month, "next_weight").alias("next_forecast"),
    )
