"""Card FX markup and cashback metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.bank.rules import filter_debits
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import to_micro_units, safe_divide, sum_or_zero
from ledgerloom.market.fx import CurrencyConverter
from ledgerloom.operators.rows import null_safe_join, top_n_per_key
from ledgerloom.schemas import TOTAL_TYPE


def card_fx_markup(operations: DataFrame, converter: CurrencyConverter) -> DataFrame:
    """Compute the markup over the market rate on cross-currency payments, per account, month and currency."""
    is_cross_currency = (F.col("operation_currency") != F.col("payment_currency")) & (
        F.col("operation_amount") < 0
    )
    converted = converter.at_time(
        filter_debits(operations, "operation_time").filter(is_cross_currency),
        F.col("operation_currency"),
        F.col("payment_currency"),
        F.col("operation_time"),
        market_cost=-F.col("operation_amount"),
    )
    monthly_totals = (
        converted.filter(F.col("market_cost") > 0)
        .groupBy(
            "account_id",
            month_start("operation_time").alias("month_start"),
            "payment_currency",
        )
        .agg(
            F.count("*").alias("operation_count"),
            F.sum("amount").cast(TOTAL_TYPE).alias("paid"),
            F.sum("market_cost").alias("market_cost"),
        )
    )
    markup = F.col("paid").cast("double") - F.col("market_cost")
    return monthly_totals.withColumns(
        {"markup": markup, "markup_rate": markup / F.col("market_cost")}
    )


def compute_cashback_yield(operations: DataFrame) -> DataFrame:
    """Compute rewards per card and bank category.

    `is_best` flags the card with the highest reward rate per account, currency and category.
    Bonuses already include cashback.
    """
    category_keys = ["account_id", "payment_currency", "category"]
    totals = (
        filter_debits(operations, "card", "payment_currency")
        .groupBy(*category_keys, "card")
        .agg(
            F.sum("amount").cast(TOTAL_TYPE).alias("spent"),
            sum_or_zero("cashback").cast(TOTAL_TYPE).alias("cashback"),
            sum_or_zero("bonuses").cast(TOTAL_TYPE).alias("bonuses"),
        )
    )
    # Divide integer micro-units so that equal rates produce identical doubles and rounding cannot break ties.
    card_rates = totals.withColumn(
        "reward_rate",
        safe_divide(to_micro_units(F.col("bonuses")), to_micro_units(F.col("spent"))),
    )
    best_cards = top_n_per_key(
        card_rates,
        category_keys,
        [F.desc("reward_rate"), F.desc("spent"), F.asc("card")],
        1,
        "place",
    )
    joined = null_safe_join(
        card_rates,
        best_cards.select(*category_keys, "card", "place"),
        [*category_keys, "card"],
        "left",
    )
    return joined.withColumn("is_best", F.col("place").isNotNull()).drop("place")
