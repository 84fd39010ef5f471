"""Daily cash flows per account, across card payments and brokerage trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.conventions import REPORTING_CURRENCIES
from ledgerloom.functions.numbers import sum_or_zero
from ledgerloom.market.fx import CurrencyConverter
from ledgerloom.operators.rows import union_all
from ledgerloom.portfolio.cash import cash_effect


def build_daily_ledger(
    payments: DataFrame,
    trades: DataFrame,
    converter: CurrencyConverter,
    currencies: Sequence[str] = REPORTING_CURRENCIES,
) -> DataFrame:
    """Sum the cash flows of card `payments` and trades per account, day and reporting currency, with a running total.

    Payments are converted at the rate as of their timestamp, and trades at the end-of-day rate. Rows without a rate
    are counted as unconverted and excluded from the sums; rows without a date are dropped. Aggregating by day before
    the running total limits each window partition to one row per day, even for the busiest account.
    """
    target_currency = F.explode(F.lit(list(currencies))).alias("target")
    card_flows = payments.filter(F.col("operation_time").isNotNull()).select(
        "*", target_currency
    )
    card_flows = converter.at_time(
        card_flows,
        F.col("payment_currency"),
        F.col("target"),
        F.col("operation_time"),
        card_amount=F.col("payment_amount"),
    )
    trade_flows = trades.select(
        "account_id", "trade_date", "currency", cash_effect().alias("effect")
    )
    trade_flows = trade_flows.dropna(subset=["trade_date", "effect"]).select(
        "*", target_currency
    )
    trade_flows = converter.on_day(
        trade_flows,
        F.col("currency"),
        F.col("target"),
        F.col("trade_date"),
        broker_amount=F.col("effect"),
    )
    cash_flows = [
        card_flows.selectExpr(
            "account_id",
            "date(operation_time) as entry_date",
            "target as currency",
            "card_amount",
        ),
        trade_flows.selectExpr(
            "account_id",
            "trade_date as entry_date",
            "target as currency",
            "broker_amount",
        ),
    ]
    daily_totals = (
        union_all(cash_flows)
        .groupBy("account_id", "entry_date", "currency")
        .agg(
            sum_or_zero("card_amount").alias("card_amount"),
            sum_or_zero("broker_amount").alias("broker_amount"),
            F.count("*").alias("movement_count"),
            F.count_if(F.coalesce("card_amount", "broker_amount").isNull()).alias(
                "unconverted_count"
            ),
        )
    )
    running_window = Window.partitionBy("account_id", "currency").orderBy("entry_date")
    return daily_totals.withColumn(
        "running_total",
        F.sum(F.col("card_amount") + F.col("broker_amount")).over(running_window),
    )
