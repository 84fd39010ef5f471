"""Coupon forecasts and reconciliation per account. Unlike in the valuation, a bond sale reduces the holding."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.market.bonds import get_known_coupons
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.portfolio.trades import attribute_trades, is_buy, is_sell
from ledgerloom.schemas import TOTAL_TYPE

BOND_HOLDING_KEY = ["account_id", "bond"]

# Absorbs floating-point error so that a difference exactly at the tolerance still counts as a match.
_EPSILON = 1e-12


def _get_bond_trades(trades: DataFrame, today: date) -> DataFrame:
    signed_quantity = F.when(is_buy("B"), F.col("quantity")).when(
        is_sell("B"), -F.col("quantity")
    )
    bond_trades = trades.filter(
        (F.col("trade_type") == "B")
        & (F.col("trade_date") <= F.lit(today))
        & signed_quantity.isNotNull()
    )
    return bond_trades.select(
        "account_id",
        F.col("ticker").alias("bond"),
        "trade_date",
        signed_quantity.alias("change"),
    )


def _expected_amount() -> Column:
    return (F.col("held_quantity").cast("double") * F.col("coupon_amount")).alias(
        "expected_amount"
    )


def build_coupon_calendar(
    trades: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Return the future coupons on the bonds that each account holds today, with a running total."""
    holdings = (
        _get_bond_trades(trades, today)
        .groupBy(*BOND_HOLDING_KEY)
        .agg(F.sum("change").cast(TOTAL_TYPE).alias("held_quantity"))
    )
    future_coupons = get_known_coupons(
        payments.filter(F.col("payment_date") > F.lit(today))
    )
    coupons = null_safe_join(
        holdings.filter(F.col("held_quantity") > 0), future_coupons, ["bond"]
    )
    expected_coupons = coupons.select(
        *BOND_HOLDING_KEY, "payment_date", "held_quantity", _expected_amount()
    )
    running_window = (
        Window.partitionBy(*BOND_HOLDING_KEY)
        .orderBy("payment_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return expected_coupons.withColumn(
        "expected_to_date", F.sum("expected_amount").over(running_window)
    )


def _compute_coupons_owed(
    trades: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Return the past coupons owed to each account, based on the quantity held the day before each payment."""
    holding_window = Window.partitionBy(*BOND_HOLDING_KEY).orderBy("trade_date")
    daily_changes = (
        _get_bond_trades(trades, today)
        .groupBy(*BOND_HOLDING_KEY, "trade_date")
        .agg(F.sum("change").alias("change"))
    )
    holdings = daily_changes.withColumns(
        {
            "held_quantity": F.sum("change").over(holding_window).cast(TOTAL_TYPE),
            "held_through": F.coalesce(
                F.lead("trade_date").over(holding_window), F.lit(today)
            ),
        }
    )
    in_holding_period = (F.col("payment_date") > F.col("trade_date")) & (
        F.col("payment_date") <= F.col("held_through")
    )
    past_coupons = get_known_coupons(
        payments.filter(F.col("payment_date") <= F.lit(today))
    )
    owed_coupons = null_safe_join(
        holdings.filter(F.col("held_quantity") > 0), past_coupons, ["bond"]
    ).filter(in_holding_period)
    return owed_coupons.select(
        *BOND_HOLDING_KEY, "payment_date", "held_quantity", _expected_amount()
    )


def _sum_payouts_in_grace_period(trades: DataFrame, grace_days: int) -> DataFrame:
    """Sum the payouts per account, security and candidate due date, from that date through `grace_days` later."""
    payouts = attribute_trades(
        trades.filter(is_buy("D") & F.col("trade_date").isNotNull())
    )
    daily_payouts = payouts.groupBy(
        "account_id", F.col("ticker").alias("bond"), "trade_date"
    ).agg(F.sum(F.col("price") * F.col("quantity")).alias("amount"))
    due_dates = F.explode(
        F.sequence(F.date_sub("trade_date", grace_days), "trade_date")
    )
    payouts_by_due_date = daily_payouts.withColumn("payment_date", due_dates).groupBy(
        *BOND_HOLDING_KEY, "payment_date"
    )
    return payouts_by_due_date.agg(
        F.sum("amount").cast("double").alias("received_amount")
    )


def coupon_reconciliation(
    trades: DataFrame,
    payments: DataFrame,
    today: date,
    grace_days: int = 7,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compare each coupon owed with the payouts received, setting `verdict` to `matched`, `different` or `missing`."""
    join_keys = [*BOND_HOLDING_KEY, "payment_date"]
    coupons = null_safe_join(
        _compute_coupons_owed(trades, payments, today),
        _sum_payouts_in_grace_period(trades, grace_days),
        join_keys,
        "left",
    )
    expected = F.col("expected_amount")
    received = F.col("received_amount")
    is_within_tolerance = F.abs(received - expected) <= (tolerance + _EPSILON) * F.abs(
        expected
    )
    verdict = (
        F.when(received.isNull(), "missing")
        .when(is_within_tolerance, "matched")
        .otherwise("different")
    )
    return coupons.withColumn("verdict", verdict)
