"""Bond coupon periods, accrued interest and yield to maturity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.interest import balancing_rate, cash_flow
from ledgerloom.market.prices import with_candle_date
from ledgerloom.operators.rows import max_row_per_key
from ledgerloom.operators.spans import (
    explode_days,
    clip_span_start,
    with_span_until_next,
)


def scheduled_bonds(trades: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the distinct bonds that appear in `trades` and have a payment schedule."""
    return _filter_traded_bonds(payments.select("bond").distinct(), trades)


def _filter_traded_bonds(bonds: DataFrame, trades: DataFrame) -> DataFrame:
    return bonds.join(
        trades.select(F.col("ticker").alias("bond")).distinct(), "bond", "left_semi"
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Keep one row per bond and date. `nominal` and `period_percent` are null unless a row has both.

    Conflicts are resolved by the highest nominal, then the highest percentage.
    """
    is_priced = F.col("nominal").isNotNull() & F.col("period_percent").isNotNull()
    grouped = payments.filter(F.col("payment_date").isNotNull()).groupBy(
        "bond", "payment_date"
    )
    deduplicated = grouped.agg(
        F.max(F.when(is_priced, F.struct("nominal", "period_percent"))).alias("best")
    )
    return deduplicated.select(
        "bond", "payment_date", "best.nominal", "best.period_percent"
    )


def _coupon_amount() -> Column:
    return (F.col("nominal") * F.col("period_percent")).cast("double") / 100


def get_known_coupons(payments: DataFrame) -> DataFrame:
    """Return the `coupon_amount` per bond and payment date, excluding unknown amounts."""
    priced_payments = deduplicate_payments(payments).filter(
        F.col("nominal").isNotNull()
    )
    return priced_payments.select(
        "bond", "payment_date", _coupon_amount().alias("coupon_amount")
    )


def _build_coupon_periods(payments: DataFrame, today: date) -> DataFrame:
    """Build a date span starting at each payment date, with that date's coupon and the next known coupon."""
    coupon = F.when(
        F.col("nominal").isNotNull(),
        F.struct("payment_date", _coupon_amount().alias("amount")),
    )
    later_window = (
        Window.partitionBy("bond")
        .orderBy(F.desc("payment_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    schedule = deduplicate_payments(payments).select(
        "bond",
        "payment_date",
        coupon.alias("own"),
        F.last(coupon, ignorenulls=True).over(later_window).alias("later"),
    )
    return with_span_until_next(schedule, ["bond"], "payment_date", today)


def get_coupon_period_asof(
    payments: DataFrame, today: date, since: date | None = None
) -> DataFrame:
    """Return, per bond and day, the latest payment date (priced or not) and the next known coupon.

    Both may fall on the day itself. Days missing either one are omitted.
    """
    periods = _build_coupon_periods(payments, today)
    days = explode_days(clip_span_start(periods, since) if since else periods)
    next_coupon = F.coalesce(
        F.when(F.col("value_date") == F.col("payment_date"), F.col("own")),
        F.col("later"),
    )
    return days.filter(next_coupon.isNotNull()).select(
        "bond",
        "value_date",
        F.col("payment_date").alias("previous_date"),
        next_coupon["payment_date"].alias("next_date"),
        next_coupon["amount"].alias("coupon_amount"),
    )


def compute_accrued_interest(
    payments: DataFrame, today: date, since: date | None = None
) -> DataFrame:
    """Compute accrued interest (`nkd`) per bond and day, accruing linearly over each coupon period."""
    elapsed_days = F.datediff("value_date", "previous_date")
    period_days = F.datediff("next_date", "previous_date")
    accrued_interest = F.when(
        period_days > 0, F.col("coupon_amount") * elapsed_days / period_days
    ).otherwise(0.0)
    return get_coupon_period_asof(payments, today, since).select(
        "bond", "value_date", accrued_interest.alias("nkd")
    )


def compute_traded_accrued_interest(
    trades: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Compute daily accrued interest for the bonds that appear in `trades`."""
    return compute_accrued_interest(_filter_traded_bonds(payments, trades), today)


def _get_remaining_cash_flows(payments: DataFrame, today: date) -> DataFrame:
    """Collect one cash flow per future payment date for each bond whose remaining coupons are all known."""
    future_payments = deduplicate_payments(
        payments.filter(F.col("payment_date") > F.lit(today))
    )
    next_nominal = F.lead("nominal").over(
        Window.partitionBy("bond").orderBy("payment_date")
    )
    principal_repaid = F.col("nominal") - F.coalesce(next_nominal, F.lit(0))
    schedule = future_payments.withColumn(
        "paid", _coupon_amount() + principal_repaid.cast("double")
    )
    flow = cash_flow(F.col("paid"), F.datediff(F.lit(today), "payment_date"))
    bonds = schedule.groupBy("bond").agg(
        F.max("payment_date").alias("maturity_date"),
        F.bool_and(F.col("paid").isNotNull()).alias("all_priced"),
        F.min("paid").alias("least_paid"),
        F.sort_array(F.collect_list(flow)).alias("flows"),
    )
    return bonds.filter("all_priced")


def compute_yield_to_maturity(
    trades: DataFrame, prices: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Compute each traded bond's annual yield to maturity at its dirty price (close plus accrued interest)."""
    payments = _filter_traded_bonds(payments, trades)
    candles = with_candle_date(prices).filter(F.col("candle_date") <= F.lit(today))
    latest_closes = max_row_per_key(candles, ["ticker"], ["candle_time", "c"]).filter(
        F.col("c") > 0
    )
    bonds = (
        _get_remaining_cash_flows(payments, today)
        .join(compute_accrued_interest(payments, today, since=today), "bond")
        .join(latest_closes.select(F.col("ticker").alias("bond"), "c"), "bond")
        .withColumn("dirty_price", F.col("c").cast("double") + F.col("nkd"))
    )
    flows = F.array_append("flows", cash_flow(-F.col("dirty_price"), F.lit(0)))
    annual_yield = F.when(F.col("least_paid") >= 0, balancing_rate(flows))
    return bonds.select(
        "bond", "maturity_date", "dirty_price", annual_yield.alias("annual_yield")
    )
