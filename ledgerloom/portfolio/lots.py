"""Realised gains on stocks, using FIFO lot matching or moving average cost.

Both methods are usually implemented as a loop over a position's trades. Here they use prefix scans,
so that a skewed position with a very large number of trades is still distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import safe_divide
from ledgerloom.operators.scans import PrefixScan
from ledgerloom.portfolio.trades import is_buy, is_security, is_sell
from ledgerloom.schemas import POSITION_KEY, TOTAL_TYPE

HOLDING_KEY = [*POSITION_KEY, "currency"]
TRADE_SORT_COLUMNS = ["trade_date", "id"]


def filter_stock_trades(trades: DataFrame) -> DataFrame:
    """Return the stock purchases and sales that have a date, a price, a currency and a positive quantity."""
    is_stock_trade = (
        (is_buy("S") | is_sell("S")) & is_security() & (F.col("quantity") > 0)
    )
    is_complete = (
        F.col("trade_date").isNotNull()
        & F.col("price").isNotNull()
        & F.col("currency").isNotNull()
    )
    return trades.filter(is_stock_trade & is_complete).select(
        *HOLDING_KEY,
        *TRADE_SORT_COLUMNS,
        (F.col("operation") == "BUY").alias("is_purchase"),
        "quantity",
        F.col("price").cast("double"),
        F.coalesce(F.col("fee").cast("double"), F.lit(0.0)).alias("fee"),
    )


def fifo_realized_gains(trades: DataFrame) -> DataFrame:
    """Return one row per sale and matched purchase lot, with cost, proceeds, gain and holding period.

    A holding's purchased and sold units are each numbered consecutively, and the n-th unit sold is matched
    to the n-th unit bought. Each trade thus covers an interval of cumulative quantity. A scan ordered by
    interval start pairs each trade with the latest interval on the opposite side, which finds each overlap
    once without a cross join of sales and purchases. Oversold quantities are matched to later purchases.
    """
    is_purchase = F.col("is_purchase")
    quantity = F.col("quantity")
    cumulative = (
        PrefixScan.over(
            filter_stock_trades(trades),
            [*HOLDING_KEY, "is_purchase"],
            TRADE_SORT_COLUMNS,
        )
        .sums(end=quantity)
        .result()
    )
    unit_fee = safe_divide(F.col("fee"), quantity)
    intervals = cumulative.select(
        *HOLDING_KEY,
        *TRADE_SORT_COLUMNS,
        "is_purchase",
        (F.col("end") - quantity).cast(TOTAL_TYPE).alias("start"),
        F.col("end").cast(TOTAL_TYPE),
        (F.col("price") + F.when(is_purchase, unit_fee).otherwise(-unit_fee)).alias(
            "unit_value"
        ),
    )

    interval = F.struct("start", "end", "id", "trade_date", "unit_value")
    interval_scan = PrefixScan.over(
        intervals, HOLDING_KEY, ["start", "is_purchase"]
    ).maxima(
        purchase=F.when(is_purchase, interval), sale=F.when(~is_purchase, interval)
    )
    overlap = (F.least("purchase.end", "sale.end") - F.col("start")).cast(TOTAL_TYPE)
    cost = overlap.cast("double") * F.col("purchase.unit_value")
    proceeds = overlap.cast("double") * F.col("sale.unit_value")
    matches = interval_scan.result().filter(
        F.col("purchase").isNotNull() & F.col("sale").isNotNull() & (overlap > 0)
    )
    return matches.select(
        *HOLDING_KEY,
        F.col("sale.id").alias("sale_id"),
        F.col("purchase.id").alias("purchase_id"),
        overlap.alias("matched_quantity"),
        cost.alias("cost"),
        proceeds.alias("proceeds"),
        (proceeds - cost).alias("gain"),
        F.datediff("sale.trade_date", "purchase.trade_date").alias("holding_days"),
    )


def compute_average_cost_positions(trades: DataFrame) -> DataFrame:
    """Return the quantity held and its average cost after each trade, and the realised gain of each sale.

    Sales are capped at the quantity held, so that quantity is the cumulative net quantity minus its running
    minimum, where that is negative. A purchase adds to the cost basis and a sale scales it by the fraction
    that remains, which makes the cost basis a linear recurrence.
    """
    is_purchase = F.col("is_purchase")
    quantity = F.col("quantity")
    held_quantity = F.col("held_quantity")
    signed_quantity = F.when(is_purchase, quantity).otherwise(-quantity)
    net_before = F.col("net") - signed_quantity
    held_before = net_before - F.col("lowest_before")
    remaining_fraction = F.when(is_purchase, 1.0).otherwise(
        F.coalesce(safe_divide(held_quantity, F.col("held_before")), F.lit(0.0))
    )
    purchase_cost = F.when(
        is_purchase, F.col("price") * quantity.cast("double") + F.col("fee")
    ).otherwise(0.0)
    positions = (
        PrefixScan.over(filter_stock_trades(trades), HOLDING_KEY, TRADE_SORT_COLUMNS)
        .sums(net=signed_quantity)
        .minima(lowest_before=net_before)
        .with_columns(
            held_before=held_before,
            held_quantity=F.greatest(held_before + signed_quantity, F.lit(0)).cast(
                TOTAL_TYPE
            ),
        )
        .recurrence(
            remaining_fraction, purchase_cost, before="cost_before", after="cost"
        )
        .result()
    )
    proceeds = (F.col("held_before") - held_quantity).cast("double") * F.col(
        "price"
    ) - F.col("fee")
    return positions.select(
        "id",
        *HOLDING_KEY,
        "trade_date",
        "held_quantity",
        safe_divide(F.col("cost"), held_quantity).alias("average_cost"),
        F.when(~is_purchase, proceeds - (F.col("cost_before") - F.col("cost"))).alias(
            "realized_gain"
        ),
    )
