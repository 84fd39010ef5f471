"""Trade classification, attribution to securities, price validation and change detection.

Trade types are `S` stock, `B` bond, `D` dividend or coupon, `M` money transfer, `F` fee and `TAX`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.conventions import CASH_TICKER
from ledgerloom.market.prices import compute_daily_ranges
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.schemas import TRADES

TRADE_KEY = ["account_id", "id"]


def is_buy(*trade_types: str) -> Column:
    return (F.col("operation") == "BUY") & F.col("trade_type").isin(*trade_types)


def is_sell(*trade_types: str) -> Column:
    return (F.col("operation") == "SELL") & F.col("trade_type").isin(*trade_types)


def is_security(cash_ticker: str = CASH_TICKER) -> Column:
    return F.col("ticker") != cash_ticker


def quantity_change() -> Column:
    """Return the signed change in quantity held for a stock or bond purchase or a stock sale, and null otherwise."""
    return F.when(is_buy("S", "B"), F.col("quantity")).when(
        is_sell("S"), -F.col("quantity")
    )


def attribute_trades(trades: DataFrame) -> DataFrame:
    """Explode each trade into one row per distinct non-null value of `ticker` and `asset`, stored as `ticker`.

    This attributes a dividend booked as cash to its security, and allows an equi-join instead of a
    join on "ticker or asset".
    """
    attributed_trades = trades.withColumn(
        "ticker", F.explode(F.array_distinct(F.array("ticker", "asset")))
    )
    return attributed_trades.filter(F.col("ticker").isNotNull())


def check_trade_prices(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return stock and bond trades whose unit price is `below` or `above` the day's range, or that have `no_range`."""
    # Bond prices are a percentage of the nominal value. Comparing prices scaled by 100 avoids division, so it is exact.
    scaled_price = F.col("price") * F.when(
        F.col("trade_type") == "B", F.col("nominal")
    ).otherwise(100)
    eligible_trades = trades.filter(
        F.col("trade_type").isin("S", "B")
        & is_security()
        & F.col("trade_date").isNotNull()
        & scaled_price.isNotNull()
    )
    daily_ranges = compute_daily_ranges(prices).withColumnRenamed(
        "candle_date", "trade_date"
    )
    failure_reason = (
        F.when(F.col("day_low").isNull() | F.col("day_high").isNull(), "no_range")
        .when(scaled_price < F.col("day_low") * 100, "below")
        .when(scaled_price > F.col("day_high") * 100, "above")
    )
    checked_trades = null_safe_join(
        eligible_trades, daily_ranges, ["ticker", "trade_date"], "left"
    ).select(
        "id",
        "account_id",
        "ticker",
        "trade_date",
        (scaled_price.cast("double") / 100).alias("unit_price"),
        "day_low",
        "day_high",
        failure_reason.alias("problem"),
    )
    return checked_trades.filter(F.col("problem").isNotNull())


def diff_trades(
    stored_trades: DataFrame, exported_trades: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compare the exported trades of `accounts` with their stored trades.

    Return one row per `insert`, `update` or `delete`, with the exported values in the trade columns.
    Updates also list their `changed_columns`.
    """
    value_columns = [name for name in TRADES if name not in TRADE_KEY]
    stored_in_scope = null_safe_join(
        stored_trades, accounts.select("account_id"), ["account_id"], "left_semi"
    )
    old_rows = stored_in_scope.select(*TRADE_KEY, F.struct(*value_columns).alias("old"))
    new_rows = exported_trades.select(*TRADE_KEY, F.struct(*value_columns).alias("new"))
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in value_columns
    ]
    changed_rows = old_rows.join(new_rows, TRADE_KEY, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed_rows.select(
        *TRADE_KEY,
        change_kind.alias("change_kind"),
        F.when(change_kind == "update", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        "new.*",
    )
