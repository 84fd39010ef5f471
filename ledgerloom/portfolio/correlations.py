"""Return correlations between securities bought by the same accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.market.prices import compute_daily_returns
from ledgerloom.operators.itemsets import frequent_itemsets
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.portfolio.trades import is_buy, is_security

PAIR_KEY = ["ticker_a", "ticker_b"]


def find_co_owned_pairs(trades: DataFrame, min_accounts: int) -> DataFrame:
    """Return the pairs of securities for which at least `min_accounts` accounts have bought both."""
    purchases = trades.filter(is_buy("S", "B") & is_security())
    pairs = frequent_itemsets(
        purchases, ["account_id"], "ticker", min_accounts, max_size=2
    )
    return pairs.select(
        F.col("items")[0].alias("ticker_a"),
        F.col("items")[1].alias("ticker_b"),
        F.col("basket_count").alias("account_count"),
    )


def _build_return_histories(prices: DataFrame) -> DataFrame:
    """Return one row per ticker with its daily returns as an array, null-padded to one element per calendar day."""
    returns = compute_daily_returns(prices).filter(F.col("daily_return").isNotNull())
    returns_by_ticker = returns.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("candle_date", "daily_return"))).alias(
            "days"
        )
    )

    def pad_with_nulls(day: Column, index: Column) -> Column:
        gap_days = F.coalesce(
            F.datediff(F.get("days", index + 1)["candle_date"], day["candle_date"]) - 1,
            F.lit(0),
        )
        return F.concat(
            F.array(day["daily_return"]),
            F.array_repeat(F.lit(None).cast("double"), gap_days),
        )

    history = F.struct(
        F.col("days")[0]["candle_date"].alias("first_day"),
        F.flatten(F.transform("days", pad_with_nulls)).alias("returns"),
    )
    return returns_by_ticker.select("ticker", history.alias("history"))


def holding_correlations(
    trades: DataFrame, prices: DataFrame, min_accounts: int = 2, min_days: int = 20
) -> DataFrame:
    """Compute the Pearson correlation of daily returns for each pair of co-owned securities.

    Each pair is joined to two return arrays that are aligned within the task, which avoids shuffling a row per
    pair and day. The correlation is null with fewer than `min_days` common days or if either series is constant.
    """
    pairs = find_co_owned_pairs(trades, min_accounts)
    histories = _build_return_histories(prices)
    for side in "ab":
        history = histories.withColumnsRenamed(
            {"ticker": f"ticker_{side}", "history": side}
        )
        pairs = null_safe_join(pairs, history, [f"ticker_{side}"], "left")

    pair_returns = pairs.select(
        *PAIR_KEY,
        "account_count",
        F.col("b.returns").alias("returns_b"),
        F.datediff("a.first_day", "b.first_day").alias("lead"),
        F.posexplode_outer("a.returns").alias("index", "return_a"),
    )
    return_a = F.col("return_a")
    return_b = F.get("returns_b", F.col("index") + F.col("lead"))
    x = F.when(return_b.isNotNull(), return_a)
    y = F.when(return_a.isNotNull(), return_b)
    is_defined = (
        (F.count(x) >= min_days) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    )
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return pair_returns.groupBy(*PAIR_KEY, "account_count").agg(
        F.count(x).alias("day_count"),
        F.when(is_defined, correlation).alias("correlation"),
    )
