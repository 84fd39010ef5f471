"""One-day value at risk by historical simulation, applying past price and FX returns to current holdings."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.conventions import HOME_CURRENCY
from ledgerloom.functions.dates import shift_months
from ledgerloom.market.fx import CurrencyConverter
from ledgerloom.market.prices import price_asof
from ledgerloom.operators.rows import null_safe_join, top_n_per_key
from ledgerloom.schemas import POSITION_KEY
from ledgerloom.session import reliable_checkpoint

_INSTRUMENT_KEY = ["ticker", "original_currency"]
_SATURDAY = 5


def compute_value_at_risk(
    positions: DataFrame, prices: DataFrame, today: date, tail_percent: int = 5
) -> DataFrame:
    """Compute each account's rouble value and loss metrics, with one scenario per weekday in the year ending `today`.

    `positions` is the daily performance for `today`. The tail is the worst `tail_percent` percent of scenarios, rounded
    up: `worst_loss` is its maximum loss, `value_at_risk` its minimum and `expected_shortfall` its mean. A holding's
    return is zero unless it has a positive rouble price on both the scenario date and the previous weekday.

    Each instrument's returns are shuffled as a single array, then pre-aggregated per account and day within each task.
    """
    start_date = shift_months(today, -12) + timedelta(days=1)
    num_scenarios = sum(
        (start_date + timedelta(offset)).weekday() < _SATURDAY
        for offset in range((today - start_date).days + 1)
    )
    tail_size = -(-num_scenarios * tail_percent // 100)

    valued_positions = positions.filter(
        (F.col("currency") == HOME_CURRENCY) & (F.col("current_value") != 0)
    )
    holdings = top_n_per_key(
        valued_positions, POSITION_KEY, [F.col("original_currency")], 1, "place"
    )
    holdings = reliable_checkpoint(
        holdings.select("account_id", *_INSTRUMENT_KEY, "current_value")
    )
    scenario_returns = _compute_scenario_returns(
        holdings.select(*_INSTRUMENT_KEY).distinct(), prices, start_date, today
    )

    exposures = null_safe_join(
        holdings, scenario_returns.hint("merge"), _INSTRUMENT_KEY
    ).select("*", F.inline("moves"))
    scenario_losses = exposures.groupBy("account_id", "value_date").agg(
        F.expr("sum(-current_value * move) as loss")
    )
    account_losses = scenario_losses.groupBy("account_id").agg(
        F.collect_list("loss").alias("losses")
    )
    account_values = holdings.groupBy("account_id").agg(
        F.sum("current_value").alias("value_rub")
    )

    def get_tail_losses(losses: Column) -> Column:
        zero_padding = F.array_repeat(F.lit(0.0), num_scenarios - F.size(losses))
        return F.slice(
            F.sort_array(F.concat(losses, zero_padding), asc=False), 1, tail_size
        )

    account_tails = account_values.join(
        account_losses, "account_id", "left"
    ).withColumn("tail", get_tail_losses(F.coalesce("losses", F.array())))
    return account_tails.select(
        "account_id",
        "value_rub",
        F.array_max("tail").alias("worst_loss"),
        F.array_min("tail").alias("value_at_risk"),
        (
            F.aggregate("tail", F.lit(0.0), lambda acc, loss: acc + loss) / tail_size
        ).alias("expected_shortfall"),
    )


def _compute_scenario_returns(
    instruments: DataFrame, prices: DataFrame, start_date: date, today: date
) -> DataFrame:
    """Collect each instrument's weekday returns in roubles into a `moves` array, omitting days without a return."""
    close_prices = price_asof(
        prices, today, since=start_date - timedelta(days=3)
    ).filter(F.weekday("value_date") < _SATURDAY)
    daily_prices = CurrencyConverter.from_prices(prices).on_day(
        instruments.join(close_prices.hint("merge"), "ticker"),
        F.col("original_currency"),
        F.lit(HOME_CURRENCY),
        F.col("value_date"),
        price=F.col("close_price"),
    )
    daily_prices = daily_prices.withColumn(
        "before",
        F.lag("price").over(Window.partitionBy(*_INSTRUMENT_KEY).orderBy("value_date")),
    )
    valid_prices = daily_prices.filter(
        (F.col("value_date") >= start_date)
        & (F.col("price") > 0)
        & (F.col("before") > 0)
    )
    daily_return = F.struct(
        "value_date", (F.col("price") / F.col("before") - 1).alias("move")
    )
    return valid_prices.groupBy(*_INSTRUMENT_KEY).agg(
        F.collect_list(daily_return).alias("moves")
    )
