"""Portfolio net worth and return metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.conventions import HOME_CURRENCY, REPORTING_CURRENCIES
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.interest import balancing_rate, cash_flow
from ledgerloom.functions.numbers import sum_or_zero
from ledgerloom.market.fx import CurrencyConverter
from ledgerloom.operators.rows import union_all
from ledgerloom.portfolio.cash import compute_daily_cash_balances
from ledgerloom.portfolio.performance import (
    compute_daily_performance,
    build_quoted_spans,
)
from ledgerloom.portfolio.positions import compute_daily_effects, build_reporting_series
from ledgerloom.schemas import POSITION_KEY, SERIES_KEY
from ledgerloom.session import reliable_checkpoint

# The daily return is treated as zero when invested capital is at or below this threshold.
MIN_RETURN_BASE = 0.01


def net_worth_daily(
    trades: DataFrame, prices: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Compute each account's daily securities and cash value in roubles, from its first trade through `today`.

    A position with several rouble series is counted once, using the alphabetically first original currency.
    `unconverted_count` is the number of currencies with a non-zero cash balance that could not be converted.
    """
    converter = CurrencyConverter.from_prices(prices)
    home_currency_series = build_reporting_series(trades).filter(
        F.col("currency") == HOME_CURRENCY
    )
    series = home_currency_series.groupBy(*POSITION_KEY, "currency").agg(
        F.min("original_currency").alias("original_currency")
    )
    securities = compute_daily_performance(
        build_quoted_spans(
            trades, prices, payments, today, series=series, converter=converter
        )
    )
    cash = converter.on_day(
        compute_daily_cash_balances(trades, today),
        F.col("currency"),
        F.lit(HOME_CURRENCY),
        F.col("value_date"),
        cash=F.col("balance"),
    )
    is_unconverted = (F.col("balance") != 0) & F.col("cash").isNull()
    assets = union_all(
        [
            securities.select("account_id", "value_date", "current_value"),
            cash.select(
                "account_id", "value_date", "cash", is_unconverted.alias("unconverted")
            ),
        ]
    )
    # Repartition first: securities are partitioned by ticker, so partial aggregation would hold most account-days in every task.
    partitioned_assets = assets.withColumn(
        "month", month_start("value_date")
    ).repartition("account_id", "month")
    daily_totals = partitioned_assets.groupBy("account_id", "month", "value_date").agg(
        sum_or_zero("current_value").alias("securities_rub"),
        sum_or_zero("cash").alias("cash_rub"),
        (sum_or_zero("current_value") + sum_or_zero("cash")).alias("net_worth_rub"),
        F.count_if("unconverted").cast("int").alias("unconverted_count"),
    )
    return daily_totals.drop("month")


def portfolio_returns(
    day_over_day: DataFrame, currencies: Sequence[str] = REPORTING_CURRENCIES
) -> DataFrame:
    """Compute the time-weighted `daily_return`, compounded `growth` and `drawdown` per account and currency.

    `day_over_day` is the output of `compute_day_over_day`. Money invested on a day is added to the
    denominator of that day's return, so a purchase does not count as a gain. A series is included only
    if it can be valued on both days and was not short on the previous day.
    """

    def has_valuation(struct_name: str) -> Column:
        return F.col(f"{struct_name}.total").isNotNull() & (
            F.col(f"{struct_name}.current_price") > 0
        )

    is_eligible = (
        has_valuation("closing")
        & has_valuation("opening")
        & (F.col("opening.quantity") >= 0)
    )
    daily_gains = day_over_day.filter(F.col("currency").isin(*currencies)).withColumns(
        {
            "gain": F.when(is_eligible, F.expr("closing.total - opening.total")),
            "base": F.when(
                is_eligible,
                F.expr("opening.current_value + (closing.outcome - opening.outcome)"),
            ),
        }
    )

    portfolio_key = ["account_id", "currency"]
    daily_return = F.when(
        F.sum("base") > MIN_RETURN_BASE, F.sum("gain") / F.sum("base")
    ).otherwise(0.0)
    # The input is partitioned by account and month, so including the month in the grouping key avoids a shuffle.
    grouped_by_day = daily_gains.groupBy(*portfolio_key, "month_start", "value_date")
    returns = grouped_by_day.agg(daily_return.alias("daily_return")).drop("month_start")
    cumulative_window = (
        Window.partitionBy(*portfolio_key)
        .orderBy("value_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    compounded_returns = returns.withColumn(
        "growth", F.product(1 + F.col("daily_return")).over(cumulative_window)
    )
    return compounded_returns.withColumn(
        "drawdown", F.col("growth") / F.max("growth").over(cumulative_window) - 1
    )


def fx_gain_split(
    performance: DataFrame, converter: CurrencyConverter, today: date
) -> DataFrame:
    """Split the rouble profit on USD positions as of `today` into asset gain and FX gain."""

    def get_total_in(currency: str) -> Column:
        return F.max(F.when(F.col("currency") == currency, F.col("total"))).alias(
            f"total_{currency.lower()}"
        )

    usd_series = performance.filter(
        (F.col("value_date") == F.lit(today)) & (F.col("original_currency") == "USD")
    )
    positions = usd_series.groupBy(*POSITION_KEY, "original_currency").agg(
        get_total_in("USD"), get_total_in("RUB")
    )
    converted = converter.on_day(
        positions.filter(
            F.col("total_usd").isNotNull() & F.col("total_rub").isNotNull()
        ),
        F.col("original_currency"),
        F.lit("RUB"),
        F.lit(today),
        asset_gain_rub=F.col("total_usd"),
    )
    return converted.withColumn(
        "fx_gain_rub", F.col("total_rub") - F.col("asset_gain_rub")
    ).drop("original_currency")


def compute_money_weighted_return(
    trades: DataFrame,
    performance: DataFrame,
    converter: CurrencyConverter,
    today: date,
    currencies: Sequence[str] = REPORTING_CURRENCIES,
) -> DataFrame:
    """Compute the `net_gain` and internal rate of return of each account's securities, per currency.

    Only series that can be valued on `today` are included, and their value is treated as a final inflow.
    Cash flows are summed per day before `collect_list`, which limits each array to one element per day.
    """
    is_valued_today = (F.col("value_date") == F.lit(today)) & F.col("total").isNotNull()
    closing_values = reliable_checkpoint(
        performance.filter(
            is_valued_today & F.col("currency").isin(*currencies)
        ).select(*SERIES_KEY, "current_value")
    )
    effects = compute_daily_effects(
        trades, closing_values.select(*SERIES_KEY), converter, today
    ).fillna(0.0)
    net_flow = F.col("got") + F.col("divs") - F.col("spent") - F.col("fees")

    portfolio_key = ["account_id", "currency"]
    cash_flows = union_all(
        [
            effects.select(
                *portfolio_key,
                F.datediff(F.lit(today), "trade_date").alias("age"),
                net_flow.alias("flow"),
            ),
            closing_values.select(
                *portfolio_key,
                F.lit(0).alias("age"),
                F.col("current_value").alias("flow"),
            ),
        ]
    )
    daily_flows = cash_flows.groupBy(*portfolio_key, "age").agg(
        F.sum("flow").alias("flow")
    )
    portfolios = daily_flows.groupBy(*portfolio_key).agg(
        F.sum("flow").alias("net_gain"),
        F.sort_array(F.collect_list(cash_flow(F.col("flow"), F.col("age")))).alias(
            "flows"
        ),
    )
    return portfolios.select(
        *portfolio_key,
        "net_gain",
        balancing_rate(F.col("flows")).alias("annual_return"),
    )
