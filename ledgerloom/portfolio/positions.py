"""Position history: each account's purchases, sales, fees and dividends per security.

A position is reported in several currencies. Each currency view is a series, keyed by account,
ticker, `original_currency` and `currency`.

A sum stays null until it has a non-null input, and that null propagates to the totals: a position
with no recorded fees has an unknown cost rather than an understated one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.conventions import CASH_TICKER, REPORTING_CURRENCIES
from ledgerloom.market.fx import CurrencyConverter
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.operators.spans import explode_days, with_span
from ledgerloom.portfolio.trades import (
    attribute_trades,
    is_buy,
    is_security,
    is_sell,
    quantity_change,
)
from ledgerloom.schemas import POSITION_KEY, SERIES_KEY, TOTAL_TYPE
from ledgerloom.session import get_parallelism

CASH_FLOW_COLUMNS = ["spent", "fees", "got", "divs"]
EFFECT_COLUMNS = ["quantity", *CASH_FLOW_COLUMNS]


def ticker_full() -> Column:
    """Return the display name of a series, such as `AAA USD`."""
    return F.concat("ticker", F.lit(" "), "currency").alias("ticker_full")


def build_reporting_series(
    trades: DataFrame,
    currencies: Sequence[str] = REPORTING_CURRENCIES,
    cash_ticker: str = CASH_TICKER,
) -> DataFrame:
    """Build the series for each position: one in its native currency and one for each of `currencies`.

    If a ticker was traded in several currencies, the alphabetically first is its native currency, and
    a converted series uses the first one that differs from the target as its source currency.
    """
    native_currency = F.min("currency")
    currency_pairs = [(native_currency, native_currency)]
    currency_pairs += [
        (F.min(F.when(F.col("currency") != target, F.col("currency"))), F.lit(target))
        for target in currencies
    ]
    candidates = [
        F.struct(source.alias("original_currency"), target.alias("currency"))
        for source, target in currency_pairs
    ]
    positions = (
        trades.filter(is_security(cash_ticker))
        .groupBy(*POSITION_KEY)
        .agg(F.array(*candidates).alias("views"))
    )
    series = positions.select(*POSITION_KEY, F.inline(F.array_distinct("views")))
    has_source = F.col("original_currency").isNotNull() | F.col("currency").isNull()
    return series.filter(has_source).select(*SERIES_KEY, ticker_full())


def build_series_calendars(trades: DataFrame, series: DataFrame) -> DataFrame:
    """Return each series with `opened_on`, the date of its account's first trade of any type."""
    first_trade_dates = trades.groupBy("account_id").agg(
        F.min("trade_date").alias("opened_on")
    )
    calendars = null_safe_join(
        series.select(*SERIES_KEY), first_trade_dates, ["account_id"]
    )
    # Each row later explodes into hundreds of days, so repartition explicitly to stop AQE coalescing the small partitions.
    # The keys are reversed because Spark would otherwise eliminate this shuffle as a duplicate of the previous one.
    return calendars.repartition(
        get_parallelism(trades.sparkSession), *reversed(POSITION_KEY)
    )


def series_grid(trades: DataFrame, series: DataFrame, today: date) -> DataFrame:
    """Return one row per series and day, from the account's first trade through `today`."""
    return explode_days(
        with_span(
            build_series_calendars(trades, series), F.col("opened_on"), F.lit(today)
        )
    ).drop("opened_on")


def _compute_unconverted_effects(trades: DataFrame) -> DataFrame:
    """Compute the quantity change and cash flows of each dated trade for each security it references.

    Bond prices are a percentage of the nominal value. For a dividend, the price is the total payout.
    A bond sale contributes only its fee.
    """
    price = F.col("price").cast("double")
    quantity = F.col("quantity").cast("double")
    bond_price = price / 100 * F.col("nominal").cast("double")
    attributed_trades = attribute_trades(trades.filter(F.col("trade_date").isNotNull()))
    return attributed_trades.select(
        "id",
        *POSITION_KEY,
        "trade_date",
        quantity_change().alias("quantity"),
        F.when(is_buy("S"), price * quantity)
        .when(is_buy("B"), bond_price * quantity)
        .alias("spent"),
        F.col("fee").cast("double").alias("fees"),
        F.when(is_sell("S"), price * quantity).alias("got"),
        F.when(is_buy("D"), price).alias("divs"),
    )


def _convert_to_series_currency(
    effects: DataFrame, converter: CurrencyConverter
) -> DataFrame:
    cash_flows = {name: F.col(name) for name in CASH_FLOW_COLUMNS}
    return converter.on_day(
        effects,
        F.col("original_currency"),
        F.col("currency"),
        F.col("trade_date"),
        **cash_flows,
    )


def trade_effects(
    trades: DataFrame, series: DataFrame, converter: CurrencyConverter
) -> DataFrame:
    """Compute each trade's quantity change and cash flows per series, converted at the trade date's FX rate."""
    effects = _convert_to_series_currency(
        null_safe_join(_compute_unconverted_effects(trades), series, POSITION_KEY),
        converter,
    )
    return effects.select("id", *SERIES_KEY, "trade_date", *EFFECT_COLUMNS)


def aggregate_daily_activity(trades: DataFrame) -> DataFrame:
    """Aggregate `operations_count` and the unconverted effects per position and trade date.

    A single FX rate applies to the whole day, so trades can be pre-aggregated before the join fans
    them out to each series. This caps even the most active position at one row per day.
    """
    grouped_effects = _compute_unconverted_effects(trades).groupBy(
        *POSITION_KEY, "trade_date"
    )
    return grouped_effects.agg(
        F.count("*").alias("operations_count"),
        *(F.sum(name).alias(name) for name in EFFECT_COLUMNS),
    )


def compute_daily_effects(
    trades: DataFrame, series: DataFrame, converter: CurrencyConverter, today: date
) -> DataFrame:
    """Return converted daily activity per series through `today`. An inactive series keeps one row with a null date."""
    activity = aggregate_daily_activity(
        trades.filter(F.col("trade_date") <= F.lit(today))
    )
    return _convert_to_series_currency(
        series.join(activity, POSITION_KEY, "left"), converter
    )


def build_position_spans(
    trades: DataFrame, series: DataFrame, converter: CurrencyConverter, today: date
) -> DataFrame:
    """Build date spans covering each series' calendar, with the running totals as of each `trade_date`.

    `earlier` holds the totals before that date. The first span of a series starts at the account's
    opening date; `explode_position_spans` nulls out the days before the series' first trade.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("trade_date")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    effects = compute_daily_effects(
        trades, build_series_calendars(trades, series), converter, today
    )
    totals = effects.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in EFFECT_COLUMNS}
    )
    totals = totals.withColumn("quantity", F.col("quantity").cast(TOTAL_TYPE))
    start_date = F.when(
        F.row_number().over(series_window) == 1, F.col("opened_on")
    ).otherwise(F.col("trade_date"))
    end_date = F.coalesce(
        F.date_sub(F.lead("trade_date").over(series_window), 1), F.lit(today)
    )
    totals_with_previous = totals.withColumn(
        "earlier", F.lag(F.struct(*EFFECT_COLUMNS)).over(series_window)
    )
    return with_span(totals_with_previous, start_date, end_date).drop("opened_on")


def explode_position_spans(spans: DataFrame) -> DataFrame:
    """Explode position spans into daily rows, each with that day's `operations_count` and the latest `trade_date`."""
    has_traded = F.col("value_date") >= F.col("trade_date")
    operations_count = F.when(
        F.col("value_date") == F.col("trade_date"), F.col("operations_count")
    ).when(has_traded, 0)
    totals = {
        name: F.when(has_traded, F.col(name))
        for name in [*EFFECT_COLUMNS, "trade_date"]
    }
    return explode_days(spans).withColumns(
        {**totals, "operations_count": operations_count}
    )


def running_positions(
    trades: DataFrame, series: DataFrame, converter: CurrencyConverter, today: date
) -> DataFrame:
    """Compute the running totals of each series for every day of its account's calendar."""
    daily_positions = explode_position_spans(
        build_position_spans(trades, series, converter, today)
    )
    return daily_positions.select(
        *SERIES_KEY, "value_date", *EFFECT_COLUMNS, "operations_count"
    )
