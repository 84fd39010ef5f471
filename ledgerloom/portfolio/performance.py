"""Daily market value and profit of every series.

The result has one row per series and day and is by far the largest table, so it is never shuffled. Position
spans are split at month boundaries and joined to one row of quotes per ticker and month, and only then
exploded into days. Including the month in the join key also reduces skew from widely held tickers.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start, week_end, week_start
from ledgerloom.market.bonds import compute_accrued_interest
from ledgerloom.market.fx import (
    CurrencyConverter,
    conversion_factor_on,
    prune_daily_rates,
)
from ledgerloom.market.prices import price_asof
from ledgerloom.operators.rows import null_safe_join, union_all
from ledgerloom.operators.spans import restrict_to_days, split_by_month, clip_span_start
from ledgerloom.portfolio.positions import (
    EFFECT_COLUMNS,
    explode_position_spans,
    build_position_spans,
    build_reporting_series,
    ticker_full,
)
from ledgerloom.schemas import PORTFOLIO_PERFORMANCE, SERIES_KEY
from ledgerloom.session import get_parallelism

MEASURES = [
    *EFFECT_COLUMNS,
    "current_price",
    "current_value",
    "outcome",
    "income",
    "total",
]
WEEKLY_COLUMNS = [
    "account_id",
    "value_date",
    "wdate",
    *SERIES_KEY[1:],
    "ticker_full",
    *MEASURES,
]

_MAX_SUNDAYS_PER_MONTH = 5
_VISIBLE_CONDITION = "quantity > 0 or operations_count > 0"


def _build_monthly_quotes(
    prices: DataFrame,
    payments: DataFrame,
    today: date,
    since: date | None,
    weekly: bool,
) -> DataFrame:
    """Build date-keyed maps of closes and accrued interest per ticker and month, including the prior month's last day."""
    lookback_date = since and since - timedelta(days=1)
    closes = price_asof(prices, today, lookback_date, weekly).select(
        "ticker", "value_date", F.col("close_price").cast("double")
    )
    accrued = compute_accrued_interest(
        payments, today, lookback_date
    ).withColumnRenamed("bond", "ticker")
    if weekly:
        accrued = accrued.filter(F.col("value_date") == week_end("value_date", today))
    daily_quotes = union_all([closes, accrued])
    quote_month = month_start("value_date")
    next_day_month = month_start(F.date_add("value_date", 1))
    months = F.when(quote_month == next_day_month, F.array(quote_month)).otherwise(
        F.array(quote_month, next_day_month)
    )

    def collect_by_date(col_name: str) -> Column:
        return F.map_from_entries(
            F.collect_list(
                F.when(F.col(col_name).isNotNull(), F.struct("value_date", col_name))
            )
        )

    grouped = daily_quotes.withColumn("month_start", F.explode(months)).groupBy(
        "ticker", "month_start"
    )
    return grouped.agg(
        collect_by_date("close_price").alias("closes"),
        collect_by_date("nkd").alias("accrued"),
    )


def build_quoted_spans(
    trades: DataFrame,
    prices: DataFrame,
    payments: DataFrame,
    today: date,
    since: date | None = None,
    series: DataFrame | None = None,
    converter: CurrencyConverter | None = None,
    weekly: bool = False,
) -> DataFrame:
    """Build position spans of at most one month, joined to the quotes and exchange rates needed to value them.

    `since` excludes earlier days, though their trades still count. `series` and `converter` override
    `build_reporting_series` and the default exchange rates, to report fewer series or other currencies.
    `weekly` limits quotes to the last day of each week, which is all that `get_week_end_values` looks up.
    """
    converter = converter or CurrencyConverter.from_prices(prices)
    spans = build_position_spans(
        trades,
        build_reporting_series(trades) if series is None else series,
        converter,
        today,
    )
    monthly_spans = split_by_month(
        (clip_span_start(spans, since) if since else spans).select("*", ticker_full())
    )
    # A sort-merge join emits rows in month order, which matches the write order of the snapshot's partitions.
    quotes = _build_monthly_quotes(prices, payments, today, since, weekly).hint("merge")
    quoted_spans = null_safe_join(
        monthly_spans, quotes, ["month_start", "ticker"], "left"
    )
    return converter.with_daily_rates(
        quoted_spans, F.col("original_currency"), F.col("currency")
    )


def _with_prices_on(positions: DataFrame, price_date: Column) -> DataFrame:
    factor = conversion_factor_on(
        F.col("original_currency"), F.col("currency"), price_date
    )
    return positions.withColumns(
        {
            "current_price": F.col("closes")[price_date] * factor,
            "nkd": F.col("accrued")[price_date] * factor,
        }
    )


def price_positions(spans: DataFrame) -> DataFrame:
    """Explode quoted spans into days with `current_price` and accrued interest `nkd`, converted at each day's rate."""
    return _with_prices_on(explode_position_spans(spans), F.col("value_date"))


def position_valuation(positions: DataFrame) -> DataFrame:
    """Add market value, cash paid (`outcome`) and received (`income`), profit (`total`) and `visible`.

    A position is visible while it is held, and on any day with a trade.
    """
    valued = positions.withColumns(
        {
            "current_value": F.expr("quantity * (current_price + coalesce(nkd, 0))"),
            "outcome": F.expr("spent + fees"),
            "income": F.expr("coalesce(got, 0) + coalesce(divs, 0)"),
            "visible": F.expr(_VISIBLE_CONDITION),
        }
    )
    return valued.withColumn("total", F.expr("current_value + income - outcome"))


def compute_daily_performance(spans: DataFrame) -> DataFrame:
    """Compute the daily valuation of the spans returned by `build_quoted_spans`."""
    return position_valuation(price_positions(spans)).selectExpr(*PORTFOLIO_PERFORMANCE)


def portfolio_performance(
    trades: DataFrame,
    prices: DataFrame,
    payments: DataFrame,
    today: date,
    since: date | None = None,
) -> DataFrame:
    """Compute the daily valuation of each series from its account's first trade, or from `since`, through today."""
    return compute_daily_performance(
        build_quoted_spans(trades, prices, payments, today, since)
    )


def week_visibility(spans: DataFrame, today: date) -> DataFrame:
    """Explode position spans into days, adding the week's Monday (`wdate`) and a `visible_in_week` flag.

    The flag is true if the series is visible on any day of the week. Each span provides the dates of its opening
    trade and of the next trade. In a week that contains neither, visibility is constant.
    """
    next_trade_date = F.when(F.col("last_day") < today, F.date_add("last_day", 1))
    daily_positions = explode_position_spans(
        spans.withColumns(
            {"opening_trade": F.col("trade_date"), "next_trade": next_trade_date}
        )
    )
    positions_with_week = daily_positions.withColumns(
        {"visible": F.expr(_VISIBLE_CONDITION), "wdate": week_start("value_date")}
    )
    has_trade_in_week = F.col("wdate").isin(
        week_start("opening_trade"), week_start("next_trade")
    )
    visible_in_week = (
        F.when(has_trade_in_week, True)
        .otherwise(F.col("visible"))
        .alias("visible_in_week")
    )
    return positions_with_week.select(
        *SERIES_KEY, "value_date", "visible", "wdate", visible_in_week
    )


def week_last_values(spans: DataFrame, today: date) -> DataFrame:
    """Value quoted spans on the last day of each week and add `visible_in_week`, without generating the other days.

    A quantity only changes with a trade, so a series is visible on some day of the week if and only if
    it is visible on the last day or was traded since Monday.
    """
    first_sunday = F.date_add(week_start("first_day"), 6)
    week_ends = F.array(
        *(F.date_add(first_sunday, 7 * week) for week in range(_MAX_SUNDAYS_PER_MONTH)),
        F.lit(today),
    )
    # Unlike `restrict_to_days`, this filter is pushed down below the shuffle for the join with the quotes.
    week_end_spans = spans.filter(week_end("first_day", today) <= F.col("last_day"))
    weekly_positions = price_positions(
        restrict_to_days(week_end_spans, week_ends)
    ).withColumn("wdate", week_start("value_date"))
    visible_in_week = F.expr("visible or trade_date >= wdate").alias("visible_in_week")
    return position_valuation(weekly_positions).select(
        *SERIES_KEY, "wdate", "value_date", *MEASURES, visible_in_week
    )


def compute_weekly_performance(spans: DataFrame, today: date) -> DataFrame:
    """Build the weekly report directly from quoted spans. Spans without a visible week are dropped before the shuffle."""
    is_held_or_traded = (F.col("quantity") > 0) | (
        F.col("trade_date") >= week_start("first_day")
    )
    visible_spans = spans.filter(
        is_held_or_traded & (F.col("trade_date") <= F.col("last_day"))
    )
    return (
        week_last_values(visible_spans, today)
        .filter("visible_in_week")
        .select("*", ticker_full())
        .select(*WEEKLY_COLUMNS)
    )


def compute_day_over_day(spans: DataFrame) -> DataFrame:
    """Explode quoted spans into days, with each day's measures as `closing` and the previous day's as `opening`.

    Both are computed within the row, which avoids sorting all daily rows for a `lag`. The output is partitioned
    by account and `month_start`, so the days in each group can be aggregated within a single task.
    """
    pruned_spans = prune_daily_rates(
        spans, F.date_sub("first_day", 1), F.col("last_day")
    )
    # Spans arrive partitioned by ticker, which would leave every task with daily partial sums for most accounts.
    spans_by_account = pruned_spans.repartition(
        get_parallelism(spans.sparkSession), "account_id", "month_start"
    )
    daily_values = position_valuation(price_positions(spans_by_account)).withColumn(
        "closing", F.struct(*MEASURES)
    )
    pre_trade_columns = {
        name: F.expr(f"if(operations_count > 0, earlier.{name}, {name})")
        for name in EFFECT_COLUMNS
    }
    previous_day_values = position_valuation(
        _with_prices_on(
            daily_values.withColumns(pre_trade_columns), F.date_sub("value_date", 1)
        )
    )
    return previous_day_values.select(
        *SERIES_KEY,
        "month_start",
        "value_date",
        F.struct(*MEASURES).alias("opening"),
        "closing",
    )
