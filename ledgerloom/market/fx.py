"""Exchange rates and point-in-time currency conversion."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.conventions import FX_PAIRS
from ledgerloom.functions.dates import to_utc_ntz, to_utc_date
from ledgerloom.operators.asof import asof_join
from ledgerloom.operators.rows import max_row_per_key
from ledgerloom.operators.spans import explode_days, with_span

# Intraday conversion uses a broadcast join if no pair has more than this many quotes in a day.
MAX_BROADCAST_QUOTES_PER_DAY = 32


def fx_rates(prices: DataFrame, pairs: Mapping[str, str] = FX_PAIRS) -> DataFrame:
    """Return the raw closes of the currency instruments as `rate_time`, `rate` and `rate_value`.

    `pairs` maps a ticker to its currency pair name; `USD/RUB` is the price of a dollar in roubles.
    """
    pair_by_ticker = F.create_map(
        *(F.lit(value) for entry in pairs.items() for value in entry)
    )
    return prices.filter(F.col("ticker").isin(*pairs)).select(
        F.col("candle_time").alias("rate_time"),
        pair_by_ticker[F.col("ticker")].alias("rate"),
        F.col("c").alias("rate_value"),
    )


def _pair_name(source: Column, target: Column) -> Column:
    return F.concat(source, F.lit("/"), target)


def _rate_or_identity(source: Column, target: Column, rate: Column) -> Column:
    return F.when(source == target, 1.0).otherwise(rate)


def _rate_on(day: Column) -> Column:
    rates = F.col("_history.rates")
    index = F.datediff(day, "_history.first_day")
    return F.get(
        rates, F.when(index >= F.size(rates), F.size(rates) - 1).otherwise(index)
    )


def conversion_factor_on(source: Column, target: Column, day: Column) -> Column:
    """Return the conversion factor at the end of `day`. Requires `CurrencyConverter.with_daily_rates` first."""
    return _rate_or_identity(source, target, _rate_on(day))


def prune_daily_rates(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Trim each row's daily rates to what `conversion_factor_on` needs for this date range, to reduce shuffle size."""
    rates = F.col("_history.rates")
    history_start = F.col("_history.first_day")
    # Never skip past the last rate, since it also applies to all later days.
    offset = F.greatest(
        F.least(F.datediff(first_day, history_start), F.size(rates) - 1), F.lit(0)
    )
    pruned_rates = F.slice(rates, offset + 1, F.datediff(last_day, first_day) + 1)
    return df.withColumn(
        "_history",
        F.struct(
            F.date_add(history_start, offset).alias("first_day"),
            pruned_rates.alias("rates"),
        ),
    )


def _join_rate_history(
    df: DataFrame, history: DataFrame, source: Column, target: Column
) -> DataFrame:
    return df.join(
        F.broadcast(history),
        _pair_name(source, target) == F.col("_history.pair"),
        "left",
    )


def _apply_conversion(
    df: DataFrame, factor: Column, amounts: Mapping[str, Column]
) -> DataFrame:
    converted = {name: amount * F.col("_factor") for name, amount in amounts.items()}
    return (
        df.withColumn("_factor", factor)
        .withColumns(converted)
        .drop("_factor", "_history")
    )


class CurrencyConverter:
    """Converts amounts between currencies using an `fx_rates` table.

    Same-currency conversion needs no rate. Otherwise the pair's latest quote, direct or inverse, is
    used regardless of age; timestamp ties go to the highest quoted value. The result is null if
    there is no such quote, if its value is null, or on division by zero. Cross rates through a
    third currency are never derived.
    """

    def __init__(self, rates: DataFrame) -> None:
        self._rates = rates.filter(F.col("rate_time").isNotNull())

    @classmethod
    def from_prices(
        cls, prices: DataFrame, pairs: Mapping[str, str] = FX_PAIRS
    ) -> CurrencyConverter:
        return cls(fx_rates(prices, pairs))

    def with_daily_rates(
        self, df: DataFrame, source: Column, target: Column
    ) -> DataFrame:
        """Attach each row's daily rates for `conversion_factor_on`, using a broadcast join to avoid shuffling `df`."""
        return _join_rate_history(df, self._end_of_day_history, source, target)

    def on_day(
        self,
        df: DataFrame,
        source: Column,
        target: Column,
        day: Column,
        **amounts: Column,
    ) -> DataFrame:
        """Add a column for each of `amounts`, converted at the rate as of 23:59:59 UTC on `day`."""
        return _apply_conversion(
            self.with_daily_rates(df, source, target),
            conversion_factor_on(source, target, day),
            amounts,
        )

    def at_time(
        self,
        df: DataFrame,
        source: Column,
        target: Column,
        time: Column,
        **amounts: Column,
    ) -> DataFrame:
        """Add a column for each of `amounts`, converted at the rate as of `time`, a wall-clock time in UTC.

        Uses the day's latest quote so far, falling back to the previous day's close. With daily candles `df` is
        not shuffled. High-frequency feeds are too large to broadcast, so they use an as-of join by pair and day.
        """
        keyed = df.withColumns(
            {"_pair": _pair_name(source, target), "_day": time.cast("date")}
        )
        if self._most_quotes_in_a_day > MAX_BROADCAST_QUOTES_PER_DAY:
            quotes = self._quotes.withColumn("_day", F.to_date("_quoted_at"))
            with_quotes = asof_join(
                keyed, quotes, ["_pair", "_day"], time, "_quoted_at", "_quote"
            )
        else:
            same_pair_and_day = F.expr(
                "_pair = _quote._pair and _day = date(_quote._quoted_at)"
            )
            is_effective = (time >= F.col("_quote._quoted_at")) & F.coalesce(
                time < F.col("_quote._until"), F.lit(True)
            )
            with_quotes = keyed.join(
                F.broadcast(self._intraday_quotes),
                same_pair_and_day & is_effective,
                "left",
            )
        rate = F.when(F.isnull("_quote"), _rate_on(F.date_sub("_day", 1))).otherwise(
            F.col("_quote._rate")
        )
        joined = _join_rate_history(with_quotes, self._midnight_history, source, target)
        return _apply_conversion(
            joined, _rate_or_identity(source, target, rate), amounts
        ).drop("_pair", "_day", "_quote")

    def settled_day(self) -> date | None:
        """Return the day after the last quote, from which all rates are constant, or None if there are no quotes."""
        return self._rates.agg(F.date_add(F.max(to_utc_date("rate_time")), 1)).first()[
            0
        ]

    def daily_factors(self, through: date) -> DataFrame:
        """Return the `factor` that `on_day` applies, with one row per directed `pair` and `value_date`."""
        days = explode_days(
            with_span(
                self._end_of_day_history, F.col("_history.first_day"), F.lit(through)
            )
        )
        return days.select(
            "_history.pair", "value_date", _rate_on(F.col("value_date")).alias("factor")
        )

    def timed_factors(self, through: date) -> DataFrame:
        """Return the factors used by `at_time`: each day's quotes, plus the previous close as an `opening` row."""
        days = explode_days(
            with_span(
                self._midnight_history, F.col("_history.first_day"), F.lit(through)
            )
        )
        opening_factors = days.withColumn(
            "factor", _rate_on(F.date_sub("value_date", 1))
        ).selectExpr(
            "_history.pair",
            "value_date",
            "cast(value_date as timestamp_ntz) as valid_from",
            "true as opening",
            "factor",
        )
        quotes = self._intraday_quotes.select("_quote.*")
        return opening_factors.union(
            quotes.selectExpr(
                "_pair", "date(_quoted_at)", "_quoted_at", "false", "_rate"
            )
        )

    @cached_property
    def _quotes(self) -> DataFrame:
        """Direct and inverse rows for every quote, with the conversion multiplier in `_rate`."""
        value = F.col("rate_value").cast("double")
        inverse_pair = F.array_join(F.reverse(F.split("rate", "/")), "/")
        directions = F.array(
            F.struct(F.col("rate").alias("_pair"), value.alias("_rate")),
            F.struct(
                inverse_pair.alias("_pair"),
                F.try_divide(F.lit(1.0), value).alias("_rate"),
            ),
        )
        return self._rates.select(
            to_utc_ntz("rate_time").alias("_quoted_at"),
            "rate_value",
            F.inline(directions),
        )

    @cached_property
    def _most_quotes_in_a_day(self) -> int:
        daily_counts = (
            self._rates.select("rate", "rate_time")
            .distinct()
            .groupBy("rate", to_utc_date("rate_time"))
            .count()
        )
        return daily_counts.agg(F.max("count")).first()[0] or 0

    @cached_property
    def _intraday_quotes(self) -> DataFrame:
        """Quotes deduplicated by pair and timestamp, with the time of the next same-day quote in `_until`."""
        deduplicated = max_row_per_key(
            self._quotes, ["_pair", "_quoted_at"], ["rate_value"]
        )
        valid_until = F.lead("_quoted_at").over(
            Window.partitionBy("_pair", F.to_date("_quoted_at")).orderBy("_quoted_at")
        )
        return deduplicated.select(
            F.struct("_pair", "_quoted_at", valid_until.alias("_until"), "_rate").alias(
                "_quote"
            )
        )

    @cached_property
    def _end_of_day_history(self) -> DataFrame:
        """Daily rates as of 23:59:59. Quotes later within that final second take effect the next day."""
        return self._history(F.col("_quoted_at") + F.expr("interval '0.999999' second"))

    @cached_property
    def _midnight_history(self) -> DataFrame:
        return self._history(F.col("_quoted_at"))

    def _history(self, effective_time: Column) -> DataFrame:
        """Build one row per directed pair, with forward-filled daily closing rates from its first quote to its last.

        This takes 8 bytes per pair and calendar day, regardless of the number of quotes.
        """
        closes = self._quotes.groupBy(
            "_pair", effective_time.cast("date").alias("day")
        ).agg(
            F.max(F.struct("_quoted_at", "rate_value", "_rate"))["_rate"].alias("rate")
        )
        closes_by_pair = closes.groupBy("_pair").agg(
            F.sort_array(F.collect_list(F.struct("day", "rate"))).alias("closes")
        )

        def forward_fill(close: Column, index: Column) -> Column:
            days_to_next = F.datediff(F.get("closes", index + 1)["day"], close["day"])
            return F.array_repeat(close["rate"], F.coalesce(days_to_next, F.lit(1)))

        history = F.struct(
            F.col("_pair").alias("pair"),
            F.col("closes")[0]["day"].alias("first_day"),
            F.flatten(F.transform("closes", forward_fill)).alias("rates"),
        )
        return closes_by_pair.select(history.alias("_history"))
