"""Streaming jobs for price candles and trades."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import week_start
from ledgerloom.market.prices import CANDLE_PRECEDENCE, with_candle_date
from ledgerloom.operators.rows import null_safe_join, union_all
from ledgerloom.portfolio.trades import is_security, quantity_change
from ledgerloom.schemas import AMOUNT_TYPE, POSITION_KEY, TOTAL_TYPE
from ledgerloom.storage import Table, Warehouse
from ledgerloom.storage.table import partition_by_bucket, partition_by_month
from ledgerloom.streaming.runner import MicroBatch, Source, filter_by_batch_keys
from ledgerloom.streaming.totals import RunningTotals

_CLOSE_SCHEMA = {"close_price": AMOUNT_TYPE, "candle_time": "timestamp"}
_CANDLE_TYPE = f"struct<candle_time: timestamp, close_price: {AMOUNT_TYPE}>"
_WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]


def _pivot_by_weekday(prices: DataFrame) -> DataFrame:
    """Key each candle by ticker and week, and place it in the column for its weekday."""
    candle = F.struct(*CANDLE_PRECEDENCE)
    weekday_columns = [
        F.when(F.weekday("candle_date") == i, candle).alias(day)
        for i, day in enumerate(_WEEKDAYS)
    ]
    return with_candle_date(prices).select(
        "ticker", week_start("candle_date").alias("wdate"), *weekday_columns
    )


def _roll_up_weekly_candles(pivoted_df: DataFrame) -> DataFrame:
    """Aggregate each week's deduplicated daily candles into one OHLCV candle."""
    volume = F.aggregate(
        "days.v", F.lit(None).cast("bigint"), lambda acc, x: F.coalesce(acc + x, acc, x)
    )
    return pivoted_df.withColumn("days", F.array_compact(F.array(*_WEEKDAYS))).select(
        "ticker",
        "wdate",
        F.element_at("days.o", 1).alias("o"),
        F.element_at("days.c", -1).alias("c"),
        F.array_max("days.h").alias("h"),
        F.array_min("days.l").alias("l"),
        volume.alias("v"),
        F.size("days").cast("bigint").alias("day_count"),
    )


def weekly_candles_table(warehouse: Warehouse) -> Table:
    key_fields = {"ticker": "string", "wdate": "date"}
    candle_fields = {
        "o": AMOUNT_TYPE,
        "c": AMOUNT_TYPE,
        "h": AMOUNT_TYPE,
        "l": AMOUNT_TYPE,
        "v": "bigint",
        "day_count": "bigint",
    }
    return warehouse.table(
        "weekly_candles", key_fields | candle_fields, list(key_fields)
    )


def keep_weekly_candles(
    prices: Source, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Roll up daily candles by ticker and week into `weekly_candles`, upserting only the weeks that change.

    The state holds the highest-precedence candle for each of the seven weekdays, so a late correction replaces its
    day and the state per week has a fixed size.
    """
    table = weekly_candles_table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(table, _roll_up_weekly_candles(batch.rows))

    agg_exprs = [F.max(day).alias(day) for day in _WEEKDAYS]
    weekly_state = RunningTotals(
        [(prices, _pivot_by_weekday)], table.key, agg_exprs, partition_by_month("wdate")
    )
    return weekly_state.start(
        warehouse, "weekly_candles", process_batch, [table], interval
    )


def holdings_table(warehouse: Warehouse) -> Table:
    schema = {
        "account_id": "bigint",
        "ticker": "string",
        "quantity": TOTAL_TYPE,
        **_CLOSE_SCHEMA,
        "market_value": "double",
    }
    return warehouse.table(
        "holdings", schema, POSITION_KEY, partition_by_bucket("ticker")
    )


def keep_holdings(
    trades: Source,
    prices: Source,
    warehouse: Warehouse,
    today: date,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each position's quantity and market value, without currency conversion, in `holdings`.

    A single aggregation tracks the quantity per position and, under a null account, the latest candle per
    ticker, so a widely held ticker does not create a large state entry. Each batch revalues the positions
    with new trades or a new candle, and reads only the buckets of those tickers.
    """
    holdings = holdings_table(warehouse)
    null_candle = F.lit(None).cast(_CANDLE_TYPE)
    closes_table = warehouse.table(
        "latest_closes",
        {"ticker": "string", **_CLOSE_SCHEMA},
        ["ticker"],
        partition_by_bucket("ticker"),
    )

    def to_quantity_updates(df: DataFrame) -> DataFrame:
        security_trades = df.filter(
            is_security()
            & (F.col("trade_date") <= F.lit(today))
            & quantity_change().isNotNull()
        )
        return security_trades.select(
            *POSITION_KEY,
            quantity_change().alias("quantity"),
            null_candle.alias("candle"),
        )

    def to_candle_updates(df: DataFrame) -> DataFrame:
        null_account_exprs = [
            "bigint(null) as account_id",
            "ticker",
            f"cast(null as {AMOUNT_TYPE}) as quantity",
        ]
        return with_candle_date(df).selectExpr(
            *null_account_exprs, "struct(candle_time, c as close_price) as candle"
        )

    def process_batch(batch: MicroBatch) -> None:
        price_updates = batch.rows.filter(F.col("account_id").isNull()).select(
            "ticker", "candle.*"
        )
        batch.upsert(closes_table, price_updates)

        traded_positions = batch.rows.filter(F.col("account_id").isNotNull()).select(
            *POSITION_KEY, "quantity"
        )
        stored_positions = filter_by_batch_keys(
            holdings.read(holdings.partitions_of(price_updates)),
            price_updates,
            ["ticker"],
        )
        repriced_positions = stored_positions.join(
            traded_positions, POSITION_KEY, "left_anti"
        ).select(*traded_positions.columns)
        latest_closes = filter_by_batch_keys(
            closes_table.read(closes_table.partitions_of(batch.rows)),
            batch.rows,
            ["ticker"],
        )
        priced_positions = null_safe_join(
            union_all([traded_positions, repriced_positions]),
            latest_closes,
            ["ticker"],
            "left",
        )
        market_value = F.col("quantity").cast("double") * F.col("close_price").cast(
            "double"
        )
        batch.upsert(
            holdings, priced_positions.withColumn("market_value", market_value)
        )

    agg_exprs = [F.sum("quantity").alias("quantity"), F.max("candle").alias("candle")]
    position_state = RunningTotals(
        [(trades, to_quantity_updates), (prices, to_candle_updates)],
        POSITION_KEY,
        agg_exprs,
        partition_by_bucket("ticker"),
    )
    return position_state.start(
        warehouse, "holdings", process_batch, [holdings, closes_table], interval
    )
