"""Materialized snapshot of daily performance, which backs the current and weekly reports."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.conventions import FX_PAIRS
from ledgerloom.market.prices import with_candle_date
from ledgerloom.operators.rows import changed_keys, null_safe_join, union_all
from ledgerloom.portfolio import reports
from ledgerloom.portfolio.performance import portfolio_performance
from ledgerloom.session import reliable_checkpoint
from ledgerloom.storage import Warehouse
from ledgerloom.storage.table import PARTITION_COLUMN, partition_by_month

SNAPSHOT_TABLE = "portfolio_performance"

# The snapshot's input tables and the columns it depends on.
INPUT_COLUMNS = {
    "trades": [
        "trade_date",
        "ticker",
        "asset",
        "operation",
        "trade_type",
        "price",
        "quantity",
        "fee",
        "nominal",
        "currency",
    ],
    "prices": ["candle_time", "c"],
    "bond_payments": ["payment_date", "nominal", "period_percent"],
}


@dataclass(frozen=True)
class SnapshotLineage:
    """The inputs that a snapshot was computed from, stored in the snapshot's commit tag.

    `origin` is a digest of the plain source files underlying the input tables. `cause` is the load name to
    record in the restatement log, or empty if the refresh should not be logged.
    """

    today: date
    origin: str
    versions: dict[str, int]
    cause: str = field(default="", compare=False)

    @classmethod
    def current(
        cls, warehouse: Warehouse, today: date, cause: str = ""
    ) -> SnapshotLineage:
        origin = hashlib.sha256(
            ";".join(map(warehouse.origin_of, INPUT_COLUMNS)).encode()
        ).hexdigest()[:16]
        return cls(
            today,
            origin,
            {name: warehouse.table(name).log.version() for name in INPUT_COLUMNS},
            cause,
        )

    @classmethod
    def stored(cls, warehouse: Warehouse) -> SnapshotLineage | None:
        return cls.from_tag(warehouse.table(SNAPSHOT_TABLE).last_tag())

    @classmethod
    def from_tag(cls, tag: str) -> SnapshotLineage | None:
        writer, *fields = tag.split(":")
        if writer != "refresh":
            return None
        today, origin, *rest = fields
        versions = map(int, rest[: len(INPUT_COLUMNS)])
        cause = ":".join(rest[len(INPUT_COLUMNS) :])
        return cls(
            date.fromisoformat(today), origin, dict(zip(INPUT_COLUMNS, versions)), cause
        )

    @property
    def tag(self) -> str:
        return ":".join(
            map(
                str,
                [
                    "refresh",
                    self.today,
                    self.origin,
                    *self.versions.values(),
                    self.cause,
                ],
            )
        )


def get_snapshot_date(warehouse: Warehouse) -> date | None:
    """Return the snapshot's as-of date, or None if it was not built by a refresh."""
    lineage = SnapshotLineage.stored(warehouse)
    return lineage and lineage.today


def daily_report(warehouse: Warehouse) -> DataFrame:
    """Return the stored snapshot, latest day first."""
    return reports.sort_daily_report(warehouse.read(SNAPSHOT_TABLE))


def current_report(warehouse: Warehouse) -> DataFrame:
    """Return the holdings on the snapshot's last day, largest share first. Reads only the last two monthly partitions."""
    today = get_snapshot_date(warehouse)
    if today is None:
        return reports.sort_current_report(
            reports.build_current_report(warehouse.read(SNAPSHOT_TABLE))
        )
    recent = warehouse.table(SNAPSHOT_TABLE).read(
        F.col(PARTITION_COLUMN)
        >= F.expr(partition_by_month(f"add_months(date '{today}', -1)"))
    )
    return reports.sort_current_report(reports.build_current_report(recent, today))


def weekly_report(warehouse: Warehouse) -> DataFrame:
    """Return the stored snapshot by week, latest week first."""
    return reports.sort_weekly_report(
        reports.portfolio_weekly(warehouse.read(SNAPSHOT_TABLE))
    )


def _inputs(warehouse: Warehouse) -> list[DataFrame]:
    """Read trades, prices and bond payments. If no market data is loaded yet, trades are valued with null prices."""
    return [
        warehouse.read("trades"),
        warehouse.table("prices").read(),
        warehouse.table("bond_payments").read(),
    ]


def refresh_performance(warehouse: Warehouse, today: date, cause: str = "") -> None:
    """Recompute the whole snapshot. The previous version stays readable until the new one is committed."""
    lineage = SnapshotLineage.current(warehouse, today, cause)
    warehouse.table(SNAPSHOT_TABLE).replace(
        portfolio_performance(*_inputs(warehouse), today), lineage.tag
    )


def _find_repriced_tickers(
    warehouse: Warehouse,
    before: DataFrame,
    old_lineage: SnapshotLineage,
    new_lineage: SnapshotLineage,
) -> DataFrame:
    """Return the tickers with a changed candle on or before the old snapshot's as-of date."""

    def filter_historical(candles: DataFrame) -> DataFrame:
        return with_candle_date(candles).filter(
            F.col("candle_date") <= old_lineage.today
        )

    prices = warehouse.table("prices")
    changed_candle_keys = prices.keys_changed(
        old_lineage.versions["prices"], new_lineage.versions["prices"]
    )
    if changed_candle_keys is None:
        return changed_keys(
            filter_historical(before),
            filter_historical(prices.read()),
            "ticker",
            INPUT_COLUMNS["prices"],
        )
    return filter_historical(changed_candle_keys).select("ticker").distinct()


def _find_stale_accounts(
    warehouse: Warehouse, old_lineage: SnapshotLineage, new_lineage: SnapshotLineage
) -> DataFrame | None:
    """Return the accounts whose snapshot rows are stale, or None if a full refresh is required."""
    changed_tables = [
        name
        for name in INPUT_COLUMNS
        if old_lineage.versions[name] != new_lineage.versions[name]
    ]
    before = {
        name: warehouse.table(name).read_version(old_lineage.versions[name])
        for name in changed_tables
    }
    if (
        new_lineage.today < old_lineage.today
        or new_lineage.origin != old_lineage.origin
        or any(df is None for df in before.values())
    ):
        return None

    trades, prices, payments = _inputs(warehouse)
    account_dfs = [trades.select("account_id").limit(0)]
    ticker_dfs = []
    if "trades" in changed_tables:
        changed_trade_keys = warehouse.table("trades").keys_changed(
            old_lineage.versions["trades"], new_lineage.versions["trades"]
        )
        if changed_trade_keys is None:
            changed_trade_keys = changed_keys(
                before["trades"], trades, "account_id", INPUT_COLUMNS["trades"]
            )
        account_dfs.append(changed_trade_keys.select("account_id"))
    if "bond_payments" in changed_tables:
        ticker_dfs.append(
            changed_keys(
                before["bond_payments"],
                payments,
                "bond",
                INPUT_COLUMNS["bond_payments"],
            ).toDF("ticker")
        )
    if "prices" in changed_tables:
        ticker_dfs.append(
            reliable_checkpoint(
                _find_repriced_tickers(
                    warehouse, before["prices"], old_lineage, new_lineage
                )
            )
        )
        if not ticker_dfs[-1].filter(F.col("ticker").isin(*FX_PAIRS)).isEmpty():
            return None
    if ticker_dfs:
        account_dfs.append(
            null_safe_join(
                trades, union_all(ticker_dfs), ["ticker"], "left_semi"
            ).select("account_id")
        )
    return reliable_checkpoint(union_all(account_dfs).distinct())


def refresh_incrementally(warehouse: Warehouse, today: date) -> None:
    """Update the snapshot to match the result of `refresh_performance`, writing as little as possible.

    An account is recomputed if its trades changed, or if the historical prices or payment schedule of a security
    it traded changed. For all other accounts, only the days since the last refresh are appended. A corrected
    exchange rate triggers a full refresh.

    Changes are detected against the input versions in the snapshot's lineage, regardless of which job made them or
    whether an earlier refresh was interrupted. Merges of trades and candles record their changed keys; a reloaded
    table is diffed against its earlier version. A new file in a plain `<table>.parquet` triggers a full refresh.
    """
    table = warehouse.table(SNAPSHOT_TABLE).pinned()
    old_lineage = SnapshotLineage.stored(warehouse)
    new_lineage = SnapshotLineage.current(warehouse, today)
    if old_lineage == new_lineage:
        return
    stale_accounts = (
        None
        if old_lineage is None
        else _find_stale_accounts(warehouse, old_lineage, new_lineage)
    )
    if stale_accounts is None:
        refresh_performance(warehouse, today)
        return

    trades, prices, payments = _inputs(warehouse)
    trades = trades.select("id", "account_id", *INPUT_COLUMNS["trades"])
    stale_account_trades = null_safe_join(
        trades, stale_accounts, ["account_id"], "left_semi"
    )
    updates = portfolio_performance(
        reliable_checkpoint(stale_account_trades), prices, payments, today
    )
    if today > old_lineage.today:
        other_trades = null_safe_join(
            trades, stale_accounts, ["account_id"], "left_anti"
        )
        new_days = portfolio_performance(
            other_trades,
            prices,
            payments,
            today,
            since=old_lineage.today + timedelta(days=1),
        )
        updates = updates.unionByName(new_days)
    table.upsert(updates, keys=stale_accounts, tag=new_lineage.tag)
    table.compact_if_costly()
