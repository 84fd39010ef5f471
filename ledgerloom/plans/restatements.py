"""Audit log of the changes that each load made to historical account values."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.conventions import HOME_CURRENCY
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.numbers import sum_or_zero
from ledgerloom.operators.rows import union_all
from ledgerloom.plans.snapshot import (
    SNAPSHOT_TABLE,
    SnapshotLineage,
    refresh_performance,
)
from ledgerloom.schemas import SERIES_KEY
from ledgerloom.session import reliable_checkpoint
from ledgerloom.storage import Table, Warehouse

logger = logging.getLogger(__name__)

# Absolute tolerance within which two values are considered equal.
TOLERANCE = 1e-6

# Maximum number of changed series to broadcast, as one hash each. Above this, the values of all series are compared.
MAX_BROADCAST_SERIES = 2_000_000

_DAYS_OF_MONTH = range(1, 32)

# Results of `_diff_series`, keyed by the snapshot version whose digests they contain.
Digests = dict[int, DataFrame]


def restatement_log(warehouse: Warehouse) -> Table:
    bigint_fields = dict.fromkeys(
        ["account_id", "added_count", "removed_count", "revalued_count"], "bigint"
    )
    detail_fields = {
        "first_changed": "date",
        "value_before": "double",
        "value_after": "double",
        "snapshot_version": "bigint",
    }
    return warehouse.table(
        "restatement_log", {"load_name": "string"} | bigint_fields | detail_fields
    )


def _series_hash() -> Column:
    """Hash the series key. Null flags are included because `xxhash64` skips null inputs."""
    return F.xxhash64(*SERIES_KEY, *map(F.isnull, SERIES_KEY))


def _day_digests(days: DataFrame) -> DataFrame:
    return days.select(
        *SERIES_KEY,
        F.xxhash64("value_date", "current_value").alias("digest"),
        F.lit(1).alias("row_count"),
    )


def _diff_series(
    before: DataFrame, after: DataFrame, previous_diff: DataFrame | None = None
) -> DataFrame:
    """Return one checkpointed row per series with `in_both` and `differs` flags and its new `digest` and `row_count`.

    Hashes of identical days cancel out under XOR, so each task shuffles only one row per series. `previous_diff` is
    the result for the refresh that produced `before`. Reusing its digests avoids scanning that snapshot again.
    """
    old_digests = (
        _day_digests(before)
        if previous_diff is None
        else previous_diff.filter("row_count > 0")
    )
    all_digests = union_all(
        df.withColumn("side", F.lit(side))
        for side, df in [(-1, old_digests), (1, _day_digests(after))]
    )
    series = all_digests.groupBy(*SERIES_KEY).agg(
        F.expr("min(side) < max(side) as in_both"),
        F.expr("bit_xor(digest) != 0 or sum(side * row_count) != 0 as differs"),
        F.expr("bit_xor(digest) filter (where side = 1) as digest"),
        F.expr("sum(row_count) filter (where side = 1) as row_count"),
    )
    return reliable_checkpoint(series)


def _mask_unneeded_values(
    days: DataFrame, changed_hashes: DataFrame, today: date
) -> DataFrame:
    """Null out `current_value` except for today and for series in `changed_hashes`. No other series can be revalued."""
    joined = days.join(
        F.broadcast(changed_hashes), _series_hash() == F.col("changed"), "left"
    )
    is_needed = F.col("changed").isNotNull() | (F.col("value_date") == today)
    return joined.withColumn("current_value", F.when(is_needed, F.col("current_value")))


def _months(days: DataFrame, side: str) -> DataFrame:
    """Aggregate to one row per series and `month`, with a bitmask of the days present and an array of daily values.

    A fixed-width aggregation buffer is updated in place. Collecting the days into a list would force a sort first.
    """
    month = F.struct(*SERIES_KEY, month_start("value_date").alias("start")).alias(
        "month"
    )
    daily_values = days.select(
        month, F.dayofmonth("value_date").alias("day"), "current_value"
    )
    values = F.array(
        *(
            F.max(F.when(F.col("day") == day, F.col("current_value")))
            for day in _DAYS_OF_MONTH
        )
    )
    day_bitmask = F.expr("bit_or(shiftleft(1L, day))")
    return daily_values.groupBy("month").agg(
        day_bitmask.alias(f"{side}_days"), values.alias(f"{side}_values")
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, today: date, series: DataFrame | None = None
) -> DataFrame:
    """Count added, removed and revalued rows per account in either snapshot, and sum today's rouble value in each.

    Each task pre-aggregates by series and month, so series keys are shuffled once per month instead of once per day.
    Historical values are shuffled only for series that differ between the snapshots. `series` is an optional
    precomputed result of `_diff_series`.
    """
    series = _diff_series(before, after) if series is None else series
    changed_series = series.filter("differs")
    changed_count, min_ticker, max_ticker = changed_series.agg(
        F.count_if("in_both"), F.min("ticker"), F.max("ticker")
    ).first()
    # Snapshot files are sorted by ticker, so this filter skips many pages when only one security, or only bonds, changed.
    may_differ = (
        F.col("ticker").between(min_ticker, max_ticker) | F.col("ticker").isNull()
    )
    before, after = (
        days.filter(may_differ | (F.col("value_date") == today))
        for days in (before, after)
    )
    if changed_count <= MAX_BROADCAST_SERIES:
        changed_hashes = changed_series.filter("in_both").select(
            _series_hash().alias("changed")
        )
        before, after = (
            _mask_unneeded_values(days, changed_hashes, today)
            for days in (before, after)
        )
    joined = (
        _months(before, "old")
        .join(_months(after, "new"), "month", "full")
        .select("*", "month.*")
    )
    # Include accounts even if they have no days to compare.
    months = union_all([joined, series.filter("not differs").select("account_id")])
    days = months.withColumn("day", F.explode(F.lit(list(_DAYS_OF_MONTH))))
    comparison = days.withColumn("on", F.date_add("start", F.col("day") - 1))

    old_value, new_value = (
        F.element_at(f"{side}_values", F.col("day")) for side in ("old", "new")
    )
    in_old, in_new = (
        F.bit_get(f"{side}_days", "day").eqNullSafe(1) for side in ("old", "new")
    )
    is_added = in_new & ~in_old
    is_removed = in_old & ~in_new
    is_revalued = (
        in_old
        & in_new
        & F.coalesce(
            F.abs(new_value - old_value) > TOLERANCE,
            old_value.isNull() != new_value.isNull(),
        )
    )
    is_today_in_home_currency = (F.col("on") == today) & (
        F.col("currency") == HOME_CURRENCY
    )
    return comparison.groupBy("account_id").agg(
        F.count_if(is_added).alias("added_count"),
        F.count_if(is_removed).alias("removed_count"),
        F.count_if(is_revalued).alias("revalued_count"),
        F.min(F.when(is_added | is_removed | is_revalued, F.col("on"))).alias(
            "first_changed"
        ),
        sum_or_zero(F.when(is_today_in_home_currency, old_value)).alias("value_before"),
        sum_or_zero(F.when(is_today_in_home_currency, new_value)).alias("value_after"),
    )


def refresh_and_log(
    warehouse: Warehouse,
    today: date,
    load_name: str,
    cached_digests: Digests | None = None,
) -> Digests:
    """Run a full snapshot refresh after a load and append the resulting changes to `restatement_log`.

    A job with several loads passes each result to the next call as `cached_digests`, so each snapshot is hashed once.
    """
    refresh_performance(warehouse, today, cause=load_name)
    return log_pending_refreshes(warehouse, cached_digests)


def log_pending_refreshes(
    warehouse: Warehouse, cached_digests: Digests | None = None
) -> Digests:
    """Log each unlogged refresh tagged with a load name, so a failure between refreshing and logging loses nothing.

    A refresh whose snapshots were removed by a retention job cannot be diffed and is skipped with a warning.
    Returns the digests of the last logged snapshot, for reuse as `cached_digests` on the same warehouse.
    """
    digests = cached_digests or {}
    snapshot = warehouse.table(SNAPSHOT_TABLE)
    log_table = restatement_log(warehouse)
    last_logged_version = int(log_table.last_tag().partition(":")[2] or 0)
    for version in range(last_logged_version + 1, snapshot.log.version() + 1):
        manifest = snapshot.log.manifest(version)
        lineage = manifest.change and SnapshotLineage.from_tag(manifest.tags[-1])
        if not lineage or not lineage.cause:
            continue
        before = snapshot.read_version(version - 1)
        after = snapshot.read_version(version)
        if before is None or after is None:
            logger.warning(
                "Version %d of the snapshot, after %s, cannot be logged any more",
                version,
                lineage.cause,
            )
            continue
        digests = {version: _diff_series(before, after, digests.get(version - 1))}
        changes = diff_snapshots(before, after, lineage.today, digests[version])
        audit_columns = {
            "load_name": F.lit(lineage.cause),
            "snapshot_version": F.lit(version),
        }
        log_table.append(changes.withColumns(audit_columns), f"restatements:{version}")
    return digests
