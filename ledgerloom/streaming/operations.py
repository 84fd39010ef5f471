"""Streaming jobs for card operations.

State is stored in partitioned tables, and each batch reads only the months or buckets that it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.bank.budget import daily_spending
from ledgerloom.bank.reports import bank_outcome
from ledgerloom.bank.rules import BankRules
from ledgerloom.conventions import FAILED_STATUS
from ledgerloom.operators.rows import null_safe_join, union_all
from ledgerloom.schemas import AMOUNT_TYPE, BANK_OPERATIONS, MERCHANT_KEY, TOTAL_TYPE
from ledgerloom.session import reliable_checkpoint
from ledgerloom.storage import Table, Warehouse
from ledgerloom.storage.table import (
    PARTITION_COLUMN,
    partition_by_bucket,
    partition_by_month,
)
from ledgerloom.streaming.runner import (
    MicroBatch,
    Source,
    filter_by_batch_keys,
    start_stream,
)

CARD_KEY = ["account_id", "card"]

# Session gap: consecutive failed attempts at most this far apart belong to the same run.
BURST_GAP_MINUTES = 10
MIN_BURST_ATTEMPTS = 3


def _build_time_range_filter(df: DataFrame, time_column: str) -> Column:
    """Build a filter for the monthly partitions of `df` and the min/max range of `time_column` within each."""
    bounds = (agg_func(time_column).cast("string") for agg_func in (F.min, F.max))
    month_ranges = (
        df.groupBy(F.expr(partition_by_month(time_column))).agg(*bounds).collect()
    )
    data_type = dict(df.dtypes)[time_column]
    range_predicates = [
        (
            f"{time_column} between cast('{start}' as {data_type}) and cast('{end}' as {data_type})"
            if start
            else f"{time_column} is null"
        )
        for _, start, end in month_ranges
    ]
    return F.col(PARTITION_COLUMN).isin([month for month, *_ in month_ranges]) & F.expr(
        " or ".join(range_predicates) or "false"
    )


def _deduplicate_against_table(table: Table, operations: DataFrame) -> DataFrame:
    """Return the distinct operations not already in `table`, reading only the time ranges that they cover.

    Without a watermark, `dropDuplicates` would keep the full history as state, and would shuffle every
    duplicate of a row to the same task.
    """
    if not table.exists():
        return operations.distinct()
    existing_df = table.read(_build_time_range_filter(operations, "operation_time"))
    return null_safe_join(
        operations.distinct(), existing_df, list(table.schema), "left_anti"
    )


def daily_spending_table(warehouse: Warehouse) -> Table:
    day_fields = {"account_id": "bigint", "spend_date": "date"}
    group_fields = {"custom_category_group": "string", "payment_currency": "string"}
    metric_fields = {
        "spent": TOTAL_TYPE,
        "operation_count": "bigint",
        "largest_payment": AMOUNT_TYPE,
    }
    return warehouse.table(
        "daily_spending",
        day_fields | group_fields | metric_fields,
        [*day_fields, *group_fields],
        partition_by_month("spend_date"),
    )


def add_daily_spending(
    batch: MicroBatch, table: Table, mapping: DataFrame, rules: BankRules
) -> None:
    """Aggregate a batch of operations by day and merge the result into the stored daily totals."""
    daily_totals = daily_spending(bank_outcome(batch.rows, mapping, rules))
    if table.exists():
        daily_totals = reliable_checkpoint(daily_totals)
        stored_totals = filter_by_batch_keys(
            table.read(_build_time_range_filter(daily_totals, "spend_date")),
            daily_totals,
            table.key,
        )
        daily_totals = (
            union_all([stored_totals, daily_totals])
            .groupBy(*table.key)
            .agg(
                F.sum("spent").alias("spent"),
                F.sum("operation_count").alias("operation_count"),
                F.max("largest_payment").alias("largest_payment"),
            )
        )
    batch.upsert(table, daily_totals)


def keep_daily_spending(
    operations: Source,
    warehouse: Warehouse,
    rules: BankRules,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `daily_spending`, upserting only the days that change. Uses the category mapping as of job start.

    The join with the mapping table runs as a batch job, where a skewed merchant key can be split, and the
    totals are not duplicated in the state store.
    """
    table = daily_spending_table(warehouse)
    mapping = warehouse.read("bank_mapping")

    def process_batch(batch: MicroBatch) -> None:
        add_daily_spending(batch, table, mapping, rules)

    return start_stream(
        operations,
        warehouse,
        "daily_spending",
        process_batch,
        interval,
        derived=[table],
    )


def distinct_operations_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "distinct_operations",
        BANK_OPERATIONS,
        partitioning=partition_by_month("operation_time"),
    )


def keep_distinct_operations(
    operations: Source, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate operations into `distinct_operations`, regardless of how late a duplicate arrives."""
    table = distinct_operations_table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            table, _deduplicate_against_table(table, batch.rows), "operation_time"
        )

    return start_stream(
        operations,
        warehouse,
        "distinct_operations",
        process_batch,
        interval,
        derived=[table],
    )


def new_merchants_table(warehouse: Warehouse) -> Table:
    usage_fields = {
        "operation_count": "bigint",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    }
    return warehouse.table(
        "new_merchants",
        dict.fromkeys(MERCHANT_KEY, "string") | usage_fields,
        MERCHANT_KEY,
        partition_by_bucket(*MERCHANT_KEY),
    )


def keep_new_merchants(
    operations: Source, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Add a blank mapping entry for each new merchant, and track its ongoing usage in `new_merchants`.

    Usage is written first so that a restarted job can distinguish its own inserts from preexisting entries.
    """
    usage_table = new_merchants_table(warehouse)
    mapping_table = warehouse.table("bank_mapping")

    def aggregate_usage(df: DataFrame) -> DataFrame:
        agg_funcs = {"operation_count": F.sum, "first_seen": F.min, "last_seen": F.max}
        return df.groupBy(*MERCHANT_KEY).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def process_batch(batch: MicroBatch) -> None:
        usage_exprs = [
            "1 as operation_count",
            "operation_time as first_seen",
            "operation_time as last_seen",
        ]
        batch_usage = reliable_checkpoint(
            aggregate_usage(
                batch.rows.dropna(subset="description").selectExpr(
                    *MERCHANT_KEY, *usage_exprs
                )
            )
        )
        stored_usage = reliable_checkpoint(
            filter_by_batch_keys(
                usage_table.read(usage_table.partitions_of(batch_usage)),
                batch_usage,
                MERCHANT_KEY,
            )
        )
        preexisting_entries = filter_by_batch_keys(
            mapping_table.read(), batch_usage, MERCHANT_KEY
        ).join(stored_usage, MERCHANT_KEY, "left_anti")
        batch.upsert(
            usage_table,
            aggregate_usage(
                union_all(
                    [
                        stored_usage,
                        batch_usage.join(
                            preexisting_entries, MERCHANT_KEY, "left_anti"
                        ),
                    ]
                )
            ),
        )
        batch.extend(mapping_table, batch_usage)

    return start_stream(
        operations,
        warehouse,
        "new_merchants",
        process_batch,
        interval,
        derived=[usage_table],
    )


def failure_runs_table(warehouse: Warehouse) -> Table:
    """Return the table of failure runs. Runs below the burst threshold are kept, as a late attempt may extend them."""
    run_fields = {
        "first_time": "timestamp_ntz",
        "last_time": "timestamp_ntz",
        "attempt_count": "bigint",
    }
    schema = {"account_id": "bigint", "card": "string"} | run_fields
    return warehouse.table(
        "failure_runs",
        schema,
        [*CARD_KEY, "first_time"],
        partition_by_bucket(*CARD_KEY),
    )


def failed_payment_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the failure runs with enough attempts to raise an alert."""
    return (
        failure_runs_table(warehouse)
        .read()
        .filter(F.col("attempt_count") >= MIN_BURST_ATTEMPTS)
    )


def _merge_failure_runs(stored_runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Sessionize new attempts with the stored runs, and return the runs that were created, extended or merged.

    The `absorbs` column lists the `first_time` of each stored run that a returned run replaces. Attempts in the same
    `BURST_GAP_MINUTES` time bucket always belong to the same run and are pre-aggregated, so the number of time
    buckets bounds the size of a card's window partition.
    """
    event_time = F.col("operation_time")
    time_bucket = [
        F.to_date(event_time),
        F.hour(event_time),
        F.floor(F.minute(event_time) / BURST_GAP_MINUTES),
    ]
    bucketed_attempts = attempts.groupBy(*CARD_KEY, *time_bucket).agg(
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
        F.count("*").alias("attempt_count"),
    )
    candidate_runs = filter_by_batch_keys(stored_runs, attempts, CARD_KEY)
    intervals = union_all(
        [
            candidate_runs.withColumn("stored_as", F.col("first_time")),
            bucketed_attempts.select(*stored_runs.columns),
        ]
    )

    card_window = Window.partitionBy(*CARD_KEY).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = F.col("first_time") > prev_max_end + F.make_dt_interval(
        mins=F.lit(BURST_GAP_MINUTES)
    )
    sessionized_df = intervals.withColumn("opens_run", is_new_run).withColumn(
        "run", F.count_if("opens_run").over(card_window)
    )
    runs = sessionized_df.groupBy(*CARD_KEY, "run").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("attempt_count").alias("attempt_count"),
        F.collect_list("stored_as").alias("absorbs"),
        F.bool_or(F.col("stored_as").isNull()).alias("is_changed"),
    )
    return runs.filter("is_changed")


def keep_failure_runs(
    operations: Source, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each card's runs of failed attempts in `failure_runs`. Duplicate attempts are counted once.

    Attempts are added to the deduplication table only after the runs that count them are committed.
    """
    runs_table = failure_runs_table(warehouse)
    attempt_schema = {
        name: BANK_OPERATIONS[name] for name in [*CARD_KEY, "operation_time"]
    }
    attempts_table = warehouse.table(
        "failed_attempts",
        attempt_schema,
        partitioning=partition_by_month("operation_time"),
    )

    def process_batch(batch: MicroBatch) -> None:
        failures = (
            batch.rows.filter(F.col("status") == FAILED_STATUS)
            .select(*attempt_schema)
            .dropna()
        )
        new_attempts = reliable_checkpoint(
            _deduplicate_against_table(attempts_table, failures)
        )
        changed_runs = reliable_checkpoint(
            _merge_failure_runs(
                runs_table.read(runs_table.partitions_of(new_attempts)), new_attempts
            )
        )
        batch.upsert(
            runs_table,
            changed_runs,
            keys=changed_runs.select(
                *CARD_KEY, F.explode("absorbs").alias("first_time")
            ),
        )
        batch.append(attempts_table, new_attempts, "operation_time")

    return start_stream(
        operations,
        warehouse,
        "failure_runs",
        process_batch,
        interval,
        derived=[runs_table, attempts_table],
    )
