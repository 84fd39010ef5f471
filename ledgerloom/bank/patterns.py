"""Detect subscriptions, transfers between own accounts, refunds, duplicate charges and outliers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.bank.rules import filter_debits, is_settled
from ledgerloom.conventions import OWN_TRANSFER_GROUP
from ledgerloom.functions.dates import day_gaps
from ledgerloom.functions.numbers import safe_divide
from ledgerloom.operators.asof import asof_join
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.operators.scans import PrefixScan
from ledgerloom.schemas import MERCHANT_KEY

# A charge is monthly if at least MONTHLY_GAP_SHARE of the gaps between its dates fall within MONTHLY_GAP_DAYS.
MONTHLY_GAP_DAYS = (26, 35)
MONTHLY_GAP_SHARE = 0.75


def detect_recurring_payments(
    operations: DataFrame, today: date, min_days: int = 4
) -> DataFrame:
    """Detect subscriptions and other fixed monthly charges, and compute their next due dates.

    Only distinct dates are collected, so each group's array is bounded by the number of calendar days.
    """
    charge_keys = ["account_id", *MERCHANT_KEY, "payment_currency", "payment_amount"]
    debits = filter_debits(
        operations, "operation_time", "description", "payment_currency"
    )
    charges = debits.groupBy(*charge_keys).agg(
        F.sort_array(F.collect_set(F.to_date("operation_time"))).alias("days")
    )

    day_count = F.size("days")
    last_day = F.array_max("days")
    monthly_gap_count = F.size(
        F.filter(day_gaps(F.col("days")), lambda gap: gap.between(*MONTHLY_GAP_DAYS))
    )
    return charges.filter(
        (day_count >= min_days)
        & (monthly_gap_count >= MONTHLY_GAP_SHARE * (day_count - 1))
    ).select(
        *charge_keys,
        day_count.cast("bigint").alias("day_count"),
        F.array_min("days").alias("first_day"),
        last_day.alias("last_day"),
        F.add_months(last_day, 1).alias("next_due"),
        (last_day >= F.lit(today - timedelta(days=max(MONTHLY_GAP_DAYS)))).alias(
            "is_active"
        ),
    )


def match_own_transfers(
    operations: DataFrame, mapping: DataFrame, transfer_group: str = OWN_TRANSFER_GROUP
) -> DataFrame:
    """Match the outgoing and incoming legs of transfers between own accounts.

    Within each account, currency, date and amount, the n-th outgoing leg is paired with the n-th
    incoming leg. Unmatched legs are kept, with a null `sent_at` or `received_at`.
    """
    operation_time = F.col("operation_time")
    signed_amount = F.col("payment_amount")
    valid_operations = operations.filter(
        is_settled()
        & operation_time.isNotNull()
        & F.col("payment_currency").isNotNull()
        & (signed_amount != 0)
    )
    transfer_merchants = mapping.filter(
        F.col("custom_category_group") == transfer_group
    ).select(*MERCHANT_KEY)
    legs = null_safe_join(
        valid_operations, transfer_merchants, MERCHANT_KEY, "left_semi"
    ).select(
        "account_id",
        "payment_currency",
        F.to_date(operation_time).alias("transfer_date"),
        F.abs(signed_amount).alias("amount"),
        (signed_amount < 0).alias("is_sent"),
        operation_time,
    )
    transfer_keys = ["account_id", "payment_currency", "transfer_date", "amount"]
    numbered_legs = (
        PrefixScan.over(legs, [*transfer_keys, "is_sent"], [operation_time])
        .sums(pair_no=F.lit(1))
        .result()
    )
    return numbered_legs.groupBy(
        *transfer_keys, F.col("pair_no").cast("int").alias("pair_no")
    ).agg(
        F.max(F.when(F.col("is_sent"), operation_time)).alias("sent_at"),
        F.max(F.when(~F.col("is_sent"), operation_time)).alias("received_at"),
    )


def refund_matching(operations: DataFrame, max_days: int = 60) -> DataFrame:
    """Match credits to the latest prior purchase with the same merchant and amount, within `max_days`."""
    join_keys = ["account_id", *MERCHANT_KEY, "payment_currency", "amount"]
    valid_operations = operations.filter(is_settled()).dropna(
        subset=["operation_time", "description", "payment_currency"]
    )
    credits = valid_operations.filter(F.col("payment_amount") > 0).withColumnsRenamed(
        {"payment_amount": "amount", "operation_time": "refund_time"}
    )
    purchases = filter_debits(valid_operations).select(*join_keys, "operation_time")
    matched = asof_join(
        credits.select(*join_keys, "refund_time"),
        purchases,
        join_keys,
        F.col("refund_time"),
        "operation_time",
        "purchase",
        strict=True,
    )
    purchase_time = F.col("purchase.operation_time")
    return matched.filter(
        F.col("refund_time") <= purchase_time + F.make_dt_interval(F.lit(max_days))
    ).select(
        *join_keys,
        "refund_time",
        purchase_time.alias("purchase_time"),
        F.datediff("refund_time", purchase_time).alias("days_between"),
    )


def duplicate_charges(operations: DataFrame, max_minutes: int = 10) -> DataFrame:
    """Detect debits within `max_minutes` of the previous debit with the same card, merchant and amount.

    Returns one row per duplicated charge and timestamp, with the `previous_time` and the number of `extra_charges`.
    """
    charge_keys = ["account_id", "card", *MERCHANT_KEY, "payment_currency", "amount"]
    operation_time = F.col("operation_time")
    charge_counts = (
        filter_debits(operations, "card", "operation_time", "description")
        .groupBy(*charge_keys, operation_time)
        .count()
    )
    with_previous = asof_join(
        charge_counts,
        charge_counts.drop("count"),
        charge_keys,
        operation_time,
        "operation_time",
        "previous",
        strict=True,
    )
    previous_time = F.col("previous.operation_time")
    recent_charge_time = F.when(
        operation_time <= previous_time + F.make_dt_interval(mins=F.lit(max_minutes)),
        previous_time,
    )
    extra_charges = F.col("count") - recent_charge_time.isNull().cast("int")
    return with_previous.filter(extra_charges > 0).select(
        *charge_keys,
        operation_time,
        F.coalesce(recent_charge_time, operation_time).alias("previous_time"),
        extra_charges.alias("extra_charges"),
    )


def detect_unusual_payments(
    operations: DataFrame,
    lookback_days: int = 90,
    min_history_count: int = 10,
    threshold_factor: int = 5,
) -> DataFrame:
    """Detect payments above `threshold_factor` times the account's trailing mean payment in the same category.

    The trailing window runs over daily aggregates rather than individual payments. Only days whose
    largest payment is an outlier are joined back to the payments.
    """
    partition_keys = ["account_id", "category", "payment_currency"]
    debits = filter_debits(operations, "operation_time", "payment_currency")
    debits = debits.withColumn("day", F.unix_date(F.to_date("operation_time")))
    daily_stats = debits.groupBy(*partition_keys, "day").agg(
        F.count("*").alias("count"),
        F.sum("amount").alias("total"),
        F.max("amount").alias("amount"),
    )
    trailing_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    daily_stats = daily_stats.withColumns(
        {
            "history_count": F.sum("count").over(trailing_window),
            "history_total": F.sum("total").over(trailing_window),
        }
    )

    history_count = F.col("history_count")
    is_outlier = (history_count >= min_history_count) & (
        F.col("amount") * history_count > F.col("history_total") * threshold_factor
    )
    outlier_days = daily_stats.filter(is_outlier).select(
        *partition_keys, "day", "history_count", "history_total"
    )
    return (
        debits.join(outlier_days, [*partition_keys, "day"])
        .filter(is_outlier)
        .select(
            "account_id",
            "operation_time",
            *MERCHANT_KEY,
            "payment_currency",
            "amount",
            "history_count",
            safe_divide(F.col("history_total"), history_count).alias("history_mean"),
        )
    )
