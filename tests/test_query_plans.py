"""Tests for the physical plan properties that queries need in order to scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerloom.bank.reports import bank_outcome
from ledgerloom.bank.rules import BankRules
from ledgerloom.catalog import discover_queries
from ledgerloom.operators import similarity
from ledgerloom.operators.rows import broadcast_if_small, null_safe_join
from ledgerloom.portfolio.cash import compute_daily_cash_balances
from ledgerloom.schemas import TRADES
from tests.helpers import rows, settings, table

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE thresholds so a partition of a few kilobytes counts as skewed, like a multi-gigabyte one on a cluster.
LOW_SKEW_THRESHOLD_CONF = {
    **NO_AUTO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def plan(spark, small_data):
    with settings(
        spark, {**NO_AUTO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield lambda name: get_query_plan(discover_queries()[name](spark, small_data))


@pytest.mark.parametrize(
    "name",
    [
        "position_valuation",
        "household_monthly_summary",
        "fx_convert_at",
        "refund_matching",
        "coupon_reconciliation",
        "fifo_realized_gains",
        "bank_normalize",
        "trades_normalize",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|SinglePartition", plan_text
    )
    assert all(
        "_history" in line or "_quote" in line
        for line in plan_text.splitlines()
        if "BroadcastHashJoin" in line
    )


WEEKLY_QUERIES = ["portfolio_weekly", "week_visibility", "week_last_values"]


@pytest.mark.parametrize(
    "name", ["position_valuation", "running_positions", "price_asof", *WEEKLY_QUERIES]
)
def test_dates_are_exploded_after_last_shuffle(plan, name):
    plan_text = plan(name)
    assert re.search(
        r"Generate explode\(sequence\(first_day", plan_text
    ).start() < plan_text.index("Exchange")


def test_net_worth_is_aggregated_without_extra_shuffle(plan):
    plan_text = plan("net_worth_daily")
    assert plan_text.index("partial_sum(current_value") < plan_text.index("Exchange")


def test_returns_are_partially_aggregated_after_partitioning_by_account_and_month(plan):
    plan_text = plan("portfolio_returns")
    _, aggregation_stage, repartition_stage, *_ = plan_text.split("Exchange")
    assert (
        "partial_sum(base" in aggregation_stage
        and "Generate explode(sequence(first_day" in aggregation_stage
    )
    assert re.match(
        r" hashpartitioning\(account_id#\w+, month_start#", repartition_stage
    )
    assert "slice(_history" in repartition_stage


def test_weekly_report_does_not_shuffle_daily_closes_or_hidden_spans(spark, warehouse):
    trade_specs = [
        ("2024-07-02", "BUY", 1),
        ("2024-07-03", "BUY", 1),
        ("2024-07-04", "SELL", 2),
    ]
    trades = [
        {
            "account_id": account,
            "trade_date": day,
            "operation": operation,
            "quantity": quantity,
        }
        for account in range(10)
        for day, operation, quantity in trade_specs
    ]
    deposits = [
        {"account_id": account, "trade_date": "2024-01-01", "ticker": "MONEY"}
        for account in range(10)
    ]
    candles = [
        {"candle_time": str(date(2024, 1, 1) + timedelta(days=day))}
        for day in range(366)
    ]
    stock_defaults = {"ticker": "A", "currency": "RUB", "trade_type": "S"}
    warehouse.table("trades").replace(
        table(spark, "trades", trades + deposits, **stock_defaults)
    )
    warehouse.table("prices").replace(
        table(spark, "prices", candles, ticker="A", c=1).coalesce(1)
    )
    warehouse.table("bond_payments").replace(table(spark, "bond_payments"))
    weekly_df = discover_queries()["portfolio_weekly"](spark, warehouse.root)
    assert len(weekly_df.collect()) == 20
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_query_plan(weekly_df, "formatted")
    )
    assert max(map(float, shuffle_row_counts)) == 53


def test_daily_cash_balances_are_distributed_across_partitions(spark):
    trades_df = table(
        spark,
        "trades",
        [{"account_id": account} for account in range(200)],
        trade_date="2024-01-01",
    )
    balances_df = compute_daily_cash_balances(trades_df, date(2024, 12, 31)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [count for _, count in rows(balances_df.groupBy("task").count())]
    assert sum(partition_sizes) == 200 * 366
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert re.search(
        r"PushedFilters: .*LessThan\(payment_amount,0", plan("bank_outcome")
    )
    assert re.search(
        r"EqualTo\(ticker,USD000UTSTOM\).*struct<ticker:string,c:[^:]*candle_time:timestamp>",
        plan("fx_rates"),
    )
    assert "note" not in plan("cash_balances")


@pytest.mark.parametrize(
    "name", ["bank_normalize", "trades_normalize", "candles_scan", "position_valuation"]
)
def test_codegen_methods_stay_under_jit_size_limit(spark, small_data, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_query_plan(
            discover_queries()[name](spark, small_data), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_broadcast_if_small_respects_size_threshold(spark):
    left_df = spark.range(10)
    right_df = spark.range(1000)
    assert "BroadcastHashJoin" in get_query_plan(
        left_df.join(broadcast_if_small(right_df), "id")
    )
    assert "SortMergeJoin" in get_query_plan(
        left_df.join(broadcast_if_small(right_df, max_bytes=1000), "id")
    )


def test_page_parsing_udf_is_evaluated_once(plan):
    assert plan("receipt_lines_extract").count("ArrowEvalPython") == 1


@pytest.fixture
def mostly_one_key(spark):
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1)
        yield spark.range(0, 20_000, numPartitions=8).withColumn("key", skewed_key)


def test_skewed_key_is_split_when_joining_rows_to_their_aggregate(mostly_one_key):
    joined_df = null_safe_join(
        mostly_one_key, mostly_one_key.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_query_plan(joined_df)


def test_skewed_merchant_is_split_when_mapping_is_too_large_to_broadcast(
    spark, mostly_one_key
):
    operations_df = mostly_one_key.selectExpr(
        "id",
        "'-' as category",
        "string(key) as description",
        "'OK' as status",
        "'*1' as card",
        "-1 as payment_amount",
    )
    mapping_df = table(
        spark,
        "bank_mapping",
        [{"category": "-", "description": "-1", "custom_category_group": "x"}],
    )
    spending_df = bank_outcome(operations_df, mapping_df, BankRules())
    assert len(spending_df.collect()) == 18_000
    assert "skew=true" in get_query_plan(spending_df)


def test_skewed_position_is_split_when_joining_trades_to_series(
    spark, mostly_one_key, tmp_path
):
    column_exprs = {
        "id": "id",
        "account_id": "key",
        "ticker": "'A'",
        "currency": "'RUB'",
    }
    columns = (
        f"cast({column_exprs.get(name, 'null')} as {data_type}) as {name}"
        for name, data_type in TRADES.items()
    )
    mostly_one_key.selectExpr(*columns).write.parquet(str(tmp_path / "trades.parquet"))
    attributed_df = discover_queries()["attribute_trades"](spark, str(tmp_path))
    assert len(attributed_df.collect()) == 40_000
    assert "skew=true" in get_query_plan(attributed_df)


def test_large_lsh_bucket_is_split_across_partitions_without_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE", 16)
    # These names have the same trigrams, so they share every LSH bucket.
    signatures_df = similarity._build_minhash_signatures(
        spark.range(2, 202).selectExpr("repeat('milk ', int(id))"), bands=5
    )
    pairs_df = similarity._find_candidate_pairs(
        signatures_df, signatures_df, 0.8
    ).withColumn("task", F.spark_partition_id())
    partition_sizes = [count for _, count in rows(pairs_df.groupBy("task").count())]
    assert sum(partition_sizes) == 200 * 200
    assert max(partition_sizes) < sum(partition_sizes) / 4
