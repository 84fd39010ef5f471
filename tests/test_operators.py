"""Test the generic operators against brute-force results on random data with nulls, duplicates and a skewed key."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import spans
from ledgerloom.operators import itemsets
from ledgerloom.operators.asof import asof_join
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.itemsets import frequent_itemsets
from ledgerloom.operators.rows import (
    changed_keys,
    max_row_per_key,
    null_safe_join,
    find_key_violations,
)
from ledgerloom.operators.scans import GROUP_LIMIT_SETTING, PrefixScan
from ledgerloom.operators.similarity import find_similar_texts
from tests.helpers import assert_same_rows, rows, settings

SKEWED_KEYS = ["hot"] * 6 + ["warm", None]


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("b", 3)], "key string, x int"
    )
    right_df = spark.createDataFrame(
        [(None, 10), ("a", 20), ("", 30)], "key string, y int"
    )
    assert_same_rows(
        null_safe_join(left_df, right_df, ["key"], "left"),
        [(None, 1, 10), ("a", 2, 20), ("b", 3, None)],
    )


def test_max_row_per_key_ranks_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, 9), (1, 2, None), (1, 2, 3), (2, None, None)],
        "key int, x int, y int",
    )
    assert_same_rows(
        max_row_per_key(df, ["key"], ["x", "y"]), [(1, 2, 3), (2, None, None)]
    )


def test_finds_duplicate_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "a"), (1, None), (1, "")], "owner int, key string"
    )
    assert_same_rows(
        find_key_violations(df, ["key"], ["owner"]),
        [(1, "a", 2, "repeated"), (1, None, 1, "missing")],
    )


def test_changed_keys_detects_moved_nulls_and_duplicates_but_ignores_row_order(spark):
    old_rows = [
        ("same", 1, 2),
        ("same", 3, 4),
        ("moved", None, 5),
        ("twice", 1, 1),
        ("gone", None, None),
    ]
    new_rows = [
        ("same", 3, 4),
        ("same", 1, 2),
        ("moved", 5, None),
        ("twice", 1, 1),
        ("twice", 1, 1),
        ("new", 1, 1),
    ]
    snapshot_dfs = (
        spark.createDataFrame(snapshot, "key string, x int, y int")
        for snapshot in (old_rows, new_rows)
    )
    assert rows(changed_keys(*snapshot_dfs, "key", ["x", "y"])) == [
        ("gone",),
        ("moved",),
        ("new",),
        ("twice",),
    ]


def test_spans_cover_each_day_once_across_month_boundaries(spark):
    changes = [(date(2024, 1, 30), 1), (date(2024, 3, 2), 2), (date(2024, 3, 9), 3)]
    df = spark.createDataFrame(changes, "day date, value int").withColumn(
        "key", F.lit(0)
    )
    daily_df = spans.explode_days(
        spans.split_by_month(
            spans.with_span_until_next(df, ["key"], "day", date(2024, 3, 3))
        )
    )
    assert_same_rows(
        daily_df.groupBy("month_start", "value").agg(
            F.count_distinct("value_date"), F.count("*")
        ),
        [
            ("2024-01-01", 1, 2, 2),
            ("2024-02-01", 1, 29, 29),
            ("2024-03-01", 1, 1, 1),
            ("2024-03-01", 2, 2, 2),
        ],
    )


@pytest.mark.usefixtures("any_group_size")
def test_prefix_scan_matches_sequential_loop(spark):
    rng = Random(1)
    data = [
        (
            rng.choice(SKEWED_KEYS),
            step,
            rng.choice([None, *range(-5, 6)]),
            rng.choice([0.0, 0.5, 0.9, 1.0, 1.0, 1.0]),
        )
        for step in range(300)
    ] + [("cold", 0, None, 1.0)]
    expected = []
    seen = defaultdict(list)
    states = defaultdict(float)
    for key, step, value, scale in data:
        seen[key] += [] if value is None else [value]
        previous_state, states[key] = states[key], states[key] * scale + step
        total = sum(seen[key]) if seen[key] else None
        expected.append(
            (
                key,
                step,
                total,
                min(seen[key], default=None),
                max(seen[key], default=None),
                previous_state,
                states[key],
            )
        )

    value = F.col("value")
    scan = PrefixScan.over(
        spark.createDataFrame(data, "key string, step int, value int, scale double"),
        ["key"],
        ["step"],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        scan = scan.sums(total=value).minima(low=value).maxima(high=value)
        result_df = scan.recurrence(
            F.col("scale"), F.col("step"), "before", "after"
        ).result()
        assert_same_rows(result_df.drop("value", "scale"), expected)


def test_prefix_scan_numbers_duplicate_rows_across_multiple_blocks(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        F.lit("same").alias("key"), F.lit(1).alias("time")
    )
    with settings(
        spark,
        {
            GROUP_LIMIT_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        scan = PrefixScan.over(duplicates_df, ["key"], ["time"]).sums(number=F.lit(1))
    assert sorted(number for (number,) in rows(scan.result(), "number")) == list(
        range(1, 4001)
    )
    assert max(Counter(rows(scan.rows, "_block")).values()) <= 1000


def test_multi_block_scan_recomputes_deterministically_after_shuffle_output_loss(spark):
    df = spark.range(0, 4000, numPartitions=4)
    with settings(
        spark,
        {
            GROUP_LIMIT_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        totals_df = PrefixScan.over(df, [], ["id"]).sums(total=F.col("id")).result()
        for _ in range(2):
            assert sorted(totals_df.collect()) == [
                (number, number * (number + 1) // 2) for number in range(4000)
            ]
            spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force(spark, strict):
    rng, times = Random(2), [None, *range(40)]
    left_rows = [(rng.choice(SKEWED_KEYS), rng.choice(times)) for _ in range(150)] + [
        ("unmatched", 5)
    ]
    right_rows = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), rng.choice([None, 1, 2]))
        for _ in range(80)
    ]

    def find_latest_match(key, time):
        candidates = [
            (right_time, value)
            for right_key, right_time, value in right_rows
            if right_key == key
            and None not in (right_time, time)
            and right_time + strict <= time
        ]
        return max(
            candidates,
            key=lambda candidate: (candidate[0], candidate[1] or 0),
            default=(None, None),
        )

    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key string, time int"),
        spark.createDataFrame(right_rows, "key string, at int, value int"),
        ["key"],
        F.col("time"),
        "at",
        "match",
        strict,
    )
    assert_same_rows(
        joined_df.select("key", "time", "match.*"),
        [(*row, *find_latest_match(*row)) for row in left_rows],
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(100, 300)]
    star = [(leaf, 50) for leaf in range(10, 90)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (1, 2), (2, 1), (7, 7)], "a long, b long"
    )
    expected = [(node, 100, 201) for node in range(100, 301)] + [
        (node, 10, 80) for node in range(10, 90)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert_same_rows(
            connected_components(edges_df), [*expected, (1, 1, 2), (2, 1, 2)]
        )
    assert connected_components(edges_df.filter("a = b")).isEmpty()


@pytest.mark.parametrize("part_size", [3, 256])
@pytest.mark.parametrize(("min_count", "max_size"), [(4, None), (2, 2), (1, 2)])
def test_frequent_itemsets_match_brute_force(
    spark, monkeypatch, min_count, max_size, part_size
):
    monkeypatch.setattr(itemsets, "_ITEMS_PER_PART", part_size)
    rng = Random(3)
    baskets = (
        [rng.sample(range(14), rng.randint(1, 10)) for _ in range(30)]
        + [list(range(14))]
        + [[1, 2, 3]] * 3
    )
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, (max_size or len(basket)) + 1)
        for items in combinations(sorted(basket), size)
    )

    def compute_lift(items):
        expected_support = 1.0
        for item in items:
            expected_support *= counts[item,] / len(baskets)
        return counts[items] / len(baskets) / expected_support

    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, basket[0], None]
    ]
    itemsets_df = frequent_itemsets(
        spark.createDataFrame([*basket_items, (99, None)], "id int, item int"),
        ["id"],
        "item",
        min_count,
        max_size,
    )
    expected = [
        (list(items), count, compute_lift(items))
        for items, count in counts.items()
        if len(items) > 1 and count >= min_count
    ]
    assert_same_rows(itemsets_df, expected)


def test_frequent_itemsets_avoid_pair_explosion_on_large_basket(spark):
    large_basket_df = spark.range(100_000).select(
        F.lit(-1).alias("basket"), F.col("id").alias("item")
    )
    small_baskets_df = spark.range(100_000).select(
        F.floor(F.col("id") / 2).alias("basket"), F.col("id").alias("item")
    )
    itemsets_df = frequent_itemsets(
        large_basket_df.union(small_baskets_df), ["basket"], "item", min_count=2
    )
    assert_same_rows(itemsets_df.groupBy("basket_count").count(), [(2, 50_000)])


def test_initial_projections_split_large_baskets_across_rows(spark):
    basket_items_df = spark.range(60_000).selectExpr(
        "struct(id % 3 as id) as basket", "id div 3 as item"
    )
    lengths_df = itemsets._build_initial_projections(
        basket_items_df, min_count=2
    ).select(F.size("tail").alias("length"))
    max_length, total_length = lengths_df.agg(F.max("length"), F.sum("length")).first()
    assert max_length < 2 * itemsets._ITEMS_PER_PART and total_length == 40_000


def test_find_similar_texts_matches_brute_force(spark):
    rng = Random(4)
    names = ["".join(rng.choices("абвгдеж ", k=40)) for _ in range(40)]
    variants = [
        name[: rng.randint(28, 40)] + rng.choice(["", "x", " new"])
        for name in names
        for _ in range(3)
    ]

    def jaccard_similarity(*texts):
        left, right = (
            {text[start : start + 3] for start in range(len(text) - 2)}
            for text in texts
        )
        return len(left & right) / len(left | right)

    input_dfs = (
        spark.createDataFrame(
            [(text,) for text in [*side, "ab", "", None]], "text string"
        )
        for side in (names, variants)
    )
    expected = [
        (*pair, jaccard_similarity(*pair))
        for pair in product(names, set(variants))
        if jaccard_similarity(*pair) >= 0.8
    ]
    assert len(expected) > 50
    assert_same_rows(find_similar_texts(*input_dfs, 0.8), expected)
