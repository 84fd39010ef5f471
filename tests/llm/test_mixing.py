from collections import Counter
from fractions import Fraction

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import (
    MixBudget,
    assign_cyclic_weights,
    mix_documents,
    build_mix_plan,
)
from tests.helpers import assert_same_rows, collect_records, rows, settings
from tests.llm.corpus import documents, generate_text, split_words


def compute_water_filling_targets(sizes, weights):
    targets, capped = {}, set()
    while capped != set(sizes):
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        share = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: 2 * sizes[source] if source in capped else share * weights[source]
            for source in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 2 * sizes[source]}
        if not over_cap:
            break
        capped |= over_cap
    return targets


def assert_plan_matches_weights(plan, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_water_filling_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert sorted(row["size"] for row in plan) == sorted(
        len(split_words(doc["text"])) for doc in docs
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_source_mix_query_matches_weights_on_sample_data(spark, medium_data):
    docs = collect_records(queries.read_table(spark, medium_data, "documents"))
    assert_plan_matches_weights(
        collect_records(queries.source_mix(spark, medium_data)), docs
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(
    spark, any_group_size
):
    counts = {"B": 2, "a": 300, "é": 40, "￿": 75, "😀": 1, None: 90}
    records = [
        {"source": source, "text": generate_text(n, 1 + n % 20)}
        for source, count in counts.items()
        for n in range(count)
    ]
    docs = documents(
        spark, [*records, {"source": "", "text": None}, {"source": "a", "text": " "}]
    )
    assert_plan_matches_weights(
        collect_records(build_mix_plan(docs, assign_cyclic_weights(docs, (3, 1, 2)))),
        collect_records(docs),
    )


def test_mix_plan_totals_with_unweighted_source(spark):
    counts = {"a": 1, "b": 9, "c": 4, "d": 2}
    docs = documents(
        spark,
        [
            {"source": name, "text": generate_text(n, 10)}
            for name in counts
            for n in range(counts[name])
        ],
    )
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), ("c", 2.0)], "source string, weight double"
    )
    totals = build_mix_plan(docs, weights).groupBy("source", "target").sum("taken")
    assert_same_rows(
        totals, [("a", 20, 20), ("b", 140, 140), ("c", 80, 80), ("d", 0, 0)]
    )
    capped_totals = (
        build_mix_plan(docs, weights, MixBudget(share=9))
        .groupBy("source", "target")
        .sum("taken")
    )
    assert_same_rows(
        capped_totals, [("a", 20, 20), ("b", 180, 180), ("c", 80, 80), ("d", 0, 0)]
    )


def test_upsampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark,
        [{"doc_id": n // 2, "text": generate_text(n // 2, 10)} for n in range(200)],
    )
    weights = assign_cyclic_weights(docs, [1])
    mixed = rows(mix_documents(docs, weights))
    assert Counter(Counter(mixed).values()) == {2: 50, 4: 50}
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert rows(mix_documents(docs.repartition(3), weights)) == mixed
    assert rows(mix_documents(docs, weights, MixBudget(seed=1))) != mixed
