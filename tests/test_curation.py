"""Tests for the mapping tables and curation helpers. Merchant names and their misspellings are synthetic."""

import sqlite3
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.bank.rules import BankRules
from ledgerloom.curation import backup, dictionaries, merchants, queries, suggestions
from ledgerloom.functions.text import code_point_sum
from ledgerloom.plans.dictionaries import suggest_labels
from ledgerloom.schemas import TABLES
from ledgerloom.storage import Warehouse, read_tables
from ledgerloom.storage.commits import CommitLog
from tests.helpers import assert_same_rows, collect_records, rows, table

EDGE_CASE_TEXTS = [
    "",
    "NULL",
    "д'Артаньян ''",
    "a\\",
    "строка\r\nещё\n",
    "'); INSERT INTO bank_mapping VALUES (true);\n",
    "😀",
]


def test_backup_round_trips_and_loads_into_sqlite(spark, warehouse, tmp_path):
    backup_dir = str(tmp_path / "backup")
    merchant_entries = [
        {"category": text, "description": text, "approved": approved}
        for text, approved in zip(EDGE_CASE_TEXTS, [True, False, None] * 3)
    ]
    warehouse.table("bank_mapping").replace(
        table(spark, "bank_mapping", merchant_entries)
    )
    for names in (["only in the first backup"], EDGE_CASE_TEXTS):
        warehouse.table("product_mapping").replace(
            table(spark, "product_mapping", [{"product_name": name} for name in names])
        )
        backup.write_backup(warehouse, backup_dir)

    restored = Warehouse(spark, str(tmp_path / "restored"))
    backup.restore_backup(restored, backup_dir)
    commit_log = CommitLog(spark, backup_dir)
    with closing(sqlite3.connect(":memory:")) as conn:
        for name in backup.MAPPING_TABLES:
            conn.execute(f"CREATE TABLE {name} ({', '.join(TABLES[name])})")
        for file in Path(commit_log.folder_of(commit_log.live_commits()[-1])).glob(
            "*.txt"
        ):
            conn.executescript(file.read_bytes().decode("utf-8"))
        for name in backup.MAPPING_TABLES:
            assert_same_rows(restored.read(name), warehouse.read(name))
            assert set(conn.execute(f"SELECT * FROM {name}")) == set(
                rows(warehouse.read(name))
            )


@pytest.mark.usefixtures("any_group_size")
def test_new_products_are_numbered_in_byte_order(spark):
    names = ["я", "Я", "z", "", "😀", "￮", "ё", "known "]
    lines = table(
        spark,
        "receipt_lines",
        [{"product_name": name} for name in [*names, *names, "known", None]],
    )
    new_products = dictionaries.find_new_products(
        lines, table(spark, "product_mapping", [{"product_name": "known"}])
    )
    expected = [
        (name, None, insert_order)
        for insert_order, name in enumerate(sorted(names, key=str.encode), 1)
    ]
    assert_same_rows(dictionaries.with_insert_order(new_products), expected)


@pytest.mark.usefixtures("any_group_size")
def test_unlabelled_merchants_are_ranked_by_absolute_amount(spark):
    spending = [
        ("a", -10, "RUB"),
        ("a", 40, "RUB"),
        ("b", -25, "RUB"),
        ("c", -25, "RUB"),
        ("d", -99, "USD"),
        ("done", -99, "RUB"),
    ]
    columns = ("description", "payment_amount", "payment_currency")
    operations = table(
        spark,
        "bank_operations",
        [dict(zip(columns, row)) for row in spending],
        category="-",
        status="OK",
    )
    mapping = table(
        spark,
        "bank_mapping",
        [{"description": "b"}, {"description": "done", "custom_category_group": "x"}],
        category="-",
    )
    backlog = dictionaries.rank_unlabelled_merchants(operations, mapping, BankRules())
    assert_same_rows(
        backlog.select("description", "in_dictionary", "backlog_rank", "covered_share"),
        [
            ("a", False, 1, 0.5),
            ("b", True, 2, 0.75),
            ("c", False, 3, 1),
            ("d", False, 4, 1),
        ],
    )


@pytest.mark.parametrize("dictionary", backup.MAPPING_TABLES)
def test_suggested_labels_are_accurate_on_held_out_entries(
    spark, large_data, dictionary
):
    warehouse = Warehouse(spark, large_data).branch()
    suggested = collect_records(suggest_labels(warehouse, dictionary))
    held_out = [entry for entry in suggested if entry["data_split"] == "test"]
    accuracy = sum(
        entry["suggested_category"] == entry["custom_category"] for entry in held_out
    ) / len(held_out)
    assert len(held_out) > 500 and accuracy > 0.9
    assert all(
        sum(map(ord, entry.get("description") or entry["product_name"])) % 5 == 0
        for entry in held_out
    )
    assert all(
        0 <= entry["confidence"] <= 1 and entry["suggested_category"]
        for entry in suggested
    )
    assert (
        len(suggested) == warehouse.read(dictionary).count()
        and not warehouse.table(dictionary).log.version()
    )
    assert_same_rows(
        warehouse.read(f"{dictionary}_accuracy"), [(len(held_out), accuracy)]
    )


def test_held_out_labels_do_not_influence_suggestions(spark, medium_data):
    [mapping] = read_tables(spark, medium_data, "product_mapping")
    is_held_out = F.col("custom_category").isNotNull() & (
        code_point_sum("product_name") % 5 == 0
    )
    relabelled = mapping.withColumn(
        "custom_category",
        F.when(is_held_out, "other").otherwise(F.col("custom_category")),
    )
    before, after = (
        suggestions.product_label_suggestions(df).drop("custom_category")
        for df in (mapping, relabelled)
    )
    assert rows(before) == rows(after)


@pytest.mark.parametrize("label", ["Сыры", None])
def test_suggestions_ignore_case_and_handle_unknown_words_or_empty_training_set(
    spark, label
):
    entries = [{"product_name": "Сыр твёрдый", "custom_category": label}] + [
        {"product_name": name} for name in ("СЫР", "сыр", "???")
    ]
    suggested = suggestions.product_label_suggestions(
        table(spark, "product_mapping", entries)
    )
    assert rows(suggested, "suggested_category") == [(label,)] * 4
    assert rows(suggested.filter("product_name = '???'"), "confidence") == [
        (label and 0.0,)
    ]


def test_similar_products_have_no_false_positives_and_high_recall(spark, large_data):
    def extract_trigrams(name):
        normalized = " ".join(name.lower().split())
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    entries = [
        (name, label, extract_trigrams(name))
        for name, label in rows(*read_tables(spark, large_data, "product_mapping"))
    ]
    labelled = [entry for entry in entries if entry[1] is not None and entry[2]]
    similarities = (
        (
            name,
            other_name,
            other_label,
            (overlap := len(trigrams & other_trigrams))
            / (len(trigrams) + len(other_trigrams) - overlap),
        )
        for name, label, trigrams in entries
        if label is None
        for other_name, other_label, other_trigrams in labelled
    )
    expected = {pair for pair in similarities if pair[3] >= 0.8}
    actual = rows(queries.similar_products(spark, large_data))
    assert (
        len(actual) == len(set(actual)) >= 0.99 * len(expected) > 100
        and set(actual) <= expected
    )


def test_name_variants_are_grouped_without_merging_distinct_merchants(spark):
    frequent_names = [
        "Пекарня Колосок 12",
        "Кофейня Зерновая",
        "Клиника Здравница",
        "Магазин Ромашка",
        "Маркет Ромашка",
    ]
    expected_groups = [
        [
            "Пекарня Колосок 12",
            "ПЕКАРНЯ  КОЛОСОК 7 ",
            'Пекарня "Колосок" №3',
            "ООО Пекарня Колосок; зал 2",
            "Пекарня Колосок\nкорпус 4",
            "PEKARNYA KOLOSOK\\15",
            "Пек. Колосок",
            "Пекарня Колосок 9 улица Лесная",
            "Пекарня Колосак",
        ],
        ["Пекарня Ромашка 12"],
        ["Кофейня Зерновая", "Кофейня Зернвая"],
        ["Клиника Здравница"],
        ["Клиника Здравнице"],
        ["Магазин Ромашка", "Маг. Ромашка"],
        ["Маркет Ромашка"],
        ["5 элемент"],
        ["7 элемент"],
        ["123"],
        ["456"],
    ]
    descriptions = (
        [name for group in expected_groups for name in group]
        + frequent_names * 20
        + [None]
    )
    operations = table(
        spark,
        "bank_operations",
        [{"description": name} for name in descriptions],
        category="-",
    )
    labels = {
        "Пекарня Колосок 12": "Хлеб",
        "Клиника Здравница": "Врачи",
        "Клиника Здравнице": "Спорт",
    }
    entries = [
        {"description": name, "custom_category": label}
        for name, label in labels.items()
    ]
    resolved = merchants.resolve_merchant_names(
        operations,
        table(spark, "bank_mapping", entries, category="-", custom_category_group="x"),
    )

    actual_groups = resolved.groupBy("merchant_id").agg(
        F.sort_array(F.collect_list("description")).alias("names")
    )
    assert sorted(names for (names,) in rows(actual_groups, "names")) == sorted(
        map(sorted, expected_groups)
    )
    bakery_variants = resolved.filter(F.col("description").isin(expected_groups[0]))
    assert set(
        rows(bakery_variants, "merchant_name", "variant_count", "suggested_category")
    ) == {(frequent_names[0], 9, "Хлеб")}


@pytest.mark.parametrize("repeats", [1, 100])
def test_merchant_groups_depend_on_frequency_ratios_and_whole_words(spark, repeats):
    long_word = "Сельскохозяйственно" * 4
    expected_groups = [
        {"Кофейня Зерновая": 10, "Кофейня Зернвая": 1},
        {"Булочная Сдобная": 9},
        {"Булочная Сдобня": 1},
        {"Маркетплейс Ромашка": 1, "Маркетпл. Ромашка": 1},
        {"Марина Ромашка": 1},
        {"Мар. Ромашка": 1},
        {long_word: 10, long_word[1:]: 1},
    ]
    records = [
        {"description": name}
        for group in expected_groups
        for name, count in group.items()
        for _ in range(count * repeats)
    ]
    operations = table(spark, "bank_operations", records, category="-")
    mapping = table(spark, "bank_mapping")
    by_merchant = merchants.resolve_merchant_names(operations, mapping).groupBy(
        "merchant_id"
    )
    actual_groups = by_merchant.agg(
        F.sort_array(F.collect_list("description")).alias("names")
    )
    assert sorted(group for (group,) in rows(actual_groups, "names")) == sorted(
        map(sorted, expected_groups)
    )


def test_resolved_merchants_predict_held_out_labels(spark, large_data):
    operations, mapping = read_tables(
        spark, large_data, "bank_operations", "bank_mapping"
    )
    is_held_out = code_point_sum("description") % 5 == 0
    resolved = merchants.resolve_merchant_names(
        operations, mapping.filter(~is_held_out)
    ).drop("custom_category")
    held_out = mapping.filter(is_held_out & F.col("custom_category").isNotNull())
    pairs = rows(
        held_out.join(resolved, ["category", "description"]),
        "custom_category",
        "suggested_category",
    )
    predicted_pairs = [(label, suggested) for label, suggested in pairs if suggested]
    assert len(predicted_pairs) > 0.9 * len(pairs) > 500
    assert sum(label == suggested for label, suggested in predicted_pairs) > 0.9 * len(
        predicted_pairs
    )


def test_label_conflict_is_flagged_only_when_majority_disagrees(spark):
    labels = {
        "Аптека Луна": ["Лекарства", "Лекарства", "Кино", None],
        "Кафе Луна": ["Кофе", "Обеды"],
    }
    entries = [
        {"description": f"{name} {branch}", "custom_category": label}
        for name, branch_labels in labels.items()
        for branch, label in enumerate(branch_labels)
    ]
    resolved = merchants.resolve_merchant_names(
        table(spark, "bank_operations"),
        table(spark, "bank_mapping", entries, category="-"),
    )
    conflicts = rows(
        merchants.find_label_conflicts(resolved),
        "description",
        "usual_category",
        "agreeing_count",
        "labelled_count",
    )
    assert conflicts == [("Аптека Луна 2", "Лекарства", 2, 3)]
