import subprocess
import sys
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgerloom.functions import dates, numbers, text
from ledgerloom.functions.html_text import (
    get_cells,
    find_containing_text,
    find_first_link,
    find_by_class,
    parse_page,
    rows_of,
    text_of,
)
from ledgerloom.functions.interest import balancing_rate
from tests.helpers import settings


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to the input values and return the results as a list."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


def test_dotted_dates_are_parsed_strictly(spark):
    invalid = [
        "31.02.2024",
        "1.02.2024",
        "01.02.24",
        "01.02.2024\n",
        " 01.02.2024",
        "2024-02-01",
        "",
        None,
    ]
    assert_maps(
        spark,
        dates.dotted_date,
        {"29.02.2024": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_local_timestamps_are_preserved_in_dst_gap(spark):
    invalid = [
        "10.03.2024 02:30",
        "10.03.2024 24:00:00",
        "10.03.2024 10:00:60",
        "10.03.2024",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        expected = {
            "10.03.2024 02:30:00": "2024-03-10 02:30:00",
            **dict.fromkeys(invalid),
        }
        assert_maps(
            spark, lambda value: dates.dotted_time(value).cast("string"), expected
        )


def test_iso_instants_require_timezone_and_convert_to_utc(spark):
    expected = {
        "2024-11-03T09:30:00Z": "2024-11-03 09:30:00",
        "2024-01-01T01:00:00.5+03:00": "2023-12-31 22:00:00.5",
        "2024-01-01T07:00Z": "2024-01-01 07:00:00",
        **dict.fromkeys(["2024-01-01T07:00:00", "2024-01-01", "now", ""]),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_maps(
            spark,
            lambda value: dates.to_utc_ntz(dates.parse_iso_instant(value)).cast(
                "string"
            ),
            expected,
        )


def test_weekday_count_matches_brute_force(spark):
    spans = [
        (date(1969, 12, 20) + timedelta(start), length)
        for start in range(21)
        for length in range(16)
    ]
    counts = apply_column_function(
        spark,
        lambda span: dates.weekday_count(
            span["first"], F.date_add(span["first"], span["length"] - 1)
        ),
        spans,
        "struct<first:date,length:int>",
    )
    assert counts == [
        sum((first + timedelta(day)).weekday() < 5 for day in range(length))
        for first, length in spans
    ]


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert dates.shift_months(date(2024, 12, 1), 1) == date(2025, 1, 1)


def test_parses_localized_decimals(spark):
    valid = {
        "-250,50": Decimal("-250.5"),
        " +1.5 ": Decimal("1.5"),
        "7": 7,
        "0,0000005": Decimal("0.000001"),
    }
    invalid = ["1 200,00", "1e3", "1,2,3", "н/д", "-", "", "9" * 13, None]
    assert_maps(spark, numbers.local_decimal, valid | dict.fromkeys(invalid))


def test_parses_leading_decimals(spark):
    valid = {"7,5%": Decimal("7.5"), "\n 1 234.50 руб.": Decimal("1234.5"), "-3 шт": -3}
    assert_maps(
        spark,
        numbers.leading_decimal,
        valid | dict.fromkeys(["—", "около 5", "", None]),
    )


def test_parses_whole_numbers(spark):
    assert_maps(
        spark,
        numbers.whole_number,
        {"007": 7, "12.00": 12, **dict.fromkeys(["12.5", "12a", "9" * 20, ""])},
    )


def test_text_normalization_handles_unicode_whitespace(spark):
    assert_maps(spark, text.trimmed, {"\n\t a  b ": "a  b"})
    assert_maps(spark, text.plain_form, {" Ёлка \nДОМ ": "ёлка дом"})


def test_trigrams_and_checksums_use_code_points(spark):
    assert_maps(
        spark,
        text.trigrams,
        {"a😀bab": ["a😀b", "😀ba", "bab"], "aaaa": ["aaa"], "ab": []},
    )
    assert_maps(
        spark,
        text.code_point_sum,
        {sample: sum(map(ord, sample)) for sample in ("я😀\n", "")},
    )


def test_internal_rate_of_return(spark):
    cash_flows = [
        [(2.0, -100.0), (0.0, 121.0)],
        [(0.0, -90.0), (-1.0, 99.0)],
        [(1.0, 5.0), (0.0, 5.0)],
        [(0.0, 0.0)],
    ]
    rates = apply_column_function(
        spark, balancing_rate, cash_flows, "array<struct<years:double,amount:double>>"
    )
    assert rates == [
        pytest.approx(0.1, abs=1e-11),
        pytest.approx(0.1, abs=1e-11),
        None,
        None,
    ]


def extract_table_text(html):
    return [
        [text_of(cell) for cell in get_cells(row)] for row in rows_of(parse_page(html))
    ]


def test_parser_ignores_comments_and_scripts():
    page = parse_page(
        "<!-- <b class=x>1</b> --><SCRIPT>'<b class=x>2</b>'</script ><b class=x>3</b><!-- <b class=x>4"
    )
    assert [text_of(element) for element in find_by_class(page, "x")] == ["3"]


def test_find_by_class_matches_exact_names_regardless_of_quoting():
    page = parse_page(
        """<i class="a x">1</i><I CLASS='x'>2</I><i class="x-y">3</i><i data-class="x">4</i>"""
    )
    assert [text_of(element) for element in find_by_class(page, "x")] == ["1", "2"]


def test_text_extraction_includes_nested_tags_and_decodes_entities():
    page = parse_page(
        '<span class=x>a<span title="1 > 0">&amp;</span><br>b &lt; c < d&nbsp;&#1071;</span>after'
    )
    assert text_of(next(find_by_class(page, "x"))) == "a&b < c < d Я"


def test_parser_handles_unclosed_and_truncated_cells_and_rows():
    assert extract_table_text(
        "<table><tr><td><b>1<td>2<tbody><tr><th>3</i></table><table><tr><td>4<a hr"
    ) == [
        ["1", "2"],
        ["3"],
        ["4"],
    ]


def test_nested_table_text_belongs_to_parent_cell():
    assert extract_table_text(
        "<table><tr><td>a<table><tr><td>b</td></tr></table></td><td>c</td></tr></table>"
    ) == [["ab", "c"]]


def test_deep_nesting_preserves_all_text():
    assert extract_table_text("<table><tr><td>x" * 5000) == [["x" * 5000]]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<ul><li class=x>a<li class=x><b>b<li class=x>c</ul>d", ["a", "b", "c"]),
        (
            "<ul><li class=x>a<ol><li class=x>b<li class=x>c</ol>d<li class=x>e",
            ["abcd", "b", "c", "e"],
        ),
        (
            "<dl><dt class=x>a<dd class=x>b<dl><dt class=x>c</dl><dt class=x>d",
            ["a", "bc", "c", "d"],
        ),
        (
            "<select><optgroup><option class=x>a<option class=x>b<optgroup><option class=x>c",
            ["a", "b", "c"],
        ),
    ],
)
def test_list_item_implicitly_closes_previous_sibling(page, texts):
    assert [
        text_of(element) for element in find_by_class(parse_page(page), "x")
    ] == texts


def test_find_containing_text_matches_across_inline_tags():
    page = parse_page(
        "x<p>la<b>b</b>el<i>label</i></p><q>lab</q>el<s>label</s><u>lab</u>"
    )
    assert find_containing_text(page, "label") == {
        element for element in page.iter() if "label" in text_of(element)
    }
    assert find_containing_text(page, "absent") == set()


def test_find_first_link():
    assert (
        find_first_link(
            parse_page("<p><b><a href='/x?a=1&amp;b=2'>1</a></b><a href=/y>2")
        ).get("href")
        == "/x?a=1&b=2"
    )
    assert find_first_link(parse_page("")) is None


def test_pickled_html_parser_runs_without_package_installed(tmp_path):
    pickled_functions = cloudpickle.dumps((parse_page, rows_of, text_of))
    script = """
import pickle, sys
parse, rows, text = pickle.load(sys.stdin.buffer)
assert text(rows(parse("<table class=x><tr><td>1"))[0]) == "1"
assert "ledgerloom" not in sys.modules
"""
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
