"""Parse the first trading date and the coupon schedule from HTML bond pages."""

from __future__ import annotations

from itertools import pairwise
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import dotted_date
from ledgerloom.functions.html_text import (
    get_cells,
    find_containing_text,
    has_class,
    find_outermost,
    make_html_udf,
    rows_of,
    text_of,
)
from ledgerloom.functions.numbers import leading_decimal
from ledgerloom.functions.text import remove_whitespace
from ledgerloom.operators.rows import union_all, with_expensive_columns
from ledgerloom.schemas import BOND_PAYMENTS
from ledgerloom.sources.landing import (
    filter_accepted,
    get_latest_for_parsing,
    with_reject_reason,
)

# Page labels, and the CSS classes of a section's title and content.
START_LABEL = "Дата начала торгов"
SCHEDULE_TITLE = "График выплаты купонов"
TITLE_CLASS = "widget-header"
CONTENT_CLASS = "widget-text"

# Column headers of the coupon table. Matching ignores whitespace.
DATE_HEADER = "Дата выплаты"
AMOUNT_HEADERS = {
    "coupon": "Ставка купона",
    "payment": "Размер выплаты",
    "period_percent": "% от номинала",
    "nominal": "номинал",
}


def _read_bond_page(page: Element) -> dict:
    title_matches = find_containing_text(page, SCHEDULE_TITLE)
    schedules = (
        content
        for parent in page.iter()
        for title, content in pairwise(parent)
        if title in title_matches
        and has_class(title, TITLE_CLASS)
        and has_class(content, CONTENT_CLASS)
    )
    return {
        "start_text": " ".join(
            text
            for text in map(text_of, find_outermost(page, "td"))
            if START_LABEL in text
        ),
        "rows": [
            [text_of(cell) for cell in get_cells(row)]
            for content in schedules
            for row in rows_of(content)
        ],
    }


def parse_bond_pages(
    pages_df: DataFrame, bonds_df: DataFrame | None = None
) -> DataFrame:
    """Parse `start_date` and the coupon table `rows` from each bond's latest page, limited to `bonds_df` if given."""
    parse_udf = make_html_udf(
        _read_bond_page, "start_text string, rows array<array<string>>"
    )
    latest_df = get_latest_for_parsing(pages_df, ["bond"], "page_id")
    contents_df = with_expensive_columns(
        (
            latest_df
            if bonds_df is None
            else latest_df.join(bonds_df, "bond", "left_semi")
        ),
        page=parse_udf("body"),
    )
    start_date = dotted_date(
        F.regexp_extract("page.start_text", r"\d\d\.\d\d\.\d{4}", 0)
    )
    parsed_df = contents_df.select(
        "page_id", "bond", start_date.alias("start_date"), "page.rows", "body"
    )
    return with_reject_reason(
        parsed_df, F.when(F.col("start_date").isNull(), "no valid first trading date")
    )


def extract_first_trading_dates(parsed_df: DataFrame) -> DataFrame:
    """Return each accepted bond's first trading date, which is the start of its first coupon period."""
    return filter_accepted(parsed_df).select(
        "bond", F.col("start_date").alias("payment_date")
    )


def extract_coupon_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the coupon tables as typed rows. Missing or unparseable cells become null; no rows are dropped."""
    tables_df = filter_accepted(parsed_df).withColumn(
        "header", F.transform(F.get("rows", 0), lambda cell: remove_whitespace(cell))
    )
    rows_df = tables_df.select(
        "bond", "header", F.posexplode("rows").alias("row_no", "cells")
    ).filter(F.col("row_no") > 0)

    def get_cell(header: str) -> Column:
        return F.get(
            "cells", F.array_position("header", header.replace(" ", "")).cast("int") - 1
        )

    return rows_df.select(
        "bond",
        dotted_date(remove_whitespace(get_cell(DATE_HEADER))).alias("payment_date"),
        *(
            leading_decimal(get_cell(header)).alias(name)
            for name, header in AMOUNT_HEADERS.items()
        ),
    )


def build_bond_schedules(parsed_df: DataFrame) -> DataFrame:
    """Build `bond_payments` rows: each bond's coupons, plus a row with null amounts for its first trading date."""
    return union_all(
        [extract_coupon_rows(parsed_df), extract_first_trading_dates(parsed_df)]
    ).select(*BOND_PAYMENTS)
