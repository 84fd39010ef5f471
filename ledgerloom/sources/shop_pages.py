"""Parse the grocery shop's HTML: yearly order lists, order pages that link to receipts, and receipt line items.

The shop calls a receipt a "blank", hence `blank_id`.
"""

from __future__ import annotations

from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.html_text import (
    get_cells,
    find_containing_text,
    find_first_link,
    find_by_class,
    make_html_udf,
    rows_of,
    text_of,
)
from ledgerloom.functions.numbers import leading_decimal, whole_number
from ledgerloom.functions.text import (
    WHITESPACE_PATTERN,
    extract_digits,
    null_if_empty,
    trimmed,
)
from ledgerloom.operators.rows import null_safe_join, with_expensive_columns
from ledgerloom.schemas import ORDER_KEY, RECEIPT_LINES, Schema
from ledgerloom.session import ensure_min_partitions
from ledgerloom.sources.landing import (
    filter_accepted,
    get_latest_documents,
    with_reject_reason,
)

LIST_PAGE = "list"
ORDER_PAGE = "order"
RECEIPT_PAGE = "receipt"
PAGE_KEY_COLUMNS = ["account_id", "kind", "page_key"]

# CSS classes and label text used to locate page elements.
ORDER_ID_CLASS = "order_view-id"
RECEIPT_LINK_CLASS = "page-control_blank"
LINES_TABLE_CLASS = "positions"
ISSUE_DATE_LABEL = "Дата выдачи"

# Russian month names in the genitive case, as used in dates.
GENITIVE_MONTHS = [
    "января",
    "февраля",
    "марта",
    "апреля",
    "мая",
    "июня",
    "июля",
    "августа",
    "сентября",
    "октября",
    "ноября",
    "декабря",
]

_LINES_TYPE = "array<struct<name:string,href:string,article:string,unit:string,amount:string,price:string,total:string>>"

PARSED_PAGES_SCHEMA: Schema = {
    "page_id": "bigint",
    "account_id": "bigint",
    "kind": "string",
    "page_key": "string",
    "fetched_at": "timestamp",
    "order_ids": "array<string>",
    "blank_id": "string",
    "order_date": "date",
    "lines": _LINES_TYPE,
    "reason": "string",
}


def _read_line(row: Element) -> dict:
    cells = get_cells(row)
    product_link, article_link = (
        find_first_link(cells[index]) if index < len(cells) else None
        for index in (0, 1)
    )
    return {
        "name": text_of(product_link),
        "href": None if product_link is None else product_link.get("href"),
        "article": text_of(article_link),
        **dict(zip(("unit", "amount", "price", "total"), map(text_of, cells[2:]))),
    }


def _find_issue_date_text(page: Element) -> str | None:
    """Return the last cell's text from the first row with the issue date label, preferring the innermost nested row."""
    label_matches = find_containing_text(page, ISSUE_DATE_LABEL)
    path = [page]
    while path[-1] is not None:
        inner_rows = (
            row
            for row in path[-1].iter("tr")
            if row in label_matches and row is not path[-1] and get_cells(row)
        )
        path.append(next(inner_rows, None))
    return next(
        filter(None, (text_of(get_cells(row)[-1]) for row in reversed(path[1:-1]))),
        None,
    )


def _read_shop_page(page: Element, kind: str) -> dict:
    if kind == LIST_PAGE:
        return {
            "order_ids": [
                text_of(element) for element in find_by_class(page, ORDER_ID_CLASS)
            ]
        }
    if kind == ORDER_PAGE:
        links = (
            find_first_link(control)
            for control in find_by_class(page, RECEIPT_LINK_CLASS)
        )
        return {
            "href": next((link.get("href") for link in links if link is not None), None)
        }
    rows = [
        row
        for table in find_by_class(page, LINES_TABLE_CLASS, "table")
        for row in rows_of(table)
    ]
    return {
        "date_text": _find_issue_date_text(page),
        "lines": [_read_line(row) for row in rows[1:-1]],
    }


def _parse_issue_date(text: Column, year: int) -> Column:
    """Parse the date from text like `5 марта 10:00`. Receipts omit the year."""
    pattern = rf"^{WHITESPACE_PATTERN}*(\d\d?){WHITESPACE_PATTERN}+(\p{{L}}+)"
    month = F.array_position(F.lit(GENITIVE_MONTHS), F.regexp_extract(text, pattern, 2))
    return F.concat(
        F.lit(f"{year:04d}-"),
        month.cast("string"),
        F.lit("-"),
        F.regexp_extract(text, pattern, 1),
    ).try_cast("date")


def get_latest_pages(
    pages_df: DataFrame, year: int, *kinds: str, only: DataFrame | None = None
) -> DataFrame:
    """Return the latest page per key for the given kinds (default: all three), excluding list pages of other years.

    `only` restricts the result to its `account_id` and `page_key` pairs. When it is small, the other pages are
    filtered out before their bodies are shuffled.
    """
    kind = F.col("kind")
    is_requested_kind = kind.isin(*(kinds or (LIST_PAGE, ORDER_PAGE, RECEIPT_PAGE)))
    matches_year = (kind != LIST_PAGE) | (F.col("page_key") == str(year))
    filtered_df = ensure_min_partitions(
        pages_df.filter(is_requested_kind & matches_year), *PAGE_KEY_COLUMNS
    )
    selected_df = (
        filtered_df
        if only is None
        else filtered_df.join(only, ["account_id", "page_key"], "left_semi")
    )
    return get_latest_documents(selected_df, PAGE_KEY_COLUMNS, "page_id")


def parse_shop_pages(pages_df: DataFrame, year: int) -> DataFrame:
    """Parse `order_ids` from list pages, `blank_id` from order pages, and `order_date` and `lines` from receipts.

    Only receipts can be rejected.
    """
    parse_udf = make_html_udf(
        _read_shop_page,
        f"order_ids array<string>, href string, date_text string, lines {_LINES_TYPE}",
    )
    parsed_df = with_expensive_columns(
        pages_df, page=parse_udf("body", "kind")
    ).withColumns(
        {
            "order_ids": F.array_remove(F.array_distinct("page.order_ids"), ""),
            "blank_id": extract_digits("page.href"),
            "order_date": _parse_issue_date(F.col("page.date_text"), year),
            "lines": F.col("page.lines"),
        }
    )
    reason = F.when(F.col("order_date").isNull(), "no valid issue date").when(
        F.exists("lines", lambda line: line["name"].isNull()),
        "a line has no product link",
    )
    return with_reject_reason(
        parsed_df, F.when(F.col("kind") == RECEIPT_PAGE, reason)
    ).select(*PARSED_PAGES_SCHEMA, "body")


def extract_listed_orders(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct orders on each account's list page."""
    return parsed_df.filter(F.col("kind") == LIST_PAGE).select(
        "account_id", F.explode("order_ids").alias("order_id")
    )


def extract_receipt_links(parsed_df: DataFrame) -> DataFrame:
    """Return the `blank_id` that each order page links to, or null if it has no receipt link."""
    return parsed_df.filter(F.col("kind") == ORDER_PAGE).select(
        "account_id", F.col("page_key").alias("order_id"), "blank_id"
    )


def extract_receipts(parsed_df: DataFrame) -> DataFrame:
    """Return one row per receipt page, including rejected ones, keyed by `account_id` and `blank_id`."""
    return parsed_df.filter(F.col("kind") == RECEIPT_PAGE).select(
        "account_id",
        F.col("page_key").alias("blank_id"),
        "page_id",
        "order_date",
        "lines",
        "reason",
    )


def filter_new_orders(orders_df: DataFrame, stored_lines_df: DataFrame) -> DataFrame:
    """Return the orders that have no stored receipt lines."""
    return orders_df.join(
        stored_lines_df.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_anti"
    )


def join_receipt_links(
    orders_df: DataFrame, links_df: DataFrame, stored_lines_df: DataFrame
) -> DataFrame:
    """Add `blank_id` and an `already_stored` flag to each order."""
    stored_orders_df = stored_lines_df.select(
        *ORDER_KEY, F.lit(True).alias("already_stored")
    ).distinct()
    return (
        orders_df.join(links_df, ORDER_KEY, "left")
        .join(stored_orders_df, ORDER_KEY, "left")
        .fillna({"already_stored": False})
    )


def join_receipts(linked_orders_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Left join orders to the output of `extract_receipts`. `reason` also reports a missing link or receipt page."""
    joined_df = null_safe_join(
        linked_orders_df, receipts_df.hint("merge"), ["account_id", "blank_id"], "left"
    )
    reason = (
        F.when(F.col("blank_id").isNull(), "no order page with a link to a receipt")
        .when(F.col("page_id").isNull(), "no receipt page")
        .otherwise(F.col("reason"))
    )
    return joined_df.withColumn("reason", reason)


def receipt_lines(receipts_df: DataFrame, *keys: str) -> DataFrame:
    """Return one typed row per line item of the accepted receipts, starting with `keys` and a 1-based `line_no`.

    A missing product ID or article number defaults to 0.
    """
    lines_df = filter_accepted(receipts_df).select(
        *keys, "order_date", F.posexplode("lines").alias("index", "line")
    )
    article = F.coalesce(null_if_empty(trimmed("line.article")), F.lit("0"))
    return lines_df.select(
        *keys,
        (F.col("index") + 1).alias("line_no"),
        "order_date",
        null_if_empty(trimmed("line.name")).alias("product_name"),
        F.coalesce(extract_digits("line.href"), F.lit("0"))
        .try_cast("bigint")
        .alias("product_id"),
        whole_number(article).alias("article"),
        null_if_empty(trimmed("line.unit")).alias("unit"),
        *(
            leading_decimal(F.col(f"line.{name}")).alias(name)
            for name in ("amount", "price", "total")
        ),
    )


def build_order_lines(orders_with_receipts_df: DataFrame) -> DataFrame:
    """Build `receipt_lines` rows from the output of `join_receipts`, skipping orders without an accepted receipt."""
    return receipt_lines(orders_with_receipts_df, *ORDER_KEY).select(*RECEIPT_LINES)
