"""Check CSV and HTML ingestion of the sample documents against reference parsers built on the standard library."""

import csv
import io
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from html.parser import HTMLParser

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerloom.catalog import load_reference_sql
from ledgerloom.plans import queries as jobs
from ledgerloom.sources import queries as sources
from ledgerloom.sources.shop_pages import GENITIVE_MONTHS
from ledgerloom.sources.statements import COLUMN_HEADERS
from ledgerloom.streaming import queries as streams
from tests.helpers import assert_same_rows, rows, run_sql


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_latest_documents(documents, *key_columns):
    sorted_documents = sorted(
        documents, key=lambda document: (document["fetched_at"], document["page_id"])
    )
    return {
        tuple(document[name] for name in key_columns): document
        for document in sorted_documents
    }


def parse_or_none(parser, *args):
    try:
        return parser(*args)
    except (ValueError, ArithmeticError, TypeError, IndexError):
        return None


def day(text):
    return datetime.strptime(text, "%d.%m.%Y").date()


def leading_number(text):
    return Decimal(
        re.match(r"-?\d+(\.\d+)?", "".join(text.split()).replace(",", "."))[0]
    )


def operation_value(column, text):
    if column == "operation_time":
        return datetime.strptime(text, "%d.%m.%Y %H:%M:%S")
    if column.endswith(("amount", "cashback", "bonuses")):
        return Decimal(text.replace(",", "."))
    parser = {"payment_date": day, "mcc": int}.get(column)
    return parser(text) if parser else text or {"category": "-"}.get(column)


def parse_statement_rows(file):
    """Return the operations in a statement file, or None if the file is rejected."""
    try:
        header, *lines = list(
            csv.reader(
                io.StringIO(file["body"].decode("cp1251"), ""),
                delimiter=";",
                strict=True,
            )
        ) or [[]]
        records = [dict(zip(header, line, strict=True)) for line in lines]
    except (csv.Error, ValueError):
        return None
    return [
        (
            file["account_id"],
            *(
                parse_or_none(operation_value, column, record.get(header_name, ""))
                for column, header_name in COLUMN_HEADERS.items()
            ),
        )
        for record in records
    ]


class HtmlNode:
    def __init__(self, tag=None, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.text = ""
        self.inside = []

    def tagged(self, *tags):
        return [node for node in self.inside if node.tag in tags]

    def classed(self, class_name):
        return [
            node
            for node in self.inside
            if class_name in node.attributes.get("class", "").split()
        ]


class ReferenceHtmlParser(HTMLParser):
    def __init__(self, body):
        super().__init__()
        self.root = HtmlNode()
        self.open = [self.root]
        self.feed(body)

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "meta", "input"):
            self.open.append(HtmlNode(tag, attrs))
            for ancestor in self.open[:-1]:
                ancestor.inside.append(self.open[-1])

    def handle_endtag(self, tag):
        self.open.pop()

    def handle_data(self, data):
        for node in self.open:
            node.text += "" if self.open[-1].tag == "script" else data


def schedule_rows(page):
    root = ReferenceHtmlParser(page["body"]).root
    start_text = "".join(
        cell.text for cell in root.tagged("td") if "Дата начала торгов" in cell.text
    )
    schedule = [
        (
            page["bond"],
            day(re.search(r"\d\d\.\d\d\.\d{4}", start_text)[0]),
            None,
            None,
            None,
            None,
        )
    ]
    for widget in root.classed("widget"):
        if "График выплаты купонов" in widget.text:
            header, *lines = (
                ["".join(cell.text.split()) for cell in row.tagged("td", "th")]
                for row in widget.tagged("tr")
            )
            for cells in (dict(zip(header, line)) for line in lines):
                amounts = (
                    cells.get(name, "")
                    for name in (
                        "Ставкакупона",
                        "Размервыплаты",
                        "%отноминала",
                        "номинал",
                    )
                )
                schedule.append(
                    (
                        page["bond"],
                        parse_or_none(day, cells.get("Датавыплаты")),
                        *(parse_or_none(leading_number, text) for text in amounts),
                    )
                )
    return schedule


def receipt_rows(page):
    root = ReferenceHtmlParser(page["body"]).root
    issue_date_parts = (
        [row for row in root.tagged("tr") if "Дата выдачи" in row.text][0]
        .tagged("td")[-1]
        .text.split()
    )
    order_date = date(
        2024, GENITIVE_MONTHS.index(issue_date_parts[1]) + 1, int(issue_date_parts[0])
    )
    lines = []
    for row in [
        row
        for items_table in root.classed("positions")
        for row in items_table.tagged("tr")
    ][1:-1]:
        product, article, unit, *amounts = row.tagged("td")
        link = product.tagged("a")[0]
        product_fields = (
            link.text.strip() or None,
            int("0" + re.sub(r"\D", "", link.attributes["href"])),
            parse_or_none(int, article.text or "0"),
        )
        lines.append(
            (
                order_date,
                *product_fields,
                unit.text.strip() or None,
                *(parse_or_none(leading_number, cell.text) for cell in amounts),
            )
        )
    return lines


@pytest.fixture(scope="module")
def operations_by_file(large_data):
    files = [
        file
        for file in read(large_data, "bank_statements")
        if file["file_name"].endswith(".csv")
    ]
    return {file["file_id"]: parse_statement_rows(file) for file in files}


@pytest.fixture(scope="module")
def shop(large_data):
    return get_latest_documents(
        read(large_data, "shop_pages"), "account_id", "kind", "page_key"
    )


@pytest.fixture(scope="module")
def receipts(shop):
    return {
        (account, key): parse_or_none(receipt_rows, page)
        for (account, kind, key), page in shop.items()
        if kind == "receipt"
    }


@pytest.fixture(scope="module")
def blank_ids(shop):
    def extract_blank_id(page):
        return re.sub(
            r"\D",
            "",
            ReferenceHtmlParser(page["body"])
            .root.classed("page-control_blank")[0]
            .tagged("a")[0]
            .attributes["href"],
        )

    return {
        (account, order.text): parse_or_none(
            extract_blank_id, shop.get((account, "order", order.text))
        )
        for (account, *kind_and_key), page in shop.items()
        if kind_and_key == ["list", "2024"]
        for order in ReferenceHtmlParser(page["body"]).root.classed("order_view-id")
    }


@pytest.fixture(scope="module")
def stored_lines(large_data):
    return [tuple(line.values()) for line in read(large_data, "receipt_lines")]


def test_statement_load(spark, large_data, operations_by_file):
    expected = [
        row for operations in operations_by_file.values() for row in operations or []
    ]
    assert_same_rows(jobs.bank_statement_sync(spark, large_data), expected)
    assert (
        sources.bank_csv_scan(spark, large_data).count()
        == sources.bank_normalize(spark, large_data).count()
        == len(expected)
    )


def test_statement_merge(spark, large_data, operations_by_file):
    total_counts, max_counts = Counter(), Counter()
    for operations in operations_by_file.values():
        for operation, count in Counter(operations or []).items():
            total_counts[operation] += count
            max_counts[operation] = max(max_counts[operation], count)
    assert_same_rows(
        jobs.statement_overlap_merge(spark, large_data),
        [(*row, total_counts[row], max_counts[row]) for row in total_counts],
    )


def test_statement_stream_log(spark, large_data, operations_by_file):
    expected = []
    for file in read(large_data, "bank_statements"):
        operations = operations_by_file.get(file["file_id"])
        status = (
            "loaded"
            if operations is not None
            else "rejected" if file["file_id"] in operations_by_file else "skipped"
        )
        times, amounts = (
            [row[index] for row in operations or [] if row[index] is not None]
            for index in (1, 7)
        )
        aggregates = (
            sum(amounts) if amounts else None,
            min(times, default=None),
            max(times, default=None),
        )
        expected.append(
            (
                file["file_id"],
                file["account_id"],
                status,
                len(operations or []),
                *aggregates,
            )
        )
    assert_same_rows(streams.stream_statement_load(spark, large_data), expected)


def test_bond_schedules(spark, large_data):
    pages = get_latest_documents(read(large_data, "bond_pages"), "bond").values()
    schedules = [
        schedule for page in pages if (schedule := parse_or_none(schedule_rows, page))
    ]
    traded_bonds = {
        trade["ticker"]
        for trade in read(large_data, "trades")
        if (trade["ticker"] or "").startswith("RU000A")
    }
    all_rows = [row for schedule in schedules for row in schedule]
    assert_same_rows(
        sources.bond_anchor_extract(spark, large_data),
        [schedule[0][:2] for schedule in schedules],
    )
    assert_same_rows(
        sources.coupon_schedule_extract(spark, large_data),
        [row for schedule in schedules for row in schedule[1:]],
    )
    assert_same_rows(sources.bond_schedule(spark, large_data), all_rows)
    assert_same_rows(
        jobs.bond_schedule_sync(spark, large_data),
        [row for row in all_rows if row[0] in traded_bonds],
    )


def test_receipt_lines(spark, large_data, receipts):
    expected = [
        (*key, line_number, *line)
        for key, lines in receipts.items()
        for line_number, line in enumerate(lines or [], 1)
    ]
    assert_same_rows(sources.receipt_lines_extract(spark, large_data), expected)
    assert {(*row[:2], row[3]) for row in expected} <= set(
        rows(sources.receipt_date_extract(spark, large_data))
    )


def test_order_links(spark, large_data, blank_ids, stored_lines):
    stored_keys = {line[:2] for line in stored_lines}
    expected = [
        (*order_key, blank_id, order_key in stored_keys)
        for order_key, blank_id in blank_ids.items()
    ]
    assert_same_rows(sources.order_receipt_links(spark, large_data), expected)
    assert_same_rows(
        sources.new_orders(spark, large_data), list(blank_ids.keys() - stored_keys)
    )


def test_receipt_loads(spark, large_data, blank_ids, receipts, stored_lines):
    stored_keys = {line[:2] for line in stored_lines}
    landed_orders = {
        order_key: lines
        for order_key, blank_id in blank_ids.items()
        if (lines := receipts.get((order_key[0], blank_id))) is not None
    }
    landed_lines = [
        (*order_key, *line)
        for order_key, lines in landed_orders.items()
        for line in lines
    ]
    new_lines = [line for line in landed_lines if line[:2] not in stored_keys]
    assert_same_rows(jobs.receipt_sync(spark, large_data), stored_lines + new_lines)
    assert_same_rows(streams.stream_receipt_sync(spark, large_data), new_lines)
    unchanged_lines = [line for line in stored_lines if line[:2] not in landed_orders]
    assert_same_rows(
        jobs.receipt_order_replace(spark, large_data), unchanged_lines + landed_lines
    )


def test_rejected_documents(spark, large_data, operations_by_file, shop, receipts):
    bond_pages = get_latest_documents(read(large_data, "bond_pages"), "bond").values()
    expected = [
        *(
            ("bank_statements", file_id)
            for file_id, operations in operations_by_file.items()
            if operations is None
        ),
        *(
            ("bond_pages", page["page_id"])
            for page in bond_pages
            if parse_or_none(schedule_rows, page) is None
        ),
        *(
            ("shop_pages", shop[account, "receipt", key]["page_id"])
            for (account, key), lines in receipts.items()
            if lines is None
        ),
        *rows(run_sql(large_data, load_reference_sql("rejected_json_documents"))),
    ]
    rejected_df = jobs.document_rejects(spark, large_data)
    assert len({source for source, _ in expected}) == 5
    assert_same_rows(rejected_df.filter("reason != ''").drop("reason"), expected)
