"""Builders for raw source documents used in tests. All names, numbers and malformed text are synthetic."""

import csv
import io
import json
from html import escape

from ledgerloom.sources.statements import COLUMN_HEADERS

LOGIN_PAGE = "<html><body><h1>Войдите</h1></body></html>"


def statement(*records, columns=tuple(COLUMN_HEADERS), line_end="\n", **fields):
    """Build a `bank_statements` row. Each record maps internal column names to raw CSV values."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", lineterminator=line_end)
    writer.writerow(COLUMN_HEADERS.get(column, column) for column in columns)
    writer.writerows(
        [record.get(column, "") for column in columns] for record in records
    )
    return {
        "file_name": "statement.csv",
        "body": buffer.getvalue().encode("cp1251"),
        **fields,
    }


def make_trade_export(transactions, **fields):
    return {"body": json.dumps({"transactions": transactions}), **fields}


def make_exported_trade(trade_id, ticker="AAA", **overrides):
    defaults = {
        "date": "2024-12-27 10:00:00",
        "price": 10,
        "quantity": 1,
        "fee": "0",
        "currency": "RUB",
    }
    return {
        "id": trade_id,
        "ticker": ticker,
        "type": "S",
        "operation": "BUY",
        **defaults,
        **overrides,
    }


def make_search_response(ticker, *figis, **fields):
    body = json.dumps(
        {"total": len(figis), "instruments": [{"figi": figi} for figi in figis]}
    )
    return {"kind": "search", "request_key": ticker, "body": body, **fields}


def make_candles_response(figi, *candles, **fields):
    body = json.dumps({"figi": figi, "candles": candles})
    return {
        "kind": "candles",
        "request_key": figi,
        "range_start": "2024-01-01",
        "body": body,
        **fields,
    }


def make_html_table(rows, attributes=""):
    return (
        f"<table{attributes}>"
        + "".join(f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in rows)
        + "</table>"
    )


def make_bond_page(bond, start_date, *rows, **fields):
    body = (
        "<!-- <td>Дата начала торгов 01.01.2000</td> -->"
        + make_html_table(
            [["Дата погашения 01.01.2030", f"Дата начала торгов <b>{start_date}</b>"]]
        )
        + '<div class="widget-header">Оферты</div><div class="widget-text">'
        + make_html_table([["Дата выплаты"], ["02.02.2022"]])
        + '</div><div class="wide widget-header"><h3>График выплаты купонов</h3></div>\n'
        + f'<div class="widget-text">{make_html_table(rows)}</div>'
    )
    return {"bond": bond, "body": body, **fields}


def make_list_page(*order_ids, year="2024", **fields):
    body = "".join(
        f'<span class="bold order_view-id">{escape(order_id)}</span>'
        for order_id in order_ids
    )
    return {
        "kind": "list",
        "page_key": year,
        "body": body + '<i class="order_view-id-note">x</i>',
        **fields,
    }


def make_order_page(order_id, blank_id, **fields):
    links = f'<a href="/blank/{blank_id}">Бланк</a><a href="/2">?</a>'
    body = f'<a href="/1">x</a><div class="page-control_blank">{links}</div>'
    return {"kind": "order", "page_key": order_id, "body": body, **fields}


def line(
    name,
    href="/item/42",
    article="3001",
    unit="шт",
    amount="2",
    price="79,90",
    total="159,80",
):
    return [
        f'<a href="{href}">{name}</a>',
        f"<a>{article}</a>",
        unit,
        amount,
        price,
        total,
    ]


def make_receipt_page(blank_id, *lines, issued="5 марта 10:00", **fields):
    header = make_html_table([["Заказ", "1"], ["<b>Дата выдачи</b>", issued]])
    line_items = make_html_table(
        [["Товар"], *lines, ["Итого"]], ' class="wide positions"'
    )
    return {
        "kind": "receipt",
        "page_key": blank_id,
        "body": header + line_items,
        **fields,
    }


def order(order_id, blank_id, *product_names, **fields):
    """Build the order page and receipt page for one order."""
    return [
        make_order_page(order_id, blank_id, **fields),
        make_receipt_page(blank_id, *map(line, product_names), **fields),
    ]
