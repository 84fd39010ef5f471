"""Tests for parsing landed documents. The malformed documents used here are synthetic."""

from datetime import date

import pytest

from ledgerloom.schemas import BANK_OPERATIONS, TRADES
from ledgerloom.sources import bond_pages, broker, shop_pages, statements, trade_exports
from ledgerloom.sources.landing import filter_accepted, split_large_documents
from ledgerloom.storage import read_tables
from tests import documents as made
from tests.helpers import assert_same_rows, collect_records, rows, table


def parse_statement_files(spark, *files):
    return statements.parse_statements(
        table(spark, "bank_statements", files, file_name="statement.csv")
    )


def load_statement_operations(spark, *files):
    return statements.extract_statement_operations(parse_statement_files(spark, *files))


def format_csv_field(column, value):
    if value is None or isinstance(value, str):
        return value or ""
    formats = {"operation_time": "%d.%m.%Y %H:%M:%S", "payment_date": "%d.%m.%Y"}
    return (
        format(value, formats[column])
        if column in formats
        else str(value).replace(".", ",")
    )


def test_operations_round_trip_through_any_statement_layout(spark, small_data):
    [operations_df] = read_tables(spark, small_data, "bank_operations")
    operations_df = operations_df.replace("", None)
    records = collect_records(operations_df)
    layouts = [
        list(statements.COLUMN_HEADERS),
        ["Округление", *reversed(statements.COLUMN_HEADERS)],
    ]
    files = [
        made.statement(
            *(
                {
                    column: format_csv_field(column, value)
                    for column, value in row.items()
                }
                for row in records
                if row["account_id"] == account
            ),
            columns=layouts[i % 2],
            line_end=["\n", "\r\n", "\n"][i % 3],
            account_id=account,
        )
        for i, account in enumerate({row["account_id"] for row in records})
    ]
    assert_same_rows(
        load_statement_operations(spark, *files).select(*BANK_OPERATIONS), operations_df
    )


def test_unparseable_statement_values_become_null_and_text_is_preserved(spark):
    record = {
        "operation_time": "02.03.2024 09:15",
        "payment_date": "31.02.2024",
        "payment_amount": "1 200,00",
        "bonuses": " 2.5 ",
        "mcc": "54,1",
        "description": ' "Дом";\r\n\\ ',
    }
    operations_df = load_statement_operations(
        spark, made.statement(record, record, columns=record)
    )
    assert_same_rows(
        operations_df.select(*record, "category", "card"),
        [(None, None, None, 2.5, None, record["description"], "-", None)] * 2,
    )


def test_malformed_statement_is_rejected_entirely(spark):
    reason_by_body = {
        b"": None,
        b"MCC;x\n": None,
        b'"MCC";x\n1;""': None,
        b"MCC;x\n2;\x98\n": "not Windows-1251 text",
        b'MCC;x\n2;a\n3;"open\n': "broken quoting",
        b'MCC;x\n2;"a"b\n': "broken quoting",
        b"MCC;x\n2;a\n3\n": "a record has more or fewer fields than the header",
        b"MCC;x\n2;a;b\n": "a record has more or fewer fields than the header",
    }
    skipped_files = [
        {"body": b"MCC\n4\n", "file_name": name} for name in ("a.CSV", "a.csv.bak")
    ]
    parsed_df = parse_statement_files(
        spark, *({"body": body} for body in reason_by_body), *skipped_files
    )
    assert_same_rows(
        parsed_df.select("file_id", "reason"),
        list(enumerate(reason_by_body.values(), 1)),
    )
    assert rows(statements.extract_statement_operations(parsed_df), "mcc") == [(1,)]


def test_long_quoted_field_is_not_truncated(spark):
    description = 'я";\n' * 200_000
    operations_df = load_statement_operations(
        spark, made.statement({"description": description})
    )
    assert rows(operations_df, "description") == [(description,)]


def test_splitting_large_documents_preserves_all_records(spark):
    files = [
        made.statement(*({"mcc": i} for i in range(count))) for count in (0, 10, 95)
    ]
    parsed_df = parse_statement_files(spark, *files, {"body": b'"'})
    chunks_df = split_large_documents(parsed_df, "records", size=10)
    assert chunks_df.count() == 1 + 1 + 10 + 1
    assert_same_rows(
        statements.extract_statement_operations(chunks_df),
        statements.extract_statement_operations(parsed_df),
    )


def test_reads_statements_from_directory(spark, tmp_path):
    (tmp_path / "account_id=7").mkdir()
    (tmp_path / "account_id=7" / "a.csv").write_bytes(
        made.statement({"mcc": "1"})["body"]
    )
    (tmp_path / "account_id=7" / "b.csv").write_bytes(
        made.statement({"mcc": "2"}, columns=["card", "mcc"])["body"]
    )
    (tmp_path / "account_id=7" / "notes.txt").write_text("MCC\n3\n")
    for directory, account, expected_account in [
        (tmp_path, None, 7),
        (tmp_path / "account_id=7", 8, 8),
    ]:
        parsed_df = statements.parse_statements(
            statements.read_statement_files(spark, directory, account)
        )
        assert rows(
            statements.extract_statement_operations(parsed_df), "account_id", "mcc"
        ) == [(expected_account, 1), (expected_account, 2)]


def test_deduplication_across_files_keeps_max_count_per_file(spark):
    coffee = {"description": "кофе"}
    bus = {"description": "автобус"}
    files = [
        made.statement(coffee, coffee, bus),
        made.statement(coffee, bus),
        made.statement(bus, account_id=2),
    ]
    deduplicated_df = statements.deduplicate_across_files(
        load_statement_operations(spark, *files)
    )
    assert_same_rows(
        deduplicated_df.select(
            "account_id", "description", "copies_seen", "copies_kept"
        ),
        [(1, "кофе", 3, 2), (1, "автобус", 2, 1), (2, "автобус", 1, 1)],
    )
    assert statements.explode_kept_copies(deduplicated_df).count() == 4


def load_exported_trades(spark, *exports):
    return trade_exports.extract_trades(
        trade_exports.parse_exports(table(spark, "trade_exports", exports))
    )


def test_trades_round_trip_through_array_and_object_exports(spark, small_data):
    [trades_df] = read_tables(spark, small_data, "trades")
    trades_by_account = {}
    for row in collect_records(trades_df):
        fields = {name: str(value) for name, value in row.items() if value is not None}
        fields |= {"date": f"{row['trade_date']} 10:00:00", "type": row["trade_type"]}
        trades_by_account.setdefault(row["account_id"], []).append(fields)
    exports = [
        made.make_trade_export(
            trades if i % 2 else dict(enumerate(trades)), account_id=account
        )
        for i, (account, trades) in enumerate(trades_by_account.items())
    ]
    assert_same_rows(load_exported_trades(spark, *exports).select(*TRADES), trades_df)


def test_blank_or_unparseable_export_fields_become_null(spark):
    trades = [
        {
            "id": 0,
            "fee": 0,
            "price": "12,5",
            "ticker": "AAA:US:2",
            "asset": ":US",
            "note": "",
            "date": "2024-03-02",
        },
        {
            "id": "2",
            "fee": "0",
            "price": 1e-5,
            "ticker": "B:",
            "asset": False,
            "note": "false",
            "date": "2024-02-30 10:00:00",
        },
        {
            "id": 3.0,
            "fee": 0.0,
            "price": True,
            "ticker": None,
            "note": 0,
            "date": "2024-03-02 23:59:59",
            "extra": [{}],
        },
    ]
    assert_same_rows(
        load_exported_trades(spark, made.make_trade_export(trades)).select(
            "id", "fee", "price", "ticker", "asset", "note", "trade_date"
        ),
        [
            (0, None, None, "AAA", None, "-", None),
            (2, 0, 0.00001, "B:", None, "false", None),
            (3, None, None, None, None, "-", "2024-03-02"),
        ],
    )


def test_strings_resembling_blank_json_fields_are_preserved(spark):
    notes = [": 0, }", '"fee": 0,', '\\": false}', "\\", "0", "id"]
    trades = [
        {"note": note, "fee": 0, "id": trade_id, "price": 0.05}
        for trade_id, note in enumerate(notes)
    ]
    actual_df = load_exported_trades(spark, made.make_trade_export(trades)).select(
        "id", "note", "fee", "price"
    )
    assert_same_rows(
        actual_df, [(trade_id, note, None, 0.05) for trade_id, note in enumerate(notes)]
    )


def test_only_latest_export_is_used_even_if_rejected(spark):
    valid_body = made.make_trade_export([{"id": 1}])["body"]
    malformed_bodies = [
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        "",
        made.LOGIN_PAGE,
        f"[{valid_body}]",
        '{"transactions": "none"}',
        '{"error": 1}',
    ]
    invalid_id_cases = [
        [{"id": 1}, {"id": "1"}],
        [{"id": 1}, {}],
        [{"id": 1.5}],
        [{"id": 1}, 7],
    ]
    latest_bodies = [
        *malformed_bodies,
        *(made.make_trade_export(trades)["body"] for trades in invalid_id_cases),
        '{"transactions": {}}',
    ]
    exports = [
        {"account_id": account, "body": body}
        for account, latest_body in enumerate(latest_bodies)
        for body in (valid_body, latest_body)
    ]
    exports.append({"account_id": 0, "body": valid_body, "fetched_at": "2024-01-01"})
    parsed_df = trade_exports.parse_exports(table(spark, "trade_exports", exports))
    assert rows(filter_accepted(parsed_df), "account_id") == [(len(latest_bodies) - 1,)]
    assert trade_exports.extract_trades(parsed_df).isEmpty()


def test_candles_use_latest_responses_within_ticker_date_range(spark):
    def make_candle(time, close=1):
        return {"time": time, "c": close, "v": 5, "interval": "day"}

    responses = [
        made.make_search_response(
            "AAA", "OLD", fetched_at="2024-01-01", range_start="2024-01-01"
        ),
        made.make_search_response("AAA", "F1", "F2"),
        made.make_search_response("BBB", "F1"),
        made.make_search_response("BBB"),
        made.make_candles_response(
            "F1", make_candle("2024-03-05T07:00:00Z", 9), fetched_at="2024-01-01"
        ),
        made.make_candles_response(
            "F1",
            make_candle("2024-03-02T02:00:00+03:00"),
            *[make_candle("2024-03-02T03:00:00+03:00", 10.5)] * 2,
            make_candle("2024-03-10T23:59:59.5Z", "n/a"),
            make_candle("2024-03-11T00:00:00Z"),
            make_candle(""),
            7,
        ),
        made.make_candles_response(
            "F1",
            make_candle("2024-03-07T07:00:00Z", 12345678.000001),
            range_start="2024-03-01",
        ),
        made.make_candles_response(
            "F1", make_candle("2024-03-06T07:00:00Z"), range_start="2024-02-01"
        ),
        made.make_candles_response(
            "F1", range_start="2024-02-01", body='{"status": "Error"}'
        ),
    ]
    parsed_df = broker.parse_responses(table(spark, "broker_responses", responses))
    tickers_df = spark.createDataFrame(
        [(ticker, date(2024, 3, 2)) for ticker in ("AAA", "BBB", "CCC")],
        "ticker string, started_at date",
    )
    instruments_df = broker.lookup_instruments(tickers_df, parsed_df)
    assert rows(instruments_df, "ticker", "figi") == [
        ("AAA", "F1"),
        ("BBB", None),
        ("CCC", None),
    ]
    assert_same_rows(
        broker.extract_prices(instruments_df, parsed_df, date(2024, 3, 10)).select(
            "ticker", "candle_time", "c", "o", "v"
        ),
        [
            *[("AAA", "2024-03-02 00:00:00", 10.5, None, 5)] * 2,
            ("AAA", "2024-03-07 07:00:00", "12345678.000001", None, 5),
            ("AAA", "2024-03-10 23:59:59.500000", None, None, 5),
        ],
    )


def test_coupon_table_columns_are_matched_by_header(spark):
    pages = [
        made.make_bond_page("A", "01.01.2001", fetched_at="2024-01-01"),
        made.make_bond_page(
            "A",
            "28.02.2020",
            ["№", "номинал", "%&nbsp;от<br>номинала", "Дата выплаты", "Ставка купона"],
            *[["1", "1&nbsp;000", "1", "\n09.03.2020 ", "7,5%"]] * 2,
            ["2", "1 000 <small>RUB</small>", "&mdash;", "скоро"],
        ),
        made.make_bond_page("B", "01.02.2021"),
        made.make_bond_page("C", "31.02.2021", ["Дата выплаты"], ["09.03.2021"]),
        {"bond": "D", "body": made.LOGIN_PAGE},
    ]
    assert_same_rows(
        bond_pages.build_bond_schedules(
            bond_pages.parse_bond_pages(table(spark, "bond_pages", pages))
        ),
        [
            ("A", "2020-02-28", None, None, None, None),
            *[("A", "2020-03-09", 7.5, None, 1, 1000)] * 2,
            ("A", None, None, None, None, 1000),
            ("B", "2021-02-01", None, None, None, None),
        ],
    )


def parse_latest_pages(spark, pages, year=2024):
    return shop_pages.parse_shop_pages(
        shop_pages.get_latest_pages(table(spark, "shop_pages", pages), year), year
    )


def test_listed_orders_are_joined_to_receipt_links(spark):
    pages = [
        made.make_list_page("OLD", fetched_at="2024-01-01"),
        made.make_list_page("A&1", "A&1", " B", "C", ""),
        made.make_list_page("LAST-YEAR", year="2023"),
        made.make_order_page("A&1", "0077"),
        made.make_order_page("B", "78"),
        made.make_order_page("C", "none"),
        made.make_order_page("C", "79", account_id=2),
    ]
    parsed_df = parse_latest_pages(spark, pages)
    stored_lines_df = table(
        spark,
        "receipt_lines",
        [{"order_id": "C"}, {"order_id": "C"}, {"order_id": " B", "account_id": 2}],
    )
    assert_same_rows(
        shop_pages.join_receipt_links(
            shop_pages.extract_listed_orders(parsed_df),
            shop_pages.extract_receipt_links(parsed_df),
            stored_lines_df,
        ),
        [(1, "A&1", "0077", False), (1, " B", None, False), (1, "C", None, True)],
    )


def test_receipt_lines_are_typed_and_invalid_receipts_are_rejected_entirely(spark):
    pages = [
        made.make_receipt_page(
            "1",
            made.line("\n <i>Молоко</i> &quot;Луг&quot;&nbsp;", unit=" шт "),
            made.line(
                "",
                href="/item/",
                article="",
                unit="",
                amount="0,35 кг",
                price="1&nbsp;234.50 руб.",
                total="—",
            ),
            made.line("Соль", article="б/н")[:2],
        ),
        made.make_receipt_page(
            "2", made.line("Хлеб"), ["без ссылки", "", "", "", "", ""]
        ),
        made.make_receipt_page("3", made.line("Хлеб"), issued="29 февраля"),
        made.make_receipt_page("4", made.line("Хлеб"), issued="5 мартобря"),
        made.make_receipt_page("5"),
    ]
    receipts_df = shop_pages.extract_receipts(
        parse_latest_pages(spark, pages, year=2023)
    )
    assert rows(filter_accepted(receipts_df), "blank_id") == [("1",), ("5",)]
    assert_same_rows(
        shop_pages.receipt_lines(receipts_df, "blank_id"),
        [
            ("1", 1, "2023-03-05", 'Молоко "Луг"', 42, 3001, "шт", 2, 79.9, 159.8),
            ("1", 2, "2023-03-05", None, 0, 0, None, 0.35, 1234.5, None),
            ("1", 3, "2023-03-05", "Соль", 42, None, None, None, None, None),
        ],
    )


def test_extracts_exact_order_ids_from_unclosed_list_items(spark):
    order_ids = [f"A{i}" for i in range(5000)]
    body = (
        "<ul>"
        + "".join(f'<li class="order_view-id">{order_id}' for order_id in order_ids)
        + "</ul>after"
    )
    parsed_df = shop_pages.parse_shop_pages(
        table(spark, "shop_pages", [made.make_list_page(body=body)]), 2024
    )
    assert_same_rows(
        shop_pages.extract_listed_orders(parsed_df).select("order_id"),
        [(order_id,) for order_id in order_ids],
    )


@pytest.mark.parametrize(
    "nesting", ["<div>" * 5000, "<table><tr><td>" * 20_000], ids=["blocks", "tables"]
)
def test_deeply_nested_pages_are_fully_parsed(spark, nesting):
    def make_nested_page_df(table_name, page, nesting=nesting):
        return table(
            spark,
            table_name,
            [
                page
                | {
                    "body": nesting
                    + page["body"].replace("<table", f"{'<b>' * 5000}<table")
                }
            ],
        )

    receipt_df = shop_pages.parse_shop_pages(
        make_nested_page_df(
            "shop_pages", made.make_receipt_page("1", made.line("Хлеб"))
        ),
        2024,
    )
    lines_df = shop_pages.receipt_lines(shop_pages.extract_receipts(receipt_df))
    assert rows(lines_df, "order_date", "product_name") == [(date(2024, 3, 5), "Хлеб")]

    bond_df = make_nested_page_df(
        "bond_pages",
        made.make_bond_page("B", "01.12.2024", ["Дата выплаты"], ["01.02.2025"]),
        "<div>" * 5000,
    )
    schedule_df = bond_pages.build_bond_schedules(bond_pages.parse_bond_pages(bond_df))
    assert rows(schedule_df, "payment_date") == [
        (date(2024, 12, 1),),
        (date(2025, 2, 1),),
    ]


def test_unquoted_json_numbers_are_parsed_without_precision_loss(spark):
    trades = [
        '{"id": 30000000.0, "price": 123456789012.123456, "fee": 0.0, "note": 1.50}',
        '{"id" : 3.1e7, "price": 1.5E-3, "fee": "0.0", "note": "a: 0.0, b: 1.50}"}',
        '{"id": 0.0, "price": false, "fee": -0.25}',
        '{"id": 9007199254740993.0}',
    ]
    bodies = [
        ", ".join(trades),
        '{"id": 3e7}, {"id": "30000000"}, {"id": 1.5e0}, {"id": 1e-30}',
        '{"id": 01.0}',
    ]
    exports = [
        {"account_id": account, "body": f'{{"transactions": [{body}]}}'}
        for account, body in enumerate(bodies)
    ]
    parsed_df = trade_exports.parse_exports(table(spark, "trade_exports", exports))
    assert_same_rows(
        trade_exports.extract_trades(parsed_df).select("id", "price", "fee", "note"),
        [
            (30_000_000, "123456789012.123456", None, "1.50"),
            (31_000_000, "0.0015", 0, "a: 0.0, b: 1.50}"),
            (0, None, -0.25, "-"),
            (2**53 + 1, None, None, "-"),
        ],
    )
    assert_same_rows(
        trade_exports.extract_rejected_ids(parsed_df),
        [(1, 30_000_000), (1, 30_000_000), (1, None), (1, None)],
    )


def test_long_json_strings_are_parsed_and_non_objects_become_null_records(spark):
    long_text = "x" * 21_000_000
    export_df = table(
        spark,
        "trade_exports",
        [
            made.make_trade_export(
                {"first": made.make_exported_trade(1, note=long_text)}
            )
        ],
    )
    note_lengths_df = trade_exports.extract_trades(
        trade_exports.parse_exports(export_df)
    ).selectExpr("length(note)")
    assert rows(note_lengths_df) == [(len(long_text),)]

    response = made.make_candles_response(
        "F",
        {"v": 15000000.0, "c": 0.1},
        long_text,
        '{"v": 7}',
        5,
        [{"v": 8}],
        None,
        {"v": 1e16},
    )
    candles_df = broker.extract_candles(
        broker.parse_responses(table(spark, "broker_responses", [response]))
    )
    assert_same_rows(
        candles_df.select("v", "c"),
        [(15_000_000, 0.1), (10**16, None), *[(None, None)] * 5],
    )
