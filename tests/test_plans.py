"""End-to-end job tests covering stored output, idempotency and failure recovery. All documents are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.plans import (
    dictionaries,
    loads,
    merges,
    quarantine,
    queries,
    refresh,
    restatements,
    snapshot,
)
from ledgerloom.portfolio.performance import portfolio_performance
from ledgerloom.schemas import STORED_TABLES
from ledgerloom.sources import broker
from ledgerloom.storage import Warehouse
from tests import documents as made
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    corrupt_parquet_files,
    rows,
    stop_before_publishing,
    table,
)

TODAY, YEAR = date(2024, 12, 31), 2024


def write_input_fixtures(directory):
    """Write inputs covering valid, malformed and missing documents, plus a few existing table rows."""
    bond = {"type": "B", "price": 100, "nominal": 1000}
    delivery = {
        "bank_statements": [
            made.statement(
                {"description": "Лавка", "payment_amount": "-5,50"},
                {"description": "Ларёк"},
                {},
            ),
            {"file_name": "bad.csv", "body": b'a;b\n"'},
        ],
        "trade_exports": [
            made.make_trade_export(
                [
                    made.make_exported_trade(1),
                    made.make_exported_trade(2, "RU000A1", **bond),
                ]
            ),
            made.make_trade_export(
                [
                    made.make_exported_trade(1, "RU000A2", **bond),
                    made.make_exported_trade(2, "RU000A3", **bond),
                ],
                account_id=2,
            ),
            {"account_id": 3, "body": made.LOGIN_PAGE},
        ],
        "broker_responses": [
            made.make_search_response("AAA", "F1"),
            made.make_candles_response("F1", {"time": "2024-12-30T07:00:00Z", "c": 12}),
            made.make_search_response("RU000A1", body="{"),
        ],
        "bond_pages": [
            made.make_bond_page(
                "RU000A1",
                "01.12.2024",
                ["Дата выплаты", "Размер выплаты"],
                ["01.02.2025", "30"],
            ),
            {"bond": "RU000A2", "body": made.LOGIN_PAGE},
            made.make_bond_page("RU000AUNTRADED", "01.12.2024"),
        ],
        "shop_pages": [
            made.make_list_page(
                "STORED", "EMPTIED", "NEW", "NO-ORDER-PAGE", "NO-RECEIPT", "BAD-RECEIPT"
            ),
            *made.order("STORED", "1", "Исправлено"),
            *made.order("EMPTIED", "2"),
            *made.order("NEW", "3", "Хлеб", "Хлеб"),
            made.make_order_page("NO-RECEIPT", "4"),
            made.make_order_page("BAD-RECEIPT", "5"),
            made.make_receipt_page("5", made.line("Сыр"), issued="вчера"),
            *made.order("UNLISTED", "6", "Чай"),
        ],
        "receipt_lines": [
            {"order_id": order_id, "product_name": "Молоко"}
            for order_id in ("STORED", "STORED", "EMPTIED", "OLD")
        ],
        "bank_mapping": [
            {
                "category": "-",
                "description": "Лавка",
                "approved": True,
                "custom_category": "Еда",
            }
        ],
        "product_mapping": [{"product_name": "Молоко", "custom_category": "Молочное"}],
        "trades": [
            {
                "account_id": 3,
                "ticker": "OLD",
                "trade_date": "2024-12-31",
                "currency": "RUB",
            }
        ],
    }
    for name, records in delivery.items():
        pq.write_table(make_arrow_table(name, records), directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    return Warehouse(spark, write_input_fixtures(tmp_path_factory.mktemp("delivery")))


@pytest.fixture(scope="module")
def refreshed(delivery):
    warehouse = delivery.branch()
    refresh.run_full_refresh(warehouse, TODAY, YEAR)
    return warehouse


def read_stored_tables(warehouse):
    return {name: rows(warehouse.read(name)) for name in STORED_TABLES}


def test_full_refresh_populates_all_tables(refreshed):
    assert_same_rows(
        refresh.compute_control_totals(refreshed),
        [
            ("bank_operations", 3, -5.5),
            ("bank_mapping", 2, 1),
            ("trades", 4, 4),
            ("prices", 1, 12),
            ("bond_payments", 2, 30),
            ("receipt_lines", 6, 319.6),
            ("product_mapping", 2, 1),
            ("portfolio_performance", 4 * 2 * 5, 24),
        ],
    )
    assert_same_rows(
        refreshed.read("bank_mapping"),
        [("-", "Лавка", True, "Еда", None), ("-", "Ларёк", None, None, None)],
    )


def test_malformed_and_incomplete_inputs_are_quarantined(refreshed):
    rejected_df = quarantine.read_quarantined_documents(refreshed)
    assert rows(rejected_df, "source_table", "document_id") == [
        ("bank_statements", 2),
        ("bond_pages", 2),
        ("broker_responses", 3),
        ("shop_pages", 10),
        ("trade_exports", 3),
    ]
    assert (b'a;b\n"', "broken quoting") in rows(rejected_df, "body", "reason")

    def get_quarantined_values(name, column):
        return [
            value for (value,) in rows(refreshed.read(f"quarantine/{name}"), column)
        ]

    assert get_quarantined_values("tickers_without_instrument", "ticker") == [
        "RU000A1",
        "RU000A2",
        "RU000A3",
        "USD000UTSTOM",
    ]
    assert get_quarantined_values("bonds_without_page", "bond") == ["RU000A3"]
    assert get_quarantined_values("incomplete_orders", "order_id") == [
        "BAD-RECEIPT",
        "NO-ORDER-PAGE",
        "NO-RECEIPT",
    ]


def test_load_failures_are_isolated_and_recover_on_rerun(delivery, refreshed):
    warehouse = delivery.branch()
    with stop_before_publishing("trades", "product_mapping"), pytest.raises(
        refresh.RefreshError
    ) as exc_info:
        refresh.run_full_refresh(warehouse, TODAY, YEAR)
    assert set(exc_info.value.failures) == {"load_trades", "load_receipts"}
    assert_same_rows(warehouse.read("trades"), delivery.read("trades"))
    assert_same_rows(
        warehouse.read("bank_operations"), refreshed.read("bank_operations")
    )
    assert set(rows(warehouse.read(snapshot.SNAPSHOT_TABLE), "ticker")) == {("OLD",)}

    refresh.run_full_refresh(warehouse, TODAY, YEAR)
    assert read_stored_tables(warehouse) == read_stored_tables(refreshed)


def test_statements_load_into_empty_warehouse(spark, warehouse):
    loads.load_statements(
        warehouse,
        table(spark, "bank_statements", [made.statement({"description": "Лавка"})]),
    )
    assert rows(warehouse.read("bank_mapping")) == [("-", "Лавка", None, None, None)]


def test_replace_orders_is_atomic_and_idempotent(delivery):
    warehouse = delivery.branch()
    with stop_before_publishing("receipt_lines"), pytest.raises(InterruptedError):
        merges.replace_orders(warehouse, YEAR)
    assert_same_rows(warehouse.read("receipt_lines"), delivery.read("receipt_lines"))
    for _ in range(2):
        merges.replace_orders(warehouse, YEAR)
        lines = rows(warehouse.read("receipt_lines"), "order_id", "product_name")
        assert lines == [
            ("NEW", "Хлеб"),
            ("NEW", "Хлеб"),
            ("OLD", "Молоко"),
            ("STORED", "Исправлено"),
        ]


def test_replace_orders_loads_all_lines_from_deeply_nested_html(spark, delivery):
    warehouse = delivery.branch()
    pages = [made.make_list_page("STORED"), *made.order("STORED", "1", "Хлеб", "Сыр")]
    nested_pages = [page | {"body": "<div>" * 5000 + page["body"]} for page in pages]
    warehouse.table("shop_pages").replace(table(spark, "shop_pages", nested_pages))
    merges.replace_orders(warehouse, YEAR)
    assert rows(
        warehouse.read("receipt_lines").filter("order_id = 'STORED'"), "product_name"
    ) == [("Сыр",), ("Хлеб",)]


def test_merge_prices_is_idempotent(spark, refreshed):
    warehouse = refreshed.branch()
    existing_candles = [
        {"candle_time": "2024-12-30 20:00", "c": 99},
        {"candle_time": "2024-12-27", "c": 9},
        {"c": 1},
    ]
    warehouse.table("prices").replace(
        table(spark, "prices", existing_candles * 2, ticker="AAA")
    )
    for _ in range(2):
        assert_same_rows(
            merges.merge_prices(warehouse, TODAY).select("c", "origin"),
            [(12, "fetched"), (9, "stored")],
        )
    assert_same_rows(warehouse.read("prices").select("c"), [(12,), (9,)])


def test_merge_writes_only_changed_candles_and_refresh_skips_history_diff(
    spark, refreshed, monkeypatch
):
    warehouse = refreshed.branch()
    prices_table = warehouse.table("prices")
    existing_candles = [{"candle_time": f"2024-12-{day}", "c": 9} for day in (27, 30)]
    prices_table.replace(table(spark, "prices", existing_candles, ticker="AAA"))
    snapshot.refresh_performance(warehouse, TODAY)
    monkeypatch.delattr(snapshot, "changed_keys")
    for expected_closes, expected_counts in [([(12,)], [(1, 4 * 5)]), ([], [])]:
        merges.merge_prices(warehouse, TODAY)
        assert (
            rows(prices_table.written_by([prices_table.log.latest().change]), "c")
            == expected_closes
        )
        snapshot.refresh_incrementally(warehouse, TODAY)
        assert get_last_snapshot_change(warehouse) == expected_counts
    assert_snapshot_is_current(warehouse, TODAY)


def test_reloaded_prices_are_diffed_against_previous_version(spark, refreshed):
    warehouse = refreshed.branch()
    snapshot.refresh_performance(warehouse, TODAY)
    warehouse.table("prices").replace(
        table(spark, "prices", [{"ticker": "AAA", "candle_time": "2024-12-28", "c": 5}])
    )
    snapshot.refresh_incrementally(warehouse, TODAY)
    assert get_last_snapshot_change(warehouse) == [(1, 4 * 5)]
    assert_snapshot_is_current(warehouse, TODAY)


def test_unneeded_candles_are_validated_then_pruned(spark):
    candle = {"time": "2024-12-30T07:00:00Z", "c": 12}
    responses = [
        made.make_candles_response("F1", candle),
        made.make_candles_response("F2", candle),
        made.make_candles_response("F3", body="{"),
    ]
    parsed_df = broker.parse_responses(table(spark, "broker_responses", responses))
    pruned_df = broker.prune_candles(
        parsed_df, spark.createDataFrame([("F1",), ("F1",), (None,)], "figi string")
    )
    actual = rows(
        pruned_df.selectExpr("request_key", "candles is not null", "reason is not null")
    )
    assert actual == [("F1", True, False), ("F2", False, False), ("F3", False, True)]


def get_last_snapshot_change(warehouse):
    """Return the number of rows written per account by the snapshot's latest change."""
    snapshot_table = warehouse.table(snapshot.SNAPSHOT_TABLE)
    return rows(
        snapshot_table.written_by([snapshot_table.log.latest().change])
        .groupBy("account_id")
        .count()
    )


def assert_snapshot_is_current(warehouse, today):
    input_dfs = (warehouse.read(name) for name in snapshot.INPUT_COLUMNS)
    assert_same_rows(
        warehouse.read(snapshot.SNAPSHOT_TABLE),
        portfolio_performance(*input_dfs, today),
    )


def test_merged_trades_refresh_only_affected_accounts_even_after_interruption(
    spark, refreshed
):
    warehouse = refreshed.branch()
    snapshot.refresh_incrementally(warehouse, TODAY)
    corrected_trades = [
        made.make_exported_trade(1, date="2024-12-20 10:00:00", fee=0),
        made.make_exported_trade(3, "NEW"),
    ]
    exports = [
        made.make_trade_export(corrected_trades),
        {"account_id": 2, "body": "{"},
        made.make_trade_export(corrected_trades[1:], account_id=4),
    ]
    warehouse.table("trade_exports").replace(table(spark, "trade_exports", exports))
    assert_same_rows(
        merges.merge_trades(warehouse).select(
            "account_id", "id", "change_kind", "changed_columns"
        ),
        [
            (1, 1, "update", "trade_date,fee"),
            (1, 2, "delete", None),
            (1, 3, "insert", None),
            (4, 3, "insert", None),
        ],
    )
    with stop_before_publishing(snapshot.SNAPSHOT_TABLE), pytest.raises(
        InterruptedError
    ):
        snapshot.refresh_incrementally(warehouse, TODAY)
    assert_same_rows(
        warehouse.read(snapshot.SNAPSHOT_TABLE), refreshed.read(snapshot.SNAPSHOT_TABLE)
    )

    assert merges.merge_trades(warehouse).isEmpty()
    for _ in range(2):
        snapshot.refresh_incrementally(warehouse, TODAY)
        assert get_last_snapshot_change(warehouse) == [(1, 4 * 12), (4, 2 * 5)]
    assert_snapshot_is_current(warehouse, TODAY)


def test_empty_export_deletes_account_trades(spark, refreshed):
    warehouse = refreshed.branch()
    warehouse.table("trade_exports").replace(
        table(spark, "trade_exports", [made.make_trade_export([])])
    )
    merges.merge_trades(warehouse)
    assert rows(warehouse.read("trades"), "account_id") == [(2,), (2,)]


def test_new_days_and_candles_rewrite_only_affected_rows(spark, refreshed):
    warehouse = refreshed.branch()
    snapshot.refresh_performance(warehouse, TODAY)
    batches = [
        (date(2025, 1, 2), "AAA", "2025-01-01", [(1, 4 * 2), (2, 4 * 2)]),
        (date(2025, 1, 3), "AAA", "2024-12-28", [(1, 4 * 8), (2, 4 * 1)]),
        (date(2025, 1, 3), "USD000UTSTOM", "2024-12-01", [(1, 4 * 8), (2, 4 * 8)]),
    ]
    for today, ticker, candle_time, expected_counts in batches:
        warehouse.table("prices").append(
            table(
                spark,
                "prices",
                [{"ticker": ticker, "candle_time": candle_time, "c": 20}],
            )
        )
        snapshot.refresh_incrementally(warehouse, today)
        assert get_last_snapshot_change(warehouse) == expected_counts
        assert_snapshot_is_current(warehouse, today)


def test_incremental_refresh_picks_up_candles_from_plain_parquet_files(spark, tmp_path):
    warehouse = Warehouse(spark, write_input_fixtures(tmp_path))
    loads.load_trades(warehouse)
    (tmp_path / "prices.parquet").mkdir()
    for close in (10, 20):
        candle = {"ticker": "AAA", "candle_time": f"2024-12-{close}", "c": close}
        pq.write_table(
            make_arrow_table("prices", [candle]),
            tmp_path / "prices.parquet" / f"{close}.parquet",
        )
        snapshot.refresh_incrementally(warehouse, TODAY)
        assert set(rows(warehouse.read(snapshot.SNAPSHOT_TABLE), "current_price")) == {
            (close,),
            (None,),
        }


@pytest.mark.parametrize("opened_on", ["2024-01-01", "2020-01-01"])
def test_snapshot_write_uses_zstd_and_concurrent_partition_writers(
    spark, warehouse, monkeypatch, opened_on
):
    trade = {
        "ticker": "AAA",
        "currency": "RUB",
        "operation": "BUY",
        "trade_type": "S",
        "quantity": 2,
        "price": 3,
    }
    warehouse.table("trades").replace(
        table(spark, "trades", [trade], trade_date=opened_on)
    )
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy_write(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    snapshot.refresh_performance(warehouse, TODAY)
    assert min(writer_limits) > 12 and spark.conf.get(conf_key) == "0"
    files = Path(warehouse.root).glob(
        f"{snapshot.SNAPSHOT_TABLE}/*/rows/part=*/*.parquet"
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    market_dfs = (warehouse.table(name).read() for name in ("prices", "bond_payments"))
    assert_same_rows(
        warehouse.read(snapshot.SNAPSHOT_TABLE),
        portfolio_performance(warehouse.read("trades"), *market_dfs, TODAY),
    )


def test_current_report_reads_only_last_two_month_partitions(
    spark, small_data, tmp_path
):
    warehouse = Warehouse(spark, small_data).branch(str(tmp_path))
    snapshot.refresh_performance(warehouse, TODAY)
    expected = rows(snapshot.current_report(warehouse))
    assert (
        corrupt_parquet_files(
            sorted(
                Path(warehouse.root).glob(f"{snapshot.SNAPSHOT_TABLE}/*/rows/part=*")
            )[:-2]
        )
        >= 12
    )
    assert rows(snapshot.current_report(warehouse)) == expected != []


def test_diff_snapshots_counts_added_removed_and_revalued_rows(spark):
    def make_snapshot_df(*values):
        records = [
            {"value_date": f"2024-{day}", "current_value": value, **overrides}
            for day, value, overrides in values
        ]
        schema = (
            "account_id long, value_date string, currency string, current_value double"
        )
        df = spark.createDataFrame(
            [{"account_id": 1, "currency": "RUB"} | row for row in records], schema
        )
        return df.selectExpr(
            "* except (value_date)",
            "date(value_date)",
            "'A' ticker",
            "null original_currency",
        )

    unchanged_rows = [
        ("11-01", None, {}),
        ("12-31", 9.0, {"currency": None}),
        ("12-31", 4.0, {"account_id": 3}),
    ]
    before_df = make_snapshot_df(
        *unchanged_rows,
        ("11-02", 1.0, {}),
        ("11-30", None, {}),
        ("12-01", None, {}),
        ("12-31", 5.0, {}),
    )
    new_account_row = ("01-05", None, {"account_id": 2})
    after_df = make_snapshot_df(
        *unchanged_rows,
        ("11-02", 1.0000005, {}),
        ("12-01", 0.0, {}),
        ("12-31", 7.0, {}),
        new_account_row,
    )
    assert_same_rows(
        restatements.diff_snapshots(before_df, after_df, TODAY),
        [
            (1, 0, 1, 2, "2024-11-30", 5, 7),
            (2, 1, 0, 0, "2024-01-05", 0, 0),
            (3, 0, 0, 0, None, 4, 4),
        ],
    )


@pytest.mark.parametrize(
    ("broadcast_series", "packed_values"), [(1, 2 * 61 + 4), (0, 6 * 61)]
)
def test_diff_snapshots_shuffles_history_only_for_changed_series(
    spark, monkeypatch, broadcast_series, packed_values
):
    def make_snapshot_df(*series):
        series_df = spark.createDataFrame(
            series,
            "account_id long, original_currency string, currency string, peak long",
        )
        value_expr = "double(if(id = peak, 9, 1)) as current_value"
        daily_df = series_df.crossJoin(spark.range(61)).selectExpr(
            "*", "date_sub('2024-12-31', int(id)) as value_date"
        )
        return daily_df.selectExpr("* except (id, peak)", "'A' as ticker", value_expr)

    original_months = restatements._months
    captured_dfs = []
    monkeypatch.setattr(
        restatements,
        "_months",
        lambda df, side: captured_dfs.append(df) or original_months(df, side),
    )
    monkeypatch.setattr(restatements, "MAX_BROADCAST_SERIES", broadcast_series)
    before_df = make_snapshot_df(
        (None, "RUB", "RUB", 3), (2, "RUB", "RUB", 0), (3, None, "RUB", 5)
    )
    after_df = make_snapshot_df(
        (None, "RUB", "RUB", 60), (2, "RUB", "RUB", 0), (3, "RUB", None, 5)
    )
    assert_same_rows(
        restatements.diff_snapshots(before_df, after_df, TODAY),
        [
            (None, 0, 0, 2, "2024-11-01", 1, 1),
            (2, 0, 0, 0, None, 9, 9),
            (3, 61, 61, 0, "2024-11-01", 1, 0),
        ],
    )
    assert (
        sum(df.filter("current_value is not null").count() for df in captured_dfs)
        == packed_values
    )


def write_and_read_days(spark, path, *records):
    df = spark.createDataFrame(
        records, "account_id long, ticker string, day int, current_value double"
    )
    columns = [
        "make_date(2024, 12, day) as value_date",
        "'RUB' as original_currency",
        "'RUB' as currency",
    ]
    daily_df = df.selectExpr("* except (day)", *columns)
    daily_df.write.parquet(str(path), partitionBy=["ticker", "value_date"])
    return spark.read.schema(daily_df.schema).parquet(str(path))


def test_diff_snapshots_skips_history_outside_changed_ticker_range(spark, tmp_path):
    unchanged_rows = [(1, "A", 30, 1.0), (1, "A", 31, 2.0), (2, "Z", 30, 3.0)]
    before_df = write_and_read_days(
        spark,
        tmp_path / "before",
        *unchanged_rows,
        (1, "M", 30, 4.0),
        (1, "M", 31, 4.0),
    )
    after_df = write_and_read_days(
        spark, tmp_path / "after", *unchanged_rows, (1, "M", 30, 5.0), (1, "M", 31, 4.0)
    )
    series_diff_df = restatements._diff_series(before_df, after_df)
    assert (
        corrupt_parquet_files(tmp_path.glob("*/ticker=[AZ]/value_date=2024-12-30")) == 4
    )
    assert_same_rows(
        restatements.diff_snapshots(before_df, after_df, TODAY, series_diff_df),
        [(1, 0, 0, 1, "2024-12-30", 6, 6), (2, 0, 0, 0, None, 0, 0)],
    )


def test_diff_snapshots_handles_null_keys_duplicates_and_empty_snapshots(
    spark, tmp_path
):
    unchanged_rows = [(1, "A", 31, 2.0)]
    duplicate_rows = [(1, "A", 29, 1.0)] * 2
    before_df = write_and_read_days(
        spark,
        tmp_path / "before",
        *unchanged_rows,
        *duplicate_rows,
        (None, None, 30, 1.0),
    )
    after_df = write_and_read_days(
        spark, tmp_path / "after", *unchanged_rows, (None, None, 30, None)
    )
    for old_df, new_df, expected in [
        (
            before_df,
            after_df,
            [(1, 0, 1, 0, "2024-12-29", 2, 2), (None, 0, 0, 1, "2024-12-30", 0, 0)],
        ),
        (after_df, after_df, [(1, 0, 0, 0, None, 2, 2), (None, 0, 0, 0, None, 0, 0)]),
        (
            before_df.limit(0),
            before_df,
            [(1, 2, 0, 0, "2024-12-29", 0, 2), (None, 1, 0, 0, "2024-12-30", 0, 0)],
        ),
    ]:
        assert_same_rows(restatements.diff_snapshots(old_df, new_df, TODAY), expected)


def test_diff_series_reuses_previous_digests_without_rereading_snapshot(
    spark, tmp_path
):
    unchanged_rows = [(None, None, 30, None), *[(1, "A", 30, 1.0)] * 2]
    removed_rows = [(2, "B", 30, 1.0), (2, "C", 30, 1.0)]
    first_df = write_and_read_days(
        spark, tmp_path / "first", *unchanged_rows, *removed_rows
    )
    second_df = write_and_read_days(
        spark, tmp_path / "second", *unchanged_rows, (3, "D", 30, 1.0)
    )
    third_df = write_and_read_days(
        spark, tmp_path / "third", *unchanged_rows, removed_rows[0], (3, "D", 30, 2.0)
    )
    previous_diff_df = restatements._diff_series(first_df, second_df)
    assert corrupt_parquet_files(tmp_path.glob("second/*/*")) >= 3
    assert_same_rows(
        restatements._diff_series(second_df, third_df, previous_diff_df).select(
            "ticker", "in_both", "differs"
        ),
        [
            (None, True, False),
            ("A", True, False),
            ("B", False, True),
            ("D", True, True),
        ],
    )


def test_snapshot_digests_are_computed_once_across_consecutive_diffs(
    spark, delivery, monkeypatch
):
    original_day_digests = restatements._day_digests
    captured_dfs = []
    monkeypatch.setattr(
        restatements,
        "_day_digests",
        lambda df: captured_dfs.append(df) or original_day_digests(df),
    )
    queries.performance_restatement(spark, delivery.root)
    assert (
        len(captured_dfs)
        == len({frozenset(df.inputFiles()) for df in captured_dfs})
        == 4
    )


def test_restatements_are_logged_per_load(spark, delivery):
    assert_same_rows(
        queries.performance_restatement(spark, delivery.root),
        [
            ("trade_export_sync", 1, 20, 0, 0, "2024-12-27", 0, 0),
            ("trade_export_sync", 2, 20, 0, 0, "2024-12-27", 0, 0),
            ("trade_export_sync", 3, 0, 2, 0, "2024-12-31", 0, 0),
            ("price_history_sync", 1, 0, 0, 2, "2024-12-30", 0, 12),
            ("price_history_sync", 2, 0, 0, 0, None, 0, 0),
            ("bond_schedule_sync", 1, 0, 0, 0, None, 12, 12),
            ("bond_schedule_sync", 2, 0, 0, 0, None, 0, 0),
        ],
    )


def test_restatement_log_recovers_from_interruption_after_refresh(delivery):
    warehouse = delivery.branch()
    with stop_before_publishing("restatement_log"), pytest.raises(InterruptedError):
        restatements.refresh_and_log(warehouse, TODAY, "first: stopped")
    snapshot.refresh_performance(warehouse, date(2025, 1, 1))
    restatements.refresh_and_log(warehouse, date(2025, 1, 3), "second")
    restatements.log_pending_refreshes(warehouse)
    log_entries = rows(
        restatements.restatement_log(warehouse).read(), "load_name", "added_count"
    )
    assert log_entries == [("first: stopped", 2), ("second", 4)]


def test_incremental_refresh_matches_full_refresh_on_sample_data(spark, medium_data):
    merged_warehouse = Warehouse(spark, medium_data).branch()
    merges.merge_trades(merged_warehouse)
    input_dfs = (
        merged_warehouse.read(name) for name in ("trades", "prices", "bond_payments")
    )
    assert_same_rows(
        queries.performance_incremental_refresh(spark, medium_data),
        portfolio_performance(*input_dfs, TODAY),
    )


def test_label_edits_propagate_without_changing_other_mappings(spark, refreshed):
    warehouse = refreshed.branch()
    labels = {
        "category": "-",
        "approved": True,
        "custom_category": "Пресса",
        "custom_category_group": "Досуг",
    }
    edits_df = table(spark, "bank_mapping", [{"description": " ЛАРЁК"}], **labels)
    with pytest.raises(ValueError, match="key of bank_mapping"):
        dictionaries.apply_labels(warehouse, "bank_mapping", edits_df.union(edits_df))
    dictionaries.apply_labels(warehouse, "bank_mapping", edits_df)
    dictionaries.fill_blank_labels(warehouse)
    assert_same_rows(
        warehouse.read("bank_mapping").drop("category"),
        [
            ("Лавка", True, "Еда", None),
            (" ЛАРЁК", True, "Пресса", "Досуг"),
            ("Ларёк", None, "Пресса", "Досуг"),
        ],
    )
