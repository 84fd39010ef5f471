"""Test streaming jobs with multiple micro-batches, out-of-order data and crash recovery. All documents are synthetic."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.bank.rules import DEFAULT_RULES
from ledgerloom.plans import loads
from ledgerloom.plans.quarantine import get_quarantine_table
from ledgerloom.storage import Warehouse
from ledgerloom.streaming import documents, household, market, operations, queries
from ledgerloom.streaming.runner import MicroBatch, TableFeed, read_stream
from ledgerloom.views import register_views
from tests import documents as made
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    corrupt_parquet_files,
    rows,
    settings,
    stop_before_publishing,
    table,
)


class LandingZone:
    """Streaming source directories that receive one Parquet file at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def land(self, name, content):
        (self.folder / name).mkdir(exist_ok=True)
        self.deliveries += 1
        content = (
            make_arrow_table(name, content) if isinstance(content, list) else content
        )
        pq.write_table(content, self.folder / name / f"{self.deliveries}.parquet")

    def stream(self, name):
        return read_stream(self.spark, str(self.folder / name), name, files_per_batch=1)


@pytest.fixture
def landing(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield LandingZone(spark, tmp_path)


def crash_and_resume(start_query, table_name):
    with stop_before_publishing(table_name), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


# Job name -> (job function, input tables, extra arguments, output table).
JOBS = {
    "stream_daily_spending": (
        operations.keep_daily_spending,
        ["bank_operations"],
        [DEFAULT_RULES],
        "daily_spending",
    ),
    "stream_operation_dedup": (
        operations.keep_distinct_operations,
        ["bank_operations"],
        [],
        "distinct_operations",
    ),
    "stream_new_merchants": (
        operations.keep_new_merchants,
        ["bank_operations"],
        [],
        "new_merchants",
    ),
    "stream_weekly_candles": (
        market.keep_weekly_candles,
        ["prices"],
        [],
        "weekly_candles",
    ),
    "stream_holdings_value": (
        market.keep_holdings,
        ["trades", "prices"],
        [date(2024, 12, 31)],
        "holdings",
    ),
}


def test_running_query_applies_late_correction(warehouse, landing):
    landing.land(
        "prices", [{"ticker": "A", "candle_time": "2024-03-04 07:00", "h": 99, "v": 5}]
    )
    query = market.keep_weekly_candles(
        landing.stream("prices"), warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        landing.land(
            "prices", [{"ticker": "A", "candle_time": "2024-03-04 08:00", "h": 9}]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read("weekly_candles").select("h", "v", "day_count"), [(9, None, 1)]
    )


def test_late_failed_payment_merges_two_bursts(warehouse, landing):
    def land_failed_payments(*times):
        landing.land(
            "bank_operations",
            [
                {"operation_time": f"2024-03-0{time}", "card": "*1", "status": "FAILED"}
                for time in times
            ],
        )

    def start_query():
        return operations.keep_failure_runs(
            landing.stream("bank_operations"), warehouse
        )

    def read_bursts():
        return operations.failed_payment_bursts(warehouse).drop(*operations.CARD_KEY)

    land_failed_payments(
        "1 23:35",
        "1 23:45",
        "1 23:55",
        "1 23:55",
        "2 00:15",
        "2 00:16",
        "2 00:26:01",
        "3 10:05",
        "3 10:06",
    )
    start_query().awaitTermination()
    assert_same_rows(read_bursts(), [("2024-03-01 23:35:00", "2024-03-01 23:55:00", 3)])

    land_failed_payments("2 00:05", "1 23:45", "1 23:36", "3 09:55")
    crash_and_resume(start_query, "failed_attempts")
    assert_same_rows(
        read_bursts(),
        [
            ("2024-03-01 23:35:00", "2024-03-02 00:16:00", 7),
            ("2024-03-03 09:55:00", "2024-03-03 10:06:00", 3),
        ],
    )


def test_statements_are_loaded_exactly_once_after_crash(warehouse, landing):
    payment = {"operation_time": "02.03.2024 09:15:00", "payment_amount": "-2,5"}
    landing.land(
        "bank_statements",
        [
            made.statement(payment, payment),
            made.statement(payment, file_name="a.txt"),
            {"file_name": "b.csv", "body": b'"'},
        ],
    )
    landing.land(
        "bank_statements",
        [made.statement(payment, payment, file_id=4), made.statement(file_id=5)],
    )
    crash_and_resume(
        lambda: documents.follow_statements(
            landing.stream("bank_statements"), warehouse
        ),
        "statement_log",
    )

    assert_same_rows(
        documents.statement_log_table(warehouse)
        .read()
        .select("file_id", "load_status", "row_count", "amount_sum"),
        [
            (1, "loaded", 2, -5),
            (2, "skipped", 0, None),
            (3, "rejected", 0, None),
            (4, "loaded", 2, -5),
            (5, "loaded", 0, None),
        ],
    )
    assert warehouse.read("bank_operations").count() == 4
    assert rows(
        get_quarantine_table(warehouse, "bank_statements").read(), "document_id"
    ) == [(3,)]


def test_orders_load_once_complete_and_update_from_newer_pages(
    spark, warehouse, landing
):
    warehouse.table("receipt_lines").replace(
        table(
            spark, "receipt_lines", [{"order_id": "STORED", "product_name": "Старое"}]
        )
    )

    def land_pages(*pages):
        landing.land(
            "shop_pages",
            [
                page | {"page_id": landing.deliveries * 100 + index}
                for index, page in enumerate(pages)
            ],
        )

    def start_query():
        return documents.follow_shop_pages(
            landing.stream("shop_pages"), warehouse, 2024
        )

    def read_receipt_lines():
        return rows(warehouse.read("receipt_lines"), "order_id", "product_name")

    land_pages(
        made.make_receipt_page("1", made.line("Хлеб")),
        *made.order("B", "2", "Сыр"),
        *made.order("STORED", "3", "Новое"),
    )
    land_pages(
        made.make_list_page("A", "B", "C", "STORED"),
        made.make_order_page("A", "1"),
        *made.order("C", "4", "Чай"),
    )
    crash_and_resume(start_query, "receipt_lines")
    assert read_receipt_lines() == [
        ("A", "Хлеб"),
        ("B", "Сыр"),
        ("C", "Чай"),
        ("STORED", "Старое"),
    ]

    stale_page = made.make_receipt_page("4", made.line("Кофе"), fetched_at="2024-01-01")
    land_pages(
        made.make_list_page("A", "C"),
        made.make_receipt_page("1", made.line("Батон"), made.line("Батон")),
        stale_page,
    )
    start_query().awaitTermination()
    assert read_receipt_lines() == [
        ("A", "Батон"),
        ("A", "Батон"),
        ("C", "Чай"),
        ("STORED", "Старое"),
    ]
    assert documents.streamed_receipt_lines(warehouse).count() == 3
    assert rows(warehouse.read("product_mapping"), "product_name") == [
        ("Батон",),
        ("Сыр",),
        ("Хлеб",),
        ("Чай",),
    ]


def test_weekly_candles_reflect_appends_and_overwrites(spark, warehouse, landing):
    def make_candles(*closes):
        return table(
            spark,
            "prices",
            [{"candle_time": f"2024-12-{day}", "c": c} for day, c in closes],
            ticker="AAA",
        )

    def start_query():
        return market.keep_weekly_candles(TableFeed(warehouse, "prices"), warehouse)

    prices_table = warehouse.table("prices")
    steps = [
        (
            prices_table.replace,
            make_candles((16, 1), (23, 2)),
            [("2024-12-16", 1, 1), ("2024-12-23", 2, 1)],
        ),
        (
            prices_table.append,
            make_candles((17, 3)),
            [("2024-12-16", 3, 2), ("2024-12-23", 2, 1)],
        ),
        (prices_table.replace, make_candles((16, 0)), [("2024-12-16", 0, 1)]),
    ]
    for write, candles_df, expected in steps:
        write(candles_df)
        start_query().awaitTermination()
        assert_same_rows(
            warehouse.read("weekly_candles").select("wdate", "c", "day_count"), expected
        )


def test_holdings_reflect_trade_and_price_loads_after_crash(spark, warehouse, landing):
    def make_buy_trades(*purchases):
        records = [
            {"ticker": ticker, "quantity": quantity} for ticker, quantity in purchases
        ]
        return table(
            spark,
            "trades",
            records,
            operation="BUY",
            trade_type="S",
            trade_date="2024-12-02",
        )

    def make_prices(ticker, close):
        return table(
            spark,
            "prices",
            [{"ticker": ticker, "candle_time": "2024-12-30", "c": close}],
        )

    def start_query():
        feeds = (TableFeed(warehouse, name) for name in ("trades", "prices"))
        return market.keep_holdings(*feeds, warehouse, date(2024, 12, 31))

    def read_holdings():
        return warehouse.read("holdings").select("ticker", "quantity", "market_value")

    warehouse.table("trades").replace(make_buy_trades(("AAA", 2), ("BBB", 1)))
    warehouse.table("prices").replace(make_prices("AAA", 10))
    start_query().awaitTermination()
    warehouse.table("trades").append(make_buy_trades(("AAA", 3)))
    crash_and_resume(start_query, "holdings")
    assert_same_rows(read_holdings(), [("AAA", 5, 50), ("BBB", 1, None)])

    warehouse.table("prices").replace(make_prices("BBB", 7))
    start_query().awaitTermination()
    assert_same_rows(read_holdings(), [("AAA", 5, None), ("BBB", 1, 7)])


def corrupt_partitions_except(warehouse, table_name, *excluded_dfs):
    """Corrupt all partitions of a table except those that the rows in `excluded_dfs` map to."""
    target_table = warehouse.table(table_name)
    excluded_partitions = {
        f"part={part}"
        for df in excluded_dfs
        for (part,) in rows(df.selectExpr(target_table.partitioning))
    }
    assert (
        corrupt_parquet_files(
            folder
            for folder in Path(target_table.log.path).glob("*/rows/part=*")
            if folder.name not in excluded_partitions
        )
        >= 5
    )


def test_small_batch_with_very_late_row_reads_only_affected_partitions(
    spark, warehouse, landing
):
    def make_operation(month):
        key_fields = {
            "account_id": month,
            "card": "*1",
            "category": "-",
            "description": f"Лавка {month}",
        }
        return key_fields | {
            "operation_time": f"2024-{month:02d}-05 10:00",
            "status": "FAILED",
        }

    def run_jobs():
        for job in (
            operations.keep_distinct_operations,
            operations.keep_failure_runs,
            operations.keep_new_merchants,
        ):
            job(landing.stream("bank_operations"), warehouse).awaitTermination()

    landing.land("bank_operations", [make_operation(month) for month in range(1, 13)])
    run_jobs()
    late_batch = [
        make_operation(1),
        make_operation(12) | {"operation_time": "2024-12-05 10:01"},
    ]
    for name in (
        "distinct_operations",
        "failed_attempts",
        "failure_runs",
        "new_merchants",
    ):
        corrupt_partitions_except(
            warehouse, name, table(spark, "bank_operations", late_batch)
        )
    landing.land("bank_operations", late_batch)
    run_jobs()
    runs_table = operations.failure_runs_table(warehouse)
    assert rows(
        runs_table.written_by([runs_table.log.latest().change]),
        "account_id",
        "attempt_count",
    ) == [(12, 2)]


def test_new_candle_reads_only_its_ticker_bucket(spark, warehouse, landing):
    def run_job():
        streams = landing.stream("trades"), landing.stream("prices")
        market.keep_holdings(*streams, warehouse, date(2024, 12, 31)).awaitTermination()

    buy_trade = {
        "trade_date": "2024-01-01",
        "operation": "BUY",
        "trade_type": "S",
        "quantity": 2,
    }
    landing.land("trades", [buy_trade | {"ticker": ticker} for ticker in "ABCDEFGHIJ"])
    landing.land(
        "prices",
        [
            {"ticker": ticker, "candle_time": "2024-01-01", "c": 1}
            for ticker in "ABCDEFGHIJ"
        ],
    )
    run_job()
    new_candles = [{"ticker": "A", "candle_time": "2024-01-02", "c": 5}]
    for name in ("holdings", "latest_closes"):
        corrupt_partitions_except(warehouse, name, table(spark, "prices", new_candles))
    landing.land("prices", new_candles)
    run_job()
    holdings = market.holdings_table(warehouse)
    assert rows(
        holdings.written_by([holdings.log.latest().change]), "ticker", "market_value"
    ) == [("A", 10)]


def test_new_page_reads_only_its_account_bucket(spark, warehouse, landing):
    landing.land(
        "shop_pages",
        [
            made.make_list_page("A", account_id=account_id)
            for account_id in range(1, 11)
        ],
    )
    documents.follow_shop_pages(
        landing.stream("shop_pages"), warehouse, 2024
    ).awaitTermination()
    pages = [
        page | {"page_id": page_id}
        for page_id, page in enumerate(made.order("A", "1", "Хлеб"), 100)
    ]
    corrupt_partitions_except(
        warehouse, "parsed_shop_pages", table(spark, "shop_pages", pages)
    )
    landing.land("shop_pages", pages)
    documents.follow_shop_pages(
        landing.stream("shop_pages"), warehouse, 2024
    ).awaitTermination()
    assert rows(warehouse.read("receipt_lines"), "account_id", "product_name") == [
        (1, "Хлеб")
    ]


def test_concurrent_mapping_upsert_does_not_create_unlabelled_duplicate(
    spark, warehouse, monkeypatch
):
    mapping_table = warehouse.table("product_mapping")
    pending_upserts = [{"product_name": "Сыр", "custom_category": "Молочное"}]
    original_publish = mapping_table.log.publish

    def publish_after_concurrent_upsert(*args):
        if pending_upserts:
            warehouse.table("product_mapping").upsert(
                table(spark, "product_mapping", [pending_upserts.pop()])
            )
        original_publish(*args)

    monkeypatch.setattr(mapping_table.log, "publish", publish_after_concurrent_upsert)
    lines_df = table(
        spark,
        "receipt_lines",
        [{"product_name": name} for name in ("Сыр", "Чай", None)],
    )
    MicroBatch(lines_df, "job:1").extend(mapping_table, lines_df)
    assert rows(mapping_table.read()) == [("Сыр", "Молочное"), ("Чай", None)]


def test_household_stream_updates_mappings_and_spending_after_crash(
    spark, warehouse, landing
):
    def make_statement(file_id, *payments):
        defaults = {
            "operation_time": "02.03.2024 09:15:00",
            "status": "OK",
            "payment_currency": "RUB",
        }
        records = (
            defaults | {"description": name, "payment_amount": amount, **overrides}
            for name, amount, overrides in payments
        )
        return made.statement(*records, file_id=file_id)

    def start_query():
        streams = landing.stream("bank_statements"), landing.stream("shop_pages")
        return household.follow_household(*streams, warehouse, 2024, DEFAULT_RULES)

    merchant_groups = {
        "Лавка": "Дом",
        "Себе": DEFAULT_RULES.own_transfer_group,
        "Без дела": "Дом",
    }
    mapping_rows = [
        {"description": name, "custom_category_group": group}
        for name, group in merchant_groups.items()
    ]
    warehouse.table("bank_mapping").replace(
        table(spark, "bank_mapping", mapping_rows, category="-", custom_category="Еда")
    )
    non_spending_payments = [
        ("Лавка", "-9", {"status": "FAILED"}),
        ("Лавка", "4", {}),
        ("Себе", "-3", {}),
        ("", "-1", {}),
    ]
    landing.land(
        "bank_statements",
        [make_statement(1, ("Лавка", "-5", {}), *non_spending_payments)],
    )
    landing.land(
        "shop_pages", [made.make_list_page("A"), *made.order("A", "1", "Хлеб")]
    )
    start_query().awaitTermination()

    landing.land(
        "bank_statements", [make_statement(2, ("Лавка", "-2", {}), ("Ларёк", "-8", {}))]
    )
    corrected_page = made.make_receipt_page(
        "1", made.line("Батон"), made.line("Батон", total="-"), page_id=10
    )
    landing.land(
        "shop_pages",
        [corrected_page, made.make_receipt_page("2", issued="вчера", page_id=11)],
    )
    crash_and_resume(start_query, "product_mapping")
    assert_same_rows(
        household.get_mapping_usage(warehouse, DEFAULT_RULES),
        [
            ("bank_mapping", "-", "Лавка", False, "Еда", 4, 7),
            ("bank_mapping", "-", "Себе", False, "Еда", 1, 0),
            ("bank_mapping", "-", "Ларёк", True, None, 1, 0),
            ("product_mapping", None, "Батон", True, None, 2, 159.8),
        ],
    )
    assert rows(warehouse.read("daily_spending"), "spent", "operation_count") == [
        (7, 2)
    ]
    assert rows(
        get_quarantine_table(warehouse, "shop_pages").read(), "document_id"
    ) == [(11,)]


def test_household_stream_matches_batch_loads_on_sample_data(spark, small_data):
    batch_warehouse = Warehouse(spark, small_data).branch()
    loads.load_statements(batch_warehouse)
    loads.load_receipts(batch_warehouse, 2024)
    register_views(batch_warehouse, date(2024, 12, 31))
    expected_df = spark.sql(
        """
        WITH merchant_use AS (
            SELECT category, description, count(*) n FROM bank_operations WHERE description IS NOT NULL GROUP BY ALL
        ), spending AS (
            SELECT category, description, -sum(payment_amount) spent
            FROM bank_outcome WHERE payment_currency = 'RUB' GROUP BY ALL
        ), product_use AS (
            SELECT product_name, count(*) n, sum(total) spent FROM {added} WHERE product_name IS NOT NULL GROUP BY ALL
        )
        SELECT 'bank_mapping', category, description, old.category IS NULL, custom_category, n, coalesce(spent, 0)
        FROM merchant_use
        LEFT JOIN {merchants} old USING (category, description)
        LEFT JOIN spending USING (category, description)
        UNION ALL
        SELECT 'product_mapping', NULL, product_name, old.product_name IS NULL, custom_category, n, coalesce(spent, 0)
        FROM product_use
        LEFT JOIN {products} old USING (product_name)
        """,
        merchants=batch_warehouse.base.read("bank_mapping"),
        products=batch_warehouse.base.read("product_mapping"),
        added=batch_warehouse.read("receipt_lines").exceptAll(
            batch_warehouse.base.read("receipt_lines")
        ),
    )
    assert_same_rows(
        queries.stream_household_sync(spark, small_data), rows(expected_df)
    )
