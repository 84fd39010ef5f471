"""Test named queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, timedelta
from itertools import product
from statistics import stdev

import pyarrow.parquet as pq
import pytest

from ledgerloom.catalog import discover_queries
from ledgerloom.conventions import GROCERY_MERCHANT, OWN_TRANSFER_GROUP
from ledgerloom.schemas import STORED_TABLES
from tests.helpers import make_arrow_table, assert_same_rows, settings

LABELS = [
    {
        "category": "-",
        "description": description,
        "custom_category": category,
        "custom_category_group": group,
    }
    for description, category, group in [
        ("Лавка", "Еда", "Дом"),
        ("Ларёк", None, "Дом"),
        ("Кино", "Кино", "Досуг"),
        ("Себе", "Перевод", OWN_TRANSFER_GROUP),
        (GROCERY_MERCHANT, "Доставка", "Дом"),
    ]
]


@pytest.fixture
def query(spark, tmp_path):
    """Run a named query on the given tables. `bank_mapping` defaults to `LABELS`; other tables default to empty."""

    def run_query(query_name, **tables):
        for table_name in STORED_TABLES.keys() - {"portfolio_performance"}:
            records = {"bank_mapping": LABELS, **tables}.get(table_name, [])
            pq.write_table(
                make_arrow_table(table_name, records),
                tmp_path / f"{table_name}.parquet",
            )
        return discover_queries()[query_name](spark, str(tmp_path))

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_query


def make_payment(amount, description="Лавка", time="2024-03-05 12:00", **overrides):
    defaults = {
        "status": "OK",
        "card": "*1",
        "category": "-",
        "payment_currency": "RUB",
    }
    return defaults | {
        "payment_amount": amount,
        "description": description,
        "operation_time": time,
        **overrides,
    }


def make_trade(
    trade_date,
    operation_and_type,
    ticker,
    price,
    quantity,
    fee=0,
    currency="RUB",
    **overrides,
):
    operation, trade_type = operation_and_type.split()
    amounts = {"price": price, "quantity": quantity, "fee": fee, "currency": currency}
    return {
        "trade_date": trade_date,
        "operation": operation,
        "trade_type": trade_type,
        "ticker": ticker,
        **amounts,
        **overrides,
    }


def make_candle(ticker, time, close):
    return {"ticker": ticker, "candle_time": time and str(time), "c": close}


def make_usd_candle(time, close):
    return make_candle("USD000UTSTOM", time, close)


def make_receipt_line(order_id, order_date, product_name, total=None, **overrides):
    return {
        "order_id": order_id,
        "order_date": order_date,
        "product_name": product_name,
        "total": total,
        **overrides,
    }


def make_product_mapping(**categories):
    return [
        {"product_name": name, "custom_category": category}
        for name, category in categories.items()
    ]


def test_net_worth_uses_daily_fx_rates_and_counts_unconverted_balances(query):
    trades = [
        make_trade("2024-12-29", "BUY M", "MONEY", 100, 1, currency="USD"),
        make_trade("2024-12-30", "BUY S", "A", 10, 2, fee=1, currency="USD"),
        make_trade("2024-12-31", "BUY M", "MONEY", 5, 1, currency="EUR"),
        make_trade("2024-12-31", "BUY M", "MONEY", 999, 1, fee=None),
        make_trade("2025-01-01", "BUY M", "MONEY", 999, 1),
        make_trade("2024-12-31", "SELL F", "MONEY", 7, 1, account_id=2),
    ]
    prices = [
        make_usd_candle("2024-12-30", 50),
        make_usd_candle("2024-12-31", 60),
        make_candle("A", "2024-12-31", 12),
    ]
    assert_same_rows(
        query("net_worth_daily", trades=trades, prices=prices),
        [
            (1, "2024-12-29", 0, 0, 0, 1),
            (1, "2024-12-30", 0, 79 * 50, 79 * 50, 0),
            (1, "2024-12-31", 24 * 60, 79 * 60, 103 * 60, 1),
            (2, "2024-12-31", 0, -7, -7, 0),
        ],
    )


def test_usd_gain_is_split_into_price_and_fx_components(query):
    trades = [
        make_trade("2024-12-30", "BUY S", "HELD", 10, 2, fee=1, currency="USD"),
        make_trade("2024-12-30", "BUY S", "SOLD", 10, 1, currency="USD"),
        make_trade("2024-12-31", "SELL S", "SOLD", 9, 1, currency="USD"),
        make_trade(
            "2024-12-30", "BUY S", "HELD", 10, 2, fee=None, currency="USD", account_id=2
        ),
        make_trade("2024-12-30", "BUY S", "HELD", 10, 2, account_id=3),
    ]
    prices = [make_usd_candle("2024-12-30", 50), make_usd_candle("2024-12-31", 60)]
    prices += [make_candle(ticker, "2024-12-31", 12) for ticker in ("HELD", "SOLD")]
    assert_same_rows(
        query("fx_gain_split", trades=trades, prices=prices),
        [
            (1, "HELD", 3, 24 * 60 - 21 * 50, 180, 210),
            (1, "SOLD", -1, 9 * 60 - 10 * 50, -60, 100),
        ],
    )


def test_household_summary_does_not_forward_fill(query):
    operations = [
        make_payment(100, time="2024-09-30 23:59:59"),
        make_payment(-30, time="2024-11-01"),
        make_payment(-1, time=None),
    ]
    lines = [
        *[make_receipt_line("A", "2024-11-02", "Хлеб", 4)] * 2,
        make_receipt_line("B", "2024-07-01", "Хлеб"),
        make_receipt_line("C", None, "", 9),
    ]
    trades = [
        make_trade("2024-11-30", "BUY M", "MONEY", 500, 1),
        make_trade("2024-12-01", "SELL M", "MONEY", 200, 1),
    ]
    summary_df = query(
        "household_monthly_summary",
        bank_operations=operations,
        receipt_lines=lines,
        trades=trades,
    )
    assert_same_rows(
        summary_df.drop("account_id"),
        [
            ("2024-07-01", None, None, None, None, None),
            ("2024-09-01", 100, 0, None, None, None),
            ("2024-10-01", 0, 0, None, None, None),
            ("2024-11-01", 0, 30, 8, 500, None),
            ("2024-12-01", None, None, None, 300, -200),
        ],
    )


def test_rollup_distinguishes_null_category_from_subtotal(query):
    operations = [
        make_payment(-2),
        make_payment(-2),
        make_payment(-1, "Ларёк"),
        make_payment(-5, "Кино"),
        make_payment(-9, "Себе"),
        make_payment(3),
    ]
    rollup_df = query("monthly_spending_rollup", bank_operations=operations)
    assert_same_rows(
        rollup_df.drop("account_id", "month_start", "payment_currency"),
        [
            ("category", "Дом", "Еда", 4, 2, 0.4),
            ("category", "Дом", None, 1, 1, 0.1),
            ("category", "Досуг", "Кино", 5, 1, 0.5),
            ("group", "Дом", None, 5, 3, 0.5),
            ("group", "Досуг", None, 5, 1, 0.5),
            ("total", None, None, 10, 4, 1),
        ],
    )


def test_top_merchants_breaks_ties_by_name_and_computes_share_of_total(query):
    names = "KJIHGFEDCBAa"
    mapping = [
        {"category": "-", "description": name, "custom_category_group": "Дом"}
        for name in names
    ]
    operations = [make_payment(-1, name) for name in names]
    operations += [
        make_payment(-8, "a", None),
        make_payment(-3, "K", payment_currency=None),
    ]
    assert_same_rows(
        query("top_merchants", bank_operations=operations, bank_mapping=mapping).drop(
            "account_id", "category"
        ),
        [
            ("RUB", 1, "a", 9, 2, 0.45),
            *(
                ("RUB", rank, name, 1, 1, 0.05)
                for rank, name in enumerate("ABCDEFGHI", 2)
            ),
            (None, 1, "K", 3, 1, 1),
        ],
    )


def test_fx_markup_uses_rate_as_of_operation_time(query):
    usd_fields = {"operation_amount": -2, "operation_currency": "USD"}
    times = ["2024-03-01 06:59:59", "2024-03-05 11:59:59", "2024-03-05 12:00", None]
    operations = [
        *(make_payment(-121, time=time, **usd_fields) for time in times),
        make_payment(-121, status="FAILED", **usd_fields),
    ]
    prices = [
        make_usd_candle("2024-03-01 07:00", 50),
        make_usd_candle("2024-03-05 12:00", 60),
    ]
    markup_df = query("card_fx_markup", bank_operations=operations, prices=prices)
    assert_same_rows(markup_df, [(1, "2024-03-01", "RUB", 2, 242, 220, 22, 0.1)])


def test_duplicate_charge_window_is_ten_minutes_inclusive(query):
    times = ["12:00", "12:00", "12:10", "12:20:01"]
    operations = [
        *(make_payment(-5, time=f"2024-03-05 {time}") for time in times),
        make_payment(-5, card="*2"),
        make_payment(-6),
    ]
    duplicates_df = query(
        "duplicate_charges",
        bank_operations=[*operations, make_payment(-6, status="FAILED")],
    )
    assert_same_rows(
        duplicates_df.select("operation_time", "previous_time", "extra_charges"),
        [
            ("2024-03-05 12:00:00", "2024-03-05 12:00:00", 1),
            ("2024-03-05 12:10:00", "2024-03-05 12:00:00", 1),
        ],
    )


def test_frequent_merchant_threshold_is_inclusive(query):
    operations = (
        [make_payment(-1)] * 1997
        + [make_payment(None, "Кино")] * 2
        + [make_payment(-1, "кино")]
        + [make_payment(-1, None)] * 9
    )
    merchants_df = query("heavy_merchants", bank_operations=operations)
    assert_same_rows(merchants_df, [("-", "Лавка", 1997, 2000), ("-", "Кино", 2, 2000)])


def make_alternating_candles(ticker, first_close, second_close, count=21):
    return [
        make_candle(
            ticker,
            date(2024, 1, 1) + timedelta(2 * n),
            second_close if n % 2 else first_close,
        )
        for n in range(count)
    ]


def test_volatility_requires_twenty_returns_and_skips_days_without_price(query):
    prices = [
        *make_alternating_candles("A", 10, 20),
        make_candle("A", "2024-01-02", 0),
        make_candle("A", "2024-01-03", 1),
        make_candle("A", None, 7),
    ]
    last_days_df = query("price_volatility", prices=prices).filter(
        "candle_date >= '2024-02-06'"
    )
    assert_same_rows(
        last_days_df.drop("ticker"),
        [
            ("2024-02-06", 10, -0.5, None, None),
            ("2024-02-08", 20, 1, 15, None),
            ("2024-02-10", 10, -0.5, 15, stdev([1, -0.5] * 10) * math.sqrt(252)),
        ],
    )


def test_correlations_require_two_accounts_twenty_returns_and_nonzero_variance(query):
    trades = [
        make_trade(None, "BUY S", ticker, 1, 1, account_id=account_id)
        for account_id in (1, 2)
        for ticker in "ABCD"
    ]
    trades += [make_trade(None, "BUY S", "E", 1, 1)] * 2
    prices = [
        *make_alternating_candles("A", 10, 20),
        *make_alternating_candles("B", 20, 10),
        *make_alternating_candles("C", 5, 5),
        *make_alternating_candles("D", 10, 20, count=20),
    ]
    short_history_pairs = [(ticker, "D", 2, 19, None) for ticker in "ABC"]
    assert_same_rows(
        query("holding_correlations", trades=trades, prices=prices),
        [
            ("A", "B", 2, 20, -1),
            ("A", "C", 2, 20, None),
            ("B", "C", 2, 20, None),
            *short_history_pairs,
        ],
    )


def test_yearly_investment_income_rounds_each_trade_and_ignores_null_fees(query):
    trades = [
        make_trade("2024-01-01", "BUY M", "MONEY", 100, 1, fee=None),
        *[make_trade("2024-12-31", "BUY D", "A", 0.000001, 0.5)] * 2,
        make_trade("2024-06-01", "SELL TAX", "MONEY", 3, 1, fee=1),
        make_trade("2024-06-01", "SELL F", "MONEY", None, 1, fee=2),
        make_trade(None, "SELL M", "MONEY", 5, 2, currency=None),
    ]
    assert_same_rows(
        query("investment_income_yearly", trades=trades).drop("account_id"),
        [
            (2024, "RUB", 100, 0, "0.000002", 0, 3, 3, "-5.999998", 5),
            (None, None, 0, 10, 0, 0, 0, 0, 0, 1),
        ],
    )


def test_grocery_spending_keeps_unlabelled_and_undated_lines(query):
    lines = [
        *[make_receipt_line("A", "2024-03-01", "Хлеб", 3)] * 2,
        make_receipt_line("B", "2024-03-31", "Хлеб"),
        make_receipt_line("C", None, "Хлеб", 0),
    ]
    lines += [
        make_receipt_line("A", "2024-03-01", "хлеб", 1),
        make_receipt_line("A", "2024-03-01", None, 1, amount=5, price=5),
    ]
    assert_same_rows(
        query(
            "grocery_category_spending",
            receipt_lines=lines,
            product_mapping=make_product_mapping(Хлеб="Выпечка"),
        ),
        [
            (1, "2024-03-01", "Выпечка", 3, 2, 6, 0.75),
            (1, "2024-03-01", None, 2, 1, 2, 0.25),
            (1, None, "Выпечка", 1, 1, 0, None),
        ],
    )


def test_price_index_chains_only_adjacent_months(query):
    purchases = [
        (1, "Хлеб", 5),
        (1, "Хлеб", 15),
        (1, "Батон", 1),
        (2, "Хлеб", 20),
        (2, "Батон", 8),
    ]
    purchases += [(2, "Батон", 0), (4, "Хлеб", 99)]
    lines = [
        make_receipt_line("A", f"2024-0{month}-15", name, price=price)
        for month, name, price in purchases
    ]
    index_df = query(
        "grocery_price_index",
        receipt_lines=lines,
        product_mapping=make_product_mapping(Хлеб="Выпечка", Батон="Выпечка"),
    )
    expected = [
        ("2024-01-01", 0, 1, 100),
        ("2024-02-01", 2, 4, 400),
        ("2024-04-01", 0, 1, 400),
    ]
    assert_same_rows(index_df.drop("custom_category"), expected)


def test_grocery_payment_is_itemized_using_nearest_order(query):
    lines = [
        make_receipt_line("B", "2024-03-02", "Хлеб", 4),
        make_receipt_line("B", "2024-03-02", "Чай", 6),
        make_receipt_line("B", "2024-03-02", "Пакет"),
    ]
    lines += [
        make_receipt_line("C", "2024-03-08", "Сыр", 10),
        make_receipt_line("A", "2024-03-01", "Сыр", 10),
    ]
    operations = [
        make_payment(-10, GROCERY_MERCHANT, time)
        for time in ("2024-03-05", "2024-03-05", "2024-03-12")
    ]
    tables = {
        "receipt_lines": lines,
        "product_mapping": make_product_mapping(Хлеб="Выпечка", Сыр="Молочное"),
    }
    itemized_df = query(
        "itemized_spending", bank_operations=[*operations, make_payment(-10)], **tables
    )
    assert_same_rows(
        itemized_df.select("source", "custom_category", "spent", "item_count"),
        [
            ("receipt", "Выпечка", 8, 2),
            ("receipt", None, 12, 2),
            ("card", "Доставка", 10, 1),
            ("card", "Еда", 10, 1),
        ],
    )


def test_value_at_risk_includes_zero_return_days(query):
    trades = [
        make_trade("2024-12-31", "BUY S", "A", 1, 2),
        make_trade("2024-12-31", "SELL S", "A", 1, 1, account_id=2),
    ]
    prices = [
        make_candle("A", day, close)
        for day, close in [("2023-06-01", 100), ("2023-12-31", 50), ("2024-07-01", 70)]
    ]
    assert_same_rows(
        query("portfolio_value_at_risk", trades=trades, prices=prices),
        [(1, 140, 70, 0, 5), (2, -70, 28, 0, 2)],
    )


def test_ledger_converts_currency_for_future_dates(query):
    operations = [
        make_payment(-100, time="2024-03-05 06:00"),
        make_payment(200),
        make_payment(-1, time=None),
    ]
    trades = [make_trade("2025-06-01", "BUY M", "MONEY", 3, 1, currency="USD")]
    prices = [make_usd_candle("2024-03-05 07:00", 50)]
    ledger_df = query(
        "sql_daily_ledger", bank_operations=operations, trades=trades, prices=prices
    )
    assert_same_rows(
        ledger_df.drop("account_id"),
        [
            ("2024-03-05", "RUB", 100, 0, 2, 0, 100),
            ("2024-03-05", "USD", 4, 0, 2, 1, 4),
            ("2025-06-01", "RUB", 0, 150, 1, 0, 250),
            ("2025-06-01", "USD", 0, 3, 1, 0, 7),
        ],
    )


def test_trade_marks_entire_week_visible(query):
    trades = [
        make_trade("2024-12-15", "BUY M", "MONEY", 1, 1),
        make_trade("2024-12-22", "BUY S", "A", 1, 1),
    ]
    trades += [
        make_trade("2024-12-23", "SELL S", "A", 1, 1),
        make_trade("2025-01-01", "BUY S", "A", 1, 1),
    ]
    visibility_df = query("week_visibility", trades=trades).filter("currency = 'RUB'")
    expected = [
        (15, None, None),
        *((day, None, True) for day in range(16, 22)),
        (22, True, True),
        (23, True, True),
    ]
    expected += [
        *((day, False, True) for day in range(24, 30)),
        (30, False, False),
        (31, False, False),
    ]
    assert_same_rows(
        visibility_df.selectExpr("day(value_date)", "visible", "visible_in_week"),
        expected,
    )


YEAR_END_TRADES = [
    make_trade("2024-12-30", "BUY M", "MONEY", 1, 1),
    make_trade("2024-12-31", "BUY S", "A", 1, 1),
    make_trade("2025-01-01", "BUY S", "LATER", 1, 1),
    make_trade("2025-01-01", "BUY S", "A", 1, 1, account_id=2),
    make_trade(None, "BUY S", "A", 1, 1, account_id=3),
]


def test_date_spine_spans_first_trade_of_any_type_to_today(query):
    assert_same_rows(
        query("date_spine", trades=YEAR_END_TRADES),
        [(1, "2024-12-30"), (1, "2024-12-31")],
    )


def test_series_grid_has_row_for_every_series_and_date(query):
    grid_df = query("series_grid", trades=YEAR_END_TRADES).selectExpr(
        "account_id", "ticker", "currency", "day(value_date)"
    )
    assert_same_rows(
        grid_df,
        [
            (1, *combination)
            for combination in product(["A", "LATER"], ["RUB", "USD"], [30, 31])
        ],
    )


def test_latest_snapshot_includes_positions_held_or_traded_today(query):
    trades = [
        make_trade("2024-12-01", "BUY S", ticker, 1, 2)
        for ticker in ("HELD", "GONE", "TODAY", "SHORT")
    ]
    trades += [
        make_trade("2024-12-30", "SELL S", "GONE", 1, 2),
        make_trade("2024-12-31", "SELL S", "TODAY", 1, 2),
    ]
    snapshot_df = query(
        "latest_snapshot",
        trades=[*trades, make_trade("2024-12-30", "SELL S", "SHORT", 1, 3)],
    )
    assert_same_rows(
        snapshot_df.filter("currency = 'RUB'").select("ticker", "quantity"),
        [("HELD", 2), ("TODAY", 0)],
    )


def test_scheduled_bonds_match_trades_on_ticker_not_asset(query):
    trades = [
        *[make_trade(None, "BUY B", "BOTH", 1, 1)] * 2,
        make_trade(None, "BUY B", "TRADED", 1, 1, asset="LISTED"),
    ]
    payments = [{"bond": bond} for bond in ("BOTH", "BOTH", "LISTED")]
    assert_same_rows(
        query("scheduled_bonds", trades=trades, bond_payments=payments), [("BOTH",)]
    )


def test_streaming_spending_counts_duplicates_and_splits_at_midnight(query):
    operations = [
        *[make_payment(-2)] * 2,
        make_payment(-3, "Ларёк", "2024-03-05 23:59:59"),
        make_payment(-4, time="2024-03-06"),
    ]
    operations += [
        make_payment(-5, payment_currency=None),
        make_payment(-6, time=None),
        make_payment(-7, "Себе"),
        make_payment(8),
    ]
    assert_same_rows(
        query("stream_daily_spending", bank_operations=operations).drop(
            "account_id", "custom_category_group"
        ),
        [
            ("2024-03-05", "RUB", 7, 3, 3),
            ("2024-03-06", "RUB", 4, 1, 4),
            ("2024-03-05", None, 5, 1, 5),
        ],
    )


def test_streaming_deduplication_is_null_safe_and_case_sensitive(query):
    operations = [
        make_payment(-1),
        make_payment(-1, "ЛАВКА"),
        make_payment(None, None, None),
        make_payment(-1, status="FAILED"),
    ] * 2
    assert_same_rows(
        query("stream_operation_dedup", bank_operations=operations).select(
            "description", "status"
        ),
        [("Лавка", "OK"), ("ЛАВКА", "OK"), (None, "OK"), ("Лавка", "FAILED")],
    )


def test_streaming_new_merchants_excludes_already_mapped_merchants(query):
    operations = [
        make_payment(-1),
        make_payment(-1, None),
        make_payment(-1, "Лавка ", None),
        make_payment(-1, "Киоск"),
    ]
    operations += [
        make_payment(2, "Киоск", "2024-01-01", status="FAILED", account_id=2)
    ]
    assert_same_rows(
        query("stream_new_merchants", bank_operations=operations),
        [
            ("-", "Лавка ", 1, None, None),
            ("-", "Киоск", 2, "2024-01-01 00:00:00", "2024-03-05 12:00:00"),
        ],
    )


def test_streaming_holdings_use_latest_candle_even_with_null_close(query):
    trades = [make_trade("2024-12-31", "BUY S", ticker, 1, 3) for ticker in "ABC"]
    trades += [
        make_trade("2024-01-01", operation_and_type, "A", 1, 1)
        for operation_and_type in ("SELL S", "SELL B")
    ]
    trades += [make_trade("2025-01-01", "BUY S", "A", 1, 9)]
    prices = [make_candle("A", "2024-02-01", close) for close in (4, 5, None)]
    prices += [
        make_candle("A", None, 9),
        make_candle("B", "2024-01-01", 7),
        make_candle("B", "2024-01-02", None),
    ]
    assert_same_rows(
        query("stream_holdings_value", trades=trades, prices=prices).drop(
            "account_id", "candle_time"
        ),
        [("A", 2, 5, 10), ("B", 3, None, None), ("C", 3, None, None)],
    )
