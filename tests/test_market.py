from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from ledgerloom.market import bonds, fx, prices, queries, worklists
from ledgerloom.storage import Warehouse
from ledgerloom.views import register_views
from tests.helpers import assert_same_rows, collect_records, rows, table

USD_CLOSES = [
    ("2020-03-02 07:00", 50),
    ("2020-03-05 07:00", 80),
    ("2020-03-05 07:00", 70),
    ("2020-03-05 07:00", None),
    ("2020-03-06 23:59:59", 40),
    ("2020-03-06 23:59:59.5", 20),
    ("2020-03-08 07:00", None),
    ("2020-03-09 07:00", 0),
    ("2020-03-10 07:00", 100),
    (None, 1),
]


@pytest.fixture
def converter(spark):
    candles = [{"candle_time": time, "c": close} for time, close in USD_CLOSES]
    return fx.CurrencyConverter.from_prices(
        table(spark, "prices", candles, ticker="USD000UTSTOM")
    )


def assert_converts(spark, convert, parse_time, time_type, cases):
    """Convert 160 units for each (source currency, target currency, time, expected amount) case and check the result."""
    input_rows = [
        (source, target, time and parse_time(time)) for source, target, time, _ in cases
    ]
    df = spark.createDataFrame(
        input_rows, f"source string, target string, moment {time_type}"
    )
    converted_df = convert(
        df, F.col("source"), F.col("target"), F.col("moment"), value=F.lit(160)
    )
    assert_same_rows(
        converted_df, [(*row, case[-1]) for row, case in zip(input_rows, cases)]
    )


def test_conversion_at_end_of_day(spark, converter):
    cases = [
        ("USD", "RUB", "2020-03-01", None),
        ("USD", "RUB", "2020-03-04", 8000),
        ("RUB", "USD", "2020-03-05", 2),
        ("RUB", "USD", "2020-03-06", 4),
        ("RUB", "USD", "2020-03-07", 8),
        ("USD", "RUB", "2020-03-08", None),
        ("USD", "RUB", "2020-03-09", 0),
        ("RUB", "USD", "2020-03-09", None),
        ("USD", "RUB", "2099-01-01", 16000),
        ("USD", "RUB", None, None),
        ("EUR", "EUR", None, 160),
        ("EUR", "RUB", "2020-03-05", None),
        ("usd", "RUB", "2020-03-05", None),
        (None, None, "2020-03-05", None),
    ]
    assert_converts(spark, converter.on_day, date.fromisoformat, "date", cases)


@pytest.mark.parametrize(
    "broadcast_limit",
    [fx.MAX_BROADCAST_QUOTES_PER_DAY, 1],
    ids=["broadcast", "as-of join"],
)
def test_conversion_at_timestamp(spark, converter, monkeypatch, broadcast_limit):
    monkeypatch.setattr(fx, "MAX_BROADCAST_QUOTES_PER_DAY", broadcast_limit)
    cases = [
        ("USD", "RUB", "2020-03-02 06:59:59", None),
        ("USD", "RUB", "2020-03-05 06:59:59", 8000),
        *[("RUB", "USD", "2020-03-05 07:00:00", 2)] * 2,
        ("RUB", "USD", "2020-03-06 23:59:59.2", 4),
        ("RUB", "USD", "2020-03-07 00:00:00", 8),
        ("RUB", "USD", "2020-03-08 12:00:00", None),
        ("RUB", "USD", "2020-03-09 12:00:00", None),
        ("USD", "RUB", "2099-01-01 00:00:00", 16000),
        ("USD", "RUB", None, None),
        ("RUB", "RUB", None, 160),
        ("EUR", "RUB", "2020-03-05 12:00:00", None),
        (None, "RUB", "2020-03-05 12:00:00", None),
    ]
    assert_converts(
        spark, converter.at_time, datetime.fromisoformat, "timestamp_ntz", cases
    )


def test_sql_convert_on_converts_currency(spark, warehouse):
    candles = [{"candle_time": time, "c": close} for time, close in USD_CLOSES]
    warehouse.table("prices").replace(
        table(spark, "prices", candles, ticker="USD000UTSTOM")
    )
    register_views(warehouse, date(2020, 3, 31))
    values_clause = "VALUES ('USD', DATE '2020-03-04'), ('USD', DATE '2020-03-20'), ('RUB', NULL), ('EUR', DATE '2020-03-04')"
    converted_df = spark.sql(
        f"SELECT convert_on(currency, 'RUB', day, 2) FROM {values_clause} AS amounts(currency, day)"
    )
    assert_same_rows(converted_df, [(100,), (200,), (2,), (None,)])


def test_sql_convert_at_matches_dataframe_api_on_sample_data(spark, small_data):
    register_views(Warehouse(spark, small_data), date(2024, 12, 31))
    select_clause = "SELECT operation_time, convert_at(payment_currency, 'USD', operation_time, payment_amount)"
    expected_df = queries.fx_convert_at(spark, small_data).select(
        "operation_time", "amount_usd"
    )
    assert_same_rows(spark.sql(f"{select_clause} FROM bank_operations"), expected_df)


def test_sql_conversion_functions_match_dataframe_api_on_any_date(spark, warehouse):
    closes = [
        ("2020-03-02 07:00", 50),
        ("2020-04-02 07:00", 60),
        ("2020-04-03 23:59:59.5", 70),
    ]
    candles_df = table(
        spark,
        "prices",
        [{"candle_time": time, "c": c} for time, c in closes],
        ticker="USD000UTSTOM",
    )
    warehouse.table("prices").replace(candles_df)
    register_views(warehouse, date(2020, 3, 31))
    times = [
        "2020-03-01 12:00",
        "2020-04-02 06:00",
        "2020-04-03 23:59:59.7",
        "2020-04-04 00:00",
        "2999-01-01",
        None,
    ]
    times_df = table(
        spark, "bank_operations", [{"operation_time": time} for time in times]
    ).select("operation_time")
    sql_result_df = times_df.selectExpr(
        "*",
        "convert_on('USD', 'RUB', date(operation_time), 1)",
        "convert_at('USD', 'RUB', operation_time, 1)",
    )
    converter = fx.CurrencyConverter.from_prices(candles_df)
    currency_pair = (F.lit("USD"), F.lit("RUB"))
    daily_df = converter.on_day(
        times_df, *currency_pair, F.to_date("operation_time"), daily=F.lit(1.0)
    )
    assert_same_rows(
        sql_result_df,
        converter.at_time(
            daily_df, *currency_pair, F.col("operation_time"), timed=F.lit(1.0)
        ),
    )
    assert [row[1:] for row in rows(sql_result_df)] == [
        (None, None),
        (60, 50),
        (60, 70),
        (70, 70),
        (70, 70),
        (None, None),
    ]


def test_conversion_uses_latest_direct_or_inverse_quote(spark):
    candles = [
        {"ticker": "EURRUB", "candle_time": "2020-03-02", "c": 80},
        {"ticker": "RUBEUR", "candle_time": "2020-03-04", "c": 0.01},
    ]
    converter = fx.CurrencyConverter.from_prices(
        table(spark, "prices", candles), {"EURRUB": "EUR/RUB", "RUBEUR": "RUB/EUR"}
    )
    cases = [
        ("EUR", "RUB", "2020-03-03", 12800),
        ("EUR", "RUB", "2020-03-04", 16000),
        ("RUB", "EUR", "2020-03-03", 2),
    ]
    assert_converts(spark, converter.on_day, date.fromisoformat, "date", cases)


def test_close_prices_are_forward_filled_including_nulls(spark):
    closes = [
        ("2020-03-02 07:00", 10),
        ("2020-03-02 07:00", 11),
        ("2020-03-04 07:00", 12),
        ("2020-03-04 23:59:59.5", None),
    ]
    closes += [("2020-03-06", 0), ("2020-03-08", 99), (None, 5)]
    candles_df = table(
        spark,
        "prices",
        [{"candle_time": time, "c": close} for time, close in closes],
        ticker="A",
    )
    daily_closes = rows(
        prices.price_asof(candles_df, date(2020, 3, 7)), "value_date", "close_price"
    )
    assert [close for _, close in daily_closes] == [11, 11, None, None, 0, 0]


def test_price_gap_requires_three_weekdays_without_positive_close(spark):
    closes = [
        ("2024-12-12", 1),
        ("2024-12-17", 1),
        ("2024-12-18", 0),
        ("2024-12-23", 1),
    ]
    candles_df = table(
        spark,
        "prices",
        [{"candle_time": time, "c": close} for time, close in closes],
        ticker="A",
    )
    assert_same_rows(
        prices.find_price_gaps(candles_df, date(2024, 12, 31)),
        [
            ("A", "2024-12-18", "2024-12-22", 3, False),
            ("A", "2024-12-24", "2024-12-31", 6, True),
        ],
    )


def make_bond_payments_df(spark, *payments):
    columns = ("bond", "payment_date", "nominal", "period_percent")
    return table(
        spark, "bond_payments", [dict(zip(columns, payment)) for payment in payments]
    )


def test_interest_accrues_from_any_payment_to_next_known_coupon(spark):
    payments_df = make_bond_payments_df(
        spark,
        ("A", "2020-03-01"),
        ("A", "2020-03-05", 1000, 0.4),
        ("A", "2020-03-05", 1000, 0.1),
        ("A", "2020-03-05", 500, 9),
        ("A", "2020-03-07", 1000, None),
        ("A", "2020-03-09", 1000, 2),
        ("A", "2020-03-11", None, 2),
        ("A", None, 1000, 5),
        ("UNTRADED", "2020-03-05", 1000, 1),
    )
    trades_df = table(spark, "trades", [{"ticker": "A"}] * 2)
    accrued_df = bonds.compute_traded_accrued_interest(
        trades_df, payments_df, date(2020, 3, 31)
    )
    assert_same_rows(
        accrued_df,
        [
            ("A", date(2020, 3, day), interest)
            for day, interest in enumerate([0, 1, 2, 3, 0, 5, 0, 10, 0], 1)
        ],
    )


def test_yield_to_maturity(spark):
    start_date = "2021-01-01"
    first_coupon_date = "2022-01-01"
    maturity_date = "2023-01-01"
    tickers = ["PAR", "STEPS", "GROWING", "UNKNOWN"]
    payments_df = make_bond_payments_df(
        spark,
        *((ticker, start_date) for ticker in tickers),
        *((ticker, first_coupon_date, 1000, 10) for ticker in tickers),
        ("PAR", maturity_date, 1000, 10),
        ("STEPS", maturity_date, 400, 10),
        ("GROWING", maturity_date, 2000, 10),
        ("UNKNOWN", maturity_date, 1000, None),
    )
    ticker_rows = [{"ticker": ticker} for ticker in tickers]
    candles_df = table(spark, "prices", ticker_rows, candle_time=start_date, c=1000)
    assert_same_rows(
        bonds.compute_yield_to_maturity(
            table(spark, "trades", ticker_rows),
            candles_df,
            payments_df,
            date.fromisoformat(start_date),
        ),
        [
            ("PAR", maturity_date, 1000, 0.1),
            ("STEPS", maturity_date, 1000, 0.1),
            ("GROWING", maturity_date, 1000, None),
        ],
    )


def test_sample_yields_discount_remaining_cash_flows_to_dirty_price(spark, large_data):
    as_of_date = date(2024, 12, 31)
    coupons = {}
    for row in collect_records(
        spark.read.parquet(f"{large_data}/bond_payments.parquet").dropna(
            subset=["payment_date", "nominal", "period_percent"]
        )
    ):
        if row["payment_date"] > as_of_date:
            schedule = coupons.setdefault(row["bond"], {})
            schedule[row["payment_date"]] = max(
                schedule.get(row["payment_date"], ()),
                (row["nominal"], row["period_percent"]),
            )

    yields = collect_records(queries.bond_yield_to_maturity(spark, large_data))
    assert len(yields) > 20
    for bond in yields:
        present_value, next_nominal = 0.0, 0
        for day, (nominal, percent) in sorted(
            coupons[bond["bond"]].items(), reverse=True
        ):
            cash_flow = float(nominal * percent / 100 + nominal - next_nominal)
            present_value = present_value + cash_flow / (1 + bond["annual_yield"]) ** (
                (day - as_of_date).days / 365
            )
            next_nominal = nominal
        assert present_value == pytest.approx(bond["dirty_price"], rel=1e-9)


def test_candle_windows_cover_ticker_history_without_gaps(spark):
    trade_dates = [
        ("LEAP", "2016-02-29"),
        ("LEAP", "2019-01-01"),
        ("TODAY", "2020-03-01"),
        ("LATER", "2020-03-02"),
    ]
    trade_dates += [
        ("UNDATED", None),
        ("MONEY", "2019-01-01"),
        ("FX", "2001-01-01"),
        (None, "2019-01-01"),
    ]
    trades_df = table(
        spark,
        "trades",
        [{"ticker": ticker, "trade_date": day} for ticker, day in trade_dates],
    )
    windows_df = worklists.build_candle_windows(
        worklists.get_ticker_start_dates(trades_df, ["FX"], date(2019, 3, 2)),
        date(2020, 3, 1),
    )
    leap_boundaries = [
        "2016-02-29",
        "2017-02-28",
        "2018-02-28",
        "2019-02-28",
        "2020-02-28",
        "2020-03-02",
    ]
    assert_same_rows(
        windows_df,
        [
            *zip(["LEAP"] * 5, leap_boundaries, leap_boundaries[1:]),
            ("TODAY", "2020-03-01", "2020-03-02"),
            ("FX", "2019-03-02", "2020-03-02"),
        ],
    )
