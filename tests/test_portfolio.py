"""Tests for portfolio reports, covering a small hand-calculated example and edge cases."""

from collections import defaultdict, deque
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from ledgerloom.catalog import load_reference_sql
from ledgerloom.portfolio import (
    cash,
    coupons,
    lots,
    positions,
    queries,
    reports,
    returns,
)
from ledgerloom.portfolio.performance import (
    compute_day_over_day,
    portfolio_performance,
    build_quoted_spans,
    compute_weekly_performance,
)
from ledgerloom.portfolio.trades import check_trade_prices
from ledgerloom.schemas import SERIES_KEY
from tests.helpers import assert_same_rows, rows, run_sql, table

TODAY = date(2020, 3, 10)
TRADE_FIELDS = (
    "trade_date",
    "ticker",
    "operation",
    "trade_type",
    "price",
    "quantity",
    "fee",
    "currency",
    "asset",
)


def make_trades_df(spark, *trades, **defaults):
    return table(
        spark,
        "trades",
        [dict(zip(TRADE_FIELDS, trade)) for trade in trades],
        nominal=1000,
        **defaults,
    )


def make_prices_df(spark, **closes_by_ticker):
    candles = [
        {"ticker": ticker, "candle_time": f"{day} 07:00", "c": close}
        for ticker, daily_closes in closes_by_ticker.items()
        for day, close in daily_closes.items()
    ]
    return table(spark, "prices", candles)


@pytest.fixture(scope="module")
def example_trades(spark):
    return make_trades_df(
        spark,
        ("2020-03-02", "MONEY", "BUY", "M", 1000, 1, 0, "USD"),
        ("2020-03-02", "AAA", "BUY", "S", 10, 10, 1, "USD", "AAA"),
        ("2020-03-04", "AAA", "SELL", "S", 12, 4, 1, "USD"),
        ("2020-03-05", "MONEY", "BUY", "D", 3, 2, 0, "USD", "AAA"),
        ("2020-03-03", "RU000A1", "BUY", "B", 101, 2, 5, "RUB"),
        ("2020-03-06", "RU000A1", "SELL", "B", 102, 1, 2, "RUB"),
        ("2020-03-02", "MONEY", "BUY", "M", 5000, 1, None, "RUB"),
    )


@pytest.fixture(scope="module")
def example(spark, example_trades):
    prices_df = make_prices_df(
        spark,
        USD000UTSTOM={"2020-03-02": 50, "2020-03-05": 80},
        AAA={"2020-03-02": 10, "2020-03-04": 12, "2020-03-10": 15},
        RU000A1={"2020-03-03": 1010, "2020-03-09": 1020},
    )
    schedule = [
        {"payment_date": day, "period_percent": percent}
        for day, percent in [("2020-02-28", None), ("2020-03-09", 1), ("2020-03-19", 2)]
    ]
    payments_df = table(spark, "bond_payments", schedule, bond="RU000A1", nominal=1000)
    return spark.createDataFrame(
        portfolio_performance(example_trades, prices_df, payments_df, TODAY).toArrow()
    )


def test_cash_balances_exclude_bond_sales_and_null_fee_trades(example_trades):
    assert_same_rows(
        cash.cash_balances(example_trades), [(1, "USD", 952), (1, "RUB", -2025)]
    )


def test_daily_performance(example):
    expected = [
        ("2020-03-02", "AAA USD", 10, 100, 1, None, None, 10, 100, 101, 0, -1, True),
        (
            "2020-03-02",
            "RU000A1 RUB",
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            0,
            None,
            None,
        ),
        (
            "2020-03-05",
            "AAA RUB",
            6,
            5000,
            100,
            2400,
            240,
            960,
            5760,
            5100,
            2640,
            3300,
            True,
        ),
        (
            "2020-03-08",
            "RU000A1 RUB",
            2,
            2020,
            7,
            None,
            None,
            1010,
            2038,
            2027,
            0,
            11,
            True,
        ),
        ("2020-03-10", "AAA USD", 6, 100, 2, 48, 3, 15, 90, 102, 51, 39, True),
        (
            "2020-03-10",
            "AAA RUB",
            6,
            5000,
            100,
            2400,
            240,
            1200,
            7200,
            5100,
            2640,
            4740,
            True,
        ),
        (
            "2020-03-10",
            "RU000A1 RUB",
            2,
            2020,
            7,
            None,
            None,
            1020,
            2044,
            2027,
            0,
            17,
            True,
        ),
        (
            "2020-03-10",
            "RU000A1 USD",
            2,
            40.4,
            0.125,
            None,
            None,
            12.75,
            25.55,
            40.525,
            0,
            -14.975,
            True,
        ),
    ]
    daily_rows = rows(example.drop(*SERIES_KEY))
    assert len(daily_rows) == 9 * 4
    assert_same_rows(
        [
            row
            for row in daily_rows
            if (str(row[0]), row[1]) in {expected_row[:2] for expected_row in expected}
        ],
        expected,
    )


def test_current_holdings(example):
    current_df = reports.build_current_report(example).drop(
        "account_id", "original_currency", "quantity", "current_value", "total"
    )
    assert_same_rows(
        current_df,
        [
            ("AAA", "USD", 39 / 102, 90 / 115.55, 18, 0.25, -10, -0.1, None, None),
            (
                "AAA",
                "RUB",
                4740 / 5100,
                7200 / 9244,
                1440,
                0.25,
                2200,
                0.44,
                None,
                None,
            ),
            (
                "RU000A1",
                "RUB",
                17 / 2027,
                2044 / 9244,
                4,
                4 / 2040,
                16,
                16 / 2028,
                None,
                None,
            ),
            (
                "RU000A1",
                "USD",
                -14.975 / 40.525,
                25.55 / 115.55,
                0.05,
                4 / 2040,
                -15.01,
                -15.01 / 40.56,
                None,
                None,
            ),
        ],
    )


def test_weekly_report_uses_last_daily_row_of_each_week(example):
    weekly_df = reports.portfolio_weekly(example)
    assert_same_rows(
        weekly_df.drop("wdate"),
        example.filter("value_date in ('2020-03-08', '2020-03-10')").drop("visible"),
    )
    assert_same_rows(
        weekly_df.select("wdate").distinct(), [("2020-03-02",), ("2020-03-09",)]
    )


def test_reports_are_sorted_by_date_descending_then_ticker(example):
    for sorted_df, ticker_column in [
        (reports.sort_daily_report(example), "ticker"),
        (reports.sort_weekly_report(reports.portfolio_weekly(example)), "ticker_full"),
    ]:
        sort_keys = [
            (-row["value_date"].toordinal(), row[ticker_column])
            for row in sorted_df.collect()
        ]
        assert sort_keys == sorted(sort_keys)


def test_reporting_series_for_single_multiple_and_null_currencies(spark):
    currencies_by_ticker = {
        "R": ["RUB"],
        "E": ["EUR"],
        "BOTH": ["USD", "RUB", None],
        "NONE": [None],
        "MONEY": ["RUB"],
        None: ["RUB"],
    }
    trades_df = table(
        spark,
        "trades",
        [
            {"ticker": ticker, "currency": currency}
            for ticker, currencies in currencies_by_ticker.items()
            for currency in currencies
        ],
    )
    expected = {
        "R": [("RUB", "RUB"), ("RUB", "USD")],
        "E": [("EUR", "EUR"), ("EUR", "RUB"), ("EUR", "USD")],
        "BOTH": [("RUB", "RUB"), ("USD", "RUB"), ("RUB", "USD")],
        "NONE": [(None, None)],
    }
    assert_same_rows(
        positions.build_reporting_series(trades_df).select(*SERIES_KEY),
        [
            (1, ticker, *pair)
            for ticker, currency_pairs in expected.items()
            for pair in currency_pairs
        ],
    )


@pytest.fixture(scope="module")
def awkward(spark):
    """Return daily performance through 31 March for closed, short, open and EUR-denominated positions."""
    trades_df = make_trades_df(
        spark,
        ("2020-02-28", "CLOSED", "BUY", "S", 10, 5, 0, "RUB"),
        ("2020-03-03", "CLOSED", "SELL", "S", 10, 5, 0, "RUB"),
        ("2020-03-18", "MONEY", "BUY", "D", 1, 1, 0, "RUB", "CLOSED"),
        ("2020-02-28", "SHORT", "SELL", "S", 10, 10, 0, "RUB"),
        ("2020-02-28", "OPEN", "BUY", "S", 10, 10, None, "RUB"),
        ("2020-04-01", "OPEN", "BUY", "S", 10, 99, 0, "RUB"),
        (None, "OPEN", "BUY", "S", 10, 99, 0, "RUB"),
        ("2020-02-28", "EURO", "BUY", "S", 10, 1, 0, "EUR"),
    )
    flat_closes = {"2020-02-28": 10}
    prices_df = make_prices_df(
        spark,
        CLOSED=flat_closes,
        SHORT=flat_closes,
        EURO=flat_closes,
        OPEN={"2020-02-28": 10, "2020-02-29": 20, "2020-03-01": 30},
    )
    performance_df = portfolio_performance(
        trades_df, prices_df, table(spark, "bond_payments"), date(2020, 3, 31)
    )
    return spark.createDataFrame(
        performance_df.filter("original_currency = currency").toArrow()
    )


def test_closed_position_is_visible_only_on_days_and_weeks_with_trades(awkward):
    closed_df = awkward.filter("ticker = 'CLOSED' and value_date >= '2020-03-02'")
    assert [day.day for (day,) in rows(closed_df.filter("visible"), "value_date")] == [
        2,
        3,
        18,
    ]
    assert_same_rows(
        reports.portfolio_weekly(closed_df).select("value_date", "quantity"),
        [("2020-03-08", 0), ("2020-03-22", 0)],
    )


def test_portfolio_share_includes_shorts_and_lookback_clamps_to_month_end(awkward):
    current_df = reports.sort_current_report(reports.build_current_report(awkward))
    actual = [
        tuple(row)
        for row in current_df.select(
            "ticker", "share", "total", "total_p", "diff_1_month"
        ).collect()
    ]
    assert actual == [("EURO", None, 0, 0, 0), ("OPEN", 300 / 200, None, 0, 100)]


def test_returns_exclude_purchase_cash_flows(spark):
    trades_df = make_trades_df(
        spark,
        ("2020-03-07", "A", "BUY", "S", 10, 1, 0, "RUB"),
        ("2020-03-08", "A", "BUY", "S", 10, 99, 0, "RUB"),
    )
    prices_df = make_prices_df(
        spark, A={"2020-03-07": 10, "2020-03-09": 12, "2020-03-10": 9}
    )
    spans_df = build_quoted_spans(
        trades_df, prices_df, table(spark, "bond_payments"), TODAY
    )
    returns_df = returns.portfolio_returns(compute_day_over_day(spans_df), ["RUB"])
    assert_same_rows(
        returns_df.drop("account_id", "currency"),
        [
            ("2020-03-07", 0, 1, 0),
            ("2020-03-08", 0, 1, 0),
            ("2020-03-09", 0.2, 1.2, 0),
            ("2020-03-10", -0.25, 0.9, -0.25),
        ],
    )


@pytest.fixture(scope="module")
def odd_inputs(spark):
    """Return inputs with null keys, duplicate rows, a null close, and USD rates that start late and end early."""
    trades_df = make_trades_df(
        spark,
        ("2019-12-20", "A", "BUY", "S", 10, 5, 1, "USD"),
        ("2020-01-31", "A", "BUY", "S", 11, 5, 1, "USD"),
        ("2020-02-01", "A", "SELL", "S", 12, 2, 1, "USD"),
        ("2020-02-04", "MONEY", "BUY", "D", 3, 1, 0, "USD", "A"),
        ("2020-01-14", "GONE", "BUY", "S", 10, 1, 0, "RUB"),
        ("2020-01-30", "GONE", "SELL", "S", 10, 1, 0, "RUB"),
        ("2020-02-12", "GONE", "SELL", "S", 10, 1, 0, "RUB"),
        ("2020-03-09", "GONE", None, None, None, None, None, None),
        ("2020-02-16", "BLANK", "BUY", "S", 10, None, 0, None),
        (None, "UNDATED", "BUY", "S", 10, 1, 0, "RUB"),
        ("2020-02-20", None, "BUY", "S", 10, 1, 0, "RUB"),
    )
    null_account_df = make_trades_df(
        spark, ("2020-02-27", "A", "BUY", "S", 10, 1, 0, "USD"), account_id=None
    )
    prices_df = make_prices_df(
        spark,
        USD000UTSTOM={
            "2020-01-15": 50,
            "2020-01-31": 60,
            "2020-02-01": 70,
            "2020-02-04": 75,
            "2020-02-06": 80,
        },
        A={
            "2019-12-01": 9,
            "2020-01-28": 10,
            "2020-01-31": 11,
            "2020-02-11": 12,
            "2020-02-13": None,
        }
        | {"2020-02-23": 13, "2020-02-24": 14, "2020-03-09": 15, "2020-03-11": 99},
        GONE={"2020-01-14": 10, "2020-01-20": 12},
    )
    schedule = [
        {"payment_date": day} for day in ("2020-01-10", "2020-02-09", "2020-04-01")
    ]
    payments_df = table(
        spark, "bond_payments", schedule, bond="A", nominal=100, period_percent=3
    )
    return (
        trades_df.union(trades_df).union(null_account_df),
        prices_df.union(prices_df),
        payments_df,
    )


def test_opening_total_equals_previous_day_closing_total(odd_inputs):
    totals = rows(
        portfolio_performance(*odd_inputs, TODAY), *SERIES_KEY, "value_date", "total"
    )
    daily_totals = {row[:-1]: row[-1] for row in totals}
    expected = [
        (*key, day, daily_totals.get((*key, day - timedelta(days=1))), total)
        for (*key, day), total in daily_totals.items()
    ]
    day_over_day_df = compute_day_over_day(build_quoted_spans(*odd_inputs, TODAY))
    assert_same_rows(
        day_over_day_df.selectExpr(
            *SERIES_KEY, "value_date", "opening.total as eve", "closing.total"
        ),
        expected,
    )
    portfolio_days = {
        (account, currency, day)
        for account, _, _, currency, day in daily_totals
        if currency
    }
    assert_same_rows(
        rows(
            returns.portfolio_returns(day_over_day_df),
            "account_id",
            "currency",
            "value_date",
        ),
        [*portfolio_days],
    )
    assert (
        rows(
            returns.portfolio_returns(
                compute_day_over_day(build_quoted_spans(*odd_inputs, date(2019, 1, 1)))
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "today",
    [TODAY, date(2020, 2, 23), date(2019, 1, 1)],
    ids=["Tuesday", "Sunday", "no rows"],
)
def test_weekly_performance_matches_report_built_from_daily_rows(odd_inputs, today):
    weekly_df = compute_weekly_performance(
        build_quoted_spans(*odd_inputs, today, weekly=True), today
    )
    assert_same_rows(
        weekly_df, reports.portfolio_weekly(portfolio_performance(*odd_inputs, today))
    )


def test_money_weighted_return_matches_reference_bisection_on_sample_data(
    spark, medium_data
):
    today = date(2024, 12, 31)
    closing_rows = run_sql(
        medium_data, load_reference_sql("value_lookbacks")
    ).to_pylist()
    cash_flows = defaultdict(lambda: defaultdict(float))
    valued_series = set()
    for row in closing_rows:
        if row["total"] is not None and row["currency"] in ("RUB", "USD"):
            valued_series.add(tuple(row[name] for name in SERIES_KEY))
            cash_flows[row["account_id"], row["currency"]][0] += row["current_value"]
    for row in run_sql(medium_data, load_reference_sql("trade_effects")).to_pylist():
        if (
            tuple(row[name] for name in SERIES_KEY) in valued_series
            and row["trade_date"] <= today
        ):
            proceeds, dividends, cost, fees = (
                row[name] or 0 for name in ("got", "divs", "spent", "fees")
            )
            cash_flows[row["account_id"], row["currency"]][
                (today - row["trade_date"]).days
            ] += (proceeds + dividends - cost - fees)

    def solve_irr(flows_by_age):
        def future_value(rate):
            return sum(
                flow * (1 + rate) ** (age / 365) for age, flow in flows_by_age.items()
            )

        low, high = -0.99, 10.0
        if future_value(low) * future_value(high) >= 0:
            return None
        while high - low > 1e-12:
            mid = (low + high) / 2
            low, high = (
                (mid, high) if future_value(low) * future_value(mid) > 0 else (low, mid)
            )
        return low

    expected = [
        (*key, sum(flows_by_age.values()), solve_irr(flows_by_age))
        for key, flows_by_age in cash_flows.items()
    ]
    assert_same_rows(queries.money_weighted_return(spark, medium_data), expected)


def test_cash_balances_are_exact_to_six_decimal_places(spark):
    rng = Random(5)

    def random_decimal(digits):
        return Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-6)

    bonds = [
        (random_decimal(9), random_decimal(10), random_decimal(10), random_decimal(7))
        for _ in range(3000)
    ]
    bonds.append((Decimal("0.000001"), Decimal(50), Decimal(1), Decimal(-1)))
    purchases = [
        dict(
            zip(
                ("account_id", "price", "nominal", "quantity", "fee"),
                (account_id, *bond),
            )
        )
        for account_id, bond in enumerate(bonds)
    ]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (account_id, None, round(-price * nominal * quantity / 100 - fee, 6))
            for account_id, (price, nominal, quantity, fee) in enumerate(bonds)
        ]
    assert_same_rows(
        cash.cash_balances(
            table(spark, "trades", purchases, operation="BUY", trade_type="B")
        ),
        expected,
    )


def generate_random_trades(count):
    rng = Random(6)
    trades = [
        {
            "id": trade_id,
            "ticker": rng.choice("AAAAB"),
            "trade_date": date(2020, 1, 1) + timedelta(rng.randrange(30)),
            "operation": rng.choice(["BUY", "SELL"]),
            "quantity": Decimal(rng.choice(["0.5", "1", "2", "3", "7"])),
            "price": rng.randint(5, 15),
            "fee": rng.choice([None, 0, 1]),
        }
        for trade_id in range(count)
    ]
    return sorted(trades, key=lambda trade: (trade["trade_date"], trade["id"]))


def make_trades_df_with_noise(spark, trades):
    ineligible_overrides = [
        {"quantity": 0},
        {"price": None},
        {"trade_date": None},
        {"operation": "buy"},
        {"ticker": "MONEY"},
        {"trade_type": "B"},
    ]
    ineligible_trades = [
        trades[0] | overrides | {"id": -index}
        for index, overrides in enumerate(ineligible_overrides, 1)
    ]
    return table(
        spark, "trades", trades + ineligible_trades, trade_type="S", currency="RUB"
    )


@pytest.mark.usefixtures("any_group_size")
def test_fifo_gains_match_queue_based_reference(spark):
    trades = generate_random_trades(250)
    queues = defaultdict(deque)
    expected = []
    for trade in trades:
        queues[trade["ticker"], trade["operation"]].append(
            trade | {"left": trade["quantity"]}
        )
        purchases = queues[trade["ticker"], "BUY"]
        sales = queues[trade["ticker"], "SELL"]
        while purchases and sales:
            purchase, sale = purchases[0], sales[0]
            matched_quantity = min(purchase["left"], sale["left"])
            cost = matched_quantity * (
                purchase["price"] + (purchase["fee"] or 0) / purchase["quantity"]
            )
            proceeds = matched_quantity * (
                sale["price"] - (sale["fee"] or 0) / sale["quantity"]
            )
            holding_days = (sale["trade_date"] - purchase["trade_date"]).days
            expected.append(
                (
                    sale["id"],
                    purchase["id"],
                    matched_quantity,
                    cost,
                    proceeds,
                    proceeds - cost,
                    holding_days,
                )
            )
            for queue in (purchases, sales):
                queue[0]["left"] -= matched_quantity
                if not queue[0]["left"]:
                    queue.popleft()
    assert_same_rows(
        lots.fifo_realized_gains(make_trades_df_with_noise(spark, trades)).drop(
            *lots.HOLDING_KEY
        ),
        expected,
    )


@pytest.mark.usefixtures("any_group_size")
def test_average_cost_matches_iterative_reference(spark):
    trades = generate_random_trades(250)
    state_by_ticker = defaultdict(lambda: (0, 0))
    expected = []
    for trade in trades:
        (position, cost), fee, gain = (
            state_by_ticker[trade["ticker"]],
            trade["fee"] or 0,
            None,
        )
        if trade["operation"] == "BUY":
            position = position + trade["quantity"]
            cost = cost + trade["price"] * trade["quantity"] + fee
        else:
            sold_quantity = min(position, trade["quantity"])
            sold_cost = cost * sold_quantity / position if position else 0
            position = position - sold_quantity
            cost = cost - sold_cost
            gain = sold_quantity * trade["price"] - sold_cost - fee
        state_by_ticker[trade["ticker"]] = position, cost
        expected.append(
            (
                trade["id"],
                trade["trade_date"],
                position,
                cost / position if position else None,
                gain,
            )
        )
    assert_same_rows(
        lots.compute_average_cost_positions(
            make_trades_df_with_noise(spark, trades)
        ).drop(*lots.HOLDING_KEY),
        expected,
    )


def test_coupons_use_quantity_held_on_day_before_payment(spark):
    trades_df = make_trades_df(
        spark,
        ("2020-01-01", "B", "BUY", "B", 100, 10),
        ("2020-03-01", "B", "SELL", "B", 100, 4),
        ("2020-02-08", "MONEY", "BUY", "D", 101, 1, 0, "RUB", "B"),
        ("2020-03-01", "B", "BUY", "D", 98.99, 1, 0, "RUB", "B"),
        ("2020-04-09", "B", "BUY", "D", 60, 1),
    )
    schedule = [{"payment_date": f"2020-0{month}-01"} for month in range(1, 7)]
    payments_df = table(
        spark, "bond_payments", schedule * 2, bond="B", nominal=1000, period_percent=1
    )
    today = date(2020, 4, 30)
    assert_same_rows(
        coupons.coupon_reconciliation(trades_df, payments_df, today).drop(
            *coupons.BOND_HOLDING_KEY
        ),
        [
            ("2020-02-01", 10, 100, 101, "matched"),
            ("2020-03-01", 10, 100, 98.99, "different"),
            ("2020-04-01", 6, 60, None, "missing"),
        ],
    )
    assert_same_rows(
        coupons.build_coupon_calendar(trades_df, payments_df, today).drop(
            *coupons.BOND_HOLDING_KEY
        ),
        [("2020-05-01", 6, 60, 60), ("2020-06-01", 6, 60, 120)],
    )


def test_trade_price_check_treats_daily_range_as_inclusive(spark):
    prices = ["100.07", "100.069999", "101.13", "101.130001"]
    trades_df = make_trades_df(
        spark,
        *(("2020-03-02", "B", "BUY", "B", price) for price in prices),
        ("2020-03-03", "B", "BUY", "B", 100),
    )
    candles_df = table(
        spark,
        "prices",
        [{"l": "1000.7"}, {"h": "1011.3"}],
        ticker="B",
        candle_time="2020-03-02 07:00",
    )
    assert rows(check_trade_prices(trades_df, candles_df), "id", "problem") == [
        (2, "below"),
        (4, "above"),
        (5, "no_range"),
    ]
