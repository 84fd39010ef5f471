from collections import Counter, defaultdict
from datetime import date

from ledgerloom.catalog import load_reference_sql
from ledgerloom.grocery import habits, identity, prices, queries, spending
from tests.helpers import assert_same_rows, rows, run_sql, table


def make_receipt_lines_df(spark, columns, *lines, **defaults):
    return table(
        spark,
        "receipt_lines",
        [dict(zip(columns, line)) for line in lines],
        **{"order_id": "A", **defaults}
    )


def test_order_matches_nearest_payment_with_earliest_as_tiebreaker(spark):
    lines_df = make_receipt_lines_df(
        spark,
        ("order_id", "total"),
        ("A", 5),
        ("A", 5),
        ("A", None),
        ("B", 10),
        ("C", None),
        order_date="2020-03-10",
    )
    times = [
        "2020-03-06 23:59",
        "2020-03-07 00:00",
        "2020-03-09 20:00",
        "2020-03-09 21:00",
        "2020-03-11 01:00",
        None,
    ]
    payments = [
        {"operation_time": time, "payment_amount": amount}
        for time in times
        for amount in (-10, None)
    ]
    operations_df = table(
        spark,
        "bank_operations",
        payments,
        description="Shop",
        status="OK",
        payment_currency="RUB",
    )
    assert_same_rows(
        spending.match_receipts_to_payments(lines_df, operations_df, "Shop").select(
            "order_id", "candidate_count", "payment_time"
        ),
        [
            ("A", 4, "2020-03-09 20:00:00"),
            ("B", 4, "2020-03-09 20:00:00"),
            ("C", 0, None),
        ],
    )


def test_reverting_to_previous_price_starts_new_period(spark):
    paid_prices = [
        ("2020-03-01", 10),
        ("2020-03-01", 8),
        ("2020-03-05", 10),
        ("2020-03-06", 0),
        ("2020-03-07", 20),
        ("2020-03-09", 10),
    ]
    assert_same_rows(
        prices.build_price_history(
            make_receipt_lines_df(
                spark, ("order_date", "price"), *paid_prices, product_id=1
            )
        ).drop("product_id"),
        [
            ("2020-03-01", "2020-03-07", 10, 2, None),
            ("2020-03-07", "2020-03-09", 20, 1, 1),
            ("2020-03-09", None, 10, 1, -0.5),
        ],
    )


def test_median_repurchase_interval_averages_middle_values_for_even_count(spark):
    lines_df = make_receipt_lines_df(
        spark,
        ["order_date"],
        *[["2020-03-01"]] * 2,
        ["2020-03-03"],
        ["2020-03-08"],
        product_id=1
    )
    assert_same_rows(
        habits.compute_repurchase_intervals(lines_df, date(2020, 3, 12)),
        [(1, 1, 3, "2020-03-08", 3.5, "2020-03-12", True)],
    )


def test_products_are_linked_only_by_name_or_valid_article_number(spark):
    product_records = [
        (1, "a", 10),
        (2, "b", 10),
        (2, "c", 0),
        (3, "c", None),
        (4, None, 0),
        (5, None, None),
        (6, "10", 0),
        (None, "a", 7),
        (7, "x", 7),
    ]
    groups_df = identity.resolve_product_identities(
        make_receipt_lines_df(
            spark, ("product_id", "product_name", "article"), *product_records
        )
    )
    assert rows(groups_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]


def test_suggestions_outperform_best_seller_baseline_on_held_out_orders(
    spark, large_data
):
    history = defaultdict(set)
    held_out = defaultdict(set)
    for account, product, is_latest in rows(
        run_sql(large_data, load_reference_sql("held_out_purchases"))
    ):
        (held_out if is_latest else history)[account].add(product)
    best_sellers = {
        product
        for product, _ in Counter(
            product for products in history.values() for product in products
        ).most_common(10)
    }

    suggestions = rows(queries.next_basket_suggestions(spark, large_data))
    assert sorted(row[:2] for row in suggestions) == [
        (account, rank) for account in sorted(history) for rank in range(1, 11)
    ]
    assert len({(account, product) for account, _, product, _ in suggestions}) == len(
        suggestions
    )
    assert all(
        is_hit == (product in held_out[account])
        for account, _, product, is_hit in suggestions
    )
    assert sum(row[3] for row in suggestions) > 1.2 * sum(
        len(best_sellers & held_out[account]) for account in history
    )


def test_only_backtest_holds_out_latest_order(spark):
    purchases = [
        (1, "2020-03-01", 1),
        (1, "2020-03-02", 2),
        (1, "2020-03-03", 1),
        (1, "2020-03-03", 3),
        (2, "2020-03-01", 4),
    ]
    lines_df = make_receipt_lines_df(
        spark, ("account_id", "order_date", "product_id"), *purchases
    )
    assert rows(habits.backtest_next_basket(lines_df)) == [
        (1, 1, 2, False),
        (1, 2, 1, True),
    ]
    assert [
        product for _, _, product in rows(habits.predict_next_basket(lines_df))
    ] == [1, 3, 2, 4, 4, 1, 2, 3]
