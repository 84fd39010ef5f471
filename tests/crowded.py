"""Synthetic tables with low-cardinality values, so that ties, duplicates and boundary cases are common."""

from datetime import date, timedelta
from itertools import product
from random import Random

from ledgerloom.conventions import GROCERY_MERCHANT, OWN_TRANSFER_GROUP
from tests.helpers import make_arrow_table

CATEGORIES = ["Еда", "Еда", "Еда", "Наличные", "Вклад", "Переводы/иб"]
DESCRIPTIONS = [GROCERY_MERCHANT] * 3 + ["Перевод себе", "перевод  СЕБЕ ", "", "д'Ор"]
CURRENCIES = ["RUB"] * 4 + ["USD"] * 2 + ["EUR", "usd"]
TICKERS = ["AAA", "AAA", "BBB", "RU000A1", "RU000A2", "USD000UTSTOM"]
PRODUCTS = ["хлеб", "Хлеб", "сыр", "чай", "", "😀"]
TIMES_OF_DAY = [
    "00:00:00",
    "00:10:00",
    "00:20:00",
    "00:20:01",
    "07:00:00",
    "23:59:59",
    "23:59:59.5",
]

SPRING_DATES = [date(2024, 2, 28) + timedelta(day) for day in range(9)]
MONTH_ENDS = [date(2024, month, 1) - timedelta(1) for month in range(4, 13)]
WINTER_DATES = [date(2024, 11, 1) + timedelta(day) for day in range(66)]

# Included for every seed: own-account transfers, and an unlabeled entry that can inherit from a spelling variant.
FIXED_MAPPING_ENTRIES = [
    {
        "category": "Переводы",
        "description": GROCERY_MERCHANT,
        "custom_category_group": OWN_TRANSFER_GROUP,
    },
    {
        "category": "Переводы",
        "description": "",
        "custom_category_group": OWN_TRANSFER_GROUP,
    },
    {
        "category": "-",
        "description": "а б",
        "approved": True,
        "custom_category": "x",
        "custom_category_group": "g",
    },
    {"category": "-", "description": "А\nБ"},
]

# Included for every seed: a payment schedule with known future coupons.
ACTIVE_BOND = {"nominal": 10, "period_percent": 5}
ACTIVE_BOND_DATES = [date(2024, 12, 1), date(2025, 6, 1), date(2025, 12, 1)]


def generate_dense_tables(seed):
    rng = Random(seed)

    def sample_records(count, **choices):
        return [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]

    def make_timestamps(days):
        return [
            f"{day} {time_of_day}" for day, time_of_day in product(days, TIMES_OF_DAY)
        ]

    def sample_labeled_entries(keys, **labels):
        return [
            key | sample_records(1, **labels)[0] for key in keys if rng.random() < 0.85
        ]

    amounts = [-10] * 8 + [10] * 3 + [0, "-0.000001", -20, -500]
    merchants = [
        {"category": a, "description": b}
        for a, b in sorted(set(product(CATEGORIES, DESCRIPTIONS)))
    ]
    random_entries = sample_labeled_entries(
        merchants,
        approved=[True, True, False],
        custom_category=["x", "y", None, None],
        custom_category_group=["g", "h", OWN_TRANSFER_GROUP, None, None],
    )
    tables = {
        "bank_operations": sample_records(
            6000,
            account_id=[1] * 6 + [2, 3],
            operation_time=make_timestamps(SPRING_DATES + MONTH_ENDS * 2),
            card=["*0001"] * 4 + ["*0002", "*0003"],
            status=["OK"] * 3 + ["FAILED"],
            operation_amount=amounts,
            operation_currency=CURRENCIES,
            payment_amount=amounts,
            payment_currency=CURRENCIES,
            cashback=[0, 1],
            bonuses=[0, 0, "0.1"],
            category=[*CATEGORIES, "Переводы"],
            description=DESCRIPTIONS,
        ),
        "bank_mapping": [*random_entries, *FIXED_MAPPING_ENTRIES],
        "trades": sample_records(
            900,
            account_id=[1] * 20 + list(range(2, 40)),
            trade_date=WINTER_DATES[::3] + WINTER_DATES[-8:],
            ticker=[*TICKERS, "MONEY", "MONEY"],
            asset=[*TICKERS, "MONEY", None, None],
            operation=["BUY"] * 4 + ["SELL"] * 3 + ["buy"],
            trade_type=["S"] * 4 + ["B", "B", "D", "M", "F", "TAX"],
            price=[10, 11, "99.999999", 0, -1],
            quantity=[1, 1, 2, "0.333333", 0, -1],
            fee=[0, "0.5"],
            nominal=[1000, "0.5"],
            currency=CURRENCIES,
            note=["-"],
        ),
        "prices": sample_records(
            600,
            ticker=[*TICKERS * 5, "RARE"],
            candle_time=make_timestamps(WINTER_DATES[3:]),
            **dict.fromkeys("ochl", [0, 9, 10, 10, 11, "12.345678"]),
            v=[0, 5],
            candle_interval=["day"],
        ),
        "bond_payments": sample_records(
            40,
            bond=["RU000A1", "RU000A2", "RU000A3"],
            payment_date=WINTER_DATES[::5] + [date(2025, 2, 1)],
            nominal=[1000, 1000, 500, None],
            period_percent=[1, "2.5", 0, None],
        ),
        "receipt_lines": sample_records(
            700,
            account_id=[1, 1, 2, 40],
            order_id=[str(number) for number in range(60)],
            order_date=SPRING_DATES[:3] + MONTH_ENDS[::2] + MONTH_ENDS[:2],
            product_name=[*PRODUCTS, "новое"],
            product_id=list(range(7)),
            article=[0, 0, 0, 1],
            price=[0, 10, 10, 12],
            total=[0, 5, 10, -10],
        ),
        "product_mapping": sample_labeled_entries(
            [{"product_name": name} for name in PRODUCTS],
            custom_category=["x", "y", None],
        ),
    }
    tables["bond_payments"] += [
        {"bond": "BBB", "payment_date": day, **ACTIVE_BOND}
        for day in ACTIVE_BOND_DATES * 3
    ]
    tables["prices"] += [
        {"ticker": "BBB", "candle_time": "2024-12-31 23:59:59.9", "c": 10}
    ] * 3
    return {name: make_arrow_table(name, records) for name, records in tables.items()}
