"""Entry points for the grocery reports. Each reads its input tables from the warehouse at `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.bank.queries import bank_outcome
from ledgerloom.bank.rules import DEFAULT_RULES, BankRules
from ledgerloom.conventions import DEFAULT_TODAY
from ledgerloom.grocery import habits, identity, prices, spending
from ledgerloom.storage import read_tables


def grocery_category_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly grocery spending per curated product category."""
    return spending.grocery_category_spending(
        *read_tables(spark, data_dir, "receipt_lines", "product_mapping")
    )


def receipt_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each grocery order to the card transaction that paid for it."""
    return spending.match_receipts_to_payments(
        *read_tables(spark, data_dir, "receipt_lines", "bank_operations")
    )


def itemized_spending(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly spending per category, with each grocery payment split by the products on its receipt."""
    lines_df, mapping_df = read_tables(
        spark, data_dir, "receipt_lines", "product_mapping"
    )
    return spending.itemized_spending(
        bank_outcome(spark, data_dir, rules), lines_df, mapping_df
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's shelf price history as validity intervals (SCD Type 2)."""
    return prices.build_price_history(*read_tables(spark, data_dir, "receipt_lines"))


def grocery_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chained monthly index of prices paid per product category."""
    return prices.grocery_price_index(
        *read_tables(spark, data_dir, "receipt_lines", "product_mapping")
    )


def repurchase_intervals(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the repurchase interval and due status of each household's regularly bought products."""
    return habits.compute_repurchase_intervals(
        *read_tables(spark, data_dir, "receipt_lines"), today
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets: product sets that appear in at least ten orders."""
    return habits.find_frequent_itemsets(*read_tables(spark, data_dir, "receipt_lines"))


def next_basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ten product recommendations per household against its held-out latest shopping day."""
    return habits.backtest_next_basket(*read_tables(spark, data_dir, "receipt_lines"))


def shopping_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products for each household's next order, using the full receipt history."""
    return habits.predict_next_basket(*read_tables(spark, data_dir, "receipt_lines"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the product ids that refer to the same product across name, id and article number changes."""
    return identity.resolve_product_identities(
        *read_tables(spark, data_dir, "receipt_lines")
    )
