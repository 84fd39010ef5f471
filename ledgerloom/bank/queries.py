"""Named bank queries. Each reads its input tables from the warehouse at `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.bank import (
    budget,
    cards,
    forecast,
    patterns,
    reports,
    segments,
    yardsticks,
)
from ledgerloom.bank.rules import DEFAULT_RULES, BankRules
from ledgerloom.conventions import DEFAULT_TODAY, DEFAULT_YEAR
from ledgerloom.market.fx import CurrencyConverter
from ledgerloom.storage import read_tables


def bank_outcome(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return the spending report: all labelled debits that pass the reporting rules."""
    return reports.bank_outcome(
        *read_tables(spark, data_dir, "bank_operations", "bank_mapping"), rules
    )


def bank_income(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return the income report: all labelled credits that pass the reporting rules."""
    return reports.build_income_report(
        *read_tables(spark, data_dir, "bank_operations", "bank_mapping"), rules
    )


def bank_categorize(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return every card operation with its labels and its target report or exclusion reason."""
    return reports.categorize_operations(
        *read_tables(spark, data_dir, "bank_operations", "bank_mapping"), rules
    )


def bank_exclusions(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return the card operations that match no spending exclusion rule."""
    return reports.apply_exclusions(
        *read_tables(spark, data_dir, "bank_operations"), rules
    )


def monthly_spending_rollup(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly spending per curated category, with group subtotals and a total."""
    return budget.monthly_spending_rollup(bank_outcome(spark, data_dir, rules))


def top_merchants(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten merchants by spending per account and currency."""
    return budget.top_merchants(bank_outcome(spark, data_dir, rules))


def monthly_budget(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly income, spending and savings in roubles."""
    operations, mapping, prices = read_tables(
        spark, data_dir, "bank_operations", "bank_mapping", "prices"
    )
    return budget.compute_monthly_budget(
        reports.build_income_and_spending_report(operations, mapping, rules),
        CurrencyConverter.from_prices(prices),
    )


def card_fx_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly markup over the market rate on cross-currency payments."""
    operations, prices = read_tables(spark, data_dir, "bank_operations", "prices")
    return cards.card_fx_markup(operations, CurrencyConverter.from_prices(prices))


def cashback_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rewards per card and bank category, flagging the best card for each category."""
    return cards.compute_cashback_yield(
        *read_tables(spark, data_dir, "bank_operations")
    )


def recurring_payments(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return fixed monthly charges and their next due dates."""
    return patterns.detect_recurring_payments(
        *read_tables(spark, data_dir, "bank_operations"), today
    )


def own_transfer_pairs(
    spark: SparkSession, data_dir: str, rules: BankRules = DEFAULT_RULES
) -> DataFrame:
    """Return the paired legs of transfers between own accounts, plus any unmatched legs."""
    operations, mapping = read_tables(
        spark, data_dir, "bank_operations", "bank_mapping"
    )
    return patterns.match_own_transfers(operations, mapping, rules.own_transfer_group)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits that refund an earlier purchase."""
    return patterns.refund_matching(*read_tables(spark, data_dir, "bank_operations"))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate charges: the same card, merchant and amount within ten minutes."""
    return patterns.duplicate_charges(*read_tables(spark, data_dir, "bank_operations"))


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments far above the account's trailing mean in the same category."""
    return patterns.detect_unusual_payments(
        *read_tables(spark, data_dir, "bank_operations")
    )


def spending_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment amount percentiles per category, currency and month, across all accounts."""
    return yardsticks.compute_spending_quantiles(
        *read_tables(spark, data_dir, "bank_operations")
    )


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of accounts and merchants per bank category."""
    return yardsticks.estimate_category_reach(
        *read_tables(spark, data_dir, "bank_operations")
    )


def heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants that account for at least 0.1% of the operations with a description."""
    return yardsticks.heavy_merchants(*read_tables(spark, data_dir, "bank_operations"))


def spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by spending mix."""
    return segments.cluster_accounts_by_spending(
        *read_tables(spark, data_dir, "bank_operations")
    )


def spending_forecast(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Forecast next January's spending per account and category, with a backtest on December."""
    predictions = forecast.forecast_spending(
        *read_tables(spark, data_dir, "bank_operations"), date(year, 12, 31)
    )
    return predictions.withColumnsRenamed(
        {
            "actual": "december_actual",
            "test_forecast": "december_forecast",
            "next_forecast": "january_forecast",
        }
    )
