"""Build the income and spending reports by joining card operations to their curated labels.

The mapping table grows with the data, so there is no broadcast hint. Spark broadcasts it automatically
while it is small; beyond that, adaptive query execution splits partitions skewed by hot merchant keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.bank.rules import BankRules, is_settled
from ledgerloom.operators.rows import null_safe_join
from ledgerloom.schemas import MERCHANT_KEY

LABEL_COLUMNS = ["custom_category", "custom_category_group"]


def categorize_operations(
    operations: DataFrame, mapping: DataFrame, rules: BankRules
) -> DataFrame:
    """Return every operation with its labels and a `verdict` giving its target report or exclusion reason."""
    amount = F.col("payment_amount")
    category_group = F.col("custom_category_group")
    verdict = (
        F.when(amount.isNull(), "no_amount")
        .when(~is_settled(), "failed")
        .when(rules.is_excluded_card(), "excluded_card")
        .when(category_group.isNull(), "unlabelled")
        .when(category_group == rules.own_transfer_group, "own_transfer")
        .when(amount >= 0, "income")
        .when(rules.is_excluded_spending(), "excluded_by_rule")
        .otherwise("outcome")
    )
    return operations.join(mapping, MERCHANT_KEY, "left").select(
        *operations.columns, *LABEL_COLUMNS, verdict.alias("verdict")
    )


def filter_reportable_operations(operations: DataFrame, rules: BankRules) -> DataFrame:
    """Return settled operations that have an amount and a description and are not on an excluded card."""
    has_required_fields = (
        F.col("payment_amount").isNotNull() & F.col("description").isNotNull()
    )
    return operations.filter(
        has_required_fields & is_settled() & ~rules.is_excluded_card()
    )


def apply_exclusions(operations: DataFrame, rules: BankRules) -> DataFrame:
    """Filter out operations that match any spending exclusion rule."""
    return operations.filter(~rules.is_excluded_spending())


def _join_labels(
    operations: DataFrame, mapping: DataFrame, rules: BankRules
) -> DataFrame:
    reportable_mapping = mapping.filter(
        F.col("custom_category_group") != rules.own_transfer_group
    )
    return null_safe_join(
        filter_reportable_operations(operations, rules),
        reportable_mapping.select(*MERCHANT_KEY, *LABEL_COLUMNS),
        MERCHANT_KEY,
    )


def bank_outcome(
    operations: DataFrame, mapping: DataFrame, rules: BankRules
) -> DataFrame:
    """Return labelled debits, omitting failed operations, own transfers, excluded cards and excluded spending."""
    return _join_labels(
        apply_exclusions(operations.filter(F.col("payment_amount") < 0), rules),
        mapping,
        rules,
    )


def build_income_report(
    operations: DataFrame, mapping: DataFrame, rules: BankRules
) -> DataFrame:
    """Return labelled credits (including zero amounts), omitting failed operations, own transfers and excluded cards."""
    return _join_labels(operations.filter(F.col("payment_amount") >= 0), mapping, rules)


def build_income_and_spending_report(
    operations: DataFrame, mapping: DataFrame, rules: BankRules
) -> DataFrame:
    """Return the union of the income and spending reports, computed in a single scan."""
    return _join_labels(
        operations.filter(
            (F.col("payment_amount") >= 0) | ~rules.is_excluded_spending()
        ),
        mapping,
        rules,
    )
