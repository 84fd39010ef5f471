"""Dictionary updates. Jobs only insert entries or fill blank labels; only a curator can change an existing label."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.curation.dictionaries import (
    propagate_merchant_labels,
    new_merchants,
    find_new_products,
)
from ledgerloom.curation.suggestions import (
    bank_label_suggestions,
    product_label_suggestions,
    compute_suggestion_accuracy,
)
from ledgerloom.operators.rows import find_key_violations
from ledgerloom.session import reliable_checkpoint
from ledgerloom.storage import Warehouse

logger = logging.getLogger(__name__)

SUGGESTERS = {
    "bank_mapping": bank_label_suggestions,
    "product_mapping": product_label_suggestions,
}


def extend_bank_mapping(warehouse: Warehouse) -> None:
    """Append an unlabelled entry for each merchant in the stored operations that is missing from the mapping."""
    mapping_table = warehouse.table("bank_mapping").pinned()
    mapping_table.append(
        new_merchants(warehouse.read("bank_operations"), mapping_table.read())
    )


def extend_product_mapping(warehouse: Warehouse) -> DataFrame:
    """Append an unlabelled entry for each new product in the stored receipts, in name order; return the new entries."""
    mapping_table = warehouse.table("product_mapping").pinned()
    new_entries = reliable_checkpoint(
        find_new_products(warehouse.read("receipt_lines"), mapping_table.read())
    )
    mapping_table.append(new_entries.orderBy("product_name"))
    return new_entries


def apply_labels(
    warehouse: Warehouse, dictionary_name: str, entries: DataFrame
) -> None:
    """Upsert a curator's edited entries. Raise `ValueError` if any key is null or duplicated."""
    mapping_table = warehouse.table(dictionary_name)
    violations = find_key_violations(entries, mapping_table.key).take(5)
    if violations:
        raise ValueError(
            f"Entries break the key of {dictionary_name}, for example: {violations}"
        )
    mapping_table.upsert(entries)


def fill_blank_labels(warehouse: Warehouse) -> DataFrame:
    """Copy approved labels to unlabelled entries differing only in case or whitespace; return the merged dictionary."""
    mapping_table = warehouse.table("bank_mapping").pinned()
    merged_df = reliable_checkpoint(
        propagate_merchant_labels(warehouse.read("bank_mapping"))
    )
    mapping_table.upsert(merged_df.filter(F.col("donor_description").isNotNull()))
    return merged_df


def suggest_labels(warehouse: Warehouse, dictionary_name: str) -> DataFrame:
    """Write suggested labels to `<dictionary_name>_suggestions` and holdout accuracy to `<dictionary_name>_accuracy`."""
    suggestions = warehouse.store(
        f"{dictionary_name}_suggestions",
        SUGGESTERS[dictionary_name](warehouse.read(dictionary_name)),
    )
    metrics = warehouse.store(
        f"{dictionary_name}_accuracy", compute_suggestion_accuracy(suggestions)
    ).first()
    logger.info(
        "Suggestions for %s: accuracy %s on %d held-out entries",
        dictionary_name,
        metrics.accuracy,
        metrics.test_count,
    )
    return suggestions
