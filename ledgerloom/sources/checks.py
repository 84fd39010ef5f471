"""Data quality checks on incoming data from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import find_key_violations, union_all
from ledgerloom.schemas import MERCHANT_KEY
from ledgerloom.sources.trade_exports import extract_rejected_ids, parse_exports


def find_incoming_key_violations(
    exports_df: DataFrame, operations_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Report, per account, rows that would violate the primary key of `trades` or of either mapping table.

    Merchants and products can repeat in the fact tables, so only null keys count as violations there.
    """
    checks = {
        "trades": (extract_rejected_ids(parse_exports(exports_df)), ["id"]),
        "bank_mapping": (
            operations_df.filter(F.col("description").isNull()),
            MERCHANT_KEY,
        ),
        "product_mapping": (
            lines_df.filter(F.col("product_name").isNull()),
            ["product_name"],
        ),
    }
    return union_all(
        find_key_violations(df, keys, within=["account_id"]).select(
            F.lit(table).alias("table_name"),
            "account_id",
            "problem",
            F.col(keys[0]).cast("string").alias("key_text"),
            "row_count",
        )
        for table, (df, keys) in checks.items()
    )
