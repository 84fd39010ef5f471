"""Distributed prefix sums in a seeded random order, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.rows import null_safe_join
from ledgerloom.session import get_parallelism


def with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add a `before` column with the sum of `value` over the preceding rows in the same group.

    Rows are ordered by `sort_cols` (low cardinality), then by `draw` (a uniform 64-bit hash), then by `tiebreak_cols`.
    The high bits of the hash split each group into evenly sized buckets, one or two per task. One window sums within
    each bucket and another across the bucket totals, so no task processes an entire group. The result does not depend
    on the number of buckets.
    """
    bucket_bits = get_parallelism(df.sparkSession).bit_length()
    bucket_cols = [*group_cols, *sort_cols, "stretch"]
    bucketed_df = df.withColumns(
        {"stretch": F.shiftright("draw", 64 - bucket_bits), "term": value}
    )

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("term").over(window) - F.col("term")

    bucket_totals_df = bucketed_df.groupBy(*bucket_cols).agg(
        F.sum("term").alias("term")
    )
    offsets_df = bucket_totals_df.select(
        *bucket_cols,
        sum_preceding([*group_cols, *sort_cols], ["stretch"]).alias("offset"),
    )
    if sort_cols:
        sort_key_totals_df = bucket_totals_df.groupBy(*group_cols, *sort_cols).agg(
            F.sum("term").alias("term")
        )
        sort_key_offsets_df = sort_key_totals_df.select(
            *group_cols,
            *sort_cols,
            sum_preceding(group_cols, sort_cols).alias("class_offset"),
        )
        offsets_df = null_safe_join(
            offsets_df, sort_key_offsets_df, [*group_cols, *sort_cols]
        )
        offsets_df = offsets_df.select(
            *bucket_cols, (F.col("offset") + F.col("class_offset")).alias("offset")
        )
    local_sums_df = bucketed_df.withColumn(
        "before", sum_preceding(bucket_cols, ["draw", *tiebreak_cols])
    )
    return null_safe_join(local_sums_df, offsets_df, bucket_cols).selectExpr(
        *df.columns, "before + offset as before"
    )
