"""Reusable DataFrame helpers for unions, joins, deduplication and key validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`.

    Also use this to join a DataFrame to its own aggregate. Spark cannot reuse the aggregate's
    partitioning for null-safe keys, so each side gets its own shuffle, which adaptive query
    execution needs in order to split a skewed key across tasks.
    """
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_condition, how
    ).drop(*right_key_names.values())


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Hint a broadcast join if a stored table's measured size is within `max_bytes`, else a sort-merge join.

    Intended for joins with exploded rows. Spark's size estimates ignore an explode, so without a
    hint it may broadcast the much larger side.
    """
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return F.broadcast(df) if size_bytes <= max_bytes else df.hint("merge")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based row number in `rank_col`.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles at
    most `count` rows per partition.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= count)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by the `order_by` columns descending, nulls last."""
    return top_n_per_key(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection.
    It cannot do that with a generator's output, so the columns are emitted through `inline`.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def changed_keys(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the values of `key` whose rows differ in `columns` between two versions of a table.

    Row hashes are summed per key, with the old ones negated, so only one number per key is shuffled.
    """
    row_hash = F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(28,0)")
    signed_hashes = old_df.select(key, (-row_hash).alias("hash")).unionByName(
        new_df.select(key, row_hash.alias("hash"))
    )
    return (
        signed_hashes.groupBy(key)
        .agg(F.sum("hash").alias("difference"))
        .filter("difference != 0")
        .select(key)
    )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the values of `keys` that violate a primary key constraint, with `problem` and `row_count`.

    `problem` is `missing` if any key column is null, and `repeated` if the key is duplicated
    within a group defined by the `within` columns.
    """
    key_counts = df.groupBy(*within, *keys).agg(F.count("*").alias("row_count"))
    has_null_key = reduce(or_, (F.col(key).isNull() for key in keys))
    violation_type = F.when(has_null_key, "missing").when(
        F.col("row_count") > 1, "repeated"
    )
    return key_counts.withColumn("problem", violation_type).filter(
        F.col("problem").isNotNull()
    )
