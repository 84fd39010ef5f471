"""Skew-tolerant cumulative aggregates (prefix scans) over ordered groups.

A regular window processes each group in a single task. Here, skewed groups are first range-partitioned
into blocks of consecutive rows. Each block is scanned independently and then combined with the carry
from the preceding blocks. Small groups use a regular window and incur no extra cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.rows import null_safe_join
from ledgerloom.session import reliable_checkpoint

GROUP_LIMIT_SETTING = "spark.ledgerloom.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 50_000

_HASH_BUCKETS = 1 << 16
_BLOCK = "_block"
_UNSPLIT_BLOCK = -1


def _find_skewed_buckets(df: DataFrame, group_hash: Column) -> list[int]:
    """Return the hash buckets that contain a skewed group. At most `_HASH_BUCKETS` IDs are collected."""
    max_group_rows = int(
        df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    skewed_groups = (
        df.groupBy(group_hash.alias("group"))
        .count()
        .filter(F.col("count") > max_group_rows)
    )
    return skewed_groups.agg(F.collect_set(F.pmod("group", _HASH_BUCKETS))).first()[0]


def _solve_recurrence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append `_state` to a sorted partition, where state[i] = _scale[i] * state[i - 1] + _shift[i]."""
    previous_state = 0.0
    for batch in batches:
        scale = np.array(batch["_scale"])
        shift = np.array(batch["_shift"])
        stride = 1
        while stride < len(scale):
            shift[stride:] += scale[stride:] * shift[:-stride]
            scale[stride:] = scale[stride:] * scale[:-stride]
            stride *= 2
        state = scale * previous_state + shift
        previous_state = state[-1] if len(state) else previous_state
        yield batch.append_column("_state", pa.array(state))


@dataclass(frozen=True)
class PrefixScan:
    """Builder for cumulative columns over ordered groups. Chain methods to add columns, then call `result`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    has_blocks: bool

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> PrefixScan:
        """Create a scan over `df`, splitting skewed groups into blocks. Without keys, the table is one group.

        Rows that tie on `order` are scanned in arbitrary order.
        """
        group_hash = F.xxhash64(F.lit(0), *keys)
        skewed_buckets = _find_skewed_buckets(df, group_hash)
        if not skewed_buckets:
            return cls(
                df.withColumn(_BLOCK, F.lit(_UNSPLIT_BLOCK)),
                keys,
                order,
                has_blocks=False,
            )

        bucketed_df = df.withColumn("_bucket", F.pmod(group_hash, _HASH_BUCKETS))
        is_skewed = F.expr(f"_bucket in ({', '.join(map(str, skewed_buckets))})")
        # Use the source partition ID as a tiebreaker so that long runs of duplicate rows are also split.
        skewed_df = bucketed_df.filter(is_skewed).withColumn(
            _BLOCK, F.spark_partition_id()
        )
        partitioned_df = skewed_df.repartitionByRange(*keys, *order, _BLOCK)
        # Range boundaries are sampled, so checkpoint to give every downstream step the same blocks.
        split_df = reliable_checkpoint(
            partitioned_df.withColumn(_BLOCK, F.spark_partition_id())
        )
        unsplit_df = bucketed_df.filter(~is_skewed).withColumn(
            _BLOCK, F.lit(_UNSPLIT_BLOCK)
        )
        return cls(
            unsplit_df.unionByName(split_df).drop("_bucket"),
            keys,
            order,
            has_blocks=True,
        )

    def result(self) -> DataFrame:
        return self.rows.drop(_BLOCK)

    def with_columns(self, **columns: Column) -> PrefixScan:
        """Add row-level columns between scans."""
        return replace(self, rows=self.rows.withColumns(columns))

    def sums(self, **columns: Column) -> PrefixScan:
        """Add the cumulative sum of each column per group, including the current row and ignoring nulls."""
        return self._running(
            columns,
            F.sum,
            lambda before, current: F.coalesce(before + current, before, current),
        )

    def maxima(self, **columns: Column) -> PrefixScan:
        """Add the cumulative maximum of each column per group, including the current row."""
        return self._running(columns, F.max, F.greatest)

    def minima(self, **columns: Column) -> PrefixScan:
        """Add the cumulative minimum of each column per group, including the current row."""
        return self._running(columns, F.min, F.least)

    def recurrence(
        self, scale: Column, shift: Column, before: str, after: str
    ) -> PrefixScan:
        """Evaluate the linear recurrence `state = state * scale + shift` per group, starting from 0.

        The `before` and `after` columns hold the state before and after each row. `scale` and `shift`
        must be non-null, and `order` must have no ties.
        """
        block_window = Window.partitionBy(_BLOCK, *self.keys).orderBy(*self.order)
        coefficients_df = self.rows.withColumns(
            {
                "_gain": F.product(scale).over(self._so_far()),
                "_scale": F.when(
                    F.row_number().over(block_window) > 1, scale.cast("double")
                ).otherwise(0.0),
                "_shift": shift.cast("double"),
            }
        ).sortWithinPartitions(_BLOCK, *self.keys, *self.order)
        solved_df = coefficients_df.mapInArrow(
            _solve_recurrence,
            StructType([*coefficients_df.schema]).add("_state", "double"),
        )

        if self.has_blocks:
            solved_df = reliable_checkpoint(solved_df)
            last_step = F.max_by(F.struct("_gain", "_state"), F.struct(*self.order))
            carry_state = F.aggregate(
                F.collect_list("_last").over(self._earlier_blocks()),
                F.lit(0.0),
                lambda state, block: state * block["_gain"] + block["_state"],
            )
            solved_df = self._with_carry(
                solved_df, solved_df, {"_last": last_step}, {"_start": carry_state}
            )
            initial_state = F.coalesce("_start", F.lit(0.0))
        else:
            initial_state = F.lit(0.0)

        states_df = solved_df.withColumn(
            after, initial_state * F.col("_gain") + F.col("_state")
        )
        states_df = states_df.withColumn(
            before, F.coalesce(F.lag(after).over(block_window), initial_state)
        )
        return replace(self, rows=states_df.select(*self.rows.columns, before, after))

    def _so_far(self) -> WindowSpec:
        block_window = Window.partitionBy(_BLOCK, *self.keys).orderBy(*self.order)
        return block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(_BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _running(
        self,
        columns: Mapping[str, Column],
        agg_func: Callable[[Column | str], Column],
        combine_func: Callable[[Column, Column], Column],
    ) -> PrefixScan:
        agg_exprs = {name: agg_func(column) for name, column in columns.items()}
        df = self.rows.withColumns(
            {name: expr.over(self._so_far()) for name, expr in agg_exprs.items()}
        )
        if self.has_blocks:
            carry_exprs = {
                f"_before_{name}": agg_func(name).over(self._earlier_blocks())
                for name in columns
            }
            combined_exprs = {
                name: combine_func(F.col(f"_before_{name}"), F.col(name))
                for name in columns
            }
            df = (
                self._with_carry(df, self.rows, agg_exprs, carry_exprs)
                .withColumns(combined_exprs)
                .drop(*carry_exprs)
            )
        return replace(self, rows=df)

    def _with_carry(
        self,
        df: DataFrame,
        source_df: DataFrame,
        agg_exprs: Mapping[str, Column],
        carry_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Add the `carry_exprs` columns to `df`, computed from the `agg_exprs` of the group's preceding blocks.

        Only a block's first group can continue from a preceding block, so the broadcast contains at
        most one row per shuffle partition.
        """
        block_key = [*self.keys, _BLOCK]
        grouped_blocks = source_df.filter(F.col(_BLOCK) != _UNSPLIT_BLOCK).groupBy(
            *block_key
        )
        carry_df = grouped_blocks.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        ).select(
            *block_key,
            F.count("*").over(self._earlier_blocks()).alias("_earlier"),
            *(column.alias(name) for name, column in carry_exprs.items()),
        )
        continuation_blocks = carry_df.filter(F.col("_earlier") > 0).drop("_earlier")
        return null_safe_join(df, F.broadcast(continuation_blocks), block_key, "left")
