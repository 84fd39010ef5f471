"""Running totals by key over file streams or over tables that may be reloaded.

File sources are append-only, so their totals use Spark's state store. Reloading a table requires resetting its totals,
but the state store cannot be cleared while the query runs. `TableFeed` totals are therefore kept in a partitioned table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.rows import union_all
from ledgerloom.session import reliable_checkpoint
from ledgerloom.storage import Table, Warehouse
from ledgerloom.streaming.runner import (
    MicroBatch,
    Source,
    TableFeed,
    filter_by_batch_keys,
    start_stream,
)


@dataclass(frozen=True)
class RunningTotals:
    """Incrementally aggregate `totals` by `keys` over `inputs`, a sequence of (source, transform) pairs.

    Each aggregate must be aliased to its input column and support re-aggregation. Inputs must produce disjoint keys.
    Either all sources are `TableFeed`s, whose state tables are partitioned by `partitioning`, or none are.
    """

    inputs: Sequence[tuple[Source, Callable[[DataFrame], DataFrame]]]
    keys: Sequence[str]
    totals: Sequence[Column]
    partitioning: str

    def start(
        self,
        warehouse: Warehouse,
        name: str,
        write_batch: Callable[[MicroBatch], None],
        derived: Sequence[Table],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Call `write_batch` with each batch's updated totals. On a reload, truncate `derived` and pass all totals."""
        if not any(isinstance(source, TableFeed) for source, _ in self.inputs):
            input_df = union_all(transform(source) for source, transform in self.inputs)
            return start_stream(
                self._of(input_df),
                warehouse,
                name,
                write_batch,
                interval,
                has_state=True,
            )

        def update_totals(batch: MicroBatch) -> None:
            stored_dfs, updated_dfs, reload_flags = zip(
                *(self._add(batch, warehouse, name, *source) for source in self.inputs)
            )
            if any(reload_flags):
                batch.empty(*derived)
            write_batch(
                MicroBatch(
                    (
                        union_all(stored_dfs)
                        if any(reload_flags)
                        else reliable_checkpoint(union_all(updated_dfs))
                    ),
                    batch.tag,
                )
            )

        feeds_df = union_all(
            feed.stream().select(F.struct("*").alias(feed.name))
            for feed, _ in self.inputs
        )
        return start_stream(feeds_df, warehouse, name, update_totals, interval)

    def _of(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self.totals)

    def _add(
        self,
        batch: MicroBatch,
        warehouse: Warehouse,
        name: str,
        feed: TableFeed,
        transform: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, DataFrame, bool]:
        """Merge one feed's rows into its state table and return `(all totals, updated totals, is_reload)`."""
        feed_df, is_reload = feed.rows_of(
            batch.rows.filter(F.col(feed.name).isNotNull()).select(f"{feed.name}.*")
        )
        batch_totals = reliable_checkpoint(self._of(transform(feed_df)))
        table = warehouse.table(
            f"streams/{name}_of_{feed.name}",
            dict(batch_totals.dtypes),
            self.keys,
            self.partitioning,
        )
        affected_partitions = table.partitions_of(batch_totals)
        if is_reload:
            batch.empty(table)
            batch.append(table, batch_totals)
        elif not batch_totals.isEmpty():
            batch.upsert(
                table,
                self._of(
                    batch_totals.unionByName(
                        filter_by_batch_keys(
                            table.read(affected_partitions), batch_totals, self.keys
                        )
                    )
                ),
            )
        return (
            table.read(),
            filter_by_batch_keys(
                table.read(affected_partitions), batch_totals, self.keys
            ),
            is_reload,
        )
