"""The full refresh: all five loads, then the performance snapshot."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rows import union_all
from ledgerloom.plans import loads
from ledgerloom.plans.snapshot import refresh_performance
from ledgerloom.schemas import STORED_TABLES
from ledgerloom.storage import Warehouse

logger = logging.getLogger(__name__)

# The column whose sum checks each table. For the dictionaries, the labelled entries are counted instead.
CONTROL_COLUMNS = {
    "bank_operations": "payment_amount",
    "trades": "quantity",
    "prices": "c",
    "bond_payments": "payment",
    "receipt_lines": "total",
    "portfolio_performance": "current_value",
}


class RefreshError(RuntimeError):
    """Some steps of a refresh failed. All others have run; `failures` maps each failed step to its error."""

    def __init__(self, failures: dict[str, BaseException]) -> None:
        super().__init__(
            "; ".join(f"{step} failed: {error}" for step, error in failures.items())
        )
        self.failures = failures


def run_full_refresh(warehouse: Warehouse, today: date, year: int) -> None:
    """Run every load and rebuild the snapshot once. Loads that do not depend on each other run side by side.

    Prices and bond schedules wait for the trades, which say what is wanted. A load that fails leaves
    its table as it was, and later steps use that; the failures are raised together at the end.
    """
    steps: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=4) as pool:

        def start(job: Callable[..., None], *arguments: object) -> Future:
            steps[job.__name__] = pool.submit(
                inheritable_thread_target(warehouse.spark)(job), warehouse, *arguments
            )
            return steps[job.__name__]

        trades = start(loads.load_trades)
        start(loads.load_statements)
        start(loads.load_receipts, year)
        wait([trades])
        wait([start(loads.load_prices, today), start(loads.load_bond_schedules)])
        start(refresh_performance, today)

    failures = {
        name: step.exception() for name, step in steps.items() if step.exception()
    }
    for name, error in failures.items():
        logger.error("%s failed", name, exc_info=error)
    if failures:
        raise RefreshError(failures)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """The `row_count` and a `control_total` of each stored table, to compare one refresh with another."""

    def totals(name: str) -> DataFrame:
        control = (
            F.sum(CONTROL_COLUMNS[name])
            if name in CONTROL_COLUMNS
            else F.count("custom_category")
        )
        return warehouse.read(name).select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            control.cast("double").alias("control_total"),
        )

    return union_all(map(totals, STORED_TABLES))
