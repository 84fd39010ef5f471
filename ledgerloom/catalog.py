"""Discover named queries and load the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame

from ledgerloom.bank import queries as bank
from ledgerloom.curation import queries as curation
from ledgerloom.grocery import queries as grocery
from ledgerloom.market import queries as market
from ledgerloom.plans import queries as plans
from ledgerloom.portfolio import queries as portfolio
from ledgerloom.sources import queries as sources
from ledgerloom.streaming import queries as streaming

Query = Callable[..., DataFrame]

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules by name. Each takes a session and a warehouse directory."""
    return {
        name: function
        for module in (
            bank,
            market,
            portfolio,
            grocery,
            curation,
            sources,
            plans,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_reference_sql(query_name: str) -> bool:
    return query_name in _find_sql_files()


def list_queries_with_sql() -> list[str]:
    return sorted(discover_queries().keys() & _find_sql_files().keys())


def load_reference_sql(query_name: str) -> str:
    """Return a DuckDB statement equivalent to running `query_name` with its default arguments.

    The files in the `sql` directories are written for clarity, not speed, and the tests compare the Spark
    results against them. Each file declares its dependencies in a `-- uses:` line; these are inlined as CTEs.
    """
    sql_files = _find_sql_files()
    dependencies: dict[str, list[str]] = {}
    cte_bodies: dict[str, str] = {}
    pending = [query_name]
    while pending:
        cte_name = pending.pop()
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        dependencies[cte_name] = [
            dep for line in _USES_DIRECTIVE.findall(sql) for dep in line.split(", ")
        ]
        cte_bodies[cte_name] = _USES_DIRECTIVE.sub("", sql)
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_bodies[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"
