"""The command line: `python -m ledgerloom COMMAND --warehouse FOLDER`. Every job can run alone."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from ledgerloom.bank.rules import DEFAULT_RULES, BankRules
from ledgerloom.catalog import discover_queries
from ledgerloom.curation import backup
from ledgerloom.plans import (
    dictionaries,
    loads,
    merges,
    quarantine,
    refresh,
    restatements,
    snapshot,
)
from ledgerloom.schemas import STORED_TABLES, TABLES, to_ddl
from ledgerloom.session import build_session
from ledgerloom.sources.statements import read_statement_files
from ledgerloom.storage import Warehouse
from ledgerloom.storage.warehouse import MissingTableError
from ledgerloom.streaming import documents, household, market, operations
from ledgerloom.streaming.runner import Source, TableFeed, read_stream
from ledgerloom.views import register_views

logger = logging.getLogger("ledgerloom")

Command = Callable[[Warehouse, Namespace], DataFrame | None]

REPORTS = {
    "daily": snapshot.daily_report,
    "current": snapshot.current_report,
    "weekly": snapshot.weekly_report,
}

# Each streaming job, with the tables that it follows.
STREAMS = {
    "statements": (documents.follow_statements, ["bank_statements"]),
    "receipts": (documents.follow_shop_pages, ["shop_pages"]),
    "household": (household.follow_household, ["bank_statements", "shop_pages"]),
    "daily-spending": (operations.keep_daily_spending, ["bank_operations"]),
    "distinct-operations": (operations.keep_distinct_operations, ["bank_operations"]),
    "new-merchants": (operations.keep_new_merchants, ["bank_operations"]),
    "failure-runs": (operations.keep_failure_runs, ["bank_operations"]),
    "weekly-candles": (market.keep_weekly_candles, ["prices"]),
    "holdings": (market.keep_holdings, ["trades", "prices"]),
}

# CSV in which any text survives a trip through a spreadsheet or editor unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_INCREMENTAL_HELP = "refresh only the snapshot's new days and changed accounts"


def _get_options_for(function: Callable, args: Namespace) -> dict[str, object]:
    """Those of the shared options that `function` takes."""
    parameters = inspect.signature(function).parameters
    return {
        name: getattr(args, name)
        for name in ("today", "year", "rules")
        if name in parameters
    }


def _refresh_if_enabled(warehouse: Warehouse, args: Namespace) -> None:
    if args.refresh and args.log_changes:
        restatements.refresh_and_log(warehouse, args.today, args.run.__name__)
    elif args.refresh:
        refresh_performance(warehouse, args)


def refresh_all(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run all five loads, rebuild the performance snapshot, and show control totals."""
    refresh.run_full_refresh(warehouse, args.today, args.year)
    return refresh.compute_control_totals(warehouse)


def load_statements(warehouse: Warehouse, args: Namespace) -> None:
    """Reload card operations from statements, and extend the merchant dictionary."""
    files = (
        read_statement_files(warehouse.spark, args.folder, args.account)
        if args.folder
        else None
    )
    if args.merge:
        merges.merge_statements(warehouse, files, args.account)
        dictionaries.extend_bank_mapping(warehouse)
    else:
        loads.load_statements(warehouse, files, args.account)


def load_trades(warehouse: Warehouse, args: Namespace) -> None:
    """Reload trades from portfolio exports."""
    (merges.merge_trades if args.merge else loads.load_trades)(warehouse)
    _refresh_if_enabled(warehouse, args)


def load_prices(warehouse: Warehouse, args: Namespace) -> None:
    """Reload candles from broker responses."""
    (merges.merge_prices if args.merge else loads.load_prices)(warehouse, args.today)
    _refresh_if_enabled(warehouse, args)


def load_bonds(warehouse: Warehouse, args: Namespace) -> None:
    """Reload coupon schedules from bond pages."""
    loads.load_bond_schedules(warehouse)
    _refresh_if_enabled(warehouse, args)


def load_receipts(warehouse: Warehouse, args: Namespace) -> None:
    """Add new grocery orders, and extend the product dictionary."""
    if args.merge:
        merges.replace_orders(warehouse, args.year)
        dictionaries.extend_product_mapping(warehouse)
    else:
        loads.load_receipts(warehouse, args.year)


def refresh_performance(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the performance snapshot."""
    (
        snapshot.refresh_incrementally
        if args.incremental
        else snapshot.refresh_performance
    )(warehouse, args.today)


def report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show a portfolio report from the stored snapshot, in reading order."""
    return REPORTS[args.name](warehouse)


def query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a named query. The warehouse is not changed."""
    function = discover_queries()[args.name]
    return function(warehouse.spark, warehouse.root, **_get_options_for(function, args))


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables and the main reports."""
    register_views(warehouse, args.today, args.rules)
    return warehouse.spark.sql(args.statement)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job until it has caught up or, with --interval, until it is stopped."""
    job, inputs = STREAMS[args.name]

    def source(name: str) -> Source:
        if name in STORED_TABLES and not args.landing:
            return TableFeed(warehouse, name)
        return read_stream(
            warehouse.spark, f"{args.landing or warehouse.root}/{name}.parquet", name
        )

    job(
        *map(source, inputs),
        warehouse,
        interval=args.interval,
        **_get_options_for(job, args),
    ).awaitTermination()


def rejects(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the documents that the loads set aside."""
    found = (
        quarantine.audit_documents(warehouse, args.year)
        if args.audit
        else quarantine.read_quarantined_documents(warehouse)
    )
    return found.drop("body")


def apply_labels(warehouse: Warehouse, args: Namespace) -> None:
    """Store dictionary entries edited in a CSV file that has the dictionary's columns."""
    reader = warehouse.spark.read.schema(to_ddl(TABLES[args.dictionary])).options(
        **CSV_OPTIONS
    )
    dictionaries.apply_labels(
        warehouse,
        args.dictionary,
        reader.csv(args.file, mode="FAILFAST", enforceSchema=False),
    )


def fill_labels(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Fill blank merchant entries from approved ones spelt alike, and show them."""
    return dictionaries.fill_blank_labels(warehouse).dropna(
        subset=["donor_description"]
    )


def suggest_labels(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Learn and store suggested labels, and show those for blank entries."""
    return dictionaries.suggest_labels(warehouse, args.dictionary).filter(
        "custom_category is null"
    )


def back_up(warehouse: Warehouse, args: Namespace) -> None:
    """Back up both dictionaries as INSERT statements."""
    backup.write_backup(warehouse, args.folder)


def restore(warehouse: Warehouse, args: Namespace) -> None:
    """Replace both dictionaries with those of a backup."""
    backup.restore_backup(warehouse, args.folder)


def show(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show or export a table, such as trades, daily_spending or quarantine/incomplete_orders."""
    return warehouse.read(args.table)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Fold a table's changes together, and list the folders that are no longer needed."""
    table = warehouse.table(args.table)
    table.compact()
    print(*table.log.superseded_folders(), sep="\n")


def _rules_from_file(path: str) -> BankRules:
    return BankRules.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _build_shared_parser() -> ArgumentParser:
    shared = ArgumentParser(add_help=False)
    shared.add_argument("--warehouse", required=True, help="the folder of the tables")
    shared.add_argument(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="default: the current date",
    )
    shared.add_argument(
        "--year",
        type=int,
        help="the year of the grocery orders; default: that of --today",
    )
    shared.add_argument(
        "--rules",
        type=_rules_from_file,
        default=DEFAULT_RULES,
        help="a JSON file of bank exclusions",
    )
    shared.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    shared.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="the format of --output",
    )
    shared.add_argument("--rows", type=int, default=20, help="how many rows to show")
    shared.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    return shared


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ledgerloom", description="Personal-finance loads and reports on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = _build_shared_parser()

    def add(
        run: Command, merge: str | None = None, refreshes: bool = False
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=[shared], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if merge:
            command.add_argument("--merge", action="store_true", help=merge)
        if refreshes:
            command.add_argument(
                "--no-refresh",
                dest="refresh",
                action="store_false",
                help="leave the snapshot as it is",
            )
            command.add_argument(
                "--incremental", action="store_true", help=_INCREMENTAL_HELP
            )
            command.add_argument(
                "--log-changes",
                action="store_true",
                help="note what changed in restatement_log",
            )
        return command

    add(refresh_all)
    statements = add(
        load_statements, merge="count an operation that is in several files once"
    )
    statements.add_argument(
        "--folder",
        help="read the files of this folder instead of the landed statements",
    )
    statements.add_argument(
        "--account",
        type=int,
        help="reload only this owner, whose files the folder holds",
    )
    add(
        load_trades,
        merge="write only the changes, and keep accounts without an export",
        refreshes=True,
    )
    add(
        load_prices,
        merge="keep stored days that were not fetched, one candle per day",
        refreshes=True,
    )
    add(load_bonds, refreshes=True)
    add(load_receipts, merge="also replace stored orders by their latest receipts")
    add(refresh_performance).add_argument(
        "--incremental", action="store_true", help=_INCREMENTAL_HELP
    )
    add(report).add_argument("name", choices=REPORTS)

    queries, by_name = add(query), discover_queries()
    queries.add_argument("name", choices=by_name, metavar="NAME")
    queries.formatter_class = RawDescriptionHelpFormatter
    queries.epilog = "\n".join(
        f"{name:32} {function.__doc__}" for name, function in by_name.items()
    )

    add(sql).add_argument("statement")
    streams = add(stream)
    streams.add_argument("name", choices=STREAMS)
    streams.add_argument(
        "--interval", help='the time between batches, such as "1 minute"'
    )
    streams.add_argument(
        "--landing",
        help="the folder under which <table>.parquet files land; default: the warehouse",
    )
    add(rejects).add_argument(
        "--audit", action="store_true", help="check all current documents afresh"
    )

    labels = add(apply_labels)
    labels.add_argument("dictionary", choices=backup.MAPPING_TABLES)
    labels.add_argument("file")
    add(fill_labels)
    add(suggest_labels).add_argument("dictionary", choices=backup.MAPPING_TABLES)
    add(back_up).add_argument("folder")
    add(restore).add_argument("folder")
    add(show).add_argument("table")
    add(compact).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    args.year = args.year or args.today.year
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = args.run(Warehouse(build_session(args.master), args.warehouse), args)
    except (refresh.RefreshError, MissingTableError) as error:
        logger.error("%s", error)
        return 1

    if result is not None and args.output:
        result.write.options(**(CSV_OPTIONS if args.format == "csv" else {})).save(
            args.output, args.format
        )
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
