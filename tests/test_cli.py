"""End-to-end CLI tests against a warehouse of synthetic documents."""

import json

import pyarrow.parquet as pq
import pytest

from ledgerloom.cli import main
from ledgerloom.storage import Warehouse
from ledgerloom.streaming.documents import statement_log_table
from tests import documents as made
from tests.helpers import make_arrow_table, rows, table
from tests.test_plans import write_input_fixtures


@pytest.fixture
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, write_input_fixtures(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args, exit_code=0):
        assert (
            main(
                [
                    *map(str, args),
                    "--warehouse",
                    warehouse.root,
                    "--today",
                    "2024-12-31",
                ]
            )
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


def test_report_query_and_sql_commands_after_refresh(run, tmp_path):
    assert "portfolio_performance" in run("refresh-all")
    for report_name in ("daily", "current", "weekly"):
        assert "RU000A1" in run("report", report_name)
    assert "|12.0" in run(
        "sql",
        "SELECT current_value FROM portfolio_current WHERE ticker = 'AAA' AND currency = 'RUB'",
    )
    for view, report_name in [
        ("performance", "daily"),
        ("current", "current"),
        ("weekly", "weekly"),
    ]:
        assert run("sql", f"SELECT * FROM portfolio_{view}") == run(
            "report", report_name
        )
    run("query", "cash_balances", "--output", tmp_path / "cash")
    assert rows(pq.read_table(tmp_path / "cash")) == [
        (1, "RUB", -1010),
        (2, "RUB", -2000),
    ]


def test_load_refreshes_snapshot_unless_no_refresh_is_set(run, warehouse):
    run("load-trades", "--no-refresh")
    run("load-bonds", "--no-refresh")
    assert not warehouse.table("portfolio_performance").exists()
    run("load-prices", "--log-changes")
    assert (
        rows(warehouse.read("restatement_log"), "load_name", "added_count")
        == [("load_prices", 20)] * 2
    )
    assert (12.0,) in rows(warehouse.read("portfolio_performance"), "current_value")


def test_refresh_performance_updates_snapshot_without_running_loads(run, warehouse):
    run("refresh-performance")
    run("refresh-performance", "--incremental")
    assert rows(warehouse.read("portfolio_performance"), "ticker_full") == [
        ("OLD RUB",),
        ("OLD USD",),
    ]
    assert warehouse.table("portfolio_performance").log.version() == 1


def test_fill_labels_propagates_to_spelling_variants(run, warehouse, tmp_path):
    csv_lines = [
        "category,description,approved,custom_category,custom_category_group",
        "-,Лавка,true,Еда,Дом",
        "-,ЛАВКА,,,",
    ]
    (tmp_path / "labels.csv").write_text("\n".join(csv_lines), "utf-8")
    run("apply-labels", "bank_mapping", tmp_path / "labels.csv")
    assert "ЛАВКА" in run("fill-labels")
    assert rows(warehouse.read("bank_mapping"), "custom_category_group") == [
        ("Дом",),
        ("Дом",),
    ]


def test_statement_folder_to_labelled_report_end_to_end(run, warehouse, tmp_path):
    payments = [
        {
            "description": " Ларёк",
            "status": "OK",
            "payment_amount": amount,
            "card": card,
        }
        for amount, card in [("-7", "*1"), ("-8", "*2")]
    ]
    (tmp_path / "in").mkdir()
    for filename in ("march.csv", "march again.csv"):
        (tmp_path / "in" / filename).write_bytes(made.statement(*payments)["body"])
    (tmp_path / "labels.csv").write_text(
        "category,description,approved,custom_category,custom_category_group\n-, Ларёк,true,Пресса,Досуг\n",
        "utf-8",
    )
    (tmp_path / "rules.json").write_text(json.dumps({"excluded_cards": ["*2"]}))

    run("load-statements", "--merge", "--folder", tmp_path / "in", "--account", 5)
    run("back-up", tmp_path / "backup")
    run("apply-labels", "bank_mapping", tmp_path / "labels.csv")
    assert len(run("compact", "bank_mapping").split()) == 2
    run(
        "query",
        "bank_outcome",
        "--rules",
        tmp_path / "rules.json",
        "--output",
        tmp_path / "out",
    )
    assert rows(
        pq.read_table(tmp_path / "out"),
        "account_id",
        "payment_amount",
        "custom_category",
    ) == [(5, -7, "Пресса")]

    run("restore", tmp_path / "backup")
    assert rows(warehouse.read("bank_mapping"), "description", "custom_category") == [
        (" Ларёк", None),
        ("Лавка", "Еда"),
    ]


def test_load_receipts_and_suggest_labels(run, warehouse):
    run("load-receipts", "--merge")
    assert rows(warehouse.read("product_mapping"), "product_name") == [
        ("Исправлено",),
        ("Молоко",),
        ("Хлеб",),
    ]
    assert "Хлеб" in run("suggest-labels", "product_mapping")
    assert "NO-RECEIPT" in run("show", "quarantine/incomplete_orders")


def test_statement_stream_logs_rejected_files(run, warehouse):
    run("stream", "statements")
    assert rows(statement_log_table(warehouse).read(), "load_status") == [
        ("loaded",),
        ("rejected",),
    ]
    assert "rejected" in run("show", "statement_log")
    assert "broken quoting" in run("rejects")


def test_loading_one_account_preserves_other_accounts(run, warehouse, tmp_path):
    run("load-statements")
    (tmp_path / "own.csv").write_bytes(made.statement({"payment_amount": "-7"})["body"])
    for options in ([], ["--merge"]):
        run("load-statements", "--folder", tmp_path, "--account", 5, *options)
        assert rows(warehouse.read("bank_operations"), "account_id") == [
            (1,),
            (1,),
            (1,),
            (5,),
        ]


def test_stream_picks_up_source_table_writes_from_other_jobs(
    spark, run, warehouse, tmp_path
):
    def make_statement(amount, **fields):
        payment = {
            "operation_time": "02.03.2024 09:15:00",
            "status": "OK",
            "payment_amount": amount,
        }
        return made.statement(
            payment | {"description": "Лавка"},
            payment | {"description": "Киоск"},
            **fields,
        )

    def run_daily_spending_stream():
        run("stream", "daily-spending")
        return rows(warehouse.read("daily_spending"), "spent")

    labelled_entry = {
        "category": "-",
        "description": "Лавка",
        "custom_category_group": "Дом",
    }
    warehouse.table("bank_mapping").upsert(
        table(spark, "bank_mapping", [labelled_entry])
    )
    (tmp_path / "bank_statements.parquet").mkdir()
    for file_id, expected_total in [(1, 1), (2, 3)]:
        landing_table = make_arrow_table(
            "bank_statements", [make_statement(f"-{file_id}", file_id=file_id)]
        )
        pq.write_table(
            landing_table, tmp_path / "bank_statements.parquet" / f"{file_id}.parquet"
        )
        run("stream", "statements", "--landing", tmp_path)
        assert run_daily_spending_stream() == [(expected_total,)]
    assert rows(warehouse.read("bank_mapping"), "description") == [
        ("Киоск",),
        ("Лавка",),
    ]

    warehouse.table("bank_statements").replace(
        table(spark, "bank_statements", [make_statement("-50")])
    )
    run("load-statements")
    assert run_daily_spending_stream() == [(50,)]


def test_missing_table_returns_nonzero_exit_code(run):
    run("report", "current", exit_code=1)
