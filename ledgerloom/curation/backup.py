"""Backup and restore of the mapping tables, the only tables that cannot be rebuilt from source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.rows import union_all
from ledgerloom.schemas import TABLES
from ledgerloom.storage import Warehouse
from ledgerloom.storage.commits import REPLACE, CommitLog, escape_glob

MAPPING_TABLES = ("bank_mapping", "product_mapping")

# Statements can span lines, so files are read with `wholetext`. This limit keeps each file small enough for that.
STATEMENTS_PER_FILE = 100_000

_SQL_STRING_PATTERN = "'(?:[^']++|'')*+'"


def _to_sql_literal(col_name: str, data_type: str) -> Column:
    text = F.col(col_name).cast("string")
    quoted = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(quoted if data_type == "string" else text, F.lit("NULL"))


def _parse_sql_literal(literal: Column, data_type: str) -> Column:
    text = F.replace(
        literal.substr(F.lit(2), F.length(literal) - 2), F.lit("''"), F.lit("'")
    )
    return F.when(
        literal != "NULL", text if data_type == "string" else literal.cast(data_type)
    )


def to_insert_statements(df: DataFrame, table_name: str) -> DataFrame:
    """Serialize each row of a mapping table as a standard SQL `INSERT` statement."""
    values = F.concat_ws(
        ", ",
        *(
            _to_sql_literal(name, data_type)
            for name, data_type in TABLES[table_name].items()
        ),
    )
    statement = F.concat(
        F.lit(f"INSERT INTO {table_name} VALUES ("), values, F.lit(");")
    )
    return df.select(
        F.lit(table_name).alias("table_name"), statement.alias("statement")
    )


def parse_insert_statements(statements_df: DataFrame, table_name: str) -> DataFrame:
    """Parse the output of `to_insert_statements` back into rows of `table_name`."""
    literals = F.regexp_extract_all(
        "statement", F.lit(f"{_SQL_STRING_PATTERN}|NULL|true|false"), 0
    )
    literals_df = statements_df.filter(F.col("table_name") == table_name).select(
        literals.alias("literals")
    )
    columns = enumerate(TABLES[table_name].items())
    return literals_df.select(
        *(
            _parse_sql_literal(F.col("literals")[index], data_type).alias(name)
            for index, (name, data_type) in columns
        )
    )


def write_backup(warehouse: Warehouse, backup_dir: str) -> None:
    """Write both mapping tables as UTF-8 `INSERT` statements. The backup is committed only once fully written."""
    statements_df = union_all(
        to_insert_statements(warehouse.read(name), name) for name in MAPPING_TABLES
    )
    writer = statements_df.select("statement").write.option(
        "maxRecordsPerFile", STATEMENTS_PER_FILE
    )
    CommitLog(warehouse.spark, backup_dir).publish(REPLACE, writer.text)


def read_backup(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Return the `table_name` and `statement` of every row in the latest backup."""
    commit_log = CommitLog(spark, backup_dir)
    live_commits = commit_log.live_commits()
    if not live_commits:
        raise FileNotFoundError(f"No backup under {backup_dir}.")
    files_df = spark.read.text(
        escape_glob(commit_log.folder_of(live_commits[-1])), wholetext=True
    )
    pattern = rf"INSERT INTO (?:[^';]++|{_SQL_STRING_PATTERN})*+;"
    statements_df = files_df.select(
        F.explode(F.regexp_extract_all("value", F.lit(pattern), 0)).alias("statement")
    )
    return statements_df.select(
        F.regexp_extract("statement", r"^INSERT INTO (\w+)", 1).alias("table_name"),
        "statement",
    )


def restore_backup(warehouse: Warehouse, backup_dir: str) -> None:
    """Overwrite both mapping tables from the latest backup."""
    statements_df = read_backup(warehouse.spark, backup_dir)
    for name in MAPPING_TABLES:
        warehouse.table(name).replace(parse_insert_statements(statements_df, name))
