"""Parse card statements: Windows-1251 CSV files whose columns are resolved from each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.conventions import MISSING_TEXT_PLACEHOLDER
from ledgerloom.functions import csv_text
from ledgerloom.functions.dates import dotted_date, dotted_time
from ledgerloom.functions.numbers import local_decimal, whole_number
from ledgerloom.functions.text import null_if_empty
from ledgerloom.operators.rows import with_expensive_columns
from ledgerloom.schemas import AMOUNT_TYPE, BANK_OPERATIONS
from ledgerloom.sources.landing import filter_accepted, with_reject_reason

STATEMENT_SUFFIX = ".csv"

# Maps each operation column to its header in the bank's CSV.
COLUMN_HEADERS = {
    "operation_time": "Дата операции",
    "payment_date": "Дата платежа",
    "card": "Номер карты",
    "status": "Статус",
    "operation_amount": "Сумма операции",
    "operation_currency": "Валюта операции",
    "payment_amount": "Сумма платежа",
    "payment_currency": "Валюта платежа",
    "cashback": "Кэшбэк",
    "category": "Категория",
    "mcc": "MCC",
    "description": "Описание",
    "bonuses": "Бонусы (включая кэшбэк)",
}

_PARSERS = {
    "timestamp_ntz": dotted_time,
    "date": dotted_date,
    "string": null_if_empty,
    "int": lambda text: whole_number(text, "int", separators=".,"),
    AMOUNT_TYPE: local_decimal,
}


def read_statement_files(
    spark: SparkSession, input_dir: str, account_id: int | None = None
) -> DataFrame:
    """Read the files in `input_dir` as `bank_statements` rows.

    Files are assigned to `account_id` if given; otherwise they must be in `account_id=<n>` partition directories.
    """
    files_df = spark.read.format("binaryFile").load(str(input_dir))
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        (F.col("account_id") if account_id is None else F.lit(account_id))
        .cast("bigint")
        .alias("account_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("body"),
    )


def is_statement() -> Column:
    return F.col("file_name").endswith(STATEMENT_SUFFIX)


def parse_statements(files_df: DataFrame) -> DataFrame:
    """Parse each `.csv` file into its `header` and `records`. A single malformed record rejects the whole file."""
    decoded_df = with_expensive_columns(
        files_df.filter(is_statement()), text=csv_text.decode_cp1251(F.col("body"))
    )
    text = F.col("text")
    parsed_df = with_expensive_columns(decoded_df, records=csv_text.parse_records(text))
    has_field_count_mismatch = F.exists(
        "records", lambda record: F.size(record) != F.size(F.get("records", 0))
    )
    reason = (
        F.when(csv_text.has_undecodable_bytes(text), "not Windows-1251 text")
        .when(F.col("records").isNull(), "broken quoting")
        .when(
            has_field_count_mismatch,
            "a record has more or fewer fields than the header",
        )
    )
    return with_reject_reason(parsed_df, reason).selectExpr(
        "file_id",
        "account_id",
        "get(records, 0) as header",
        "slice(records, 2, size(records)) as records",
        "reason",
        "body",
    )


def extract_statement_records(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, with `COLUMN_HEADERS` string columns (null if missing)."""
    headers = F.transform("header", csv_text.unquoted)

    def get_column_index(header: Column) -> Column:
        return F.array_position(headers, header).cast("int") - 1

    files_df = filter_accepted(parsed_df).withColumn(
        "positions", F.transform(F.lit(list(COLUMN_HEADERS.values())), get_column_index)
    )
    records_df = files_df.selectExpr(
        "file_id", "account_id", "positions", "explode(records) as fields"
    )
    # Unquoting column by column would generate a method too large for the JVM to compile.
    values = F.transform(
        "positions", lambda position: csv_text.unquoted(F.get("fields", position))
    )
    columns = (f"texts[{index}] as {name}" for index, name in enumerate(COLUMN_HEADERS))
    return records_df.withColumn("texts", values).selectExpr(
        "file_id", "account_id", *columns
    )


def normalize_operations(records_df: DataFrame) -> DataFrame:
    """Cast the output of `extract_statement_records`. Empty or unparseable values become null; no rows are dropped."""
    typed_df = records_df.withColumns(
        {name: _PARSERS[BANK_OPERATIONS[name]](F.col(name)) for name in COLUMN_HEADERS}
    )
    return typed_df.fillna({"category": MISSING_TEXT_PLACEHOLDER})


def extract_statement_operations(parsed_df: DataFrame) -> DataFrame:
    """Return the operations in the accepted files, each with its `file_id`, keeping duplicates."""
    return normalize_operations(extract_statement_records(parsed_df)).select(
        "file_id", *BANK_OPERATIONS
    )


def deduplicate_across_files(operations_df: DataFrame) -> DataFrame:
    """Deduplicate the output of `extract_statement_operations`, adding `copies_seen` (the total) and `copies_kept`.

    Identical records within a file are separate payments, while identical records in two files are one payment
    exported twice. `copies_kept` is therefore the maximum count in any single file.
    """
    file_counts_df = operations_df.groupBy(*BANK_OPERATIONS, "file_id").count()
    return file_counts_df.groupBy(*BANK_OPERATIONS).agg(
        F.sum("count").alias("copies_seen"), F.max("count").alias("copies_kept")
    )


def explode_kept_copies(deduplicated_df: DataFrame) -> DataFrame:
    """Repeat each operation from `deduplicate_across_files` `copies_kept` times."""
    return deduplicated_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies_kept"))
    ).select(*BANK_OPERATIONS)
