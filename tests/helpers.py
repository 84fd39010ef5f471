"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.schemas import AMOUNT_TYPE, TABLES, to_ddl
from ledgerloom.storage.commits import CommitLog

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-7

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    AMOUNT_TYPE: pa.decimal128(18, 6),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "timestamp": lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
}


def _parse_value(value, dtype):
    if value is None:
        return None
    if dtype.startswith("decimal"):
        return Decimal(str(value))
    return (
        _STRING_PARSERS[dtype](value)
        if dtype in _STRING_PARSERS and isinstance(value, str)
        else value
    )


def make_arrow_table(name, records, **defaults):
    """Build an Arrow table from dicts. Dates may be ISO strings, missing columns are null, and IDs start at 1."""
    schema = TABLES[name]
    first_column = next(iter(schema))
    has_auto_id = first_column.endswith("id") and first_column != "account_id"
    filled_records = [
        {
            "account_id": 1,
            "fetched_at": "2024-12-31",
            **({first_column: row_id} if has_auto_id else {}),
            **defaults,
            **record,
        }
        for row_id, record in enumerate(records, 1)
    ]
    typed_records = [
        {
            column: _parse_value(record.get(column), dtype)
            for column, dtype in schema.items()
        }
        for record in filled_records
    ]
    return pa.Table.from_pylist(
        typed_records,
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()),
    )


def table(spark, name, records=(), **defaults):
    return spark.createDataFrame(
        make_arrow_table(name, records, **defaults), to_ddl(TABLES[name])
    )


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def rows(result, *columns):
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_sort_key
    )


def collect_records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, Decimal):
        return value.normalize() + 0
    if isinstance(value, datetime):
        return (
            value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        ).isoformat(" ")
    return value.isoformat() if isinstance(value, date) else value


def _coerce_expected(value, sample):
    """Coerce `value` to the float or Decimal type of `sample`, so tests can use plain numbers or strings."""
    if value is None or isinstance(sample, bool):
        return value
    if isinstance(sample, float):
        return float(value)
    return Decimal(str(value)) if isinstance(sample, Decimal) else value


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return left == right


def _tables_equal(actual, expected):
    """Fast-path equality check for large tables. False is inconclusive and requires a row-by-row comparison."""
    if actual.shape != expected.shape or any(
        pa.types.is_nested(dtype) for dtype in actual.schema.types
    ):
        return False
    nullable_schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    float_columns = [
        field.name for field in nullable_schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(nullable_schema.names, key=float_columns.__contains__)
    ]
    left, right = (
        side.rename_columns(nullable_schema.names)
        .cast(nullable_schema)
        .sort_by(sort_keys)
        for side in (actual, expected)
    )
    return left.drop(float_columns).equals(right.drop(float_columns)) and all(
        left[name].is_null().equals(right[name].is_null())
        and np.allclose(
            left[name].drop_null(),
            right[name].drop_null(),
            RELATIVE_TOLERANCE / 2,
            ABSOLUTE_TOLERANCE / 2,
        )
        for name in float_columns
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    if (
        isinstance(actual, pa.Table)
        and isinstance(expected, pa.Table)
        and _tables_equal(actual, expected)
    ):
        return
    actual, expected = (
        side if isinstance(side, list) else rows(side) for side in (actual, expected)
    )
    samples = [
        next((value for value in column if value is not None), None)
        for column in zip(*actual)
    ]
    if actual:
        expected = [
            [_coerce_expected(*pair) for pair in zip(row, samples, strict=True)]
            for row in expected
        ]
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in side), key=_sort_key)
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"extra: {actual[len(expected):][:3]}, missing: {expected[len(actual):][:3]}"


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def corrupt_parquet_files(directories):
    """Corrupt the Parquet files in `directories` so that any job reading them fails. Return the file count."""
    files = [file for directory in directories for file in directory.glob("*.parquet")]
    for file in files:
        file.write_bytes(b"damaged by the test")
    return len(files)


@contextmanager
def settings(spark, changes):
    previous = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(*table_names):
    """Make writes to these tables fail after all data files are written but before the commit is published."""
    original_publish = CommitLog.publish

    def patched_publish(log, kind, write, *args):
        def write_then_fail(directory):
            result = write(directory)
            if log.path.rpartition("/")[2] in table_names:
                raise InterruptedError("stopped by the test")
            return result

        original_publish(log, kind, write_then_fail, *args)

    with patch.object(CommitLog, "publish", patched_publish):
        yield
