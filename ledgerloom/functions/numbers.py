"""Lenient number parsing and exact decimal arithmetic. Unparseable input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import remove_whitespace
from ledgerloom.schemas import AMOUNT_TYPE

_OPTIONAL_WHITESPACE = r"[\s\xA0]*"
_DECIMAL = r"[+-]?(?:\d+(?:[.,]\d*)?|[.,]\d+)"


def local_decimal(text: Column) -> Column:
    """Parse a single number with a comma or point as the decimal separator, such as `-250,50`."""
    normalized = F.translate(text, ",\N{NO-BREAK SPACE}", ". ")
    return F.when(
        text.rlike(rf"^{_OPTIONAL_WHITESPACE}{_DECIMAL}{_OPTIONAL_WHITESPACE}\z"),
        normalized,
    ).try_cast(AMOUNT_TYPE)


def leading_decimal(text: Column) -> Column:
    """Parse the number at the start of a formatted string: `1 234,50 RUB` becomes 1234.5."""
    number = F.get(
        F.regexp_extract_all(remove_whitespace(text), F.lit(f"^{_DECIMAL}"), 0), 0
    )
    return F.translate(number, ",", ".").try_cast(AMOUNT_TYPE)


def whole_number(text: Column, kind: str = "bigint", separators: str = ".") -> Column:
    """Parse a single integer, allowing an all-zero fractional part after one of `separators`."""
    pattern = rf"^{_OPTIONAL_WHITESPACE}([+-]?\d+)(?:[{separators}]0*)?{_OPTIONAL_WHITESPACE}\z"
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0).try_cast(kind)


def json_whole_number(text: Column) -> Column:
    """Parse an integer like `whole_number`, also accepting scientific notation such as `1.5e7`."""
    decimal_value = F.when(
        text.rlike(r"^-?\d+(?:\.\d+)?[eE][+-]?\d{1,4}\z"), text
    ).try_cast("decimal(38,19)")
    is_integer = (decimal_value == F.floor(decimal_value)) & (
        (decimal_value != 0) | text.rlike(r"^-?[0.]+[eE]")
    )
    return F.coalesce(
        whole_number(text), F.when(is_integer, decimal_value).try_cast("bigint")
    )


def to_micro_units(amount: Column) -> Column:
    """Convert an amount with six decimal places to an integer number of millionths.

    Spark reduces the scale of a decimal product to six once its precision exceeds 38 digits,
    but products of integers stay exact.
    """
    return (amount * 1_000_000).cast("decimal(28,0)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if `denominator` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
