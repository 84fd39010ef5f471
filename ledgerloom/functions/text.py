"""Cleaning and splitting of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s alone misses the non-breaking and thin spaces that web pages and bank exports use.
WHITESPACE_PATTERN = r"[\s\p{Z}\x{85}\x{FEFF}]"


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """The text without outer white space of any kind."""
    return F.regexp_replace(
        text,
        rf"^{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def remove_whitespace(text: Column | str) -> Column:
    """The text without any white space."""
    return F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", "")


def extract_digits(text: Column | str) -> Column:
    """All digits of the text in order; null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]+", ""))


def plain_form(text: Column | str) -> Column:
    """Lower case with single inner spaces, so that spellings differing only in these compare equal."""
    return F.trim(F.regexp_replace(F.lower(text), f"{WHITESPACE_PATTERN}+", " "))


def words(text: Column | str) -> Column:
    """The runs of letters in the text, with differences of case folded away."""
    return F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"[\p{L}\p{M}]+"), 0)


def trigrams(text: Column | str) -> Column:
    """The distinct runs of three consecutive code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)\G(?=(.{3}))."), 1))


def code_point_sum(text: Column | str) -> Column:
    """The sum of the text's Unicode code points: a checksum that any other tool can repeat."""
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.aggregate(
        characters, F.lit(0).cast("bigint"), lambda total, char: total + F.ascii(char)
    )
