"""Parse semicolon-delimited Windows-1251 files stored in a binary column.

Spark's CSV source applies one header to all files and cannot reject an individual file as a
whole. These expressions parse each file separately and run entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII_BYTES = bytes(range(0x80, 0x100))
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^";\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:;{_FIELD})*+"
_RECORD_END = r"(?:\r?\n|\z)"


def decode_cp1251(body: Column) -> Column:
    """Decode Windows-1251, which Spark's built-in `decode` does not support by default."""
    return F.translate(
        F.decode(body, "ISO-8859-1"),
        _NON_ASCII_BYTES.decode("latin-1"),
        _NON_ASCII_BYTES.decode("cp1251", "replace"),
    )


def has_undecodable_bytes(text: Column) -> Column:
    """Check whether `decode_cp1251` encountered a byte that is undefined in the encoding."""
    return text.contains(_REPLACEMENT_CHAR)


def parse_records(text: Column) -> Column:
    """Split CSV text into records, each an array of raw fields with their quotes preserved.

    Returns null unless every quote opens a field, closes it, or is doubled inside a quoted field. From the first
    malformed record onward, the remaining text is captured as one final match, so only that match needs validation.
    """

    def split_fields(record: Column) -> Column:
        quote_aware_fields = F.regexp_extract_all(
            F.concat(record, F.lit(";")), F.lit(rf"\G({_FIELD});"), 1
        )
        return F.when(record.contains('"'), quote_aware_fields).otherwise(
            F.split(record, ";")
        )

    def parse_if_valid(records: Column) -> Column:
        last_record = F.coalesce(F.try_element_at(records, F.lit(-1)), F.lit(""))
        return F.when(
            last_record.rlike(rf"\A{_RECORD}\z"), F.transform(records, split_fields)
        )

    raw_records = F.regexp_extract_all(
        text, F.lit(rf"\G(?!\z)({_RECORD}(?={_RECORD_END})|(?s:.++)){_RECORD_END}"), 1
    )
    return F.transform(F.array(raw_records), parse_if_valid)[0]


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by `parse_records` and unescape doubled quotes."""
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
