"""Strict, lossless parsing of JSON documents of any size whose record fields may have any type.

Every field is read as a string, which accepts any value, so one unexpected type cannot invalidate a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_VALUE_END = r"(?=\s*+[,}])"
_FALSY_VALUE = rf"\s*+(?:false|-?0(?:\.0++)?(?:[eE][+-]?\d++)?){_VALUE_END}"
_DECIMAL = rf"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d{{1,4}})?{_VALUE_END}"


def quote_decimals(json_text: Column, blank_except: str | None = None) -> Column:
    """Quote decimal field values in JSON text so that the parser does not round them to doubles.

    If `blank_except` names a field, `false` and unquoted 0 become empty strings in all other fields, because 0 and
    "0" are indistinguishable after parsing. Each regex match starts where the previous one ended and skips whole
    string literals, so their contents are never modified.
    """
    rewrite_patterns = [rf"\s*+({_DECIMAL})"]
    skip_patterns = [_STRING, '[^":]++']
    if blank_except:
        rewrite_patterns.insert(0, _FALSY_VALUE)
        skip_patterns.insert(0, rf'"{blank_except}"\s*+:{_FALSY_VALUE}')
    value_pattern = "|".join(rewrite_patterns)
    return F.regexp_replace(
        json_text,
        rf"\G((?:{'|'.join(skip_patterns)}|:(?!{value_pattern}))*+):(?:{value_pattern})",
        '$1:"$3"',
    )


def parse_json_records(
    json_text: Column, key: str, fields: Sequence[str], allow_object: bool = False
) -> Column:
    """Parse the array of records under `key` in a JSON object. Returns null for any other input.

    With `allow_object`, the records may also be the values of an object; the layout detected in the text is tried
    first. Non-object elements yield no fields, and only documents containing such elements are parsed again.
    """
    record_schema = f"struct<{','.join(f'`{field}`:string' for field in fields)}>"

    def parse_elements(text: Column, element_type: str) -> Column:
        array_elements = _parse_member(text, key, f"array<{element_type}>")
        if not allow_object:
            return array_elements
        map_values = F.map_values(
            _parse_member(text, key, f"map<string,{element_type}>")
        )
        looks_like_map = json_text.rlike(rf'"{key}"\s*:\s*\{{')
        return F.when(looks_like_map, F.coalesce(map_values, array_elements)).otherwise(
            F.coalesce(array_elements, map_values)
        )

    # Read as a string, an object is identical to a string containing its JSON. Mask string values to tell them apart.
    masked_json = F.regexp_replace(
        json_text, rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}', '$1""'
    )
    parsed_per_element = F.zip_with(
        parse_elements(json_text, "string"),
        parse_elements(masked_json, "string"),
        lambda text, masked: F.when(
            masked.startswith("{"), F.from_json(text, record_schema, _OPTIONS)
        ),
    )
    return F.coalesce(parse_elements(json_text, record_schema), parsed_per_element)


def _parse_member(json_text: Column, key: str, data_type: str) -> Column:
    # Spark stops parsing after the first value. Wrapping the document makes trailing content a parse error too.
    wrapped = F.concat(F.lit('{"document":'), json_text, F.lit(',"complete":true}'))
    schema = f"document struct<{key}:{data_type}>, complete boolean, malformed string"

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(
            parsed["complete"] & parsed["malformed"].isNull(), parsed["document"][key]
        )

    # Transform a single-element array so that the JSON is parsed only once for all three fields.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _OPTIONS)), extract_if_valid
    )[0]
