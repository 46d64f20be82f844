"""Strict parsing of JSON payloads on top of Spark's lenient ``from_json``.

``from_json`` ignores trailing content after the first value, and it reformats unquoted numbers, making ``1e2``
indistinguishable from ``100.0``. These helpers work around both behaviours without leaving the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_CHECKSUM_FIELD = "_seal"

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*[,}\]])"
)
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*:))*+){_STRING_PATTERN}'
)
_UNQUOTED_FLOAT_PATTERN = r'"\s*:\s*-?[0-9]+[.eE]'
_REFORMATTED_NUMBER_PATTERN = r"(?:\"\s*:|[\[,])\s*(?:-0|-?[0-9]+[.eE])"


def _seal(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column, checksum: Column) -> Column:
    """Wrap ``text`` and its checksum in an array. The checksum parses second only if ``text`` is one complete value."""
    return concat(
        lit("["), text, lit(f',{{"{_CHECKSUM_FIELD}":"'), checksum, lit('"}]')
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` for use with :func:`extract_object` and :func:`matches_schema`, preserving number formatting."""
    quoted = when(
        text.rlike(_UNQUOTED_FLOAT_PATTERN),
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(text)
    element_schema = StructType(
        [*schema.fields, StructField(_CHECKSUM_FIELD, StringType())]
    )
    wrapper_schema = StructType(
        [
            StructField("_framed", ArrayType(element_schema)),
            StructField("error", StringType()),
        ]
    )
    return from_json(
        concat(lit('{"_framed":'), _wrap_with_checksum(quoted, _seal(text)), lit("}")),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )


def extract_object(parsed: Column, text: Column) -> Column:
    """Return the struct in ``parsed`` if ``text`` is exactly one JSON object, otherwise null."""
    values = parsed["_framed"]
    return when(
        (size(values) == 2) & (get(values, 1)[_CHECKSUM_FIELD] == _seal(text)),
        get(values, 0),
    )


def matches_schema(parsed: Column) -> Column:
    """Return whether parsing succeeded without a syntax error or type mismatch."""
    return parsed["error"].isNull()


def generate_marker() -> str:
    """Generate a random marker string that will not collide with payload content."""
    return f"number{uuid.uuid4().hex}"


def quote_numbers(text: Column, marker: str) -> Column:
    """Convert all numbers in JSON ``text`` to strings prefixed with ``marker`` if parsing would reformat any of them."""
    return when(
        text.rlike(_REFORMATTED_NUMBER_PATTERN),
        regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"'),
    ).otherwise(text)


def unquote_numbers(value: Column, marker: str) -> Column:
    """Restore the numbers quoted by :func:`quote_numbers` in a field that was parsed as a string."""
    return when(
        value.contains(marker), regexp_replace(value, f'"?{marker}([^"]*)"?', "$1")
    ).otherwise(value)


def mask_json_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with 0, preserving keys, types and syntax errors."""
    return regexp_replace(
        regexp_replace(text, _NEXT_STRING_VALUE_PATTERN, '$1""'),
        _NEXT_NUMBER_PATTERN,
        "$10",
    )


def extract_members(text: Column) -> Column:
    """Return the ``(key, value)`` entries in order if ``text`` is exactly one strict JSON object, otherwise null."""
    values = from_json(
        _wrap_with_checksum(text, _seal(text)),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    return when(
        (size(values) == 2) & (get(values, 1)[_CHECKSUM_FIELD] == _seal(text)),
        map_entries(get(values, 0)),
    )


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a field value taken from the output of :func:`mask_json_values`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )
