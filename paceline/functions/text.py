"""Parse raw strings from devices and staff into typed values. Malformed input yields null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, regexp_substr, when

from paceline.functions.clock import from_instant

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_INTEGER_PART_PATTERN = r"\A\s*[+-]?[0-9]+(?=(?:\.[0-9]*)?\s*\z)"
_FRACTION_ONLY_PATTERN = r"\A\s*[+-]?\.[0-9]*\s*\z"
_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def first_non_blank(values: Column) -> Column:
    """Return the first non-blank array element, untrimmed, or null if there is none."""
    return get(F.filter(values, lambda value: ~is_blank(value)), 0)


def lenient_int(text: Column) -> Column:
    """Parse a sensor value, truncating ``" 30.9"`` to 30 and ``".5"`` to 0. Exponents and 32-bit overflow yield null."""
    digits = regexp_substr(text, lit(_INTEGER_PART_PATTERN))
    return coalesce(digits.try_cast("int"), when(text.rlike(_FRACTION_ONLY_PATTERN), 0))


def strict_int(text: Column) -> Column:
    """Parse a registry value as a 32-bit integer, or return null. Decimals are rejected rather than truncated."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def utc_time(text: Column) -> Column:
    """Parse an ISO timestamp with seconds and convert it to UTC. Values without an offset are assumed to be UTC."""
    return when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN + r"\z"), text.try_cast("timestamp_ntz")
    ).when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN + r"\z"),
        from_instant(text.try_cast("timestamp")),
    )
