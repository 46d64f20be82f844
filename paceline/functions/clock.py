"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time zone,
which shifts any that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    greatest,
    length,
    lit,
    overlay,
    pmod,
    rpad,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

TimeColumn = Column | str


def _to_column(time: TimeColumn) -> Column:
    return col(time) if isinstance(time, str) else time


def _microsecond_interval() -> Column:
    return expr("INTERVAL 1 MICROSECOND")


def timestamp_literal(time: datetime) -> Column:
    return lit(time.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))


def micros_between(start: TimeColumn, end: TimeColumn) -> Column:
    return call_function(
        "div", _to_column(end) - _to_column(start), _microsecond_interval()
    )


def add_micros(time: TimeColumn, micros: Column | int) -> Column:
    return _to_column(time) + _microsecond_interval() * micros


def to_micros(time: TimeColumn) -> Column:
    return micros_between(_epoch(), time)


def from_micros(micros: Column | int) -> Column:
    return add_micros(_epoch(), micros)


def to_instant(time: TimeColumn) -> Column:
    """Convert to a time-zone-aware timestamp, as required by watermarks and time windows."""
    return timestamp_micros(to_micros(time))


def from_instant(instant: TimeColumn) -> Column:
    return from_micros(unix_micros(instant))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``, which must be positive."""
    return value - pmod(value, lit(step))


def floor_timestamp(time: TimeColumn, interval_micros: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned interval of ``interval_micros`` microseconds."""
    return from_micros(floor_to_multiple(to_micros(time), interval_micros))


def to_date(time: TimeColumn) -> Column:
    return _to_column(time).cast("date")


def iso_text(time: TimeColumn, fraction_digits: int = 6) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.f``, truncating (not rounding) the fraction to ``fraction_digits``."""
    text = overlay(_to_column(time).cast("string"), lit("T"), 11)
    return rpad(
        rpad(text, greatest(length(text), lit(20)), lit(".")), 20 + fraction_digits, "0"
    )
