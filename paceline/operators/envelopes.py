"""Serialise telemetry rows to the stream's JSON envelope and deserialise them to typed readings.

{"timestamp": "2025-06-03T09:00:03.250000", "data": {"Device ID": "2041", ...}, "device_id": "2041"}
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from paceline.functions import json
from paceline.functions.text import lenient_int, utc_time
from paceline.operators.projection import with_columns_evaluated_once
from paceline.operators.skew import repartition_if_small
from paceline.schemas import (
    BYTE_ORDER_MARK,
    DEVICE_HEADER,
    MEASURES,
    TELEMETRY_HEADERS,
    TEXT_COLUMNS,
)

# Producers that do not strip the byte-order mark of a file leave it in the first header name.
BOM_DEVICE_HEADER = BYTE_ORDER_MARK + DEVICE_HEADER

_DATA_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in (BOM_DEVICE_HEADER, *TELEMETRY_HEADERS)
    ]
)
ENVELOPE_SCHEMA = StructType(
    [StructField("timestamp", StringType()), StructField("data", _DATA_SCHEMA)]
)
_RAW_DATA_ENVELOPE_SCHEMA = StructType([StructField("data", StringType())])

READING_COLUMNS = ("ts", "device_id", *MEASURES)


def build_envelope_json(timestamp: Column, data: Column, device_key: Column) -> Column:
    return to_json(
        struct(
            timestamp.alias("timestamp"),
            data.alias("data"),
            device_key.alias("device_id"),
        )
    )


def partition_key(device_key: Column, timestamp: Column) -> Column:
    """Build the partition key. Including the timestamp distributes each device's records across all shards."""
    return concat(device_key, lit(":"), timestamp)


def sender() -> Column:
    """Return the device key prefix of a record's partition key."""
    return substring_index("partition_key", ":", 1)


def extract_partition_key_devices(records: DataFrame) -> DataFrame:
    """Infer each record's device ID from its partition key, which is enough to detect skew without parsing JSON."""
    return records.select(_partition_key_device_id())


@cache
def _partition_key_device_id() -> Column:
    return lenient_int(sender()).cast("long").alias("device_id")


def _build_fast_path_pattern() -> str:
    """Build a regex that captures the five raw values from the standard producer layout, and nothing from others.

    That layout has the four standard fields in order, optional extra fields, and only digits and punctuation as values.
    """
    value_pattern = "[-+.:T 0123456789]*"
    headers = [re.escape(header) for header in TELEMETRY_HEADERS]
    standard_fields = r'"(?:\\ufeff)?' + ', ?"'.join(
        f'{header}": ?"({value_pattern})"' for header in headers
    )
    extra_fields = rf'(?:, ?"(?!{"|".join(headers)})[\w ()/]*": ?"{value_pattern}")*+'
    envelope_pattern = rf'\{{"timestamp": ?"({value_pattern})", ?"data": ?\{{{standard_fields}{extra_fields}\}}, ?"device_id": ?"{value_pattern}"\}}'
    return rf"(?s)\A(?:{envelope_pattern}\z|.*+)"


def _last_data_is_object(payload: Column) -> Column:
    """Return whether the last ``data`` value is an object.

    This handles the rare payload that has a ``data`` object but failed to parse, as it may have duplicate ``data`` keys.
    """
    parsed = json.parse_object(payload, _RAW_DATA_ENVELOPE_SCHEMA)
    return json.matches_schema(parsed) & json.extract_object(parsed, payload)[
        "data"
    ].startswith("{")


def _parse_raw_values(payload: Column) -> Column:
    """Parse a payload into an array of its five raw values, or null if it is unreadable."""

    def extract_values(parsed: Column) -> Column:
        envelope = json.extract_object(parsed, payload)
        data = envelope["data"]
        device, *measures = [data[header] for header in TELEMETRY_HEADERS]
        device = coalesce(data[BOM_DEVICE_HEADER], device)
        is_readable = data.isNotNull() & (
            json.matches_schema(parsed) | _last_data_is_object(payload)
        )
        return when(is_readable, array(envelope["timestamp"], device, *measures))

    return transform(
        array(json.parse_object(payload, ENVELOPE_SCHEMA)), extract_values
    )[0]


@cache
def _build_raw_values_expr() -> Column:
    """Build the raw values expression. Cached to avoid repeating a thousand or so JVM calls for every micro-batch."""
    fast_path_values = col("_usual")
    return when(fast_path_values[0] != "", fast_path_values).otherwise(
        _parse_raw_values(col("payload"))
    )


@cache
def _build_typed_columns() -> dict[str, Column]:
    measures = {
        measure: lenient_int(col(TEXT_COLUMNS[measure])) for measure in MEASURES
    }
    return {
        "ts": utc_time(col("time_text")),
        "device_id": lenient_int(col("device_text")).cast("long"),
        **measures,
    }


def flatten(records: DataFrame) -> DataFrame:
    """Add ``readable`` and the five raw values as strings, which are null unless the payload is readable.

    A payload is readable if it is a single strict JSON object whose ``data`` is an object. Payloads in the standard
    layout take a regex fast path, which is about twice as fast as strict parsing.
    """
    captured = regexp_replace("payload", _build_fast_path_pattern(), "$1,$2,$3,$4,$5")
    df = repartition_if_small(records, "sequence_number").withColumn(
        "_usual", split(captured, ",")
    )
    raw_values = col("_texts")
    return with_columns_evaluated_once(df, _texts=_build_raw_values_expr()).select(
        *records.columns,
        raw_values.isNotNull().alias("readable"),
        *[
            raw_values[index].alias(name)
            for index, name in enumerate(("time_text", *TEXT_COLUMNS.values()))
        ],
    )


def decode(records: DataFrame) -> DataFrame:
    """Add the raw values and typed reading columns to every record. Values that cannot be cast become null."""
    return with_columns_evaluated_once(flatten(records), **_build_typed_columns())


def has_reading_key() -> Column:
    """Return whether a decoded record has the device ID and timestamp that form its storage key."""
    return col("ts").isNotNull() & col("device_id").isNotNull()


def decode_keyed_readings(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the readings that have a device ID and timestamp, with their ``sequence_number`` and ``extra_columns``."""
    return (
        decode(records)
        .filter(has_reading_key())
        .select("sequence_number", *extra_columns, *READING_COLUMNS)
    )


def rejection_reason(registered: Column) -> Column:
    """Return the first reason to reject a decoded record, or null if it is valid. Invalid measures are tolerated."""
    return (
        when(~col("readable"), "unreadable")
        .when(col("time_text").isNull(), "missing_timestamp")
        .when(col("device_text").isNull(), "missing_device")
        .when(col("ts").isNull(), "bad_timestamp")
        .when(col("device_id").isNull(), "bad_device")
        .when(~registered, "unregistered_device")
    )
