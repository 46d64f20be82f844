"""Builders for small test inputs. All names, devices and values are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paceline.schemas import (
    READINGS_SCHEMA,
    STREAM_RECORDS_SCHEMA,
    TELEMETRY_HEADERS,
    THRESHOLDS_SCHEMA,
    UPLOADS_SCHEMA,
)

START_TIME = datetime(2025, 6, 2, 9)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in (field.split() for field in schema.split(","))
    ]
    return pa.table(
        [[row[index] for row in rows] for index in range(len(fields))],
        schema=pa.schema(fields),
    )


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build readings from ``(device, seconds, speed, power, elevation)`` tuples, with IDs from 1 and no arrival delay."""
    rows_with_ids = [
        (n, at(seconds), device_id, *measures, at(seconds))
        for n, (device_id, seconds, *measures) in enumerate(rows, 1)
    ]
    return frame(spark, rows_with_ids, READINGS_SCHEMA)


def thresholds(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows, THRESHOLDS_SCHEMA)


def uploads(spark: SparkSession, texts: list[str], first_id: int = 1) -> DataFrame:
    return frame(
        spark,
        [
            (n, f"files/{n}.csv", at(60 * n), text)
            for n, text in enumerate(texts, first_id)
        ],
        UPLOADS_SCHEMA,
    )


def payload(event_time: object, *values: object) -> str:
    timestamp = (
        at(event_time).isoformat()
        if isinstance(event_time, int | float)
        else event_time
    )
    return json.dumps(
        {
            "timestamp": timestamp,
            "data": dict(zip(TELEMETRY_HEADERS, values)),
            "device_id": "ignored",
        }
    )


def records(spark: SparkSession, payloads: list[str], first_id: int = 1) -> DataFrame:
    rows = [
        (n, f"shard-{n % 2}", f"key:{n}", at(n), text)
        for n, text in enumerate(payloads, first_id)
    ]
    return frame(spark, rows, STREAM_RECORDS_SCHEMA)
