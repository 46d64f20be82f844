"""Recover readings from records that the consumer rejects."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_extract, substr, when

from paceline.functions.text import lenient_int, utc_time
from paceline.operators.envelopes import (
    READING_COLUMNS,
    decode,
    has_reading_key,
    sender,
)
from paceline.schemas import BYTE_ORDER_MARK, SPEED, TELEMETRY_HEADERS
from paceline.sources.tables import Tables


def _extract_intact_value(header: str) -> Column:
    """Extract the integer for ``header`` from malformed JSON, requiring a closing quote to rule out truncation."""
    pattern = rf'"(?:\\ufeff|{BYTE_ORDER_MARK})?{re.escape(header)}": ?"([^"]*)"'
    return lenient_int(regexp_extract("payload", pattern, 1))


def salvage_readings(records: DataFrame) -> DataFrame:
    """Return the readings that can be recovered unambiguously, each with the type of ``repair`` applied.

    The producer also writes the timestamp to the partition key, so a missing or invalid timestamp is read from there.
    Intact fields are extracted from malformed JSON, and the reading is kept only if they include the speed. The device
    ID is never read from the partition key, which starts with the speed when the device field was blank.
    """
    is_readable = col("readable")
    partition_key_time = substr(col("partition_key"), length(sender()) + 2)
    recovered_columns = {
        column: when(is_readable, col(column)).otherwise(_extract_intact_value(header))
        for header, column in TELEMETRY_HEADERS.items()
    }
    return (
        decode(records)
        .filter(~has_reading_key())
        .withColumns({"ts": utc_time(partition_key_time), **recovered_columns})
        .filter(has_reading_key() & (is_readable | col(SPEED).isNotNull()))
        .select(
            "sequence_number",
            *READING_COLUMNS,
            when(is_readable, "time").otherwise("json").alias("repair"),
        )
    )


def salvage_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from records with malformed JSON or no valid timestamp, so they can be replayed."""
    return salvage_readings(Tables(spark, data_dir).records())
