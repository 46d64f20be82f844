"""Decode the record stream in batch and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from paceline.operators.envelopes import (
    READING_COLUMNS,
    decode,
    extract_partition_key_devices,
    rejection_reason,
)
from paceline.operators.registry import EXTRA_FIELDS, get_strictest_registrations
from paceline.operators.skew import lookup_join
from paceline.session import persisted
from paceline.sinks.store import Store
from paceline.sources.tables import Tables

ACCEPTED = "accepted"
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = (
    "sequence_number",
    "shard_id",
    "partition_key",
    "arrived_at",
    "reason",
    "payload",
)


def clean_readings(records: DataFrame) -> DataFrame:
    """Return a typed reading for every record with non-null time and device fields, even if they fail to parse."""
    has_key_fields = col("time_text").isNotNull() & col("device_text").isNotNull()
    return (
        decode(records)
        .filter(has_key_fields)
        .select("sequence_number", *READING_COLUMNS)
    )


def validate_records(records: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per record with its reading, its device's strictest registration and any rejection ``reason``.

    Only rejected records keep their partition key and payload, so the result is small enough to cache.
    """
    df = lookup_join(
        decode(records),
        get_strictest_registrations(thresholds),
        how="left",
        profile=extract_partition_key_devices(records),
    )
    df = df.withColumn(
        "reason", rejection_reason(registered=col("registry_rows").isNotNull())
    )
    is_rejected = col("reason").isNotNull()
    df = df.withColumns(
        {name: when(is_rejected, col(name)) for name in ("partition_key", "payload")}
    )
    registry_columns = [
        name
        for name in ("cyclist", "threshold_speed", "registry_rows", EXTRA_FIELDS)
        if name in df.columns
    ]
    return df.select(*QUARANTINE_COLUMNS, *READING_COLUMNS, *registry_columns)


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNull())


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def split_records(records: DataFrame, thresholds: DataFrame, store: Store) -> None:
    """Write valid records to the accepted table as readings, and the rest to quarantine with payload and reason."""
    with store.next_batch() as batch, persisted(
        validate_records(records, thresholds)
    ) as validated:
        batch.replace(
            ACCEPTED,
            filter_accepted(validated).select("sequence_number", *READING_COLUMNS),
        )
        batch.replace(QUARANTINE, filter_rejected(validated))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stream's envelopes into typed readings, before any join or zero-filling."""
    return clean_readings(Tables(spark, data_dir).records())


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into accepted and rejected records, and return the rejected ones with their reasons."""
    tables = Tables(spark, data_dir)
    store = Store.fresh(spark, "quarantine_bad_records")
    split_records(tables.records(), tables.thresholds(), store)
    return store.read(QUARANTINE).drop("partition_key")
