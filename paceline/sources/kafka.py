"""Kafka as the record stream. Reading or writing a topic requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, make_valid_utf8

from paceline.functions.clock import from_instant

# Offsets are only unique within a partition, so sequence numbers encode the partition in their last digits.
_MAX_PARTITIONS = 100_000


def from_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the stream record schema. Invalid UTF-8 is replaced instead of failing the job."""

    def decode_utf8(column: str):
        return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))

    return messages_df.select(
        (col("offset") * _MAX_PARTITIONS + col("partition")).alias("sequence_number"),
        concat_ws("-", "topic", "partition").alias("shard_id"),
        decode_utf8("key").alias("partition_key"),
        from_instant("timestamp").alias("arrived_at"),
        decode_utf8("value").alias("payload"),
    )


def to_kafka_messages(records_df: DataFrame) -> DataFrame:
    """Convert stream records to key/value rows for Spark's Kafka sink."""
    return records_df.select(
        col("partition_key").alias("key"), col("payload").alias("value")
    )


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream all partitions of ``topic`` from the earliest offset, with extra source ``options`` such as rate limits."""
    default_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_messages(
        spark.readStream.format("kafka")
        .options(**default_options | dict(options or {}))
        .load()
    )
