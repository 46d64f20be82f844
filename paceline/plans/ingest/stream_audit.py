"""Record stream audits: payload schema, data quality, record loss per ingestion stage, and consumer lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping,
    inline,
    lit,
    octet_length,
    reverse,
    size,
    struct,
    when,
)

from paceline.functions import json
from paceline.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    to_date,
    floor_timestamp,
)
from paceline.functions.measures import is_red
from paceline.functions.text import is_blank
from paceline.operators.envelopes import (
    decode,
    has_reading_key,
    extract_partition_key_devices,
)
from paceline.operators.registry import drop_null_devices
from paceline.operators.skew import lookup_join, repartition_if_small
from paceline.schemas import MEASURE_NAMES, SPEED, TEXT_COLUMNS
from paceline.sources.tables import Tables


def _deduplicate_members(members: Column) -> Column:
    reversed_keys = reverse(members["key"])
    return F.filter(
        members,
        lambda member, index: array_position(reversed_keys, member["key"])
        == size(members) - index,
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count records per field and JSON type in the envelopes and their ``data``, with first and last seen times.

    Payloads are first grouped by shape (their JSON with values masked), so parsing runs once per shape, not per record.
    """
    shapes = (
        repartition_if_small(records, "sequence_number")
        .groupBy(json.mask_json_values(col("payload")).alias("shape"))
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
        .withColumn("envelope", json.extract_members(col("shape")))
        .withColumn("envelope", _deduplicate_members(col("envelope")))
        .withColumn(
            "data",
            get(F.filter("envelope", lambda member: member["key"] == "data"), 0)[
                "value"
            ],
        )
        .withColumn("data", json.extract_members(col("data")))
        .withColumn("data", _deduplicate_members(col("data")))
    )
    sections = shapes.unpivot(
        ["records", "first", "last"], ["envelope", "data"], "section", "members"
    )
    return (
        sections.select("*", inline("members"))
        .groupBy(
            "section",
            col("key").alias("field"),
            json.infer_json_type(col("value")).alias("json_type"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def compute_hourly_funnel(records: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Count the records that pass each ingestion stage, and the output rows they produce, per arrival hour."""
    counts = (
        decode(records)
        .groupBy(
            floor_timestamp("arrived_at", MICROS_PER_HOUR).alias("hour"),
            "readable",
            when(has_reading_key(), col("device_id")).alias("device_id"),
            when(has_reading_key(), col(SPEED)).alias(SPEED),
        )
        .count()
    )
    # The per-device grouping set counts each record once; the (device, threshold) set counts its join matches.
    registry = (
        drop_null_devices(thresholds)
        .groupingSets(
            [["device_id"], ["device_id", "threshold_speed"]],
            "device_id",
            "threshold_speed",
        )
        .agg(
            count("*").alias("registry_rows"),
            (grouping("threshold_speed") == 1).alias("whole_device"),
        )
    )
    is_device_level = col("whole_device")
    is_unmatched_or_device_level = is_device_level.isNull() | is_device_level

    def count_where(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(when(condition, col("count") * weight).otherwise(0))

    return (
        lookup_join(
            counts, registry, how="left", profile=extract_partition_key_devices(records)
        )
        .groupBy("hour")
        .agg(
            count_where(is_unmatched_or_device_level).alias("records"),
            count_where(is_unmatched_or_device_level & col("readable")).alias(
                "readable"
            ),
            count_where(
                is_unmatched_or_device_level & col("device_id").isNotNull()
            ).alias("keyed"),
            count_where(is_device_level).alias("registered"),
            count_where(is_device_level, col("registry_rows")).alias("rows_written"),
            count_where(is_red(), col("registry_rows")).alias("red_rows"),
        )
    )


def profile_value_quality(records: DataFrame) -> DataFrame:
    """Count missing, blank, integer, truncated decimal and unparseable raw values per day and field."""
    fields = [
        struct(
            lit(name).alias("field"),
            col(TEXT_COLUMNS[column]).alias("text"),
            col(column).cast("int").alias("value"),
        )
        for column, name in {"device_id": "device", **MEASURE_NAMES}.items()
    ]
    text, value = col("text"), col("value")
    field_values = (
        decode(records)
        .filter("readable")
        .select(to_date("arrived_at").alias("day"), inline(array(*fields)))
    )
    return field_values.groupBy("day", "field").agg(
        count_if(text.isNull()).alias("missing"),
        count_if(value.isNull() & text.isNotNull() & is_blank(text)).alias("blank"),
        count_if(value.isNotNull() & ~text.contains(".")).alias("whole"),
        count_if(value.isNotNull() & text.contains(".")).alias("truncated"),
        count_if(value.isNull() & ~is_blank(text)).alias("junk"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def with_unread_flag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add an ``unread`` flag, true if the record is past its shard's committed offset or the shard has no offset."""
    is_unread = coalesce(
        col("sequence_number") > col("last_sequence_number"), lit(True)
    )
    return (
        lookup_join(records, offsets, "shard_id", "left")
        .withColumn("unread", is_unread)
        .drop("last_sequence_number")
    )


def compute_shard_backlog(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute each shard's volume, peak records per minute, and backlog past its committed offset."""
    record_sizes = records.select(
        "sequence_number",
        "shard_id",
        "arrived_at",
        octet_length("payload").alias("bytes"),
    )
    minute_stats = (
        with_unread_flag(record_sizes, offsets)
        .groupBy("shard_id", floor_timestamp("arrived_at", MICROS_PER_MINUTE))
        .agg(
            count("*").alias("records"),
            F.sum("bytes").alias("payload_bytes"),
            count_if("unread").alias("pending"),
            F.min(when(col("unread"), col("arrived_at"))).alias("oldest_pending_at"),
        )
    )
    shard_stats = minute_stats.groupBy("shard_id").agg(
        F.sum("records").alias("records"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.max("records").alias("peak_per_minute"),
        F.sum("pending").alias("pending"),
        F.min("oldest_pending_at").alias("oldest_pending_at"),
    )
    count_columns = ["records", "payload_bytes", "peak_per_minute", "pending"]
    return offsets.join(shard_stats, "shard_id", "full").fillna(0, count_columns)


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the fields and JSON types on the stream, to catch schema drift."""
    return profile_payload_fields(Tables(spark, data_dir).records())


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly record counts at each ingestion stage, to show where records are dropped."""
    tables = Tables(spark, data_dir)
    return compute_hourly_funnel(tables.records(), tables.thresholds())


def raw_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the truncated, missing and unparseable values that the zero-filled output hides."""
    return profile_value_quality(Tables(spark, data_dir).records())


def shard_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load and the stopped consumer's lag for each shard."""
    tables = Tables(spark, data_dir)
    return compute_shard_backlog(tables.records(), tables.read("shard_offsets"))
