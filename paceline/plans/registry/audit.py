"""Audit the threshold table for issues that the join hides: duplicate registrations, coverage gaps and shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from paceline.functions.clock import to_date
from paceline.functions.measures import is_red
from paceline.operators.components import connected_components
from paceline.operators.registry import drop_null_devices
from paceline.operators.skew import lookup_join, lookup_join_distinct
from paceline.schemas import SPEED
from paceline.session import materialise
from paceline.sources.tables import Tables


def find_conflicts(thresholds: DataFrame, readings: DataFrame) -> DataFrame:
    """Return devices with multiple registry rows, their join fan-out, and how many readings those rows disagree on."""
    threshold = col("threshold_speed")
    conflicts = (
        drop_null_devices(thresholds)
        .groupBy("device_id")
        .agg(
            count("*").alias("registry_rows"),
            count_distinct(struct("cyclist")).alias("cyclists"),
            count_distinct(struct(threshold)).alias("thresholds"),
            F.min(threshold).alias("lowest"),
            when(every(threshold.isNotNull()), F.max(threshold)).alias("highest"),
        )
        .filter(col("registry_rows") > 1)
    )
    conflicts = materialise(conflicts)
    # A null threshold is never exceeded, so it counts as the highest.
    is_disputed = is_red(threshold="lowest") & ~is_red(threshold="highest")
    bounds = conflicts.select("device_id", "lowest", "highest")
    reading_counts = (
        lookup_join_distinct(readings.select("device_id", "reading_id", SPEED), bounds)
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            count_if(is_disputed).alias("disputed_readings"),
        )
    )
    return (
        conflicts.join(reading_counts, "device_id", "left")
        .fillna(0, ["readings", "disputed_readings"])
        .withColumn("extra_rows", col("readings") * (col("registry_rows") - 1))
        .select(
            "device_id",
            "registry_rows",
            "cyclists",
            "thresholds",
            "readings",
            "extra_rows",
            "disputed_readings",
        )
    )


def compute_registry_coverage(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return every active or registered device, with a status showing whether a threshold covers its readings."""
    daily_activity = (
        drop_null_devices(readings)
        .select("device_id", "reading_id", "ts")
        .distinct()
        .groupBy("device_id", to_date("ts").alias("day"))
        .agg(
            count("*").alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    active_devices = daily_activity.groupBy("device_id").agg(
        F.sum("readings").alias("readings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count("day").alias("active_days"),
    )
    registered_devices = (
        drop_null_devices(thresholds)
        .groupBy("device_id")
        .agg(
            count("*").alias("registry_rows"),
            count("threshold_speed").alias("thresholds"),
        )
    )
    status = (
        when(col("registry_rows") == 0, "unregistered")
        .when(col("readings") == 0, "silent")
        .when(col("thresholds") == 0, "no_threshold")
        .otherwise("covered")
    )
    devices = active_devices.join(registered_devices, "device_id", "full").fillna(
        0, ["readings", "registry_rows", "active_days"]
    )
    return devices.select(
        "device_id",
        status.alias("status"),
        "readings",
        "registry_rows",
        "first_ts",
        "last_ts",
        "active_days",
    )


def group_by_shared_cyclists(registrations: DataFrame) -> DataFrame:
    """Group devices that share a cyclist, directly or transitively, using the lowest device ID as the group ID.

    Names are matched ignoring case and surrounding spaces. Each device is linked only to the lowest device ID with
    the same name, rather than pairwise, so a placeholder name on thousands of devices costs one edge per device.
    """
    normalised_name = nullif(lower(trim("cyclist")), lit(""))
    pairs = materialise(
        drop_null_devices(registrations)
        .select("device_id", normalised_name.alias("name"))
        .distinct()
    )
    named_pairs = pairs.filter(col("name").isNotNull())
    anchors = named_pairs.groupBy("name").agg(F.min("device_id").alias("anchor"))
    edges = materialise(lookup_join(pairs, anchors, "name", "left").drop("name"))
    roots = connected_components(edges).toDF("device_id", "root")
    # Each name has exactly one anchor device, so counting names only at their anchor avoids double counting.
    devices = edges.groupBy("device_id").agg(
        count_if(col("anchor") == col("device_id")).alias("names")
    )
    members = devices.join(roots, "device_id", "left").withColumn(
        "group_id", coalesce("root", "device_id")
    )
    members = materialise(members.select("device_id", "group_id", "names"))
    groups = members.groupBy("group_id").agg(
        count("*").alias("devices"), F.sum("names").alias("cyclists")
    )
    return lookup_join(members, groups, "group_id").select(
        "device_id", "group_id", "devices", "cyclists"
    )


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that are registered more than once, and measure the impact."""
    tables = Tables(spark, data_dir)
    return find_conflicts(tables.thresholds(), tables.readings())


def device_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unregistered devices that send readings, and registered devices that never do."""
    tables = Tables(spark, data_dir)
    return compute_registry_coverage(tables.readings(), tables.thresholds())


def linked_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices linked by past or current registrations, so that they can be reviewed together."""
    tables = Tables(spark, data_dir)
    thresholds = tables.thresholds()
    return group_by_shared_cyclists(
        thresholds.unionByName(tables.changes().select(*thresholds.columns))
    )
