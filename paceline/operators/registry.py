"""Views of the threshold table, which has no primary key: a device can have several rows, and all columns are nullable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from paceline.operators.ranking import get_top_row_per_key
from paceline.operators.skew import lookup_join
from paceline.schemas import THRESHOLDS_SCHEMA, get_column_names

REMOVE = "remove"

# Name of the struct that holds any threshold table columns beyond the standard three.
EXTRA_FIELDS = "further"


def drop_null_devices(df: DataFrame) -> DataFrame:
    return df.filter(col("device_id").isNotNull())


def get_min_thresholds(thresholds: DataFrame) -> DataFrame:
    """Return the lowest threshold per registered device, which is null only if all its thresholds are null."""
    return (
        drop_null_devices(thresholds)
        .groupBy("device_id")
        .agg(F.min("threshold_speed").alias("threshold_speed"))
    )


def riders(thresholds: DataFrame) -> DataFrame:
    """Return the lowest threshold per device and cyclist. A null cyclist forms its own group."""
    grouped = drop_null_devices(thresholds).groupBy("device_id", "cyclist")
    return grouped.agg(F.min("threshold_speed").alias("threshold_speed"))


def count_registry_rows(thresholds: DataFrame) -> DataFrame:
    return (
        drop_null_devices(thresholds)
        .groupBy("device_id")
        .agg(count("*").alias("registry_rows"))
    )


def get_strictest_registrations(thresholds: DataFrame) -> DataFrame:
    """Return each device's ``registry_rows`` count and its first row by threshold, then cyclist, with nulls last.

    Jobs that keep one row per reading join to this to avoid join fan-out. If the table has extra columns, the
    selected row's values are in the struct ``further``.
    """
    threshold = col("threshold_speed")
    cyclist = col("cyclist")
    extra_columns = [
        name
        for name in thresholds.columns
        if name.lower() not in get_column_names(THRESHOLDS_SCHEMA)
    ]
    extra_struct = (
        [struct(*[f"`{name}`" for name in extra_columns]).alias(EXTRA_FIELDS)]
        if extra_columns
        else []
    )
    sort_columns = [
        threshold.isNull().alias("no_threshold"),
        threshold.alias("threshold_speed"),
    ]
    sort_columns += [cyclist.isNull().alias("no_name"), cyclist.alias("cyclist")]
    return (
        drop_null_devices(thresholds)
        .groupBy("device_id")
        .agg(
            F.min(struct(*sort_columns, *extra_struct)).alias("first"),
            count("*").alias("registry_rows"),
        )
        .select("device_id", "first.*", "registry_rows")
        .drop("no_threshold", "no_name")
    )


def is_removal() -> Column:
    return col("change_type") == REMOVE


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per device by effective time, regardless of when it was entered."""
    return get_top_row_per_key(
        drop_null_devices(changes), ["device_id"], ["changed_at", "change_id"]
    )


def apply_changes(thresholds: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert or delete the rows of every device in ``latest_changes``, which has one change per device."""
    unchanged_df = lookup_join(thresholds, latest_changes, how="left_anti")
    upserts_df = latest_changes.filter(~is_removal()).select(
        *[name for name in thresholds.columns if name in latest_changes.columns]
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
