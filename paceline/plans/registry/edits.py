"""Merge staff changes into the threshold table and build its history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paceline.operators.ranking import get_top_row_per_key
from paceline.operators.registry import (
    apply_changes,
    is_removal,
    get_latest_changes,
    drop_null_devices,
)
from paceline.operators.series import Neighbours, after, apply_ordered_by_key
from paceline.operators.skew import lookup_join
from paceline.plans.registry.load import THRESHOLD_TABLE
from paceline.schemas import THRESHOLD_CHANGES_SCHEMA, THRESHOLDS_SCHEMA
from paceline.sinks.store import Store
from paceline.sources.tables import Tables

LATEST_CHANGES = "deciding_changes"
THRESHOLD_HISTORY = "threshold_history"


def merge_changes(changes: DataFrame, registry: Store) -> None:
    """Apply upserts and deletes by device in a single batch.

    The latest change per device, including deletes, is stored alongside the table. A change is applied only if it
    supersedes the stored one, so changes may be split across runs, arrive out of order or be replayed.
    """
    with registry.next_batch() as output:
        stored_changes = registry.read(LATEST_CHANGES, THRESHOLD_CHANGES_SCHEMA)
        latest_changes = output.replace(
            LATEST_CHANGES, get_latest_changes(stored_changes.unionByName(changes))
        )
        current = registry.read(THRESHOLD_TABLE, THRESHOLDS_SCHEMA, further=True)
        merged = apply_changes(
            current, latest_changes.join(stored_changes, "change_id", "left_anti")
        )
        output.replace(THRESHOLD_TABLE, merged)


def build_validity_periods(thresholds: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per registration version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    valid_changes = drop_null_devices(changes)
    deduplicated = get_top_row_per_key(
        valid_changes, ["device_id", "changed_at"], ["change_id"]
    )
    changed_versions = apply_ordered_by_key(
        deduplicated,
        neighbours=Neighbours(ahead=["changed_at"]),
        order=["changed_at"],
        copies=False,
    )
    validity_cols = {"valid_from": col("changed_at"), "valid_to": after("changed_at")}
    changed_versions = changed_versions.filter(~is_removal()).withColumns(validity_cols)
    first_changes = valid_changes.groupBy("device_id").agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = lookup_join(
        drop_null_devices(thresholds).distinct(),
        first_changes,
        how="left",
        profile=thresholds,
    )
    versions = changed_versions.unionByName(initial_versions, allowMissingColumns=True)
    return versions.select(
        "device_id", "cyclist", "threshold_speed", "valid_from", "valid_to", "change_id"
    )


def merge_threshold_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staff changes into a stored threshold table and return it with each row's latest ``change_id``."""
    tables = Tables(spark, data_dir)
    registry = Store.fresh(spark, "merge_threshold_changes")
    registry.seed(THRESHOLD_TABLE, tables.thresholds())
    merge_changes(tables.changes(), registry)
    latest_changes = registry.read(LATEST_CHANGES, THRESHOLD_CHANGES_SCHEMA).select(
        "device_id", "change_id"
    )
    return lookup_join(
        registry.read(THRESHOLD_TABLE, THRESHOLDS_SCHEMA), latest_changes, how="left"
    )


def threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the validity periods of all registrations, for point-in-time evaluation of past readings."""
    tables = Tables(spark, data_dir)
    registry = Store.fresh(spark, "threshold_history")
    with registry.next_batch() as output:
        output.replace(
            THRESHOLD_HISTORY,
            build_validity_periods(tables.thresholds(), tables.changes()),
        )
    return registry.read(THRESHOLD_HISTORY)
