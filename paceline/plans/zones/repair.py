"""Repair jobs for the keyed store after lost batches, late registrations and threshold changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from paceline.functions.measures import zone
from paceline.operators.classify import classify_by_strictest_registration
from paceline.operators.envelopes import (
    decode_keyed_readings,
    extract_partition_key_devices,
)
from paceline.operators.ranking import get_top_row_per_key
from paceline.operators.registry import (
    apply_changes,
    get_latest_changes,
    get_min_thresholds,
)
from paceline.operators.skew import lookup_join, repartition_if_small
from paceline.plans.ingest.stream_audit import with_unread_flag
from paceline.plans.registry.load import THRESHOLD_TABLE, load_uploads
from paceline.schemas import MEASURES, SPEED
from paceline.session import materialise
from paceline.sinks.keyed import ZONE_ITEMS, get_extra_item_columns, seed_items
from paceline.sinks.store import BATCH, DAY, Store
from paceline.sources.tables import Tables

REPLAY_LIST = "replay_list"


def reclassify(store: Store, thresholds: DataFrame) -> DataFrame:
    """Reclassify stored items against their device's minimum threshold and return the items that changed.

    Items of unregistered devices are left unchanged. The update is written in a single batch and is idempotent.
    """
    new_thresholds = get_min_thresholds(thresholds).withColumnRenamed(
        "threshold_speed", "new_threshold"
    )
    with store.next_batch() as output:
        versions = ZONE_ITEMS.versions(store).drop(BATCH)
        items = lookup_join(ZONE_ITEMS.read(store), new_thresholds, profile=versions)
        outdated = items.filter(
            ~col("threshold_speed").eqNullSafe(col("new_threshold"))
        )
        outdated = materialise(
            outdated.withColumn("new_zone", zone(threshold="new_threshold"))
        )
        updates = outdated.withColumns(
            {"threshold_speed": col("new_threshold"), "zone": col("new_zone")}
        )
        ZONE_ITEMS.upsert(output, updates, get_extra_item_columns(versions))
    return outdated.select(
        "device_id",
        "ts",
        SPEED,
        col("threshold_speed").alias("old_threshold"),
        "new_threshold",
        zone().alias("old_zone"),
        "new_zone",
    )


def find_discrepancies(
    records: DataFrame, offsets: DataFrame, items: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return readings up to the committed offsets that are missing from ``items`` or stored with different measures."""
    consumed = with_unread_flag(
        repartition_if_small(records, "sequence_number"), offsets
    ).filter("NOT unread")
    devices = thresholds.select("device_id")
    registered = lookup_join(
        decode_keyed_readings(consumed),
        devices,
        how="left_semi",
        profile=extract_partition_key_devices(consumed),
    )
    expected = get_top_row_per_key(
        registered.fillna(0, list(MEASURES)), ZONE_ITEMS.key, ZONE_ITEMS.rank
    )
    actual = items.select(*ZONE_ITEMS.key, struct(*MEASURES).alias("stored"))
    discrepancy_type = when(col("stored").isNull(), "missing").when(
        col("stored") != struct(*MEASURES), "different"
    )
    return (
        expected.join(actual, list(ZONE_ITEMS.key), "left")
        .select(
            *ZONE_ITEMS.key,
            "sequence_number",
            discrepancy_type.alias("problem"),
            *MEASURES,
        )
        .filter(col("problem").isNotNull())
    )


def backfill_new_devices(
    records: DataFrame,
    old_thresholds: DataFrame,
    new_thresholds: DataFrame,
    store: Store,
) -> None:
    """Upsert the readings of devices that are in ``new_thresholds`` but not in ``old_thresholds``."""
    new_registrations = new_thresholds.join(old_thresholds, "device_id", "left_anti")
    recovered = classify_by_strictest_registration(
        decode_keyed_readings(records),
        new_registrations,
        profile=extract_partition_key_devices(records),
    )
    with store.next_batch() as output:
        ZONE_ITEMS.upsert(output, recovered)


def reclassify_store_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify a copy of the stored items against the updated thresholds and report the changes."""
    tables = Tables(spark, data_dir)
    store = Store.fresh(spark, "reclassify_store_items")
    seed_items(store, tables.read("store_items"))
    return reclassify(
        store, apply_changes(tables.thresholds(), get_latest_changes(tables.changes()))
    )


def reconcile_store_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a replay list of the readings that a previous consumer read but lost or stored incorrectly."""
    tables = Tables(spark, data_dir)
    store = Store.fresh(spark, "reconcile_store_with_stream")
    discrepancies = find_discrepancies(
        tables.records(),
        tables.read("shard_offsets"),
        tables.read("store_items"),
        tables.thresholds(),
    )
    with store.next_batch() as output:
        output.replace(REPLAY_LIST, discrepancies)
    return store.read(REPLAY_LIST, discrepancies.schema)


def replay_after_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending registry files, then backfill readings that were dropped because their device was unregistered."""
    tables = Tables(spark, data_dir)
    store = Store.fresh(spark, "replay_after_registration")
    store.seed(THRESHOLD_TABLE, tables.thresholds())
    old_thresholds = store.read(THRESHOLD_TABLE)
    load_uploads(tables.read("registry_uploads"), store)
    backfill_new_devices(
        tables.records(), old_thresholds, store.read(THRESHOLD_TABLE), store
    )
    return ZONE_ITEMS.read(store).drop(DAY)
