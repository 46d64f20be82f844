"""Batch classification of archived readings and retained stream records, and export of the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from paceline.functions import messages
from paceline.functions.clock import to_date, floor_to_multiple, timestamp_literal
from paceline.functions.items import item_to_json
from paceline.functions.measures import zone
from paceline.operators.classify import classify
from paceline.operators.envelopes import (
    READING_COLUMNS,
    decode,
    extract_partition_key_devices,
)
from paceline.operators.readings import select_keyed_readings
from paceline.operators.registry import count_registry_rows, drop_null_devices
from paceline.operators.series import with_running_total
from paceline.operators.skew import lookup_join
from paceline.schemas import CLASSIFIED_SCHEMA, CLASSIFIED_COLUMNS, MEASURES
from paceline.session import materialise, new_workspace_path
from paceline.sinks.outbox import MILESTONE_INTERVAL, MILESTONE_OUTBOX
from paceline.sinks.store import DAY, Store
from paceline.sources.tables import Tables

ZONE_HISTORY = "zone_history"
PREVIEW_ROWS = 20


def classify_archive(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Deduplicate readings and classify each against every threshold row of its device, filling null measures with 0."""
    deduplicated = (
        drop_null_devices(readings).select("reading_id", *READING_COLUMNS).distinct()
    )
    return classify(deduplicated, thresholds, profile=readings).select(
        "reading_id", *CLASSIFIED_COLUMNS
    )


def to_json_items(classified: DataFrame) -> DataFrame:
    """Serialise each classified reading as a JSON item for a key-value store."""
    return classified.select("reading_id", item_to_json().alias("item"))


def export_items(items: DataFrame, path: str, compression: str | None = None) -> None:
    """Write items as JSON Lines to ``path``, which must not exist yet. ``compression`` is a codec such as gzip."""
    items.select("item").write.text(path, compression=compression)


def backfill(records: DataFrame, thresholds: DataFrame, store: Store) -> None:
    """Overwrite the history table with the classified readings from ``records``, partitioned by day.

    Readings with an unparseable timestamp are kept in the null day partition.
    """
    readings = (
        decode(records)
        .filter(col("time_text").isNotNull())
        .select("sequence_number", *READING_COLUMNS)
    )
    history = classify(
        readings, thresholds, profile=extract_partition_key_devices(records)
    )
    history = history.select(
        "sequence_number", *CLASSIFIED_COLUMNS, to_date("ts").alias(DAY)
    )
    with store.next_batch() as output:
        output.replace(ZONE_HISTORY, history.hint("rebalance", DAY), by_day=True)


def get_latest_classified(
    readings: DataFrame, thresholds: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the latest ``num_rows`` reading-threshold pairs with row numbers, preserving null measures.

    If ``num_rows`` registered devices have reported since a cutoff time, no older reading can be in the result. One
    aggregation finds that cutoff, so the second scan only reads and deduplicates rows from the cutoff onwards.
    """
    keyed_readings = select_keyed_readings(readings, *MEASURES)
    devices = thresholds.select("device_id")
    last_seen = (
        keyed_readings.groupBy("device_id")
        .agg(F.max("ts").alias("ts"))
        .join(devices, "device_id", "left_semi")
    )
    latest_devices = last_seen.orderBy(desc("ts")).limit(num_rows).collect()
    recent = (
        keyed_readings.filter(col("ts") >= timestamp_literal(latest_devices[-1].ts))
        if len(latest_devices) == num_rows
        else keyed_readings
    )
    newest_first = [desc("ts"), desc("reading_id")]
    order_cols = [
        *newest_first,
        asc_nulls_last("threshold_speed"),
        asc_nulls_last("cyclist"),
    ]
    registered = lookup_join(
        recent.distinct(), devices, how="left_semi", profile=recent
    )
    latest_readings = registered.orderBy(*newest_first).limit(num_rows)
    classified = (
        latest_readings.join(thresholds, "device_id")
        .orderBy(*order_cols)
        .limit(num_rows)
        .withColumn("zone", zone())
    )
    position = row_number().over(Window.orderBy(*order_cols))
    return classified.select(
        position.alias("position"), "reading_id", *CLASSIFIED_COLUMNS
    )


def find_milestones(
    readings: DataFrame, thresholds: DataFrame, interval: int = MILESTONE_INTERVAL
) -> DataFrame:
    """Return the reading and message for every ``interval``-th row written when loading in arrival order."""
    deduplicated = (
        drop_null_devices(readings)
        .select("device_id", "arrived_at", "reading_id")
        .distinct()
    )
    weighted = lookup_join(
        deduplicated, count_registry_rows(thresholds), profile=readings
    ).drop("device_id")
    order_cols = ["arrived_at", "reading_id"]
    cumulative = with_running_total(
        weighted, order_cols, col("registry_rows"), "last_row", readings.count()
    )
    # A reading that matches many registry rows can cross several milestones at once.
    first_milestone = (
        floor_to_multiple(col("last_row") - col("registry_rows"), interval) + interval
    )
    return (
        cumulative.filter(first_milestone <= col("last_row"))
        .select(
            explode(sequence(first_milestone, col("last_row"), lit(interval))).alias(
                "milestone"
            ),
            "reading_id",
            col("arrived_at").alias("reached_at"),
        )
        .withColumn(
            "message",
            messages.format_count_message(messages.MILESTONE_TEMPLATE, "milestone"),
        )
    )


def enqueue_new_milestones(milestones: DataFrame, store: Store) -> None:
    """Append the ``milestones`` that are not already in the outbox."""
    with store.next_batch() as output:
        existing = store.read(MILESTONE_OUTBOX, milestones.schema)
        output.append(
            MILESTONE_OUTBOX, milestones.join(existing, "milestone", "left_anti")
        )


def classify_archived_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every archived reading as red or safe against each threshold registered for its device."""
    tables = Tables(spark, data_dir)
    return classify_archive(tables.readings(), tables.thresholds())


def encode_store_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the classified archive as gzipped JSON Lines and return each item with its reading ID."""
    # Materialise the typed rows: they are much smaller than the JSON, which repeats the field names in every item.
    items = to_json_items(materialise(classify_archived_readings(spark, data_dir)))
    export_items(items, new_workspace_path(spark, "encode_store_items"), "gzip")
    return items


def backfill_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the whole retained stream into a date-partitioned history table and return that table."""
    tables = Tables(spark, data_dir)
    store = Store.fresh(spark, "backfill_zone_history")
    backfill(tables.records(), tables.thresholds(), store)
    return store.read(ZONE_HISTORY, f"sequence_number bigint, {CLASSIFIED_SCHEMA}")


def preview_latest_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest classified readings as a sanity check of the join."""
    tables = Tables(spark, data_dir)
    return get_latest_classified(tables.readings(), tables.thresholds())


def load_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a progress message to the outbox for every 100th row of a batch load and return the outbox."""
    tables = Tables(spark, data_dir)
    store = Store.fresh(spark, "load_milestones")
    enqueue_new_milestones(
        find_milestones(tables.readings(), tables.thresholds()), store
    )
    return store.read(MILESTONE_OUTBOX)
