"""Run the consumer and forward its items and messages to external services."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, substring_index

from paceline.operators.ranking import get_top_row_per_key
from paceline.schemas import MEASURE_FIELDS, MEASURES, THRESHOLDS_SCHEMA
from paceline.session import new_workspace_path
from paceline.sinks.external import (
    SendFunction,
    deliver_messages,
    forward_items,
    initialise_offset,
)
from paceline.sinks.folder_service import OUTAGE_MESSAGE, FolderService, read_received
from paceline.sinks.keyed import ZONE_ITEMS, seed_items
from paceline.sinks.outbox import MILESTONE_OUTBOX
from paceline.sinks.store import Store
from paceline.sources.replay import replay
from paceline.sources.tables import Tables
from paceline.streaming.consumer import consume
from paceline.streaming.job import StreamJob

_SENT_ITEM_SCHEMA = (
    f"key string, version long, {MEASURE_FIELDS}, {THRESHOLDS_SCHEMA}, Zone string"
)


def forward_changes(
    store: Store,
    offset_store: Store,
    send_items: SendFunction,
    send_messages: SendFunction,
) -> None:
    """Send the items upserted and the milestones reached since the last successful call.

    Items are sent first, so a message never refers to rows that the service has not received.
    """
    forward_items(store, offset_store, send_items)
    deliver_messages(store, MILESTONE_OUTBOX, offset_store, send_messages)


def get_expected_service_state(
    items_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Return the state of services that keep the highest version of each item key and deduplicate messages."""
    parsed_items_df = items_df.select(
        from_json("text", _SENT_ITEM_SCHEMA).alias("item")
    ).select("item.*")
    latest_items_df = get_top_row_per_key(parsed_items_df, ["key"], ["version"]).select(
        lit("item").alias("kind"),
        "device_id",
        substring_index("key", "@", -1).cast("timestamp_ntz").alias("ts"),
        *MEASURES,
        "cyclist",
        "threshold_speed",
        col("Zone").alias("zone"),
    )
    distinct_messages_df = messages_df.distinct().select(
        lit("message").alias("kind"), col("text").alias("message")
    )
    return latest_items_df.unionByName(distinct_messages_df, allowMissingColumns=True)


def _deliver_tolerating_outage(deliver: Callable[[], None]) -> None:
    try:
        deliver()
    except Py4JJavaError as error:
        if OUTAGE_MESSAGE not in str(error):
            raise


def forward_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the stream, forward its changes to mock services with simulated outages, and return their final state."""
    tables = Tables(spark, data_dir)
    base_dir = new_workspace_path(spark, "forward_store_changes")
    job = StreamJob.at(spark, base_dir)
    offset_store = Store(spark, f"{base_dir}/progress")
    item_service = FolderService(f"{base_dir}/items")
    message_service = FolderService(f"{base_dir}/messages")
    seed_items(job.store, tables.read("store_items"))
    initialise_offset(job.store, ZONE_ITEMS.name, offset_store)

    def consume_with_simulated_outage(records: DataFrame) -> None:
        forward_changes(job.store, offset_store, item_service, message_service)
        consume(records, tables.thresholds, job)
        _deliver_tolerating_outage(
            lambda: forward_changes(
                job.store,
                offset_store,
                replace(item_service, fails_after=10),
                message_service,
            )
        )

    replay(tables.records(), consume_with_simulated_outage, by="sequence_number")
    forward_changes(job.store, offset_store, item_service, message_service)
    return get_expected_service_state(
        read_received(spark, item_service), read_received(spark, message_service)
    )
