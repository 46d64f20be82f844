"""End-to-end pipeline that runs the registry loader, the producer and the consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.plans.ingest.publish import RECORDS, Producer, publish
from paceline.plans.registry.load import THRESHOLD_TABLE, load_uploads, read_thresholds
from paceline.schemas import CLASSIFIED_COLUMNS, STREAM_RECORDS_SCHEMA
from paceline.session import new_workspace_path
from paceline.sinks.keyed import ZONE_ITEMS
from paceline.sinks.store import Store
from paceline.sources.stores import stream_committed_batches
from paceline.sources.tables import Tables
from paceline.streaming.consumer import consume
from paceline.streaming.job import StreamJob


def run_pipeline(
    registry_uploads_df: DataFrame,
    telemetry_uploads_df: DataFrame,
    base_dir: str,
    thresholds_df: DataFrame | None = None,
    producer: Producer = Producer(),
) -> Store:
    """Load the registry files, publish the telemetry files, consume the stream, and return the zone store.

    Tables are stored under ``base_dir``, in ``registry``, ``stream`` and ``zones``. Each of the three jobs tracks
    its own progress, so rerunning after an interruption or after new files land processes only the remaining data.
    """
    spark = registry_uploads_df.sparkSession
    registry_store = Store(spark, f"{base_dir}/registry")
    stream_store = Store(spark, f"{base_dir}/stream")
    consumer_job = StreamJob(
        Store(spark, f"{base_dir}/zones"), f"{base_dir}/checkpoint"
    )
    if thresholds_df is not None:
        registry_store.seed(THRESHOLD_TABLE, thresholds_df)
    load_uploads(registry_uploads_df, registry_store)
    publish(telemetry_uploads_df, stream_store, producer)
    consume(
        stream_committed_batches(stream_store, RECORDS, STREAM_RECORDS_SCHEMA),
        lambda: read_thresholds(registry_store),
        consumer_job,
    )
    return consumer_job.store


def csv_to_zone_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the uploaded CSV files and return the classified readings from the keyed store."""
    tables = Tables(spark, data_dir)
    base_dir = new_workspace_path(spark, "csv_to_zone_store")
    upload_dfs = tables.read("registry_uploads"), tables.read("telemetry_uploads")
    store = run_pipeline(
        *upload_dfs, base_dir, tables.thresholds(), Producer(order=["upload_id"])
    )
    return ZONE_ITEMS.read(store).select(*CLASSIFIED_COLUMNS)
