"""Classify streaming readings against thresholds that change while the job is running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.plans.zones.as_of import classify_as_of
from paceline.schemas import CLASSIFIED_SCHEMA
from paceline.sinks.store import BatchOutput
from paceline.sources.replay import replay
from paceline.sources.tables import Stream, Tables
from paceline.streaming.event_time import advance_clock, deduplicate_across_batches
from paceline.streaming.job import LookupTableProvider, StreamJob, load_lookup_table

CLASSIFIED_READINGS_TABLE = "classified"
_CLASSIFIED_SCHEMA = f"reading_id bigint, {CLASSIFIED_SCHEMA}"


def classify_live(
    readings: Stream,
    thresholds: LookupTableProvider,
    changes: LookupTableProvider,
    job: StreamJob,
) -> None:
    """Append classified readings, reloading threshold changes for every batch. Written rows are never updated."""

    def process_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        advance_clock(output, batch_df)
        new_readings_df = deduplicate_across_batches(output, batch_df, batch_df)
        registry_df = load_lookup_table(thresholds, lambda: batch_df)
        output.append(
            CLASSIFIED_READINGS_TABLE,
            classify_as_of(new_readings_df, registry_df, changes(), at="arrived_at"),
        )

    job.run(readings, process_batch)


def stream_zones_with_threshold_changes(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay the archived readings and return each one classified as of its arrival time."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_zones_with_threshold_changes")
    replay(
        tables.readings(),
        lambda readings: classify_live(
            readings, tables.thresholds, tables.changes, job
        ),
    )
    return job.store.read(CLASSIFIED_READINGS_TABLE, _CLASSIFIED_SCHEMA)
