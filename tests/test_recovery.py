"""Tests that streaming output is unaffected by micro-batch boundaries and by crashes before or after a commit."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, ntile

from paceline.expected import build_sql
from paceline.functions.clock import MICROS_PER_DAY, add_micros
from paceline.plans.ingest.records import QUARANTINE
from paceline.sinks.keyed import ZONE_ITEMS, KeyedTable, seed_items
from paceline.sinks.outbox import MILESTONE_OUTBOX
from paceline.streaming import alerts, consumer, resends, rider_metrics, windows
from paceline.streaming.job import StreamJob
from paceline.streaming.live_thresholds import CLASSIFIED_READINGS_TABLE, classify_live
from tests.building import rows_of
from tests.comparing import assert_tables_equal, run_sql
from tests.streams import with_injected_crashes

NUM_PARTS = 4

# Query name -> (input table, job function, number of side tables the job takes, output table).
ARRIVAL_ORDER_JOBS = {
    "stream_rider_metrics": (
        "stream_records",
        rider_metrics.track_rider_metrics,
        1,
        rider_metrics.METRICS_TABLE,
    ),
    "stream_drop_resent_records": (
        "stream_records",
        resends.drop_resends,
        0,
        resends.DEDUPLICATED_RECORDS_TABLE,
    ),
    "stream_red_zone_leaderboard": (
        "readings",
        rider_metrics.track_leaderboard,
        1,
        rider_metrics.LEADERBOARD_TABLE,
    ),
    "stream_red_zone_alerts": (
        "readings",
        alerts.alert_on_red_runs,
        1,
        alerts.ALERTS_TABLE,
    ),
    "stream_silent_devices": (
        "readings",
        alerts.warn_of_silence,
        0,
        alerts.WARNINGS_TABLE,
    ),
    "stream_zone_windows": (
        "readings",
        windows.track_zone_windows,
        1,
        windows.WINDOWS_TABLE,
    ),
    "stream_sliding_power": (
        "readings",
        windows.track_sliding_power,
        0,
        windows.WINDOWS_TABLE,
    ),
    "stream_ride_sessions": ("readings", windows.track_rides, 0, windows.RIDES_TABLE),
    "stream_zones_with_threshold_changes": (
        "readings",
        classify_live,
        2,
        CLASSIFIED_READINGS_TABLE,
    ),
}


@pytest.fixture
def feed(tables, inbox, monkeypatch):
    """Feed a table in equal-sized batches, so that rides, ties and runs of duplicates span batch boundaries."""

    def feed(
        table_name: str,
        order_by: list,
        run_job,
        send_heartbeat: bool = False,
        safe_commits: int = 0,
    ) -> None:
        df = tables.read(table_name)
        run_job = with_injected_crashes(monkeypatch, run_job, safe_commits)
        bucketed_df = df.withColumn(
            "part", ntile(NUM_PARTS).over(Window.orderBy(*order_by))
        )
        for part in range(1, NUM_PARTS + 1):
            batch_df = bucketed_df.filter(col("part") == part).drop("part")
            if send_heartbeat and part == NUM_PARTS:
                heartbeat_df = df.agg(
                    add_micros(F.max("arrived_at"), MICROS_PER_DAY).alias("arrived_at")
                )
                batch_df = batch_df.unionByName(heartbeat_df, allowMissingColumns=True)
            run_job(inbox.land(batch_df))

    return feed


@pytest.fixture
def assert_stored(tables, job):
    def assert_stored(table: str | KeyedTable, query_name: str) -> None:
        expected = run_sql(build_sql(query_name), tables.folder)
        stored_df = (
            job.store.read(table) if isinstance(table, str) else table.read(job.store)
        )
        assert_tables_equal(
            stored_df.select(*expected.schema.names).toArrow(), expected
        )

    return assert_stored


def test_ride_sessions_recover_from_aggregation_crash(job, feed, assert_stored):
    order_by = ["arrived_at", "reading_id"]
    feed(
        "readings",
        order_by,
        lambda stream: windows.track_rides(stream, job),
        send_heartbeat=True,
        safe_commits=1,
    )
    assert_stored(windows.RIDES_TABLE, "stream_ride_sessions")


def test_consumer_handles_out_of_order_records(tables, job, feed, assert_stored):
    seed_items(job.store, tables.read("store_items"))
    feed(
        "stream_records",
        [F.hash("sequence_number")],
        lambda stream: consumer.consume(stream, tables.thresholds, job),
    )
    assert_stored(ZONE_ITEMS, "stream_zones_to_store")
    assert_stored(QUARANTINE, "quarantine_bad_records")
    assert_stored(MILESTONE_OUTBOX, "stream_milestones")


def test_latest_per_device_handles_reverse_order(tables, job, feed, assert_stored):
    reverse_order = [desc("sequence_number")]
    feed(
        "stream_records",
        reverse_order,
        lambda stream: consumer.track_latest(stream, tables.thresholds, job),
    )
    assert_stored(consumer.LATEST_ITEMS_TABLE, "stream_latest_per_device")


@pytest.mark.parametrize("spared", [0, 1], ids=["while summing", "while publishing"])
def test_running_counts_recover_from_crash(
    spark, tables, job, feed, assert_stored, tmp_path, spared
):
    def run_with_new_job(stream) -> None:
        consumer.count_records(
            stream, tables.thresholds, StreamJob.at(spark, str(tmp_path / "job"))
        )

    feed("stream_records", ["sequence_number"], run_with_new_job, safe_commits=spared)
    state_df = spark.read.format("statestore").load(f"{job.checkpoint}/aggregation")
    assert [tuple(row.value) for row in state_df.collect()] == rows_of(
        job.store.read(consumer.COUNTS_TABLE)
    )
    assert_stored(consumer.COUNTS_TABLE, "stream_running_count")
    assert_stored(MILESTONE_OUTBOX, "stream_milestones")


def test_resume_from_shard_offsets_survives_checkpoint_loss(
    tables, job, feed, assert_stored, tmp_path
):
    def run_job(stream, job=job):
        consumer.take_over(stream, tables.read("shard_offsets"), tables.thresholds, job)

    feed("stream_records", ["sequence_number"], run_job)
    run_job(
        tables.stream("stream_records"),
        StreamJob(job.store, str(tmp_path / "new_checkpoint")),
    )
    assert_stored(consumer.CLASSIFIED_LOG_TABLE, "resume_from_shard_offsets")
    offsets_sql = """
        SELECT shard_id, max(last_sequence_number) AS last_sequence_number
        FROM (FROM shard_offsets UNION ALL SELECT shard_id, sequence_number FROM stream_records) GROUP BY shard_id"""
    assert_tables_equal(
        job.store.read(consumer.POSITIONS_TABLE).toArrow(),
        run_sql(offsets_sql, tables.folder),
    )
