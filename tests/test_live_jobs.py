"""Tests for the incremental output of streaming jobs before their input stream ends."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from paceline.functions.clock import MICROS_PER_MINUTE
from paceline.schemas import READINGS_SCHEMA
from paceline.session import materialise
from paceline.sinks.store import Store
from paceline.streaming import alerts, rider_metrics, windows
from paceline.streaming.event_time import UNTIMELY_READINGS_TABLE
from tests.building import at, frame, payload, readings, records, rows_of, thresholds


def test_alert_is_emitted_once_during_ongoing_red_zone_run(spark, inbox, job):
    readings_df = readings(
        spark, [(1, seconds, 40, 0, 0) for seconds in range(0, 1500, 10)]
    )
    for predicate in ("reading_id <= 70", "reading_id > 70"):
        alerts.alert_on_red_runs(
            inbox.land(readings_df.filter(predicate)),
            lambda: thresholds(spark, [(1, "Ada", 30)]),
            job,
        )
        assert rows_of(
            job.store.read(alerts.ALERTS_TABLE), "run_started_at", "alerted_at"
        ) == [(at(0), at(30))]


def test_inactivity_warning_opens_on_watermark_and_closes_when_readings_resume(
    spark, inbox, job
):
    def run_and_collect_warnings(stream):
        alerts.warn_of_silence(stream, job)
        return rows_of(
            alerts.WARNINGS_TABLE.read(job.store), "last_seen_at", "resumed_at"
        )

    readings_df = readings(spark, [(1, 0, 15, 0, 0), (1, 2000, 3, 0, 0)])
    assert (
        run_and_collect_warnings(inbox.land(readings_df.filter("reading_id = 1"))) == []
    )
    assert (
        run_and_collect_warnings(inbox.heartbeat(at(720))) == []
    ), "a reading from second 120 could still arrive"
    assert run_and_collect_warnings(inbox.heartbeat(at(721))) == [(at(0), None)]
    inbox.land(readings_df.filter("reading_id = 2"))
    assert run_and_collect_warnings(inbox.heartbeat(at(9000))) == [(at(0), at(2000))]


def test_late_reading_merges_two_rides(spark, inbox, job):
    def make_reading(reading_id, event_seconds, arrival_seconds):
        return reading_id, at(event_seconds), 1, 20, 100, 0, at(arrival_seconds)

    windows.track_rides(
        inbox.land(
            frame(
                spark,
                [make_reading(1, 0, 0), make_reading(2, 600, 600)],
                READINGS_SCHEMA,
            )
        ),
        job,
    )
    assert job.store.read(windows.RIDES_TABLE).isEmpty()
    inbox.land(frame(spark, [make_reading(3, 300, 900)], READINGS_SCHEMA))
    windows.track_rides(inbox.heartbeat(at(9000)), job)
    assert rows_of(
        job.store.read(windows.RIDES_TABLE), "started_at", "ended_at", "readings"
    ) == [(at(0), at(600), 3)]


def test_too_late_or_too_early_readings_are_quarantined(spark, inbox, job):
    stream = inbox.land(
        records(
            spark, [payload(seconds, "1", "30") for seconds in (-599, -599, 603, 605)]
        )
    )
    rider_metrics.track_rider_metrics(
        stream, lambda: thresholds(spark, [(1, "Ada", 30)]), job
    )
    assert rows_of(job.store.read(UNTIMELY_READINGS_TABLE), "sequence_number") == [
        (2,),
        (4,),
    ]


def test_reading_exactly_at_watermark_is_included_in_ride(spark, inbox, job):
    inbox.land(readings(spark, [(1, 0, 20, 100, 0)]))
    windows.track_rides(inbox.heartbeat(at(900)), job)
    inbox.land(frame(spark, [(2, at(300), 1, 20, 100, 0, at(900))], READINGS_SCHEMA))
    windows.track_rides(inbox.heartbeat(at(1201)), job)
    assert rows_of(job.store.read(windows.RIDES_TABLE), "started_at", "ended_at") == [
        (at(0), at(300))
    ]


def test_stateful_job_cannot_resume_without_its_checkpoint(spark, inbox, job, tmp_path):
    stream = inbox.land(readings(spark, [(1, 0, 20, 100, 0)]))
    windows.track_rides(stream, job)
    with pytest.raises(ValueError, match="needs a new store"):
        windows.track_rides(stream, replace(job, checkpoint=str(tmp_path / "other")))


def test_long_running_job_closes_windows_as_watermark_advances(spark, inbox, job):
    def wait_for_rides(count: int) -> list[tuple]:
        deadline = time.monotonic() + 180
        reader = Store(spark, job.store.root.path)
        while (
            len(
                rides := rows_of(
                    reader.read(windows.RIDES_TABLE, "started_at timestamp_ntz")
                )
            )
            < count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)
        return rides

    stream = inbox.land(readings(spark, [(1, 0, 20, 100, 0), (1, 2000, 20, 100, 0)]))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            windows.track_rides, stream, replace(job, interval="1 second")
        )
        try:
            assert wait_for_rides(1) == [(at(0),)]
            inbox.heartbeat(at(9000))
            assert wait_for_rides(2) == [(at(0),), (at(2000),)]
        finally:
            for query in spark.streams.active:
                query.stop()


def test_rider_metrics_batch_triggers_four_writes_and_no_other_actions(
    spark, inbox, job, monkeypatch
):
    def make_spy(name: str, action):
        return lambda *args, **kwargs: actions.append(name) or action(*args, **kwargs)

    registry_df = materialise(thresholds(spark, [(1, "Ada", 30)]))
    actions = []
    for cls, names in {
        type(registry_df.write): ["parquet"],
        type(registry_df): ["collect", "count", "isEmpty"],
    }.items():
        for name in names:
            monkeypatch.setattr(cls, name, make_spy(name, getattr(cls, name)))
    for first_id in (1, 1000):
        stream = inbox.land(
            records(
                spark, [payload(first_id + n, "1", "30") for n in range(5)], first_id
            )
        )
        actions.clear()
        rider_metrics.track_rider_metrics(stream, lambda: registry_df, job)
    assert actions == ["parquet"] * 4, "arrivals, metrics, last readings and progress"
    assert rider_metrics.METRICS_TABLE.read(job.store).count() == 5


def test_on_time_reading_behind_watermark_is_quarantined_not_dropped(spark, inbox, job):
    readings_df = readings(spark, [(1, 5000, 20, 0, 0), (1, 0, 20, 0, 0)])
    for reading_id in (1, 2):
        alerts.warn_of_silence(
            inbox.land(readings_df.filter(f"reading_id = {reading_id}")), job
        )
    assert rows_of(job.store.read(UNTIMELY_READINGS_TABLE), "reading_id") == [(2,)]


@pytest.mark.parametrize(
    ("track", "open_rows"),
    [(windows.track_rides, 1), (windows.track_sliding_power, 23)],
)
def test_window_state_stores_aggregates_not_raw_readings(
    spark, inbox, job, track, open_rows
):
    track(
        inbox.land(readings(spark, [(1, n / 10, 20, 100, 0) for n in range(6000)])), job
    )
    state_df = spark.read.format("statestore").load(f"{job.checkpoint}/aggregation")
    assert state_df.filter("key.device_id IS NOT NULL").count() == open_rows
    assert (
        sum(job.store.read(table).count() for table in job.store.tables()) <= 22
    ), "the batch's sums, and its last id"


def test_window_length_need_not_be_multiple_of_slide(spark, inbox, job):
    inbox.land(
        readings(
            spark, [(1, 30, 20, 100, 0), (1, 90, 20, 200, 0), (1, 150, 20, 600, 0)]
        )
    )
    windows.track_sliding_power(
        inbox.heartbeat(at(9000)),
        job,
        length=3 * MICROS_PER_MINUTE,
        slide=2 * MICROS_PER_MINUTE,
    )
    actual = rows_of(
        job.store.read(windows.WINDOWS_TABLE), "window_start", "mean_power"
    )
    assert actual == [(at(-120), 100.0), (at(0), 300.0), (at(120), 600.0)]


def reference_rejected_uploads(devices_per_upload: list[set]) -> list[tuple]:
    claimed_devices, rejected_uploads = set(), []
    for index, devices in enumerate(devices_per_upload):
        if claimed_devices & devices:
            rejected_uploads.append((-index,))
        else:
            claimed_devices |= devices
    return sorted(rejected_uploads)


def make_claims_df(spark, devices_per_upload: list[set]):
    claims = [
        (at(index), -index, device)
        for index, devices in enumerate(devices_per_upload)
        for device in devices
    ]
    return frame(
        spark, claims, "uploaded_at timestamp_ntz, upload_id bigint, device_id bigint"
    )
