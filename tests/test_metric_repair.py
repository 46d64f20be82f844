"""Tests for repairing rider metrics between runs of the streaming job."""

from __future__ import annotations

import pytest

from paceline.streaming.event_time import UNTIMELY_READINGS_TABLE
from paceline.streaming.metric_repair import repair_metrics
from paceline.streaming.rider_metrics import METRICS_TABLE, track_rider_metrics
from tests.building import payload, records, rows_of, thresholds
from tests.streams import crash_at_next_commit


def test_streaming_job_resumes_from_repaired_totals(spark, inbox, job, monkeypatch):
    registry_df = thresholds(spark, [(1, "Ada", 30)])

    def ingest_readings(*readings: tuple) -> None:
        for arrival_seconds, event_seconds, device, speed in readings:
            stream = inbox.land(
                records(
                    spark,
                    [payload(event_seconds, device, speed)],
                    first_id=arrival_seconds,
                )
            )
        track_rider_metrics(stream, lambda: registry_df, job)

    def run_repair() -> list[tuple]:
        rows = rows_of(
            repair_metrics(job.store, registry_df),
            "sequence_number",
            "action",
            "speed_change",
            "red_zone_us",
        )
        return [(*row[:-1], row[-1] // 1_000_000) for row in rows]

    on_time = [(1, 1, 1, 40), (11, 11, 1, 20), (31, 31, 1, 25), (41, 41, 1, 26)]
    too_late = (5000, 21, 1, 35)
    too_early = (5001, 7000, 1, 50)
    unregistered = (5002, 0, 2, 9)
    ingest_readings(*on_time, too_late, too_early, unregistered)
    crash_at_next_commit(monkeypatch, after_it=False)
    with pytest.raises(OSError, match="simulated crash"):
        run_repair()
    assert run_repair() == [
        (31, "corrected", -10, 20),
        (41, "corrected", 1, 20),
        (5000, "added", 15, 10),
    ]
    last_batch = job.store.last_batch()
    assert run_repair() == [] and job.store.last_batch() == last_batch

    ingest_readings((6990, 6990, 1, 10), (7005, 7005, 1, 10), (9000, 9000, 3, 0))
    assert run_repair() == [(5001, "added", 40, 20), (7005, "corrected", -40, 25)]
    totals = [
        total // 1_000_000
        for _, total in rows_of(METRICS_TABLE.read(job.store), "ts", "red_zone_us")
    ]
    assert totals == [0, 10, 10, 20, 20, 20, 20, 25]
    assert rows_of(job.store.read(UNTIMELY_READINGS_TABLE), "sequence_number") == [
        (5002,)
    ]
