"""Tests with hand-calculated results for the jobs whose rules are easiest to get subtly wrong."""

from __future__ import annotations

import pytest

from paceline.plans.ingest.salvage import salvage_readings
from paceline.plans.rides import power, races, summaries
from paceline.plans.zones import as_of, red_time
from paceline.schemas import (
    RACE_ENTRIES_SCHEMA,
    RACES_SCHEMA,
    STREAM_RECORDS_SCHEMA,
    THRESHOLD_CHANGES_SCHEMA,
)
from tests.building import at, frame, payload, readings, rows_of, thresholds

SECOND = 1_000_000


def steady(device: int, start: int, duration_seconds: int, speed: int) -> list[tuple]:
    return [
        (device, time, speed, 100, 0)
        for time in range(start, start + duration_seconds + 1, 10)
    ]


def test_standings_for_concurrent_races_starting_across_time_bucket_boundary(spark):
    races_df = frame(
        spark,
        [(1, "Short", at(297), at(900), 1), (2, "Long", at(297), at(9000), 2)],
        RACES_SCHEMA,
    )
    entries = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 7),
        (1, None),
        (2, 1),
        (2, 5),
        (9, 1),
    ]
    rows = (
        steady(1, 297, 300, 36)
        + steady(2, 304, 300, 40)
        + steady(3, 297, 50, 36)
        + steady(7, 0, 290, 36)
    )
    rows += steady(5, 297, 100, 36) + steady(5, 5000, 150, 36)
    non_entrant_rows = steady(6, 297, 300, 60)
    entries_df = frame(
        spark,
        [(entry_id, *entry) for entry_id, entry in enumerate(entries)],
        RACE_ENTRIES_SCHEMA,
    )
    actual_df = races.compute_standings(
        readings(spark, rows + non_entrant_rows), races_df, entries_df
    )
    assert rows_of(actual_df.drop("race_name")) == [
        (1, 1, "finished", 2, 1.0, 100 * SECOND, 3 * SECOND),
        (1, 2, "finished", 1, 1.0, 97 * SECOND, 0),
        (1, 3, "did not finish", 3, 0.5, None, None),
        (1, 4, "did not start", None, 0.0, None, None),
        (1, 7, "did not start", None, 0.0, None, None),
        (2, 1, "finished", 1, 2.0, 200 * SECOND, 0),
        (2, 5, "finished", 2, 2.0, 4803 * SECOND, 4603 * SECOND),
    ]


def test_split_times_when_speed_doubles(spark):
    rows = [(1, 0, 18, 0, 0), (1, 100, 36, 0, 0), (1, 260, 0, 0, 0)]
    actual = rows_of(
        races.compute_split_times(readings(spark, rows)), "km", "elapsed_us", "split_us"
    )
    assert actual == [(1, 150 * SECOND, 150 * SECOND), (2, 250 * SECOND, 100 * SECOND)]


def test_surge_raises_weighted_power_above_mean(spark):
    rows = [
        (1, 0, 20, 100, 0),
        (1, 40, 20, 300, 0),
        (1, 50, 20, 100, 0),
        (2, 0, 20, 150, 0),
        (3, 0, 20, None, 0),
    ]
    actual = rows_of(
        power.compute_ride_intensity(readings(spark, rows)),
        "device_id",
        "mean_power",
        "weighted_power",
    )
    trailing_means = (100, 300, 200)
    weighted_power = (sum(mean**4 for mean in trailing_means) / 3) ** 0.25
    assert actual == [
        pytest.approx((1, 500 / 3, weighted_power)),
        pytest.approx((2, 150, 150)),
    ]


def test_best_effort_can_end_between_readings_but_cannot_span_gap(spark):
    rows = [
        (1, 0, 100),
        (1, 6, 400),
        (1, 10, 200),
        (1, 20, 900),
        (1, 51, 900),
        (1, 60, 900),
    ]
    actual_df = power.find_best_efforts(
        readings(spark, [(device, time, 20, watts, 0) for device, time, watts in rows])
    )
    assert rows_of(actual_df) == [(1, 10, (4 * 400 + 6 * 200) / 10, at(6))]


def test_climb_excludes_flat_ends_and_stops_at_descent_or_gap(spark):
    profile = [
        (0, 100),
        (10, 100),
        (20, 110),
        (30, 110),
        (46, 120),
        (50, 120),
        (60, 119),
        (70, 138),
        (131, 160),
    ]
    readings_df = readings(
        spark, [(1, time, 20, 10 * time, elevation) for time, elevation in profile]
    )
    assert rows_of(summaries.find_climbs(readings_df)) == [
        (2, 1, at(10), at(46), 20, 2000.0, 265.0)
    ]


def test_hourly_peaks_count_overlapping_but_not_adjacent_red_zone_intervals(spark):
    intervals = [(1, 0, 10), (2, 10, 20), (3, 3500, 3700), (2, 3650, 3660)]
    rows = [
        row
        for device, start, end in intervals
        for row in ((device, start, 40, 0, 0), (device, end, 10, 0, 0))
    ]
    actual_df = red_time.compute_hourly_peaks(
        readings(spark, rows), thresholds(spark, [(n, "Rider", 30) for n in (1, 2, 3)])
    )
    assert rows_of(actual_df) == [(at(0), 1, at(0)), (at(3600), 2, at(3650))]


def test_classify_as_of_uses_threshold_in_effect_at_reading_time(spark):
    changes = [
        (1, at(10), "set", 1, "Ada", 40),
        (2, at(20), "remove", 1, None, None),
        (3, at(10), "set", 2, "Bo", 5),
    ]
    readings_df = readings(
        spark, [(device, time, 35, 0, 0) for device in (1, 2) for time in (9, 10, 20)]
    )
    actual_df = as_of.classify_as_of(
        readings_df,
        thresholds(spark, [(1, "Ada", 30)]),
        frame(spark, changes, THRESHOLD_CHANGES_SCHEMA),
    )
    assert rows_of(actual_df, "reading_id", "threshold_speed", "zone") == [
        (1, 30, "Red zone"),
        (2, 40, "Safe zone"),
        (5, 5, "Red zone"),
        (6, 5, "Red zone"),
    ]


def test_salvage_recovers_intact_fields_and_timestamp_from_key(spark):
    """The payloads are deliberately corrupted."""
    valid_payload = payload(0, "1", "31", "150", "12")
    payloads = [
        valid_payload,
        payload("junk", "1", "31"),
        valid_payload[: valid_payload.index("150") + 2],
        valid_payload[: valid_payload.index("31") + 1],
    ]
    rows = [
        (n, "shard", f"1:{at(5).isoformat()}", at(9), text)
        for n, text in enumerate(payloads)
    ]
    assert rows_of(salvage_readings(frame(spark, rows, STREAM_RECORDS_SCHEMA))) == [
        (1, at(5), 1, 31, None, None, "time"),
        (2, at(5), 1, 31, None, None, "json"),
    ]
