"""Test sketches and polyline simplification against exact results."""

from __future__ import annotations

import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, product
from time import process_time

import numpy as np
import pytest

from paceline.plans.fleet import sketches
from paceline.plans.rides import polylines, thinning
from paceline.schemas import ELEVATION, MEASURE_NAMES, STREAM_RECORDS_SCHEMA
from paceline.sources.tables import Tables
from tests.building import at, frame, readings, rows_of
from tests.comparing import archive


def test_active_device_estimates_are_within_five_percent(spark, store):
    rng = random.Random(1)
    devices_by_day = {
        day: rng.sample(range(30_000), 6000 if day else 3)
        for day in (0, 1, 2, 6, 7, 8, 20)
    }
    readings_df = readings(
        spark,
        [
            (device, day * 86_400, 1, 1, 1)
            for day in devices_by_day
            for device in [*devices_by_day[day], None]
        ],
    )
    for batch_df in (readings_df.where("reading_id % 2 = 0"), readings_df):
        sketches.update_device_sketches(batch_df, store)
    estimates = rows_of(
        sketches.estimate_active_devices(store.read(sketches.DEVICE_SKETCHES))
    )
    for day, (date, daily_estimate, weekly_estimate) in zip(
        devices_by_day, estimates, strict=True
    ):
        weekly_devices = {
            device
            for other_day in devices_by_day
            if day - 7 < other_day <= day
            for device in devices_by_day[other_day]
        }
        assert date == at(day * 86_400).date()
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(devices_by_day[day]), len(weekly_devices)), rel=0.05
        )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_percentiles_are_within_rank_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    readings_pdf = archive(folder).dropna(subset="ts").rename(columns=MEASURE_NAMES)
    values_pdf = (
        readings_pdf.assign(day=readings_pdf.ts.dt.date)
        .melt("day", list(MEASURE_NAMES.values()))
        .dropna()
    )
    groups = values_pdf.groupby(["day", "variable"])["value"]
    estimates = sketches.approx_measure_percentiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.get_group((row.day, row.measure))
        assert row.value_count == len(group)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in group.values
            assert (
                (group < row[name]).mean() - 0.005
                <= quantile
                <= (group <= row[name]).mean() + 0.005
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    senders = (
        ["1000"] * 20_000
        + ["007"] * 600
        + ["7"] * 299
        + ["no colon"] * 700
        + [f"r{n}" for n in range(38_401)]
    )
    random.Random(1).shuffle(senders)
    rows = [
        (n, "s", name if name == "no colon" else f"{name}:09:00", at(0), "")
        for n, name in enumerate(senders)
    ]
    heavy_hitters = {
        row.sender: row
        for row in sketches.find_heavy_hitters(
            frame(spark, rows, STREAM_RECORDS_SCHEMA)
        ).collect()
    }
    assert set(heavy_hitters) == {"1000", "007", "no colon"}
    for name, row in heavy_hitters.items():
        assert (
            row.day_records == 60_000
            and abs(row.estimated_records - senders.count(name)) <= 300
        )


def segment_within_tolerance(times, elevations, start: int, end: int) -> bool:
    slope = Fraction(elevations[end] - elevations[start], times[end] - times[start])
    return all(
        abs(elevations[start] + slope * (times[i] - times[start]) - elevations[i]) <= 2
        for i in range(start, end)
    )


def is_valid_approximation(times, elevations, indices: list[int]) -> bool:
    has_endpoints = indices[0] == 0 and indices[-1] == len(times) - 1
    return has_endpoints and all(
        segment_within_tolerance(times, elevations, start, end)
        for start, end in zip(indices, indices[1:])
    )


def test_simplification_against_brute_force_optimum():
    rng = random.Random(4)
    for _ in range(200):
        size = rng.randint(2, 9)
        times, elevations = sorted(rng.sample(range(30), size)), [
            rng.randint(0, 7) for _ in range(size)
        ]
        subsets = (
            [0, *inner, size - 1]
            for count in range(size)
            for inner in combinations(range(1, size - 1), count)
        )
        min_points = len(
            next(
                subset
                for subset in subsets
                if is_valid_approximation(times, elevations, subset)
            )
        )
        indices = polylines.simplify_polyline(times, elevations, 2)
        assert (
            is_valid_approximation(times, elevations, indices)
            and len(indices) <= 2 * min_points
        )
        assert len(polylines.simplify_optimal(times, elevations, 2)) == min_points


@pytest.mark.parametrize("block", [3, 11, 128])
def test_blockwise_search_matches_exhaustive_search(monkeypatch, block):
    monkeypatch.setattr(polylines, "_BLOCK_POINTS", block)
    rng = random.Random(5)
    for noise in [2, 3, 4, 5, 9] * 8:
        times, elevations = sorted(rng.sample(range(200), 45)), [
            rng.randint(0, noise) + step // 9 for step in range(45)
        ]
        paths = [[0]]
        for end in range(1, 45):
            paths.append(
                min(
                    (
                        paths[s]
                        for s in range(end)
                        if segment_within_tolerance(times, elevations, s, end)
                    ),
                    key=len,
                )
                + [end]
            )
        indices = polylines.simplify_optimal(times, elevations, 2)
        assert is_valid_approximation(times, elevations, indices) and len(
            indices
        ) == len(paths[-1])
        slice_args = times[10:35], elevations[10:35], 2
        inner_count = sum(10 < index < 34 for index in indices)
        assert (
            polylines.inner_points_lower_bound(*slice_args)
            <= polylines.count_min_inner_points(*slice_args)
            <= inner_count
        )


def test_long_flat_ride_with_noisy_tail_simplifies_within_time_limit():
    rng, start_time = random.Random(6), process_time()
    elevations = [rng.randint(0, 1) for _ in range(49_800)] + [
        rng.choice([-3, 3]) for _ in range(200)
    ]
    assert len(polylines.simplify_optimal(list(range(50_000)), elevations, 2)) < 200
    assert process_time() - start_time < 30


def test_rides_are_not_resimplified_when_total_points_are_within_bound(
    spark, monkeypatch
):
    monkeypatch.setattr(thinning, "MAX_PIECE_READINGS", 8)
    profiles = [[0, *[2, -2] * 20, 0], [0, 50] * 60]
    readings_df = readings(
        spark,
        [
            (n, time, 20, 0, elevation)
            for n, profile in enumerate(profiles)
            for time, elevation in enumerate(profile)
        ],
    )
    assert thinning.simplify_profiles(readings_df, piece=8).count() <= 2 * (2 + 120)
    with pytest.raises(RuntimeError, match="twice their fewest"):
        thinning.simplify_profiles(readings_df.where("device_id = 0"), piece=8)


def test_simplification_is_optimal_on_zigzag():
    """Greedily picking the farthest reachable point ends on a zigzag vertex, from which only nearby ones are reachable."""
    elevations = [-2, 0, *[2, -2] * 40, 0]
    times = list(range(len(elevations)))
    assert polylines.simplify_polyline(times, elevations, 2) == [
        0,
        1,
        len(elevations) - 1,
    ]


def test_flat_ride_spanning_many_chunks_simplifies_to_endpoints(spark):
    flat_ride_df = readings(
        spark, [(1, 3 * step, 20, 0, 100) for step in range(200_001)]
    )
    assert rows_of(thinning.simplify_profiles(flat_ride_df), "reading_id") == [
        (1,),
        (200_001,),
    ]


def test_small_chunks_yield_at_most_twice_the_optimal_point_count(spark):
    rng = random.Random(9)
    profiles = [[0, *[2, -2] * 40, 0], [step // 7 for step in range(90)], [5], [1, 9]]
    for noise, slope in product((1, 3, 4, 9), (0, 1)):
        profiles.append(
            [rng.randint(0, noise) + slope * abs(step - 40) for step in range(81)]
        )
    rows = [
        (device, time, 20, 0, elevation)
        for device, profile in enumerate(profiles)
        for time, elevation in enumerate(profile)
    ]
    simplified_rows = rows_of(
        thinning.simplify_profiles(readings(spark, rows), piece=8), "device_id", "ts"
    )
    for device, elevations in enumerate(profiles):
        times = list(range(len(elevations)))
        indices = [
            (ts - at(0)).seconds
            for row_device, ts in simplified_rows
            if row_device == device
        ]
        assert is_valid_approximation(times, elevations, indices) and len(
            indices
        ) <= 2 * len(polylines.simplify_optimal(times, elevations, 2))


@pytest.mark.parametrize(
    ("folder", "piece"),
    [("data_dir", thinning.READINGS_PER_CHUNK), ("awkward_dir", 40)],
)
def test_simplified_profiles_match_archive_within_tolerance(
    spark, request, at_scale, folder, piece
):
    folder = request.getfixturevalue(folder)
    readings_pdf = archive(folder).dropna(subset=["ts", "device_id"])
    readings_pdf = readings_pdf[
        readings_pdf[ELEVATION].between(-500, 9000)
    ].drop_duplicates(["device_id", "ts"], keep="last")
    is_ride_start = ~(
        readings_pdf.groupby("device_id").ts.diff() <= timedelta(seconds=300)
    )
    simplified_pdf = (
        thinning.simplify_profiles(Tables(spark, folder).readings(), piece=piece)
        .toPandas()
        .set_index("reading_id")
    )
    assert (
        simplified_pdf.index.is_unique
        and simplified_pdf.index.isin(readings_pdf.reading_id).all()
    )
    min_points = 0
    for _, ride in readings_pdf.groupby(is_ride_start.cumsum()):
        times = ride.ts.astype("int64").tolist()
        elevations = ride[ELEVATION].astype(int).tolist()
        indices = np.flatnonzero(ride.reading_id.isin(simplified_pdf.index)).tolist()
        assert is_valid_approximation(times, elevations, indices)
        assert (
            simplified_pdf.ride_started_at[ride.reading_id.iloc[indices]]
            == ride.ts.min()
        ).all()
        min_points += len(polylines.simplify_optimal(times, elevations, 2))
    assert len(simplified_pdf) <= 2 * min_points
