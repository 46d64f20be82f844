"""Tests for models against reference implementations, held-out readings and synthetic rides with known ground truth."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from paceline.functions.clock import timestamp_literal
from paceline.plans.models import early_warning, power, routes, styles, unusual_rides
from paceline.schemas import ELEVATION, POWER, SPEED
from paceline.session import materialise
from paceline.sources.tables import Tables
from tests.building import at, frame, readings, rows_of, thresholds
from tests.comparing import archive


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_power_models_match_least_squares(spark, request, at_scale, folder):
    folder = request.getfixturevalue(folder)
    pdf = archive(folder).dropna(subset=["ts", "device_id"])
    actual = {
        row.device_id: row[1:]
        for row in power.fit_power_models(spark, folder).collect()
    }
    for device, group in pdf[pdf[ELEVATION].between(-500, 9000)].groupby("device_id"):
        span = (group.ts.shift(-3) - group.ts.shift(3)).dt.total_seconds()
        group = group.assign(
            c=(group[ELEVATION].shift(-3) - group[ELEVATION].shift(3)) / span,
            v=group[SPEED] / 3.6,
        )
        samples = group[
            span.between(1, 90)
            & group[SPEED].between(1, 150)
            & group[POWER].between(1, 2500)
        ]
        if len(samples) >= 50:
            features = np.column_stack([samples.v, samples.v**3, samples.c])
            weights, residual, rank, _ = np.linalg.lstsq(
                features, samples[POWER], rcond=None
            )
            expected_fit = (
                [*weights, math.sqrt(residual[0] / len(samples))]
                if rank == 3
                else [None] * 4
            )
            assert list(actual.pop(device)) == pytest.approx(
                [len(samples), *expected_fit], rel=1e-7
            )
    assert not actual


def test_power_model_without_unique_solution_is_null(spark):
    flat_road = [(1, 3 * n, 20 + n % 7, 100 + n, 50) for n in range(60)]
    constant_speed = [(2, 3 * n, 23, 100 + n, n * n // 9) for n in range(60)]
    two_speeds_constant_slope = [(3, 3 * n, 20 + n % 2, 100 + n, n) for n in range(60)]
    actual = rows_of(
        power.fit_per_device(
            readings(spark, flat_road + constant_speed + two_speeds_constant_slope)
        )
    )
    assert actual == [(device, 54, None, None, None, None) for device in (1, 2, 3)]


def test_power_imputation_beats_mean_baseline_without_test_set_leakage(spark, data_dir):
    pdf = archive(data_dir).dropna(subset=["ts", "device_id"])
    pdf = pdf[pdf[SPEED].between(0, 150)]
    has_power = pdf[POWER].between(0, 2500)
    is_held_out = pdf.reading_id % 5 == 0
    readings_df = Tables(spark, data_dir).readings()
    result_pdf = (
        power.impute_power(readings_df).toPandas().set_index("reading_id").sort_index()
    )
    test_pdf = result_pdf[result_pdf.role == "test"]
    assert set(test_pdf.index) == set(pdf.reading_id[has_power & is_held_out])
    assert set(result_pdf.index[result_pdf.role == "fill"]) == set(
        pdf.reading_id[~has_power]
    )
    assert result_pdf.estimated_watts.between(0, 2500).all()
    baseline_mae = (
        (test_pdf.actual_watts - pdf[POWER][has_power & ~is_held_out].mean())
        .abs()
        .mean()
    )
    assert (
        test_pdf.actual_watts - test_pdf.estimated_watts
    ).abs().mean() <= 0.75 * baseline_mae

    corrupted = when(
        (col("reading_id") % 5 == 0) & col(POWER).between(0, 2500), 2500
    ).otherwise(col(POWER))
    rerun_pdf = (
        power.impute_power(readings_df.withColumn(POWER, corrupted))
        .toPandas()
        .set_index("reading_id")
        .sort_index()
    )
    assert np.allclose(rerun_pdf.estimated_watts, result_pdf.estimated_watts, atol=1e-6)


def test_red_zone_labels_on_edge_case_rows(tables, at_scale):
    min_thresholds = (
        tables.thresholds()
        .toPandas()
        .groupby("device_id")
        .threshold_speed.min()
        .dropna()
    )
    pdf = archive(tables.folder).dropna(subset=["ts", SPEED])
    expected = []
    for device, group in pdf[pdf.device_id.isin(min_thresholds.index)].groupby(
        "device_id"
    ):
        is_red = group[SPEED] > min_thresholds[device]
        for case in group[~is_red].itertuples():
            time_to_red = group.ts[is_red] - case.ts
            expected.append(
                (
                    case.reading_id,
                    time_to_red.between(
                        timedelta(0), timedelta(seconds=30), "right"
                    ).any(),
                )
            )
    cases_df = early_warning.build_cases(tables.readings(), tables.thresholds())
    assert rows_of(cases_df, "reading_id", "turns_red") == sorted(expected)


def test_saved_red_zone_model_ranks_later_cases_without_temporal_leakage(
    spark, data_dir, tmp_path
):
    tables = Tables(spark, data_dir)
    model_path = str(tmp_path / "model")
    cutoff = early_warning.TRAINING_CUTOFF

    def score_readings(df) -> pd.DataFrame:
        cases_df = early_warning.build_cases(df, tables.thresholds()).where(
            col("ts") >= timestamp_literal(cutoff)
        )
        return (
            early_warning.score(cases_df, PipelineModel.load(model_path))
            .toPandas()
            .set_index("reading_id")
        )

    early_warning.train_model(
        early_warning.build_cases(tables.readings(), tables.thresholds()),
        cutoff,
        model_path,
    )
    pdf = score_readings(tables.readings())
    positives = pdf.turns_red.sum()
    negatives = (~pdf.turns_red).sum()
    auc = (
        pdf.probability.rank()[pdf.turns_red].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.7 and pdf.probability.between(0, 1).all()
    median_ts = pdf.ts.median().floor("us").to_pydatetime()
    truncated_pdf = score_readings(
        tables.readings().where(col("ts") <= timestamp_literal(median_ts))
    )
    assert np.array_equal(
        truncated_pdf.probability, pdf.probability[truncated_pdf.index]
    )


def test_riding_style_clusters_are_converged_compact_and_ordered_by_speed(
    spark, data_dir
):
    pdf = archive(data_dir)
    groups = pdf[pdf[SPEED].between(1, 150) & pdf[POWER].between(0, 2500)].groupby(
        "device_id"
    )
    expected_pdf = pd.concat(
        [groups[SPEED].mean(), groups[SPEED].std(ddof=0), groups[POWER].mean()], axis=1
    )
    result_pdf = (
        styles.cluster_riding_styles(spark, data_dir)
        .toPandas()
        .set_index("device_id")
        .sort_index()
    )
    features = result_pdf[list(styles.STYLE_FEATURES)]
    assert np.allclose(features, expected_pdf[groups.size() >= 30])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result_pdf.cluster).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.mean_speed.is_monotonic_increasing
    )
    distances = ((scaled_features.values[:, np.newaxis] - centroids.values) ** 2).sum(
        axis=2
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.98
    assert (
        distances[np.arange(len(result_pdf)), result_pdf.cluster].sum()
        <= 0.45 * (scaled_features.values**2).sum()
    )


@pytest.mark.parametrize(
    ("speeds", "clusters"),
    [([20], [0]), ([30, 20, 20], [1, 0, 0]), ([9, 8, 7, 6, 6], [3, 2, 1, 0, 0])],
)
def test_riding_style_clustering_with_few_devices(spark, speeds, clusters):
    feature_rows = [
        (device, float(speed), 1.0, 100.0) for device, speed in enumerate(speeds)
    ]
    schema = "device_id bigint, " + ", ".join(
        f"{feature} double" for feature in styles.STYLE_FEATURES
    )
    result_df = styles.cluster_styles(frame(spark, feature_rows, schema))
    assert rows_of(result_df, "device_id", "cluster") == list(enumerate(clusters))


def simulate_ride(
    rng,
    device: int,
    day: int,
    profile,
    distance_m: float,
    speed_kmh: float,
    watts: float = 1.0,
) -> list[tuple]:
    """Generate a reading every three seconds along ``profile``, with a speed calibration error of up to 3%."""
    rows = []
    position = 0.0
    calibration = rng.uniform(0.97, 1.03)
    while position < distance_m:
        v = (speed_kmh + rng.uniform(-2, 2)) / 3.6
        slope = (profile(position + 10) - profile(position)) / 10
        power_watts = max(
            0,
            round(
                watts * (4 * v + 0.2 * v**3 + 800 * slope * v) + rng.uniform(-15, 15)
            ),
        )
        elevation = round(profile(position) + rng.uniform(-0.7, 0.7))
        rows.append(
            (
                device,
                day * 86_400 + 3 * len(rows),
                round(v * 3.6 * calibration),
                power_watts,
                elevation,
            )
        )
        position += 3 * v
    return rows


def make_elevation_profile(seed: int):
    rng = random.Random(seed)
    waves = [
        (rng.uniform(8, 20), rng.uniform(400, 1100), rng.choice([-1, 1]))
        for _ in range(2)
    ]
    return lambda distance_m: 100 + sum(
        sign * height * math.sin(distance_m / length) for height, length, sign in waves
    )


def test_rides_on_same_route_are_grouped_regardless_of_distance_and_speed(
    spark, at_scale
):
    """All routes start at the same elevation, so only their profile shape distinguishes them."""
    rng, rows = random.Random(6), []
    for device in range(60):
        rows += simulate_ride(
            rng,
            device,
            0,
            make_elevation_profile(device % 5),
            rng.uniform(3000, 9000),
            rng.uniform(15, 40),
        )
    rows += simulate_ride(rng, 99, 0, make_elevation_profile(0), 200, 20)
    actual = {
        row.device_id: row
        for row in routes.group_routes(readings(spark, rows)).collect()
    }
    short_ride = actual.pop(99)
    assert (
        short_ride.thin_evidence and short_ride.agreement == 1 and short_ride.rides > 1
    )
    assert not any(row.thin_evidence for row in actual.values())
    pairs = [
        (a % 5 == b % 5, actual[a].route_id == actual[b].route_id)
        for a, b in combinations(actual, 2)
    ]
    assert not any(grouped and not same_route for same_route, grouped in pairs)
    assert sum(grouped for _, grouped in pairs) >= 0.95 * sum(
        same_route for same_route, _ in pairs
    )


def test_every_ride_matching_a_longer_ride_is_linked_despite_dense_buckets(
    spark, at_scale
):
    """Use 2,000 noisy profiles with missing values, drawn from 150 routes that nearly all have similar elevations."""
    rng = np.random.default_rng(3)
    route_profiles = 100 + rng.normal(0, 7, (150, 80))
    route_profiles[0] *= 9
    profiles = route_profiles[rng.integers(0, 150, 2000)] + rng.normal(
        0, 2.2, (2000, 80)
    )
    lengths = rng.choice([5, 6, 9, 14, 22, 80], 2000)
    profiles[
        (np.arange(80) >= lengths[:, None]) | (rng.random(profiles.shape) < 0.03)
    ] = np.nan
    distances = lengths + rng.integers(0, 9, 2000) / 10
    section_counts = np.isfinite(profiles).sum(axis=1)

    padded = np.pad(profiles, ((0, 0), (1, 1)), constant_values=np.nan)
    interpolated = np.where(
        np.isnan(profiles), (padded[:, :-2] + padded[:, 2:]) / 2, profiles
    )
    nearby_elevations = [
        interpolated,
        (interpolated + padded[:, :-2]) / 2,
        (interpolated + padded[:, 2:]) / 2,
    ]
    lower_bound = np.fmin.reduce(nearby_elevations) - 2
    upper_bound = np.fmax.reduce(nearby_elevations) + 2
    expected_matches = {}
    for ride, (profile, distance) in enumerate(zip(profiles, distances)):
        is_longer = (distances > distance) | (
            (distances == distance) & (np.arange(2000) < ride)
        )
        agreement = ((lower_bound <= profile) & (profile <= upper_bound)).sum(
            axis=1
        ) / section_counts[ride]
        expected_matches[ride] = set(np.flatnonzero(is_longer & (agreement >= 0.8)))

    profile_maps = [
        {section: e for section, e in enumerate(row) if not math.isnan(e)}
        for row in profiles.tolist()
    ]
    rows = list(zip(range(2000), distances.tolist(), profile_maps))
    rides_df = materialise(
        spark.createDataFrame(
            rows, "ride_id long, distance_km double, profile map<int, double>"
        )
    )
    links = dict(rows_of(routes.link_rides(rides_df), "ride_id", "other"))
    assert (
        set(links) == {ride for ride, matches in expected_matches.items() if matches}
        and 500 < len(links) < 1900
    )
    assert all(
        linked_ride in expected_matches[ride] for ride, linked_ride in links.items()
    )


def test_injected_anomalies_rank_highest_with_correct_labels(spark):
    rng, rows = random.Random(8), []
    for device in range(12):
        for day in range(6):
            rows += simulate_ride(
                rng, device, day, make_elevation_profile(day), 2000, 20 + device
            )
    rows += simulate_ride(rng, 20, 0, make_elevation_profile(1), 6000, 70, watts=0.0)
    rows += simulate_ride(rng, 0, 9, make_elevation_profile(1), 2000, 32)
    rows += [
        (*row[:3], 180, row[4])
        for row in simulate_ride(rng, 21, 0, make_elevation_profile(1), 2000, 25)
    ]
    failing_sensor = simulate_ride(rng, 22, 0, make_elevation_profile(1), 2000, 25)[:10]
    rows += failing_sensor[:3] + [(*row[:3], None, None) for row in failing_sensor[3:]]
    no_power_meter = [
        (*row[:3], None, row[4])
        for row in simulate_ride(rng, 23, 0, make_elevation_profile(1), 2000, 25)
    ]
    rows += (
        no_power_meter
        + simulate_ride(rng, 24, 0, make_elevation_profile(1), 2000, 25)[:1]
    )
    ranking_df = unusual_rides.rank_rides_by_anomaly(
        readings(spark, rows), thresholds(spark, [(0, "Ada", 25)])
    )
    ranked = rows_of(ranking_df, "position", "device_id", "suspicion")
    assert [position for position, *_ in ranked] == list(range(1, 79))
    expected_anomalies = {
        (20, "motor vehicle"),
        (0, "swapped device"),
        (21, "failing sensor"),
        (22, "failing sensor"),
    }
    assert {row[1:] for row in ranked[:4]} == expected_anomalies
    assert all(suspicion is None for *_, suspicion in ranked[4:])


def test_red_zone_model_scores_after_session_uses_observation(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).write.format("noop").mode(
        "append"
    ).save()
    readings_df = readings(
        spark, [(1, 3 * n, 10 + n % 25, 100, 50) for n in range(200)]
    )
    cases_df = materialise(
        early_warning.build_cases(readings_df, thresholds(spark, [(1, "Ada", 30)]))
    )
    model = early_warning.train_model(cases_df, at(3600), str(tmp_path / "model"))
    predictions = early_warning.score(cases_df, model).collect()
    assert len(predictions) == 168 and all(
        0 < row.probability < 1 for row in predictions
    )
