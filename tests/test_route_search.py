"""Tests for matching rides to longer rides, using synthetic elevation profiles."""

from __future__ import annotations

import numpy as np
import pytest

from paceline.plans.models import route_search
from paceline.session import materialise
from tests.building import rows_of

RIDE_SCHEMA = "ride_id long, distance_km double, profile map<int, double>"


def test_blocking_keys_per_ride_are_bounded_for_similar_start_elevations(spark):
    elevations = 100 + np.random.default_rng(1).normal(0, 4, (600, 30))
    rows = [
        (ride_id, float(ride_id), dict(enumerate(profile)))
        for ride_id, profile in enumerate(elevations.tolist())
    ]
    rides_df = materialise(spark.createDataFrame(rows, RIDE_SCHEMA))
    assert route_search.assign_blocking_keys(rides_df, rides_df).count() <= 5 * len(
        rows
    )


@pytest.mark.parametrize("tile_rides", [2, 100])
def test_ranks_matches_by_score_then_length_for_any_tile_size(
    spark, monkeypatch, tile_rides
):
    monkeypatch.setattr(route_search, "_TILE_RIDES", tile_rides)
    flat_profile = dict.fromkeys(range(10), 63.0)
    rows = [
        (1, 1.0, flat_profile),
        (2, 2.0, dict.fromkeys(range(10), 64.5)),
        (3, 1.5, flat_profile),
        (4, 3.0, flat_profile | {0: 500.0, 1: 500.0}),
        (5, 0.5, {8: 63.0, 9: 63.0}),
        (6, 9.0, dict.fromkeys(range(10), 900.0)),
        (7, 0.7, flat_profile | {0: 900.0, 1: 900.0}),
    ]
    rides_df = materialise(spark.createDataFrame(rows, RIDE_SCHEMA))
    actual = rows_of(route_search.find_best_leaders(rides_df, rides_df))
    assert actual == [(1, 2, 1.0), (2, 4, 0.8), (3, 2, 1.0), (5, 4, 1.0), (7, 4, 0.8)]
