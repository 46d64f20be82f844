"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from paceline.catalog import QUERIES
from paceline.operators.classify import classify
from paceline.operators.envelopes import decode_keyed_readings
from paceline.session import materialise, temporary_settings
from paceline.sources.tables import Tables
from tests.comparing import get_physical_plan

PER_DEVICE_QUERIES = [
    "ride_summaries",
    "rolling_averages",
    "best_power_efforts",
    "detect_climbs",
    "sensor_faults",
    "training_load",
    "kilometre_splits",
    "ride_intensity",
]


def test_classify_broadcasts_small_registry_without_shuffle(spark, data_dir):
    tables = Tables(spark, data_dir)
    plan = get_physical_plan(classify(tables.readings(), tables.thresholds()))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_classify_uses_salted_join_for_large_registry(spark, data_dir):
    tables = Tables(spark, data_dir)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = get_physical_plan(classify(tables.readings(), tables.thresholds()))
    assert "BroadcastHashJoin" not in plan and "_salt" in plan


def test_filter_on_readings_does_not_repeat_decoding(spark, data_dir):
    plan = get_physical_plan(
        decode_keyed_readings(Tables(spark, data_dir).records()).filter(
            "speed_km_per_h > 5"
        )
    )
    assert plan.count("split(regexp_replace(payload") == 1 and "Python" not in plan


@pytest.mark.parametrize("name", PER_DEVICE_QUERIES)
def test_per_device_query_uses_one_shuffle_and_no_python_udfs(spark, data_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert plan.count("Exchange ") == 1 and "Python" not in plan


def test_clipped_baseline_uses_no_python_udfs(spark, awkward_dir, monkeypatch):
    plans = []

    def materialise_spy(df):
        plans.append(get_physical_plan(df))
        return materialise(df)

    monkeypatch.setattr("paceline.plans.fleet.baseline.materialise", materialise_spy)
    plans.append(
        get_physical_plan(QUERIES["clipped_speed_baseline"](spark, awkward_dir))
    )
    assert len(plans) > 3 and not any(
        "Python" in plan or "collect_list" in plan for plan in plans
    )


def test_scan_prunes_columns_and_pushes_down_filters(spark, data_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES["detect_climbs"](spark, data_dir))
    assert "speed_km_per_h" not in re.search(r"ReadSchema: (.*)", plan)[1]
    assert "LessThanOrEqual(elevation_m,9000)" in plan
