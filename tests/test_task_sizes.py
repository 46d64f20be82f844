"""Tests that batch jobs sort a bounded number of rows per task and return the same rows for any partitioning."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from paceline.operators.series import apply_ordered_by_key
from paceline.operators.skew import (
    SKEW_THRESHOLD_CONF,
    ROWS_PER_TASK_CONF,
    find_skewed_keys,
)
from paceline.plans.models.early_warning import build_cases
from paceline.plans.rides.power import find_best_efforts, compute_ride_intensity
from paceline.plans.rides.smoothing import resample_to_grid
from paceline.plans.rides.summaries import find_slowdowns
from paceline.session import materialise, temporary_settings
from tests.building import readings, rows_of, thresholds
from tests.comparing import get_physical_plan

JOBS = {
    "best efforts": lambda readings_df, thresholds_df: find_best_efforts(readings_df),
    "intensity": lambda readings_df, thresholds_df: compute_ride_intensity(
        readings_df
    ).selectExpr("device_id", "round(variability, 9)"),
    "grid": lambda readings_df, thresholds_df: resample_to_grid(readings_df),
    "red zone cases": build_cases,
    "slowdowns": find_slowdowns,
}

# 2,000 rows produce 20 tasks, fewer than the shuffle partitions Spark would use for a join.
SHUFFLE_JOIN_SETTINGS = {
    ROWS_PER_TASK_CONF: "100",
    SKEW_THRESHOLD_CONF: "500",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("name", JOBS)
def test_task_count_scales_with_reading_count(spark, name):
    """Forty devices have 50 readings each, and one skewed device has 1,200."""
    row_counts = {0: 1200} | dict.fromkeys(range(1, 41), 50)
    rows = [
        (device, 3 * n, 7 * n % 45, 100 + n % 31, n)
        for device in row_counts
        for n in range(row_counts[device])
    ]
    readings_df = readings(spark, rows)
    thresholds_df = thresholds(spark, [(device, "Ada", 30) for device in row_counts])
    expected = rows_of(JOBS[name](readings_df, thresholds_df))
    with temporary_settings(
        spark, {ROWS_PER_TASK_CONF: "100", SKEW_THRESHOLD_CONF: "500"}
    ):
        result = JOBS[name](readings_df, thresholds_df)
        assert set(
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(result))
        ) == {"12", "20"}
        assert rows_of(result) == expected and expected


def test_key_far_above_task_size_is_skewed_even_in_uniform_data(spark):
    keys_df = spark.range(600_000).selectExpr("id % 10 AS key")
    assert find_skewed_keys(keys_df, "key") == {}
    with temporary_settings(spark, {ROWS_PER_TASK_CONF: "10000"}):
        assert find_skewed_keys(keys_df, "key") == dict.fromkeys(range(10), 60_000)


@pytest.mark.parametrize("name", ["slowdowns", "red zone cases"])
def test_slice_aggregation_sorts_bounded_partitions_instead_of_file_splits(
    spark, monkeypatch, name
):
    readings_df = readings(spark, [(0, 3 * n, 7 * n % 45, 100, n) for n in range(1200)])
    plans = []
    monkeypatch.setattr(
        "paceline.operators.series.materialise",
        lambda df: plans.append(get_physical_plan(df)) or materialise(df),
    )
    with temporary_settings(
        spark, {ROWS_PER_TASK_CONF: "100", SKEW_THRESHOLD_CONF: "500"}
    ):
        JOBS[name](readings_df, thresholds(spark, [(0, "Ada", 30)]))
    sort_subplans = [
        plan.rpartition("SortAggregate")[2] for plan in plans if "SortAggregate" in plan
    ]
    assert sort_subplans and all(
        "12), REPARTITION_BY_NUM" in plan for plan in sort_subplans
    )


def get_max_rows_per_task(df: DataFrame) -> int:
    """Return the largest partition's row count, collecting all columns so Spark cannot prune joins or windows."""
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("devices", [40, 1], ids=["ordinary devices", "a heavy device"])
def test_red_zone_cases_keep_task_size_bounded_without_broadcast(spark, devices):
    readings_df = readings(
        spark,
        [(n % devices, 3 * (n // devices), 7 * n % 45, 100, n) for n in range(2000)],
    )
    thresholds_df = thresholds(
        spark, [(device, "Ada", 30) for device in range(devices)]
    )
    expected = rows_of(build_cases(readings_df, thresholds_df))
    with temporary_settings(spark, SHUFFLE_JOIN_SETTINGS):
        cases_df = build_cases(readings_df, thresholds_df)
        assert get_max_rows_per_task(cases_df) <= 400
        assert rows_of(cases_df) == expected and len(expected) > 1000


@pytest.mark.parametrize(
    "on", [["key"], ["key", "parity"]], ids=["on the key", "on more columns"]
)
@pytest.mark.parametrize("keys", [40, 1], ids=["ordinary keys", "a heavy key"])
def test_series_shuffle_join_keeps_task_size_bounded(spark, keys, on):
    """The last non-skewed key has no match in the lookup table."""
    df = spark.range(2000).selectExpr(
        f"id % {keys} AS key", "id", "id DIV 40 % 2 AS parity"
    )
    lookup_df = df.filter("key < 39").groupBy(*on).agg(F.min("id").alias("first"))
    expected = rows_of(df.join(lookup_df, on, "left"))
    with temporary_settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = apply_ordered_by_key(
            df,
            lambda df, series: series.join(df, lookup_df, "left", on[1:]),
            key="key",
            order=["id"],
        )
        assert get_max_rows_per_task(joined_df) <= 400
        assert rows_of(joined_df) == expected
