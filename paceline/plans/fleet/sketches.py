"""Approximate dashboard metrics from sketches: fixed-size summaries that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from paceline.functions.clock import to_date
from paceline.operators.envelopes import sender
from paceline.operators.readings import select_keyed_readings
from paceline.schemas import MEASURE_NAMES, MEASURES
from paceline.sinks.store import DAY, Store
from paceline.sources.tables import Tables

DEVICE_SKETCHES = "device_sketches"

# 2^14 HyperLogLog buckets give a standard error of 0.8% and use at most 16 kB per day.
_HLL_LG_CONFIG_K = 14
_DAYS_PER_WEEK = 7

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_PERCENTILE_ACCURACY = 2000

# Tracking 10,000 senders keeps the count error below 0.05% of daily records, well within the threshold's margin.
_MAX_TRACKED_SENDERS = 10_000
_HEAVY_HITTER_FRACTION = 0.0075


def update_device_sketches(readings: DataFrame, store: Store) -> None:
    """Merge ``readings`` into the stored daily HyperLogLog sketches of device IDs. Replays are idempotent."""
    sketch = hll_sketch_agg("device_id", _HLL_LG_CONFIG_K).alias("devices")
    new_sketches = (
        select_keyed_readings(readings).groupBy(to_date("ts").alias(DAY)).agg(sketch)
    )
    with store.next_batch() as batch:
        all_sketches = store.read(DEVICE_SKETCHES, new_sketches.schema).unionByName(
            new_sketches
        )
        batch.replace(
            DEVICE_SKETCHES,
            all_sketches.groupBy(DAY).agg(hll_union_agg("devices").alias("devices")),
        )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per day and over the trailing seven days, using only the daily sketches."""
    is_week_end = col(DAY) == col("week_end")
    return (
        sketches.withColumn(
            "week_end", explode(sequence(DAY, date_add(DAY, _DAYS_PER_WEEK - 1)))
        )
        .groupBy("week_end")
        .agg(
            F.max(when(is_week_end, hll_sketch_estimate("devices"))).alias(
                "day_devices"
            ),
            hll_sketch_estimate(hll_union_agg("devices")).alias("week_devices"),
        )
        .filter(col("day_devices").isNotNull())
        .withColumnRenamed("week_end", DAY)
    )


def compute_measure_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the non-null count and the approximate 50th, 90th and 99th percentiles per day and measure."""
    deduplicated = (
        readings.dropna(subset="ts")
        .select("reading_id", to_date("ts").alias(DAY), *MEASURES)
        .distinct()
    )
    summaries = [
        struct(
            count(measure).alias("value_count"),
            percentile_approx(
                measure, list(QUANTILES.values()), _PERCENTILE_ACCURACY
            ).alias("quantiles"),
        ).alias(name)
        for measure, name in MEASURE_NAMES.items()
    ]
    return (
        deduplicated.groupBy(DAY)
        .agg(*summaries)
        .unpivot(DAY, list(MEASURE_NAMES.values()), "measure", "summary")
        .filter(col("summary.value_count") > 0)
        .select(
            DAY,
            "measure",
            "summary.value_count",
            *[
                col("summary.quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def find_heavy_hitters(records: DataFrame) -> DataFrame:
    """Return each day's top senders: all those with at least 1% of the records, and none with less than 0.5%."""
    top_k = call_function(
        "approx_top_k",
        sender(),
        lit(int(1 / _HEAVY_HITTER_FRACTION) + 1),
        lit(_MAX_TRACKED_SENDERS),
    )
    daily_stats = records.groupBy(to_date("arrived_at").alias(DAY)).agg(
        top_k.alias("top"), count("*").alias("day_records")
    )
    senders = daily_stats.select(
        DAY, inline("top").alias("sender", "estimated_records"), "day_records"
    )
    return senders.filter(
        col("estimated_records") >= col("day_records") * _HEAVY_HITTER_FRACTION
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct devices active per day and over the trailing week."""
    store = Store.fresh(spark, "approx_active_devices")
    update_device_sketches(Tables(spark, data_dir).readings(), store)
    return estimate_active_devices(store.read(DEVICE_SKETCHES))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet-wide percentiles of speed, power and elevation."""
    return compute_measure_percentiles(Tables(spark, data_dir).readings())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each day's hot device keys in the stream, such as a factory ID shared by many units."""
    return find_heavy_hitters(Tables(spark, data_dir).records())
