"""Ride summaries, per-reading deltas, and detection of climbs and sudden slowdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide, when

from paceline.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND, micros_between
from paceline.functions.measures import is_in_valid_range, is_red
from paceline.operators.readings import (
    LAG_READING,
    MAX_RIDE_GAP,
    gap_until_next,
    gap_since_previous,
    measure_deltas,
    find_next_event_time,
    select_keyed_readings,
    without_spikes,
)
from paceline.operators.registry import get_min_thresholds, riders
from paceline.operators.series import (
    Neighbours,
    Series,
    after,
    before,
    apply_ordered_by_key,
)
from paceline.schemas import ELEVATION, MEASURES, POWER, SPEED
from paceline.sources.tables import Tables

MAX_CLIMB_GAP = 60 * MICROS_PER_SECOND
MIN_CLIMB_GAIN = 20

SLOWDOWN_SPEED_DROP = 20
SLOWDOWN_WINDOW = 5 * MICROS_PER_SECOND
RESUME_SPEED = 10
RESUME_WINDOW = 60 * MICROS_PER_SECOND


def compute_rider_deltas(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each measure's change from the previous reading; null for a rider's first reading or if either value is null."""

    def select_deltas(df: DataFrame, series: Series) -> DataFrame:
        rider_readings = series.join(df, riders(thresholds))
        return rider_readings.select(
            "reading_id", "cyclist", "device_id", "ts", *measure_deltas()
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, *MEASURES), select_deltas, LAG_READING
    )


def sessionize_rides(df: DataFrame, series: Series) -> DataFrame:
    """Add the ``ride`` number and ``step_us``, the time since the previous reading (null at the start of a ride)."""
    df = df.withColumn(
        "step_us", when(gap_since_previous() <= MAX_RIDE_GAP, gap_since_previous())
    )
    return series.number_runs(df, ride=col("step_us").isNull())


def summarise_rides(readings: DataFrame) -> DataFrame:
    """Return one row per ride with its distance, work and ascent. Spikes are treated as missing values.

    Sums use integer arithmetic until the final division, so results do not depend on aggregation order.
    """

    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    def aggregate_rides(df: DataFrame, series: Series) -> DataFrame:
        step_us = col("step_us")
        elevation_delta = when(step_us.isNotNull(), col(ELEVATION) - before(ELEVATION))
        rides = sessionize_rides(df, series).groupBy("device_id", "ride")
        return rides.agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("readings"),
            (sum_or_zero(before(SPEED) * step_us) / MICROS_PER_HOUR).alias(
                "distance_km"
            ),
            (sum_or_zero(before(POWER) * step_us) / (1000 * MICROS_PER_SECOND)).alias(
                "work_kj"
            ),
            sum_or_zero(greatest(elevation_delta, lit(0))).alias("ascent_m"),
            F.max(SPEED).alias("max_speed"),
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, *without_spikes(*MEASURES)),
        aggregate_rides,
        LAG_READING,
    ).drop("ride")


def _group_elevation_levels(df: DataFrame, series: Series) -> DataFrame:
    """Return one row per elevation level in each non-decreasing run, with the readings that enter and exit the level."""
    elevation = col(ELEVATION)
    df = df.withColumns(
        {
            "unbroken": (gap_since_previous() <= MAX_CLIMB_GAP)
            & (elevation >= before(ELEVATION)),
            "leaves": (gap_until_next() <= MAX_CLIMB_GAP)
            & (after(ELEVATION) > elevation),
        }
    )
    enters_level = col("unbroken") & (elevation > before(ELEVATION))
    exits_level = col("leaves")
    # Keep a run's first reading only if it starts the climb, which filters out most descent rows before aggregating.
    df = series.number_runs(df, stretch=~col("unbroken")).filter(
        col("unbroken") | exits_level
    )
    return df.groupBy("device_id", "stretch", ELEVATION).agg(
        F.max(when(enters_level, col("ts"))).alias("reached_at"),
        F.max(when(enters_level, col(POWER))).alias("reached_power"),
        F.max(when(exits_level, col("ts"))).alias("left_at"),
        F.max(when(exits_level, col(POWER))).alias("left_power"),
        F.max(when(exits_level, col("reading_id"))).alias("left_id"),
        F.sum(POWER).alias("power_sum"),
        count(POWER).alias("powers"),
    )


def find_climbs(readings: DataFrame) -> DataFrame:
    """Return runs of non-decreasing elevation that gain at least ``MIN_CLIMB_GAIN``, with flat ends trimmed."""

    def aggregate_climbs(df: DataFrame, series: Series) -> DataFrame:
        # Count only the exit reading of the lowest level and the entry reading of the highest.
        is_lowest_level = col("reached_at").isNull()
        is_inner_level = ~is_lowest_level & col("left_at").isNotNull()
        endpoint_power = coalesce("left_power", "reached_power")
        power_sum = F.sum(
            when(is_inner_level, col("power_sum")).otherwise(endpoint_power)
        )
        power_count = F.sum(
            when(is_inner_level, col("powers")).when(endpoint_power.isNotNull(), 1)
        )
        runs = _group_elevation_levels(df, series).groupBy("device_id", "stretch")
        return runs.agg(
            F.max(when(is_lowest_level, col("left_id"))).alias("first_reading_id"),
            F.min("left_at").alias("started_at"),
            F.max("reached_at").alias("ended_at"),
            (F.max(ELEVATION) - F.min(ELEVATION)).alias("gain_m"),
            try_divide(power_sum, power_count).alias("mean_power"),
        )

    valid_readings = select_keyed_readings(
        readings.filter(is_in_valid_range(ELEVATION)), ELEVATION, *without_spikes(POWER)
    )
    duration_hours = micros_between("started_at", "ended_at") / MICROS_PER_HOUR
    return (
        apply_ordered_by_key(
            valid_readings,
            aggregate_climbs,
            Neighbours(back=["ts", ELEVATION], ahead=["ts", ELEVATION]),
        )
        .filter(col("gain_m") >= MIN_CLIMB_GAIN)
        .withColumn("metres_per_hour", try_divide("gain_m", duration_hours))
        .select(
            "first_reading_id",
            "device_id",
            "started_at",
            "ended_at",
            "gain_m",
            "metres_per_hour",
            "mean_power",
        )
    )


def find_slowdowns(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return sharp drops in speed, with whether the rider was in the red zone just before and when they resumed riding."""

    def detect_speed_drops(df: DataFrame, series: Series) -> DataFrame:
        speed = col(SPEED)
        is_slowdown = (
            before(SPEED) - speed >= SLOWDOWN_SPEED_DROP
        ) & gap_since_previous().between(1, SLOWDOWN_WINDOW)
        slowdowns = find_next_event_time(
            df, series, is_slowdown, speed >= RESUME_SPEED, "moving_at"
        )
        return series.join(slowdowns, get_min_thresholds(thresholds), "left")

    valid_readings = select_keyed_readings(
        readings.filter(is_in_valid_range(SPEED)), SPEED
    )
    resumed_within_window = micros_between("ts", "moving_at") <= RESUME_WINDOW
    return apply_ordered_by_key(
        valid_readings, detect_speed_drops, Neighbours(back=["ts", SPEED])
    ).select(
        "reading_id",
        "device_id",
        "ts",
        before(SPEED).alias("speed_before"),
        col(SPEED).alias("speed_after"),
        is_red(before(SPEED)).alias("was_red"),
        when(resumed_within_window, col("moving_at")).alias("rode_on_at"),
    )


def rider_reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in speed, power and elevation from each rider's previous reading."""
    tables = Tables(spark, data_dir)
    return compute_rider_deltas(tables.readings(), tables.thresholds())


def ride_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize archived readings into rides at gaps of over five minutes, and summarise each ride."""
    return summarise_rides(Tables(spark, data_dir).readings())


def detect_climbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find climbs of 20 metres or more and their ascent rates."""
    return find_climbs(Tables(spark, data_dir).readings())


def sudden_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops of 20 km/h or more within five seconds, which may be crashes."""
    tables = Tables(spark, data_dir)
    return find_slowdowns(tables.readings(), tables.thresholds())
