"""Device health metrics: sensor faults, and late or out-of-order readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from paceline.functions.clock import micros_between
from paceline.functions.measures import is_in_valid_range
from paceline.operators.readings import (
    ARRIVAL_TOLERANCE,
    LAG_READING,
    select_keyed_readings,
    is_ride_start,
)
from paceline.operators.series import MAX, SUM, Series, before, apply_ordered_by_key
from paceline.schemas import MEASURE_NAMES, MEASURES
from paceline.sources.tables import Tables


def _aggregate_faults(measure: str) -> Column:
    value = col(measure)
    run_length = col("position") - col(f"{measure}_run_start") + 1
    return struct(
        lit(MEASURE_NAMES[measure]).alias("measure"),
        count("*").alias("readings"),
        count_if(value.isNull()).alias("missing"),
        count_if(~is_in_valid_range(measure)).alias("out_of_range"),
        F.max(when(value.isNull(), run_length).otherwise(0)).alias(
            "longest_missing_run"
        ),
        F.max(when(value != 0, run_length).otherwise(0)).alias("longest_stuck_run"),
    )


def find_sensor_faults(readings: DataFrame) -> DataFrame:
    """Count null and out-of-range values per device and sensor, and find the longest null and stuck-value runs."""

    def run_start_position(measure: str) -> Column:
        return when(
            col("new_ride") | ~col(measure).eqNullSafe(before(measure)), col("position")
        )

    def aggregate_device_faults(df: DataFrame, series: Series) -> DataFrame:
        df = series.running(
            df.withColumn("new_ride", is_ride_start()), position=(SUM, lit(1))
        )
        df = series.running(
            df,
            **{
                f"{measure}_run_start": (MAX, run_start_position(measure))
                for measure in MEASURES
            },
        )
        return df.groupBy("device_id").agg(
            array(*map(_aggregate_faults, MEASURES)).alias("sensors")
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, *MEASURES), aggregate_device_faults, LAG_READING
    ).select("device_id", inline("sensors"))


def compute_lateness_stats(readings: DataFrame) -> DataFrame:
    """Compute per-device arrival delays, and how far out-of-order readings lag the maximum event time seen so far."""

    def aggregate_lateness(df: DataFrame, series: Series) -> DataFrame:
        delay = micros_between("ts", "arrived_at")
        event_time_lag = micros_between("ts", "newest_ts")
        return (
            series.running(df, newest_ts=(MAX, col("ts")))
            .groupBy("device_id")
            .agg(
                count("*").alias("readings"),
                count_if(delay > ARRIVAL_TOLERANCE).alias("late"),
                count_if(delay < 0).alias("early"),
                F.max(delay).alias("max_delay_us"),
                count_if(event_time_lag > 0).alias("out_of_order"),
                F.max(event_time_lag).alias("max_step_back_us"),
            )
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, "arrived_at"),
        aggregate_lateness,
        order=["arrived_at", "reading_id"],
    )


def sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, out-of-range and stuck values per device and sensor, to identify units that need service."""
    return find_sensor_faults(Tables(spark, data_dir).readings())


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order readings arrive, to help choose streaming watermark delays."""
    return compute_lateness_stats(Tables(spark, data_dir).readings())
