"""Threshold tuning: what-if analysis and suggested thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence

from paceline.functions.measures import is_moving
from paceline.operators.registry import get_min_thresholds
from paceline.operators.skew import lookup_join
from paceline.plans.zones.red_time import aggregate_time_by_speed
from paceline.schemas import SPEED
from paceline.sources.tables import Tables


def simulate_threshold_shifts(
    readings: DataFrame, thresholds: DataFrame, max_shift: int = 10
) -> DataFrame:
    """Total red readings, time and devices for each integer shift of all thresholds within +/- ``max_shift`` km/h."""
    highest_red_shift = least(
        col(SPEED).cast("long") - col("threshold_speed") - 1, lit(max_shift)
    )
    per_device = (
        lookup_join(
            aggregate_time_by_speed(readings),
            get_min_thresholds(thresholds),
            profile=readings,
        )
        .filter(col(SPEED).cast("long") + max_shift > col("threshold_speed"))
        .withColumn(
            "shift", explode(sequence(lit(-max_shift), highest_red_shift.cast("int")))
        )
        .groupBy("device_id", "shift")
        .agg(F.sum("readings").alias("readings"), F.sum("held_us").alias("held_us"))
    )
    totals = per_device.groupBy("shift").agg(
        F.sum("readings").alias("red_readings"),
        F.sum("held_us").alias("red_us"),
        count("*").alias("red_devices"),
    )
    shifts = readings.sparkSession.range(-max_shift, max_shift + 1, numPartitions=1)
    return (
        shifts.select(col("id").cast("int").alias("shift"))
        .join(totals, "shift", "left")
        .fillna(0)
    )


def propose_thresholds(
    readings: DataFrame, thresholds: DataFrame, red_share_divisor: int = 10
) -> DataFrame:
    """Return the lowest threshold per device that limits red-zone time to ``1 / red_share_divisor`` of moving time.

    This is an exact time-weighted quantile, computed over at most 150 distinct speeds per device.
    """
    speed_desc_window = Window.partitionBy("device_id").orderBy(desc(SPEED))
    time_by_speed = aggregate_time_by_speed(readings).filter(
        is_moving() & (col("held_us") > 0)
    )
    time_by_speed = time_by_speed.withColumns(
        {
            "moving_us": F.sum("held_us").over(Window.partitionBy("device_id")),
            "faster_us": F.sum("held_us").over(speed_desc_window) - col("held_us"),
        }
    )
    proposals = (
        time_by_speed.filter(col("faster_us") * red_share_divisor <= col("moving_us"))
        .groupBy("device_id", "moving_us")
        .agg(
            F.min(SPEED).alias("suggested_threshold"),
            F.max("faster_us").alias("red_us_at_suggested"),
        )
    )
    current_thresholds = get_min_thresholds(thresholds).withColumnRenamed(
        "threshold_speed", "current_threshold"
    )
    return proposals.join(current_thresholds, "device_id", "left")


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the red-zone totals that would result from shifting all thresholds by up to 10 km/h."""
    tables = Tables(spark, data_dir)
    return simulate_threshold_shifts(tables.readings(), tables.thresholds())


def suggest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the lowest threshold per device that limits red-zone time to 10% of its moving time."""
    tables = Tables(spark, data_dir)
    return propose_thresholds(tables.readings(), tables.thresholds())
