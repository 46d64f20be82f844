"""Per-device speed baselines computed with iterative three-sigma clipping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    try_multiply,
    try_subtract,
)

from paceline.operators.registry import drop_null_devices
from paceline.operators.skew import lookup_join_with_counts
from paceline.schemas import SPEED
from paceline.session import materialise
from paceline.sources.tables import Tables

CLIP_SIGMAS = 3


def _scaled_variance(data_type: str) -> Column:
    """Return the variance times the squared reading count. As a decimal it is exact, or null on overflow."""
    count, total, sum_squares = (
        col(name).cast(data_type) for name in ("kept", "total", "squares")
    )
    return try_subtract(try_multiply(count, sum_squares), try_multiply(total, total))


def _is_inlier(speed_col: str) -> Column:
    """Check whether a speed is within ``CLIP_SIGMAS`` standard deviations of the mean.

    Integer arithmetic keeps the boundary exact. Only values that overflow 38 digits are compared as doubles.
    """

    def is_within_bounds(data_type: str) -> Column:
        deviation = col("kept").cast(data_type) * col(speed_col).cast(data_type) - col(
            "total"
        ).cast(data_type)
        return try_multiply(deviation, deviation) <= try_multiply(
            _scaled_variance(data_type), lit(CLIP_SIGMAS * CLIP_SIGMAS)
        )

    return coalesce(is_within_bounds("decimal(38)"), is_within_bounds("double"))


def _compute_clipping_stats(bins: DataFrame, *extra_aggs: Column) -> DataFrame:
    speed = col(SPEED).cast("decimal(10)")
    count = col("count").cast("decimal(16)")
    stats = bins.groupBy("device_id").agg(
        *extra_aggs,
        F.sum("count").alias("kept"),
        F.sum(count * speed).alias("total"),
        F.sum(count * speed * speed).alias("squares"),
        F.min(SPEED).alias("min_speed"),
        F.max(SPEED).alias("max_speed"),
    )
    return materialise(
        stats.withColumn("done", _is_inlier("min_speed") & _is_inlier("max_speed"))
    )


def compute_speed_baselines(readings: DataFrame) -> DataFrame:
    """Iteratively drop speeds more than three standard deviations from their device's mean until convergence.

    The readings are aggregated into speed histograms once. Each iteration is a single aggregation over the bins of
    the devices that have not converged, so a device may have any number of distinct speeds.
    """
    moving_readings = (
        drop_null_devices(readings)
        .filter(col(SPEED) > 0)
        .select("device_id", "reading_id", SPEED)
        .distinct()
    )
    histograms = materialise(moving_readings.groupBy("device_id", SPEED).count())
    iterations = [_compute_clipping_stats(histograms, F.sum("count").alias("readings"))]
    while not (unconverged := iterations[-1].filter(~col("done"))).isEmpty():
        bins = lookup_join_with_counts(histograms, unconverged, "device_id", "readings")
        is_retained = col(SPEED).between(
            col("min_speed"), col("max_speed")
        ) & _is_inlier(SPEED)
        iterations.append(
            _compute_clipping_stats(
                bins.filter(is_retained), F.max("readings").alias("readings")
            )
        )
    converged = [
        stats.filter("done").withColumn("rounds", lit(index))
        for index, stats in enumerate(iterations)
    ]
    scaled_variance = coalesce(
        _scaled_variance("decimal(38)").cast("double"), _scaled_variance("double")
    )
    return reduce(DataFrame.union, converged).select(
        "device_id",
        "kept",
        (col("readings") - col("kept")).alias("discarded"),
        "rounds",
        (col("total").cast("double") / col("kept")).alias("mean_speed"),
        (sqrt(greatest(scaled_variance, lit(0.0))) / col("kept")).alias("stddev_speed"),
        "min_speed",
        "max_speed",
    )


def clipped_speed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's typical speed range without fixed outlier thresholds."""
    return compute_speed_baselines(Tables(spark, data_dir).readings())
