"""Smoothing and resampling of irregular time series: trailing means and a common time grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from paceline.functions.clock import (
    MICROS_PER_SECOND,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from paceline.operators.readings import (
    LEAD_TIMESTAMP,
    select_keyed_readings,
    without_spikes,
)
from paceline.operators.series import LATEST, SUM, Series, after, apply_ordered_by_key
from paceline.schemas import MEASURES, POWER, SPEED
from paceline.sources.tables import Tables

TRAILING_WINDOW = 30 * MICROS_PER_SECOND
GRID_STEP = 10 * MICROS_PER_SECOND
MAX_STALENESS_STEPS = 3


def with_trailing_means(
    df: DataFrame, series: Series, window_us: int, **means: str
) -> DataFrame:
    """Add ``window_readings`` and, for each ``name=measure``, the measure's mean over the trailing ``window_us``.

    Spark recomputes a sliding window frame for every row, which is quadratic for dense readings. Instead, each reading
    emits three events: one adds it to the running sums, one looks up the sums, and one subtracts it a window later.
    """

    def make_event(offset_us: int, sign: int) -> Column:
        event_time = (to_micros("ts") + offset_us).alias("at")
        return struct(
            event_time, lit(sign == 0).alias("is_lookup"), lit(sign).alias("sign")
        )

    sign = col("sign")
    aggregations = {"window_readings": (SUM, sign)}
    for name, measure in means.items():
        aggregations[f"{name}_sum"] = (SUM, sign * col(measure))
        aggregations[f"{name}_count"] = (SUM, when(col(measure).isNotNull(), sign))
    events = df.select(
        "*",
        inline(array(make_event(0, 1), make_event(0, 0), make_event(window_us, -1))),
    )
    window_sums = (
        series.by("at", "is_lookup", "reading_id")
        .running(events, **aggregations)
        .filter("is_lookup")
    )
    return window_sums.withColumns(
        {name: try_divide(f"{name}_sum", f"{name}_count") for name in means}
    )


def compute_trailing_means(
    readings: DataFrame, window_us: int = TRAILING_WINDOW
) -> DataFrame:
    """Return mean speed and power over the ``window_us`` microseconds ending at each reading."""

    def smooth_readings(df: DataFrame, series: Series) -> DataFrame:
        smoothed = with_trailing_means(
            df, series, window_us, mean_speed=SPEED, mean_power=POWER
        )
        return smoothed.select(
            "reading_id",
            "device_id",
            "ts",
            "window_readings",
            "mean_speed",
            "mean_power",
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, *without_spikes(SPEED, POWER)), smooth_readings
    )


def resample_to_grid(
    readings: DataFrame,
    step_us: int = GRID_STEP,
    max_staleness_steps: int = MAX_STALENESS_STEPS,
) -> DataFrame:
    """Return each measure's latest value at every grid time with a reading less than ``max_staleness_steps`` steps old.

    Each measure is forward-filled per device together with its original timestamp. Each reading is then exploded to
    the grid times before the next reading, up to the staleness limit.
    """

    def forward_fill_to_grid(df: DataFrame, series: Series) -> DataFrame:
        ts_us = to_micros("ts")
        grid_us = col("grid")
        max_age_us = max_staleness_steps * step_us
        forward_fills = {
            f"last_{measure}": (
                LATEST,
                when(col(measure).isNotNull(), struct(ts_us.alias("at"), measure)),
            )
            for measure in MEASURES
        }
        grid_start = floor_to_multiple(ts_us + step_us - 1, step_us)
        grid_end = least(ts_us + max_age_us, to_micros(after("ts")))
        grid_times = when(
            grid_start < grid_end,
            sequence(grid_start, grid_end - 1, lit(step_us).cast("long")),
        )
        last_values = {measure: col(f"last_{measure}") for measure in MEASURES}
        return (
            series.running(df, **forward_fills)
            .withColumn("grid", explode(grid_times))
            .select(
                "device_id",
                from_micros(grid_us).alias("grid_ts"),
                *[
                    when(grid_us - value["at"] < max_age_us, value[name]).alias(name)
                    for name, value in last_values.items()
                ],
                (grid_us - ts_us).alias("age_us"),
            )
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, *MEASURES), forward_fill_to_grid, LEAD_TIMESTAMP
    )


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-second averages of speed and power for every reading."""
    return compute_trailing_means(Tables(spark, data_dir).readings())


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all devices to a common ten-second grid, forward-filling short gaps, so riders can be compared."""
    return resample_to_grid(Tables(spark, data_dir).readings())
