"""Tumbling, sliding and session windows over streaming readings.

Each batch is pre-aggregated by device and time bucket, and the partial aggregates feed a watermarked window
aggregation. State therefore holds one row per open window rather than per reading, regardless of a device's event
rate. Each window is emitted once, when it can no longer receive on-time readings.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    make_interval,
    session_window,
    timestamp_micros,
    try_divide,
)

from paceline.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_to_multiple,
    from_instant,
    micros_between,
    to_micros,
)
from paceline.functions.measures import is_in_valid_range, is_red, nullify_outliers
from paceline.operators.readings import ARRIVAL_TOLERANCE, MAX_RIDE_GAP
from paceline.operators.registry import get_min_thresholds
from paceline.operators.skew import lookup_join_distinct
from paceline.schemas import POWER, SPEED, get_column_names
from paceline.sinks.store import BatchOutput
from paceline.sources.replay import replay
from paceline.sources.tables import Stream, Tables, create_single_row_df
from paceline.streaming.event_time import (
    filter_timely_readings,
    deduplicate_across_batches,
)
from paceline.streaming.job import (
    TwoStageAggregation,
    LookupTableProvider,
    StreamJob,
    load_lookup_table,
)

WINDOWS_TABLE = "windows"
RIDES_TABLE = "rides"
_WINDOW_FIELDS = "device_id bigint, window_start timestamp_ntz, readings bigint"
_ZONE_WINDOW_SCHEMA = (
    f"{_WINDOW_FIELDS}, red_readings bigint, mean_speed double, max_speed int"
)
_POWER_WINDOW_SCHEMA = f"{_WINDOW_FIELDS}, mean_power double, max_power int"
_RIDE_FIELDS = (
    "started_at timestamp_ntz, ended_at timestamp_ntz, readings bigint, max_speed int"
)
_RIDE_SCHEMA = f"device_id bigint, {_RIDE_FIELDS}, mean_power double"

# Functions that merge partial aggregates, by column. Unlisted columns are summed.
_MERGE_FUNCTIONS = {
    "started_at": F.min,
    "ended_at": F.max,
    "max_speed": F.max,
    "max_power": F.max,
}

# An on-time reading can be up to ten minutes ahead of or behind the clock. Spark's watermark has millisecond precision.
_WATERMARK_DELAY = 2 * ARRIVAL_TOLERANCE + 1000


def _format_duration(micros: int) -> str:
    return f"{micros} microseconds"


def _mean(measure: str) -> Column:
    return try_divide(f"{measure}_sum", f"{measure}_count").alias(f"mean_{measure}")


def _window_start() -> Column:
    return from_instant("span.start").alias("window_start")


def _build_window_aggregation(
    pre_aggregate: Callable[[DataFrame], DataFrame],
    partial_schema: str,
    window: Column,
    table: str,
    *output_columns,
) -> TwoStageAggregation:
    """Build an aggregation that merges partials by device and ``window`` and appends ``output_columns`` to ``table``.

    ``window`` is defined on the ``time`` column. ``pre_aggregate`` returns the ``partial_schema`` columns keyed by
    ``device_id`` and ``start``, in microseconds. Each batch also gets a heartbeat row with a null device at the latest
    possible on-time timestamp, so the watermark advances with arrival time even when all devices are idle.
    """

    def aggregate_batch(batch: DataFrame, output: BatchOutput) -> DataFrame:
        on_time, clock = filter_timely_readings(output, batch)
        heartbeat = create_single_row_df(
            batch.sparkSession, start=clock + ARRIVAL_TOLERANCE
        )
        return pre_aggregate(
            deduplicate_across_batches(output, batch, on_time)
        ).unionByName(heartbeat, allowMissingColumns=True)

    def merge_partials(partials: DataFrame) -> DataFrame:
        watermarked = partials.withColumn(
            "time", timestamp_micros("start")
        ).withWatermark("time", _format_duration(_WATERMARK_DELAY))
        merge_exprs = [
            _MERGE_FUNCTIONS.get(name, F.sum)(name).alias(name)
            for name in get_column_names(partial_schema)
        ]
        return (
            watermarked.groupBy("device_id", window)
            .agg(*merge_exprs)
            .toDF("device_id", "span", *get_column_names(partial_schema))
        )

    def write_windows(closed_windows: DataFrame, output: BatchOutput) -> None:
        output.append(
            table,
            closed_windows.filter(col("device_id").isNotNull()).select(
                "device_id", *output_columns
            ),
        )

    return TwoStageAggregation(
        aggregate_batch,
        f"device_id bigint, start bigint, {partial_schema}",
        merge_partials,
        write_windows,
    )


def track_zone_windows(
    readings: Stream,
    thresholds: LookupTableProvider,
    job: StreamJob,
    length: int = 5 * MICROS_PER_MINUTE,
) -> None:
    """Write each device's speed statistics and red-zone counts per tumbling window of ``length`` microseconds."""

    def pre_aggregate(df: DataFrame) -> DataFrame:
        min_thresholds = get_min_thresholds(load_lookup_table(thresholds, lambda: df))
        enriched = lookup_join_distinct(
            df.select("device_id", "reading_id", "ts", SPEED), min_thresholds
        )
        return enriched.groupBy(
            "device_id", floor_to_multiple(to_micros("ts"), length).alias("start")
        ).agg(
            count("*").alias("readings"),
            count_if(is_red()).alias("red_readings"),
            F.sum(SPEED).alias("speed_sum"),
            count(SPEED).alias("speed_count"),
            F.max(SPEED).alias("max_speed"),
        )

    partial_schema = "readings bigint, red_readings bigint, speed_sum bigint, speed_count bigint, max_speed int"
    output_columns = (
        _window_start(),
        "readings",
        "red_readings",
        _mean("speed"),
        "max_speed",
    )
    job.run_aggregation(
        readings,
        _build_window_aggregation(
            pre_aggregate,
            partial_schema,
            F.window("time", _format_duration(length)),
            WINDOWS_TABLE,
            *output_columns,
        ),
    )


def track_sliding_power(
    readings: Stream,
    job: StreamJob,
    length: int = 2 * MICROS_PER_MINUTE,
    slide: int = 30 * MICROS_PER_SECOND,
) -> None:
    """Write each device's mean and maximum power per window of ``length`` microseconds, sliding by ``slide``.

    Readings are pre-aggregated into panes, the longest intervals that never cross a window boundary, so only partial
    aggregates are replicated across overlapping windows.
    """
    pane_length = math.gcd(length, slide)

    def pre_aggregate(df: DataFrame) -> DataFrame:
        valid_readings = (
            df.filter(is_in_valid_range(POWER))
            .select("device_id", "reading_id", "ts", POWER)
            .distinct()
        )
        return valid_readings.groupBy(
            "device_id", floor_to_multiple(to_micros("ts"), pane_length).alias("start")
        ).agg(
            count("*").alias("power_count"),
            F.sum(POWER).alias("power_sum"),
            F.max(POWER).alias("max_power"),
        )

    partial_schema = "power_count bigint, power_sum bigint, max_power int"
    window = F.window("time", _format_duration(length), _format_duration(slide))
    output_columns = (
        _window_start(),
        col("power_count").alias("readings"),
        _mean("power"),
        "max_power",
    )
    job.run_aggregation(
        readings,
        _build_window_aggregation(
            pre_aggregate, partial_schema, window, WINDOWS_TABLE, *output_columns
        ),
    )


def track_rides(readings: Stream, job: StreamJob, gap: int = MAX_RIDE_GAP) -> None:
    """Write a summary of each ride once its session closes, after more than ``gap`` microseconds of inactivity.

    A device's readings within a time bucket of length ``gap`` always belong to the same ride, so they are
    pre-aggregated. Each partial aggregate keeps its session open until ``gap`` after its last reading.
    """

    def pre_aggregate(df: DataFrame) -> DataFrame:
        deduplicated = df.select(
            "device_id", "reading_id", "ts", SPEED, POWER
        ).distinct()
        partials = deduplicated.groupBy(
            "device_id", floor_to_multiple(to_micros("ts"), gap).alias("period")
        ).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("readings"),
            F.max(nullify_outliers(SPEED)).alias("max_speed"),
            F.sum(nullify_outliers(POWER)).alias("power_sum"),
            count(nullify_outliers(POWER)).alias("power_count"),
        )
        return partials.withColumn("start", to_micros("started_at")).drop("period")

    session_gap_seconds = (micros_between("started_at", "ended_at") + gap).cast(
        "decimal(18)"
    ) / MICROS_PER_SECOND
    window = session_window("time", make_interval(secs=session_gap_seconds))
    partial_schema = f"{_RIDE_FIELDS}, power_sum bigint, power_count bigint"
    job.run_aggregation(
        readings,
        _build_window_aggregation(
            pre_aggregate,
            partial_schema,
            window,
            RIDES_TABLE,
            *get_column_names(_RIDE_FIELDS),
            _mean("power"),
        ),
    )


def _read_archived_readings(tables: Tables, *measures: str) -> DataFrame:
    return tables.readings().select(
        "reading_id", "ts", "device_id", *measures, "arrived_at"
    )


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return speed statistics and red-zone counts per device and five-minute window."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_zone_windows")
    replay(
        _read_archived_readings(tables, SPEED),
        lambda readings: track_zone_windows(readings, tables.thresholds, job),
        close=True,
    )
    return job.store.read(WINDOWS_TABLE, _ZONE_WINDOW_SCHEMA)


def stream_sliding_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return each device's power statistics over two-minute windows sliding by 30 seconds."""
    job = StreamJob.fresh(spark, "stream_sliding_power")
    replay(
        _read_archived_readings(Tables(spark, data_dir), POWER),
        lambda readings: track_sliding_power(readings, job),
        close=True,
    )
    return job.store.read(WINDOWS_TABLE, _POWER_WINDOW_SCHEMA)


def stream_ride_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return the ride sessions detected by the streaming job."""
    job = StreamJob.fresh(spark, "stream_ride_sessions")
    replay(
        _read_archived_readings(Tables(spark, data_dir), SPEED, POWER),
        lambda readings: track_rides(readings, job),
        close=True,
    )
    return job.store.read(RIDES_TABLE, _RIDE_SCHEMA)
