"""Streaming alerts for riders who stay in the red zone and devices that stop reporting while moving."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from paceline.functions.clock import MICROS_PER_SECOND, add_micros
from paceline.functions.measures import is_red
from paceline.operators.readings import (
    LEAD_TIMESTAMP,
    MAX_RIDE_GAP,
    gap_until_next,
    is_red_run_start,
)
from paceline.operators.registry import get_min_thresholds
from paceline.operators.series import (
    LATEST,
    Neighbours,
    Series,
    after,
    before,
    apply_ordered_by_key,
)
from paceline.schemas import SPEED, get_column_names
from paceline.session import materialise
from paceline.sinks.keyed import KeyedTable
from paceline.sinks.store import BatchOutput
from paceline.sources.replay import replay
from paceline.sources.tables import Stream, Tables
from paceline.streaming.event_time import release_readings
from paceline.streaming.job import LookupTableProvider, StreamJob, load_lookup_table

ALERTS_TABLE = "alert_outbox"
ALERT_MIN_DURATION = 30 * MICROS_PER_SECOND
_ALERT_SCHEMA = (
    "reading_id bigint, device_id bigint, run_started_at timestamp_ntz, alerted_at timestamp_ntz, "
    f"{SPEED} int, threshold_speed int"
)
_OPEN_RUNS_TABLE = "open_runs"
_READING_SCHEMA = f"device_id bigint, ts timestamp_ntz, reading_id bigint, {SPEED} int"
_OPEN_RUN_SCHEMA = f"{_READING_SCHEMA}, run_started_at timestamp_ntz"

SILENCE_TIMEOUT = 120 * MICROS_PER_SECOND
MIN_MOVING_SPEED = 15
WARNINGS_TABLE = KeyedTable(
    "warnings",
    f"reading_id bigint, device_id bigint, last_seen_at timestamp_ntz, {SPEED} int, resumed_at timestamp_ntz",
    key=("reading_id",),
    rank=("resumed_at",),
)
_WATCHED_READINGS_TABLE = "watched_readings"
_WATCHED_READINGS_SCHEMA = f"{_READING_SCHEMA}, warned boolean"


def alert_on_red_runs(
    readings: Stream,
    thresholds: LookupTableProvider,
    job: StreamJob,
    min_duration: int = ALERT_MIN_DURATION,
) -> None:
    """Alert once per continuous red-zone run, at the first reading at least ``min_duration`` microseconds into it.

    The state kept between batches is each open run's last reading and start time. These also determine whether
    the run has already triggered an alert, so no separate flag is needed.
    """

    def detect_red_runs(
        registry_df: DataFrame, df: DataFrame, series: Series
    ) -> DataFrame:
        red_df = series.join(df, get_min_thresholds(registry_df)).filter(is_red())
        run_start = coalesce("run_started_at", when(is_red_run_start(), col("ts")))
        alert_time = add_micros("run_started_at", min_duration)
        return (
            series.running(red_df, run_started_at=(LATEST, run_start))
            .withColumns(
                {
                    "alerts": (before("ts") < alert_time) & (alert_time <= col("ts")),
                    "is_last": after("ts").isNull(),
                }
            )
            .filter("alerts OR is_last")
        )

    def process_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        released = release_readings(output, batch_df, "reading_id", SPEED)
        state_df = output.store.read(_OPEN_RUNS_TABLE, _OPEN_RUN_SCHEMA)
        combined_df = state_df.unionByName(released.readings, allowMissingColumns=True)
        neighbours = Neighbours(back=["ts", SPEED], ahead=["ts"])
        detect_runs = partial(
            detect_red_runs, load_lookup_table(thresholds, lambda: combined_df)
        )
        runs_df = materialise(
            apply_ordered_by_key(
                combined_df, detect_runs, neighbours, counts=released.devices
            )
        )
        alerts_df = runs_df.filter("alerts").withColumnRenamed("ts", "alerted_at")
        output.append(ALERTS_TABLE, alerts_df.select(*get_column_names(_ALERT_SCHEMA)))
        open_runs_df = runs_df.filter(
            col("is_last") & released.can_be_followed_within(MAX_RIDE_GAP)
        )
        output.replace(_OPEN_RUNS_TABLE, open_runs_df.select(*state_df.columns))

    job.run(readings, process_batch)


def warn_of_silence(
    readings: Stream, job: StreamJob, timeout: int = SILENCE_TIMEOUT
) -> None:
    """Warn when a moving device sends nothing for more than ``timeout`` microseconds, and record when it resumes.

    The warning is triggered by the advancing watermark, so it does not require another reading from the device.
    """

    def process_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        released = release_readings(output, batch_df, "reading_id", SPEED)
        state_df = output.store.read(_WATCHED_READINGS_TABLE, _WATCHED_READINGS_SCHEMA)
        combined_df = state_df.unionByName(
            released.readings.withColumn("warned", lit(False))
        )
        combined_df = apply_ordered_by_key(
            combined_df, neighbours=LEAD_TIMESTAMP, counts=released.devices
        )
        has_resumed = after("ts").isNotNull()
        is_timed_out = ~released.can_be_followed_within(timeout)
        gaps_df = materialise(
            combined_df.filter(
                (col(SPEED) >= MIN_MOVING_SPEED)
                & (~has_resumed | (gap_until_next() > timeout))
            )
        )
        updates_df = gaps_df.filter(has_resumed | (is_timed_out & ~col("warned")))
        WARNINGS_TABLE.upsert(
            output,
            updates_df.withColumns(
                {"last_seen_at": col("ts"), "resumed_at": after("ts")}
            ),
        )
        output.replace(
            _WATCHED_READINGS_TABLE,
            gaps_df.filter(~has_resumed)
            .withColumn("warned", is_timed_out)
            .select(*state_df.columns),
        )

    job.run(readings, process_batch, compact=[WARNINGS_TABLE])


def stream_red_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived readings and return one alert per red-zone run lasting at least 30 seconds."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_red_zone_alerts")
    replay(
        tables.readings(),
        lambda readings: alert_on_red_runs(readings, tables.thresholds, job),
        close=True,
    )
    return job.store.read(ALERTS_TABLE, _ALERT_SCHEMA)


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived readings and return warnings for devices that stopped reporting while moving."""
    job = StreamJob.fresh(spark, "stream_silent_devices")
    replay(
        Tables(spark, data_dir).readings(),
        lambda readings: warn_of_silence(readings, job),
        close=True,
    )
    return WARNINGS_TABLE.read(job.store)
