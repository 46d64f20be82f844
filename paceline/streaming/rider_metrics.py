"""Streaming rider metrics: deltas between readings, cumulative red-zone time, and the daily top-ten leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from paceline.functions.clock import to_date, from_micros
from paceline.functions.measures import RED_ZONE, is_red, zone
from paceline.operators.envelopes import READING_COLUMNS, decode
from paceline.operators.readings import (
    LEAD_TIMESTAMP,
    MAX_RIDE_GAP,
    gap_since_previous,
    measure_deltas,
    with_hold_duration,
)
from paceline.operators.registry import riders
from paceline.operators.series import (
    SUM,
    Neighbours,
    Series,
    after,
    before,
    apply_ordered_by_key,
)
from paceline.operators.skew import KeyCounts, lookup_join
from paceline.schemas import DUE_AT, MEASURE_FIELDS, MEASURES, SPEED
from paceline.session import materialise
from paceline.sinks.keyed import KeyedTable
from paceline.sinks.store import DAY, BatchOutput
from paceline.sources.replay import replay
from paceline.sources.tables import Stream, Tables
from paceline.streaming.event_time import release_readings
from paceline.streaming.job import LookupTableProvider, StreamJob, load_lookup_table

_METRIC_SCHEMA = (
    "sequence_number bigint, cyclist string, device_id bigint, ts timestamp_ntz, zone string, "
    "speed_change bigint, power_change bigint, elevation_change bigint, red_zone_us bigint"
)
# Also store the raw measures so that a late reading can be backfilled between its neighbours.
METRICS_TABLE = KeyedTable(
    "rider_metrics",
    f"{_METRIC_SCHEMA}, {MEASURE_FIELDS}",
    key=("sequence_number", "cyclist"),
)
LAST_READINGS_TABLE = KeyedTable(
    "last_readings",
    "device_id bigint, cyclist string, ts timestamp_ntz, sequence_number bigint, "
    f"{MEASURE_FIELDS}, is_red boolean, red_zone_us bigint",
    key=("device_id", "cyclist"),
    rank=("ts", "sequence_number"),
)

LEADERBOARD_TABLE = "leaderboard"
LEADERBOARD_SIZE = 10
_LEADERBOARD_SCHEMA = (
    f"{DAY} date, position int, device_id bigint, cyclist string, red_us bigint"
)
_OPEN_TOTALS_TABLE = "open_day_totals"
_OPEN_READINGS_TABLE = "open_readings"


def _compute_incremental_metrics(
    readings: DataFrame, rider_state: DataFrame, device_counts: KeyCounts
) -> DataFrame:
    """Compute metrics for new ``readings``, continuing from each rider's ``last`` reading in ``rider_state``, if any."""
    last_reading = col("last")

    def compute_metrics(rows: DataFrame, series: Series) -> DataFrame:
        enriched = series.join(rows, rider_state).withColumn(
            "is_first", before("ts").isNull()
        )
        is_first = col("is_first")
        was_red = when(is_first, last_reading["is_red"]).otherwise(
            is_red(before(SPEED))
        )
        lag_columns = {
            f"{name}_before": when(is_first, last_reading[name]).otherwise(before(name))
            for name in ("ts", *MEASURES)
        }
        enriched = enriched.withColumn("was_red", was_red).withColumns(lag_columns)
        red_increment = when(col("was_red"), gap_since_previous()).otherwise(0)
        enriched = series.per("cyclist").running(
            enriched, added_us=(SUM, red_increment)
        )
        return enriched.select(
            "sequence_number",
            "cyclist",
            *READING_COLUMNS,
            zone().alias("zone"),
            *measure_deltas(),
            (coalesce(last_reading["red_zone_us"], lit(0)) + col("added_us")).alias(
                "red_zone_us"
            ),
            after("ts").isNull().alias("ends_batch"),
        )

    neighbours = Neighbours(back=["ts", *MEASURES], ahead=["ts"])
    return apply_ordered_by_key(
        readings,
        compute_metrics,
        neighbours,
        order=["ts", "sequence_number"],
        copies=False,
        counts=device_counts,
    )


def track_rider_metrics(
    records: Stream, thresholds: LookupTableProvider, job: StreamJob
) -> None:
    """Write deltas and the rider's cumulative red-zone time for each on-time reading. Route the rest to a side table.

    Each batch writes three tables, plus a fourth if it has early or late readings. The batch clock and row counts are
    collected as observed metrics during processing.
    """

    def process_batch(batch: DataFrame, output: BatchOutput) -> None:
        time_columns = [
            name for name in ("arrived_at", DUE_AT) if name in batch.columns
        ]
        decoded = decode(batch).select(
            "sequence_number", *time_columns, *READING_COLUMNS
        )
        released = release_readings(output, decoded, "sequence_number", *MEASURES)
        # Restrict the registry and state lookups to the devices in this batch.
        device_counts = released.devices
        last_readings = LAST_READINGS_TABLE.read(
            output.store, only=device_counts.narrow
        ).select(struct("*").alias("last"))
        join_condition = [
            col(name).eqNullSafe(col("last")[name]) for name in LAST_READINGS_TABLE.key
        ]
        registry = device_counts.narrow(
            load_lookup_table(thresholds, lambda: released.readings)
        )
        rider_state = riders(registry).join(last_readings, join_condition, "left")
        upserted = METRICS_TABLE.upsert(
            output,
            _compute_incremental_metrics(released.readings, rider_state, device_counts),
            ["ends_batch"],
        )
        LAST_READINGS_TABLE.upsert(
            output,
            upserted.filter("ends_batch").withColumn("is_red", col("zone") == RED_ZONE),
        )

    job.run(records, process_batch, compact=[LAST_READINGS_TABLE])


def _sum_duration_by_speed(rows: DataFrame, series: Series) -> DataFrame:
    """Sum hold duration by device, day and speed. A device's last reading has no successor yet, so it keeps its own row."""
    is_last = after("ts").isNull()
    grouped = with_hold_duration(rows).groupBy(
        "device_id",
        to_date("ts").alias(DAY),
        SPEED,
        when(is_last, col("ts")).alias("ts"),
        when(is_last, col("reading_id")).alias("reading_id"),
    )
    return grouped.agg(F.sum("held_us").alias("held_us"))


def _rank_top_riders(totals: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` riders per day. The rank filter lets each task shuffle only its local top riders."""
    rank_window = Window.partitionBy(DAY).orderBy(
        desc("red_us"), "device_id", asc_nulls_last("cyclist")
    )
    return totals.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= size
    )


def track_leaderboard(
    readings: Stream,
    thresholds: LookupTableProvider,
    job: StreamJob,
    size: int = LEADERBOARD_SIZE,
) -> None:
    """Maintain the daily top ``size`` riders by red-zone time. A day's totals stay in state while they can still change."""

    def process_batch(batch: DataFrame, output: BatchOutput) -> None:
        store = output.store
        released = release_readings(output, batch, "reading_id", SPEED)
        rows = store.read(_OPEN_READINGS_TABLE, released.readings.schema).unionByName(
            released.readings
        )
        durations = materialise(
            apply_ordered_by_key(
                rows, _sum_duration_by_speed, LEAD_TIMESTAMP, counts=released.devices
            )
        )
        output.replace(
            _OPEN_READINGS_TABLE,
            durations.filter(released.can_be_followed_within(MAX_RIDE_GAP)).select(
                *rows.columns
            ),
        )

        red_durations = lookup_join(
            durations, riders(load_lookup_table(thresholds, lambda: durations))
        ).filter(is_red() & (col("held_us") > 0))
        increments = red_durations.select(
            DAY, "device_id", "cyclist", col("held_us").alias("red_us")
        )
        totals = (
            store.read(_OPEN_TOTALS_TABLE, increments.schema)
            .unionByName(increments)
            .groupBy(DAY, "device_id", "cyclist")
        )
        totals = materialise(totals.agg(F.sum("red_us").alias("red_us")))
        output.replace(
            _OPEN_TOTALS_TABLE,
            totals.filter(
                col(DAY) >= to_date(from_micros(released.horizon - MAX_RIDE_GAP))
            ),
        )

        finalised_rankings = store.read(LEADERBOARD_TABLE, _LEADERBOARD_SCHEMA).join(
            totals.select(DAY).distinct(), DAY, "left_anti"
        )
        output.replace(
            LEADERBOARD_TABLE,
            finalised_rankings.unionByName(_rank_top_riders(totals, size)),
        )

    job.run(readings, process_batch)


def stream_rider_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the record stream and return each rider's deltas and cumulative red-zone time per reading."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_rider_metrics")
    replay(
        tables.records(),
        lambda records: track_rider_metrics(records, tables.thresholds, job),
        close=True,
    )
    return job.store.read(METRICS_TABLE.name, _METRIC_SCHEMA)


def stream_red_zone_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return the daily top ten cyclists by time in the red zone."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_red_zone_leaderboard")
    replay(
        tables.readings(),
        lambda readings: track_leaderboard(readings, tables.thresholds, job),
        close=True,
    )
    return job.store.read(LEADERBOARD_TABLE, _LEADERBOARD_SCHEMA)
