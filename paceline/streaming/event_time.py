"""Watermarking, late data handling and buffering for jobs that process each device's readings in event-time order.

A reading is *timely* if it arrives within ten minutes of its event time, early or late. Untimely readings go to a
side table. The *stream clock* is the latest arrival time seen, and the *watermark* trails it by ten minutes, so all
timely readings before the watermark have arrived. Windowed jobs use Spark's built-in watermark. Jobs that compare
consecutive readings cannot, because ``applyInPandasWithState`` would send all rows of a skewed device to one task;
instead, they buffer readings in a table until the watermark passes them.

A *heartbeat* is a row with only ``arrived_at`` set. It advances the clock when no device is sending. Rows from a file
published in bulk have a ``due_at``, the time at which the device would have sent them. Their timeliness is checked
against that time, and they stay buffered until the stream clock catches up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from paceline.functions.clock import from_micros, micros_between, to_micros
from paceline.operators.readings import ARRIVAL_TOLERANCE
from paceline.operators.skew import KeyCounts
from paceline.schemas import DUE_AT
from paceline.sinks.store import BatchOutput, Store

UNTIMELY_READINGS_TABLE = "untimely_readings"
LATEST_IDS_TABLE = "ids_at_clock"

_CLOCK_COUNTER = "arrival_clock"
_ARRIVALS_TABLE = "arrivals"

# 0001-01-01 in epoch microseconds: the initial stream clock, before any data has arrived.
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000


def get_watermark(store: Store) -> int:
    """Return the watermark of the committed batches in microseconds. No future timely reading can precede it."""
    return (
        store.counters().get(_CLOCK_COUNTER, _MIN_TIMESTAMP_MICROS) - ARRIVAL_TOLERANCE
    )


def _latest_arrival() -> Column:
    return coalesce(to_micros(F.max("arrived_at")), lit(_MIN_TIMESTAMP_MICROS)).alias(
        "latest"
    )


def _set_clock(output: BatchOutput, latest_arrival: int) -> int:
    output.counters[_CLOCK_COUNTER] = max(
        latest_arrival, output.counters.get(_CLOCK_COUNTER, _MIN_TIMESTAMP_MICROS)
    )
    return output.counters[_CLOCK_COUNTER]


def advance_clock(output: BatchOutput, batch_df: DataFrame) -> int:
    """Advance the stream clock to the latest arrival time seen so far, and return it."""
    return _set_clock(output, batch_df.agg(_latest_arrival()).first()[0])


def _is_timely(store: Store, arrivals_df: DataFrame) -> Column:
    """Check whether a reading is timely; the result is null if its device or timestamp is missing.

    The watermark check only matters for sources that are not in arrival order.
    """
    arrival_time = (
        coalesce(DUE_AT, "arrived_at")
        if DUE_AT in arrivals_df.columns
        else col("arrived_at")
    )
    is_on_time = (F.abs(micros_between("ts", arrival_time)) <= ARRIVAL_TOLERANCE) & (
        to_micros("ts") >= get_watermark(store)
    )
    return when(col("device_id").isNotNull(), is_on_time)


def filter_timely_readings(
    output: BatchOutput, arrivals_df: DataFrame
) -> tuple[DataFrame, int]:
    """Write a batch's untimely readings to the side table, and return the timely readings and the stream clock."""
    is_timely = _is_timely(output.store, arrivals_df)
    observation = Observation()
    output.append(
        UNTIMELY_READINGS_TABLE,
        arrivals_df.observe(observation, _latest_arrival()).where(~is_timely),
    )
    return arrivals_df.where(is_timely), _set_clock(output, observation.get["latest"])


def deduplicate_across_batches(
    output: BatchOutput, batch_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Drop the rows of ``readings_df`` already seen in an earlier batch. The clock must be advanced first.

    Duplicates of a reading share its arrival time, so only readings at a batch's latest arrival time can reappear
    in the next batch. Only their IDs are kept as state.
    """
    batch_ids_df = batch_df.select("reading_id", "arrived_at")
    seen_ids_df = output.store.read(LATEST_IDS_TABLE, batch_ids_df.schema)
    is_latest_arrival = col("arrived_at") == from_micros(
        output.counters[_CLOCK_COUNTER]
    )
    output.replace(
        LATEST_IDS_TABLE,
        seen_ids_df.unionByName(batch_ids_df).where(is_latest_arrival).distinct(),
    )
    return readings_df.join(seen_ids_df, "reading_id", "left_anti")


@dataclass(frozen=True)
class ReleasedReadings:
    """The readings released by a batch: all those before the watermark (``horizon``) that were not released earlier.

    ``devices`` holds the key counts for both the released readings and those still buffered.
    """

    readings: DataFrame
    horizon: int
    devices: KeyCounts

    def can_be_followed_within(self, max_gap: int) -> Column:
        """Check whether an unreleased reading could fall at most ``max_gap`` microseconds after a row's ``ts``."""
        return col("ts") >= from_micros(self.horizon - max_gap)


def release_readings(
    output: BatchOutput, arrivals_df: DataFrame, *columns: str
) -> ReleasedReadings:
    """Buffer a batch, write untimely readings to the side table, and release ``columns`` of those before the watermark.

    A single write stores the batch with the previously buffered readings, and also observes the clock and all counts.
    """
    store = output.store
    is_timely = col("timely")
    observation = Observation()
    flagged_df = arrivals_df.withColumn("timely", _is_timely(store, arrivals_df))
    buffered_df = store.read(_ARRIVALS_TABLE, flagged_df.schema).where(
        is_timely & (col("ts") >= from_micros(get_watermark(store)))
    )
    key_count_metrics = KeyCounts.figures(when(is_timely, col("device_id")))
    metrics = (
        _latest_arrival(),
        count_if(~is_timely).alias("untimely"),
        *key_count_metrics,
    )
    stored_df = output.replace(
        _ARRIVALS_TABLE,
        flagged_df.unionByName(buffered_df)
        .observe(observation, *metrics)
        .where(is_timely.isNotNull()),
    )
    if observation.get["untimely"] or not store.has(UNTIMELY_READINGS_TABLE):
        output.append(
            UNTIMELY_READINGS_TABLE, stored_df.where(~is_timely).drop("timely")
        )
    watermark = _set_clock(output, observation.get["latest"]) - ARRIVAL_TOLERANCE
    released_df = stored_df.where(
        is_timely & (col("ts") < from_micros(watermark))
    ).select("device_id", "ts", *columns)
    return ReleasedReadings(
        released_df,
        watermark,
        KeyCounts.observed(released_df, "device_id", observation.get),
    )
