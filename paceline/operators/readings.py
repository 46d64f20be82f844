"""Common preprocessing steps for jobs on the readings archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from paceline.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    to_micros,
)
from paceline.functions.measures import is_red, nullify_outliers
from paceline.operators.series import LATEST, Neighbours, Series, after, before
from paceline.schemas import MEASURE_NAMES, MEASURES, SPEED

# A longer gap ends a ride, and no reading is carried forward across it.
MAX_RIDE_GAP = 300 * MICROS_PER_SECOND

# Streaming jobs accept readings that arrive this late, and device clocks that run this far ahead.
ARRIVAL_TOLERANCE = 10 * MICROS_PER_MINUTE

LEAD_TIMESTAMP = Neighbours(ahead=["ts"])
LAG_READING = Neighbours(back=["ts", *MEASURES])


def select_keyed_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop readings with a null device ID or timestamp, and select those two, the reading ID and ``columns``."""
    valid_df = readings.filter(col("device_id").isNotNull() & col("ts").isNotNull())
    return valid_df.select("device_id", "ts", "reading_id", *columns)


def without_spikes(*measures: str) -> list[Column]:
    return [nullify_outliers(measure).alias(measure) for measure in measures]


def gap_since_previous() -> Column:
    """Return the microseconds since the previous reading, or null for the first."""
    return micros_between(before("ts"), "ts")


def gap_until_next() -> Column:
    """Return the microseconds until the next reading, or null for the last."""
    return micros_between("ts", after("ts"))


def with_hold_duration(df: DataFrame, max_gap: int | None = MAX_RIDE_GAP) -> DataFrame:
    """Add ``held_us``: the time until the next reading, or 0 if that exceeds ``max_gap`` or there is none."""
    gap = gap_until_next()
    return df.withColumn(
        "held_us",
        when(gap.isNotNull() if max_gap is None else gap <= max_gap, gap).otherwise(0),
    )


def is_last_at_timestamp() -> Column:
    return ~col("ts").eqNullSafe(after("ts"))


def is_ride_start() -> Column:
    return coalesce(gap_since_previous() > MAX_RIDE_GAP, lit(True))


def is_red_run_start() -> Column:
    """Return whether a red reading starts a run of consecutive red readings."""
    return is_ride_start() | ~is_red(before(SPEED))


def with_ride_start(df: DataFrame, series: Series) -> DataFrame:
    """Add ``started_at``, the start timestamp of each reading's ride."""
    return series.running(df, started_at=(LATEST, when(is_ride_start(), col("ts"))))


def measure_deltas() -> list[Column]:
    """Return each measure's change from the previous reading, as a long because outliers reach the 32-bit limits."""
    return [
        (col(measure).cast("long") - before(measure)).alias(f"{name}_change")
        for measure, name in MEASURE_NAMES.items()
    ]


def find_next_event_time(
    df: DataFrame,
    series: Series,
    is_source: Column,
    is_target: Column,
    output_column: str,
) -> DataFrame:
    """Return the rows matching ``is_source``, each with the earliest strictly later timestamp matching ``is_target``.

    Source and target events are scanned together in descending time order, which avoids a self-join.
    """
    target_flags = array_compact(array(when(is_source, False), when(is_target, True)))
    events = df.withColumn("is_answer", explode(target_flags)).withColumn(
        "newest_first", -to_micros("ts")
    )
    descending_series = series.by("newest_first", "is_answer", "reading_id")
    filled_df = descending_series.running(
        events, **{output_column: (LATEST, when(col("is_answer"), col("ts")))}
    )
    return filled_df.filter("NOT is_answer").drop("is_answer", "newest_first")
