"""Kilometre split times and race standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from paceline.functions.clock import (
    MICROS_PER_HOUR,
    to_date,
    floor_to_multiple,
    micros_between,
)
from paceline.operators.readings import (
    LEAD_TIMESTAMP,
    select_keyed_readings,
    with_hold_duration,
    with_ride_start,
    without_spikes,
)
from paceline.operators.registry import drop_null_devices
from paceline.operators.series import MAX, SUM, Neighbours, Series, apply_ordered_by_key
from paceline.operators.skew import lookup_join
from paceline.schemas import SPEED
from paceline.session import materialise
from paceline.sources.tables import Tables

# Distances are integers in units of km/h times microseconds, so sums are exact.
_DISTANCE_UNITS_PER_KM = MICROS_PER_HOUR


def _time_to_distance(target_distance: Column, start_distance: Column) -> Column:
    """Return the microseconds, rounded up, needed to reach ``target_distance`` at the current speed."""
    return call_function(
        "div", target_distance - start_distance + col(SPEED) - 1, col(SPEED)
    )


def compute_split_times(readings: DataFrame) -> DataFrame:
    """Return the elapsed time and split time for each completed ``km`` of each ride.

    Speed is held constant until the next reading, so each marker's crossing time follows exactly from the preceding reading.
    """

    def aggregate_splits(df: DataFrame, series: Series) -> DataFrame:
        speed = col(SPEED)
        cumulative_distance = col("ridden")
        marker = col("mark")
        km = col("km")
        step_distance = coalesce(speed * col("held_us"), lit(0))
        df = series.per("started_at").running(
            with_hold_duration(with_ride_start(df, series)), ridden=(SUM, step_distance)
        )
        next_marker = (
            floor_to_multiple(
                cumulative_distance - step_distance, _DISTANCE_UNITS_PER_KM
            )
            + _DISTANCE_UNITS_PER_KM
        )
        time_to_marker = _time_to_distance(marker, cumulative_distance - step_distance)
        crossings = df.filter(next_marker <= cumulative_distance).withColumn(
            "mark",
            explode(
                sequence(next_marker, cumulative_distance, lit(_DISTANCE_UNITS_PER_KM))
            ),
        )
        # Each marker crossing ends one kilometre and starts the next.
        completed_km = call_function("div", marker, lit(_DISTANCE_UNITS_PER_KM))
        elapsed = micros_between("started_at", "ts") + time_to_marker
        return (
            crossings.withColumn("km", explode(array(completed_km, completed_km + 1)))
            .groupBy("device_id", "started_at", "km")
            .agg(
                F.max(when(km == completed_km, elapsed)).alias("elapsed_us"),
                F.max(when(km > completed_km, elapsed).otherwise(0)).alias("begun_us"),
            )
        )

    splits = apply_ordered_by_key(
        select_keyed_readings(readings, *without_spikes(SPEED)),
        aggregate_splits,
        Neighbours(back=["ts"], ahead=["ts"]),
    )
    split_time = (col("elapsed_us") - col("begun_us")).alias("split_us")
    return splits.dropna(subset="elapsed_us").select(
        "device_id", "started_at", "km", "elapsed_us", split_time
    )


def _compute_race_results(readings: DataFrame, entrants: DataFrame) -> DataFrame:
    """Return the distance ``covered`` and the finish time, if any, for each entry with readings during its race."""
    # Bin the range join by day, so each reading is only compared with the races open on that day.
    race_days = when(
        col("starts_at") <= col("closes_at"),
        sequence(to_date("starts_at"), to_date("closes_at")),
    )
    entrants_by_day = entrants.withColumn("day", explode(race_days)).select(
        xxhash64("device_id", "day").alias("device_day"),
        col("device_id").alias("entrant"),
        "entry_id",
        "starts_at",
        "closes_at",
        "course",
    )
    keyed_readings = select_keyed_readings(readings, *without_spikes(SPEED)).withColumn(
        "device_day", xxhash64("device_id", to_date("ts"))
    )
    is_in_race = (col("device_id") == col("entrant")) & col("ts").between(
        col("starts_at"), col("closes_at")
    )
    race_readings = lookup_join(
        keyed_readings, materialise(entrants_by_day), "device_day"
    ).filter(is_in_race)
    time_since_start = micros_between("starts_at", "ts").alias("since")
    race_readings = race_readings.select(
        "entry_id", "ts", "reading_id", SPEED, "course", time_since_start
    )

    def aggregate_results(df: DataFrame, series: Series) -> DataFrame:
        step_distance = coalesce(col(SPEED) * col("held_us"), lit(0))
        cumulative_distance = col("ridden")
        race_distance = col("course")
        finish_time = when(
            (cumulative_distance - step_distance < race_distance)
            & (race_distance <= cumulative_distance),
            col("since")
            + _time_to_distance(race_distance, cumulative_distance - step_distance),
        )
        df = series.running(with_hold_duration(df), ridden=(SUM, step_distance))
        distance_covered = F.max(least(cumulative_distance, race_distance)).alias(
            "covered"
        )
        return df.groupBy("entry_id").agg(
            distance_covered, F.min(finish_time).alias("elapsed_us")
        )

    return apply_ordered_by_key(
        race_readings, aggregate_results, LEAD_TIMESTAMP, key="entry_id"
    )


def compute_standings(
    readings: DataFrame, races: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return one row per race and entered device, with its ``status``, ``position``, time and gap to the winner.

    All entrants are timed from ``starts_at``, and only readings between then and ``closes_at`` count. A rider finishes
    by covering the race distance in one or more rides. Finishers are ranked by time, followed by non-finishers by
    distance; ties go to the lower device ID. An entrant who never moved has a null position.
    """
    unique_entries = (
        drop_null_devices(entries)
        .groupBy("race_id", "device_id")
        .agg(F.min("entry_id").alias("entry_id"))
    )
    races_with_distance = races.withColumn(
        "course", col("distance_km").cast("long") * _DISTANCE_UNITS_PER_KM
    )
    entrants = materialise(
        lookup_join(unique_entries, races_with_distance, "race_id", profile=entries)
    )
    distance_covered = greatest("covered", lit(0))
    elapsed = col("elapsed_us")
    results = entrants.join(
        _compute_race_results(readings, entrants), "entry_id", "left"
    ).withColumns(
        {
            "unfinished": elapsed.isNull().cast("int"),
            "merit": coalesce(elapsed, -distance_covered),
        }
    )

    def rank_entrants(df: DataFrame, series: Series) -> DataFrame:
        return series.running(df, position=(SUM, lit(1)), winner=(MAX, -elapsed))

    order_columns = ["unfinished", "merit", "device_id"]
    ranked = apply_ordered_by_key(
        materialise(results),
        rank_entrants,
        key="race_id",
        order=order_columns,
        copies=False,
    )
    status = (
        when(elapsed.isNotNull(), "finished")
        .when(distance_covered > 0, "did not finish")
        .otherwise("did not start")
    )
    return ranked.select(
        "race_id",
        "race_name",
        "device_id",
        status.alias("status"),
        when(distance_covered > 0, col("position")).alias("position"),
        (distance_covered / _DISTANCE_UNITS_PER_KM).alias("ridden_km"),
        "elapsed_us",
        (elapsed + col("winner")).alias("behind_us"),
    )


def kilometre_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split time for every full kilometre of every ride, for pacing analysis."""
    return compute_split_times(Tables(spark, data_dir).readings())


def race_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the entrants of every race: finishers by time, then non-finishers by distance."""
    tables = Tables(spark, data_dir)
    return compute_standings(
        tables.readings(), tables.read("races"), tables.read("race_entries")
    )
