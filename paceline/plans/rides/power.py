"""Power meter metrics: best efforts, ride intensity and training load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from paceline.functions.clock import MICROS_PER_SECOND, to_date, from_micros, to_micros
from paceline.operators.readings import (
    LEAD_TIMESTAMP,
    is_last_at_timestamp,
    select_keyed_readings,
    with_hold_duration,
    with_ride_start,
    without_spikes,
)
from paceline.operators.series import (
    LATEST,
    SUM,
    Neighbours,
    Series,
    apply_ordered_by_key,
)
from paceline.plans.rides.smoothing import TRAILING_WINDOW, with_trailing_means
from paceline.schemas import POWER
from paceline.sources.tables import Tables

EFFORT_DURATIONS_SECONDS = (10, 60, 300)
MAX_EFFORT_GAP = 30 * MICROS_PER_SECOND

# Exponential decay time constants, in days: each load is multiplied by (1 - 1 / days) per day.
LOAD_DECAY_DAYS = {"fitness": 42, "fatigue": 7}


def _compute_cumulative_work(df: DataFrame, series: Series) -> DataFrame:
    """Return, per reading timestamp, the power held from then on and the cumulative work and data gap count before it."""
    df = with_hold_duration(df.filter(is_last_at_timestamp()), MAX_EFFORT_GAP)
    df = df.withColumn("covering", when(col("held_us") > 0, col(POWER)))
    work = coalesce(col("covering") * col("held_us"), lit(0))
    is_gap = isnull("covering").cast("int")
    return series.running(df, work=(SUM, work), breaks=(SUM, is_gap)).select(
        "device_id",
        to_micros("ts").alias("micros"),
        "covering",
        (col("work") - work).alias("work"),
        (col("breaks") - is_gap).alias("breaks"),
    )


def find_best_efforts(
    readings: DataFrame, durations: Sequence[int] = EFFORT_DURATIONS_SECONDS
) -> DataFrame:
    """Return each device's highest time-weighted mean power for each duration (in seconds), excluding efforts with gaps.

    An effort's work is the difference in cumulative work between its endpoints. Each start is shifted to its end
    time and as-of joined to the latest reading, so the cost does not depend on reading density.
    """

    def aggregate_best_efforts(df: DataFrame, series: Series) -> DataFrame:
        duration = col("duration_s")
        event_time = col("at")
        end_reading = col("end")
        # Duration 0 represents the reading itself, which sorts before efforts ending at the same timestamp.
        offsets = when(isnull("covering"), lit([0])).otherwise(lit([0, *durations]))
        events = _compute_cumulative_work(df, series).withColumn(
            "duration_s", explode(offsets)
        )
        events = events.withColumn(
            "at", col("micros") + duration.cast("long") * MICROS_PER_SECOND
        )
        reading = when(duration == 0, struct("micros", "covering", "work", "breaks"))
        remaining_work = when(event_time == end_reading["micros"], 0).otherwise(
            end_reading["covering"] * (event_time - end_reading["micros"])
        )
        efforts = (
            series.by("at", "duration_s")
            .running(events, end=(LATEST, reading))
            .filter(
                (duration > 0)
                & (end_reading["breaks"] == col("breaks"))
                & remaining_work.isNotNull()
            )
        )
        work = end_reading["work"] + remaining_work - col("work")
        best_effort = F.max(
            struct(work.alias("work"), (-col("micros")).alias("earliness"))
        )
        return efforts.groupBy("device_id", "duration_s").agg(best_effort.alias("best"))

    return apply_ordered_by_key(
        select_keyed_readings(readings, *without_spikes(POWER)),
        aggregate_best_efforts,
        LEAD_TIMESTAMP,
    ).select(
        "device_id",
        "duration_s",
        (col("best.work") / MICROS_PER_SECOND / col("duration_s")).alias("best_watts"),
        from_micros(-col("best.earliness")).alias("started_at"),
    )


def compute_ride_intensity(readings: DataFrame) -> DataFrame:
    """Return mean power and weighted power, which reflects the physiological cost of surges, per ride with power data.

    ``weighted_power`` is the fourth root of the mean fourth power of the trailing 30-second means. ``variability``
    is its ratio to the mean power, which is near 1 for a steady ride.
    """

    def aggregate_ride_power(df: DataFrame, series: Series) -> DataFrame:
        power_readings = with_ride_start(df, series).filter(col(POWER).isNotNull())
        smoothed = with_trailing_means(
            power_readings, series, TRAILING_WINDOW, trailing_power=POWER
        )
        return smoothed.groupBy("device_id", "started_at").agg(
            count("*").alias("readings"),
            avg(POWER).alias("mean_power"),
            F.pow(avg(F.pow("trailing_power", 4)), 0.25).alias("weighted_power"),
        )

    rides = apply_ordered_by_key(
        select_keyed_readings(readings, *without_spikes(POWER)),
        aggregate_ride_power,
        Neighbours(back=["ts"]),
    )
    return rides.withColumn("variability", try_divide("weighted_power", "mean_power"))


def _decay_load(state: Column, load_name: str, day: Column) -> Column:
    """Decay the named load in ``state`` to a later ``day``, assuming no further work."""
    return state[load_name] * F.pow(
        lit(1 - 1 / LOAD_DECAY_DAYS[load_name]), datediff(day, state["day"])
    )


def _append_daily_state(states: Column, active_day: Column) -> Column:
    previous_state = try_element_at(states, lit(-1))
    loads = [
        (
            coalesce(
                _decay_load(previous_state, load_name, active_day["day"]), lit(0.0)
            )
            + active_day["work_kj"] / decay_days
        ).alias(load_name)
        for load_name, decay_days in LOAD_DECAY_DAYS.items()
    ]
    return array_append(
        states,
        struct(
            active_day["day"].alias("day"),
            active_day["work_kj"].alias("work_kj"),
            *loads,
        ),
    )


def compute_daily_loads(readings: DataFrame) -> DataFrame:
    """Return work per device and calendar day, with its six-week and one-week exponential moving averages.

    The recurrence folds over an array of each device's active days, whose size is bounded by the date range. Rest
    days are derived in closed form from the preceding active day.
    """

    def aggregate_daily_work(df: DataFrame, series: Series) -> DataFrame:
        work = coalesce(F.sum(col(POWER) * col("held_us")), lit(0)) / (
            1000 * MICROS_PER_SECOND
        )
        return (
            with_hold_duration(df)
            .groupBy("device_id", to_date("ts").alias("day"))
            .agg(work.alias("work_kj"))
        )

    daily_work = apply_ordered_by_key(
        select_keyed_readings(readings, *without_spikes(POWER)),
        aggregate_daily_work,
        LEAD_TIMESTAMP,
    )
    empty_states = array().cast(
        "array<struct<day:date,work_kj:double,fitness:double,fatigue:double>>"
    )
    active_days = sort_array(collect_list(struct("day", "work_kj")))
    states = daily_work.groupBy("device_id").agg(
        aggregate(active_days, empty_states, _append_daily_state).alias("states")
    )
    state, day = col("state"), col("day")
    last_rest_day = coalesce(
        date_sub(get("states", col("index") + 1)["day"], 1), state["day"]
    )
    return (
        states.select("*", posexplode("states").alias("index", "state"))
        .withColumn("day", explode(sequence(state["day"], last_rest_day)))
        .select(
            "device_id",
            "day",
            when(day == state["day"], state["work_kj"]).otherwise(0.0).alias("work_kj"),
            *[
                _decay_load(state, load_name, day).alias(load_name)
                for load_name in LOAD_DECAY_DAYS
            ],
        )
    )


def best_power_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's highest mean power sustained for ten seconds, one minute and five minutes."""
    return find_best_efforts(Tables(spark, data_dir).readings())


def ride_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ride's power variability, since surges are more demanding than mean power suggests."""
    return compute_ride_intensity(Tables(spark, data_dir).readings())


def training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily long-term and short-term training load, including rest days."""
    return compute_daily_loads(Tables(spark, data_dir).readings())
