"""Reports on how long, how often and where riders are in the red zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from paceline.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_timestamp,
    floor_to_multiple,
    from_micros,
    micros_between,
    to_micros,
)
from paceline.functions.measures import is_moving, is_red
from paceline.operators.readings import (
    LEAD_TIMESTAMP,
    MAX_RIDE_GAP,
    gap_until_next,
    select_keyed_readings,
    is_red_run_start,
    with_hold_duration,
    without_spikes,
)
from paceline.operators.registry import get_min_thresholds, riders
from paceline.operators.series import (
    SUM,
    Neighbours,
    Series,
    after,
    apply_ordered_by_key,
)
from paceline.operators.skew import lookup_join
from paceline.schemas import ELEVATION, POWER, SPEED
from paceline.session import materialise
from paceline.sources.tables import Tables

MAX_GRADIENT_STEP_GAP = 30 * MICROS_PER_SECOND
MAX_GRADIENT = 15


def aggregate_time_by_speed(
    readings: DataFrame, limit: int | None = MAX_RIDE_GAP
) -> DataFrame:
    """Return the reading count and total hold duration per device and speed.

    Reports that evaluate several thresholds per device start from this aggregate to avoid fanning out the readings.
    """

    def aggregate_by_speed(df: DataFrame, series: Series) -> DataFrame:
        grouped = with_hold_duration(df, limit).groupBy("device_id", SPEED)
        return grouped.agg(
            count("*").alias("readings"), F.sum("held_us").alias("held_us")
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, SPEED), aggregate_by_speed, LEAD_TIMESTAMP
    )


def compute_red_time_per_rider(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return each rider's total red-zone time, carrying a zone forward to the next reading regardless of the gap."""
    return (
        lookup_join(
            aggregate_time_by_speed(readings, limit=None),
            riders(thresholds),
            profile=readings,
        )
        .groupBy("device_id", "cyclist", "threshold_speed")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(when(is_red(), col("readings")).otherwise(0)).alias("red_readings"),
            F.sum(when(is_red(), col("held_us")).otherwise(0)).alias("red_zone_us"),
        )
    )


def find_red_episodes(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Sessionise consecutive red readings into episodes, ending at the next safe reading if within ``MAX_RIDE_GAP``."""

    def aggregate_episodes(df: DataFrame, series: Series) -> DataFrame:
        red_readings = series.join(df, get_min_thresholds(thresholds)).filter(is_red())
        red_readings = red_readings.withColumns(
            {"starts": is_red_run_start(), "followed": gap_until_next() <= MAX_RIDE_GAP}
        )
        is_start = col("starts")
        has_next = col("followed")
        return (
            series.number_runs(red_readings, episode=is_start)
            .groupBy("device_id", "episode", "threshold_speed")
            .agg(
                F.max(when(is_start, col("reading_id"))).alias("first_reading_id"),
                F.min("ts").alias("started_at"),
                F.max(when(has_next, after("ts")).otherwise(col("ts"))).alias(
                    "ended_at"
                ),
                (count_if(has_next) == count("*")).alias("recovered"),
                count("*").alias("readings"),
                F.max(SPEED).alias("peak_speed"),
            )
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, SPEED),
        aggregate_episodes,
        Neighbours(back=["ts", SPEED], ahead=["ts"]),
    ).select(
        "first_reading_id",
        "device_id",
        "started_at",
        "ended_at",
        micros_between("started_at", "ended_at").alias("duration_us"),
        "recovered",
        "readings",
        "peak_speed",
        "threshold_speed",
    )


def compute_hourly_peaks(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the peak number of concurrently red devices per hour, using a sweep line over interval boundaries."""

    def build_red_intervals(df: DataFrame, series: Series) -> DataFrame:
        red_readings = with_hold_duration(
            series.join(df, get_min_thresholds(thresholds)).filter(is_red())
        )
        return red_readings.filter(col("held_us") > 0).select(
            to_micros("ts").alias("start"), "held_us"
        )

    def find_peak_concurrency(df: DataFrame, series: Series) -> DataFrame:
        running_counts = series.running(df, devices=(SUM, col("change")))
        return running_counts.groupBy("hour").agg(
            F.min(struct((-col("devices")).alias("fewer"), "at")).alias("peak")
        )

    # Split intervals at hour boundaries so each hour's running count starts at zero and can be computed independently.
    start = col("start")
    end = col("start") + col("held_us")
    hour = col("hour")
    boundary_events = array(
        struct(greatest(start, hour).alias("at"), lit(1).alias("change")),
        struct(least(end, hour + MICROS_PER_HOUR).alias("at"), lit(-1).alias("change")),
    )
    deltas = (
        apply_ordered_by_key(
            select_keyed_readings(readings, SPEED), build_red_intervals, LEAD_TIMESTAMP
        )
        .withColumn(
            "hour",
            explode(
                sequence(
                    floor_to_multiple(start, MICROS_PER_HOUR),
                    floor_to_multiple(end - 1, MICROS_PER_HOUR),
                    lit(MICROS_PER_HOUR),
                )
            ),
        )
        .select("hour", inline(boundary_events))
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    return apply_ordered_by_key(
        materialise(deltas),
        find_peak_concurrency,
        key="hour",
        order=["at"],
        copies=False,
    ).select(
        from_micros(hour).alias("hour"),
        (-col("peak.fewer")).alias("peak_devices"),
        from_micros(col("peak.at")).alias("peak_at"),
    )


def roll_up_zones(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the red-zone share and exact device counts per hour, day and week, and overall.

    All levels are rolled up from one row per device and hour, which avoids exploding the raw readings.
    """
    joined = lookup_join(
        select_keyed_readings(readings, SPEED).distinct(),
        get_min_thresholds(thresholds),
        profile=readings,
    )
    hourly_counts = joined.groupBy(
        "device_id", floor_timestamp("ts", MICROS_PER_HOUR).alias("hour")
    ).agg(count("*").alias("readings"), count_if(is_red()).alias("red_readings"))
    day = col("hour").cast("date")
    period_starts = {
        "hour": col("hour"),
        "day": day,
        "week": trunc(day, "week"),
        "all": lit(None),
    }
    periods = [
        struct(
            lit(level).alias("level"), start.cast("timestamp_ntz").alias("period_start")
        )
        for level, start in period_starts.items()
    ]
    total_readings = F.sum("readings")
    total_red = F.sum("red_readings")
    return (
        hourly_counts.select("*", inline(array(*periods)))
        .groupBy("level", "period_start", "device_id")
        .agg(total_readings.alias("readings"), total_red.alias("red_readings"))
        .groupBy("level", "period_start")
        .agg(
            total_readings.alias("readings"),
            total_red.alias("red_readings"),
            (total_red / total_readings).alias("red_share"),
            count("*").alias("devices"),
            count_if(col("red_readings") > 0).alias("red_devices"),
        )
    )


def aggregate_zones_by_gradient(
    readings: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Aggregate speed, power and red-zone time into 1% gradient buckets, using steps between consecutive readings."""

    def build_steps(df: DataFrame, series: Series) -> DataFrame:
        df = df.filter(
            is_moving() & col(ELEVATION).isNotNull() & after(ELEVATION).isNotNull()
        )
        df = with_hold_duration(df, MAX_GRADIENT_STEP_GAP).filter(col("held_us") > 0)
        return series.join(df, get_min_thresholds(thresholds))

    # Use integer arithmetic so that a gradient on a bucket boundary is never rounded into the wrong bucket.
    rise = (after(ELEVATION) - col(ELEVATION)).cast("long") * (
        100 * MICROS_PER_HOUR // 1000
    )
    run = col(SPEED) * col("held_us")
    percent = call_function("div", floor_to_multiple(rise, run), run)
    gradient = greatest(lit(-MAX_GRADIENT), least(lit(MAX_GRADIENT), percent)).cast(
        "int"
    )
    keyed_readings = select_keyed_readings(
        readings, SPEED, *without_spikes(POWER, ELEVATION)
    )
    return (
        apply_ordered_by_key(
            keyed_readings, build_steps, Neighbours(ahead=["ts", ELEVATION])
        )
        .groupBy(gradient.alias("gradient_pct"))
        .agg(
            count("*").alias("steps"),
            F.sum("held_us").alias("total_us"),
            F.sum(when(is_red(), col("held_us")).otherwise(0)).alias("red_us"),
            avg(SPEED).alias("mean_speed"),
            avg(POWER).alias("mean_power"),
        )
    )


def time_in_red_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total time each cyclist spent above their threshold speed."""
    tables = Tables(spark, data_dir)
    return compute_red_time_per_rider(tables.readings(), tables.thresholds())


def red_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every continuous red-zone episode with its duration and peak speed."""
    tables = Tables(spark, data_dir)
    return find_red_episodes(tables.readings(), tables.thresholds())


def riders_in_red_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrently red devices per hour, for planning race marshal staffing."""
    tables = Tables(spark, data_dir)
    return compute_hourly_peaks(tables.readings(), tables.thresholds())


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report red-zone share and active devices per hour, day and week, and overall."""
    tables = Tables(spark, data_dir)
    return roll_up_zones(tables.readings(), tables.thresholds())


def zones_by_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed, power and red-zone time by gradient, to distinguish fast descents from hard efforts."""
    tables = Tables(spark, data_dir)
    return aggregate_zones_by_gradient(tables.readings(), tables.thresholds())
