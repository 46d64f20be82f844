"""Rank rides by anomaly signals that suggest a motor vehicle, a swapped device or a failing sensor."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from paceline.functions.clock import MICROS_PER_SECOND
from paceline.functions.measures import is_in_valid_range, is_red
from paceline.operators.readings import (
    LAG_READING,
    select_keyed_readings,
    without_spikes,
)
from paceline.operators.registry import get_min_thresholds
from paceline.operators.series import (
    Series,
    before,
    apply_ordered_by_key,
    with_running_total,
)
from paceline.plans.rides.summaries import sessionize_rides
from paceline.schemas import ELEVATION, MEASURES, POWER, SPEED
from paceline.session import materialise
from paceline.sources.tables import Tables

# At this many readings, sampling noise equals the variation between rides. Shorter rides need a larger deviation.
SPARSE_RIDE_READINGS = 4
MIN_RIDES_FOR_BASELINE = 4
ANOMALY_SCORE_THRESHOLD = 4.0

# Maps each signal to (suspected cause when high, minimum spread). Without the minimum, a signal that is
# almost always zero would give an infinite score to any ride with a non-zero value.
ANOMALY_SIGNALS = {
    "mean_speed": ("motor vehicle", 2.0),
    "climbing_speed": ("motor vehicle", 2.0),
    "power_shortfall": ("motor vehicle", 0.1),
    "red_share": ("motor vehicle", 0.3),
    "speed_off_habit": ("swapped device", 0.05),
    "power_off_habit": ("swapped device", 0.1),
    "spike_share": ("failing sensor", 0.02),
    "dead_share": ("failing sensor", 0.04),
    "stuck_share": ("failing sensor", 0.05),
    "jump_share": ("failing sensor", 0.02),
}

_JUMP_METRES_PER_SECOND = 5

# Watts that an average rider needs per m/s of speed, per (m/s)^3 of speed, and per m/s of climbing.
_ROLLING, _DRAG, _CLIMBING = 4.0, 0.2, 800.0


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")


def compute_ride_signals(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per ride with the anomaly signals that do not depend on other rides."""

    def aggregate_signals(df: DataFrame, series: Series) -> DataFrame:
        sessionized = sessionize_rides(
            series.join(df, get_min_thresholds(thresholds), "left"), series
        )
        speed = col(SPEED)
        power = col(POWER)
        speed_mps = col(SPEED) / 3.6
        climb_rate = try_divide(
            col(ELEVATION) - before(ELEVATION), col("step_us") / MICROS_PER_SECOND
        )
        is_jump = F.abs(climb_rate) > _JUMP_METRES_PER_SECOND
        expected_power = when(
            power.isNotNull() & ~is_jump,
            _ROLLING * speed_mps
            + _DRAG * speed_mps * speed_mps * speed_mps
            + _CLIMBING * climb_rate,
        )
        avg_measured_power = avg(when(expected_power.isNotNull(), power))
        return sessionized.groupBy("device_id", "ride").agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("readings"),
            _fraction_where(is_red()).alias("red_share"),
            avg(when(speed > 0, speed)).alias("mean_speed"),
            avg(when(speed > 0, power)).alias("mean_power"),
            avg(when((climb_rate > 0) & ~is_jump, speed)).alias("climbing_speed"),
            try_divide(
                avg(expected_power) - avg_measured_power,
                F.abs(avg(expected_power)) + avg_measured_power + 100,
            ).alias("power_shortfall"),
            _fraction_where(col("has_spike")).alias("spike_share"),
            _fraction_where((power > 0) & (power == before(POWER))).alias(
                "stuck_share"
            ),
            _fraction_where(is_jump).alias("jump_share"),
            _fraction_where(col("lacks_motion")).alias("motion_missing"),
            _fraction_where(col("lacks_power")).alias("power_missing"),
        )

    has_spike = reduce(
        or_, [~is_in_valid_range(measure) for measure in MEASURES]
    ).alias("has_spike")
    lacks_motion = (col(SPEED).isNull() | col(ELEVATION).isNull()).alias("lacks_motion")
    lacks_power = col(POWER).isNull().alias("lacks_power")
    keyed_readings = select_keyed_readings(
        readings, has_spike, lacks_motion, lacks_power, *without_spikes(*MEASURES)
    )
    return apply_ordered_by_key(keyed_readings, aggregate_signals, LAG_READING).drop(
        "ride"
    )


def with_device_baseline_signals(rides: DataFrame) -> DataFrame:
    """Add the signals that depend on the device's other rides.

    These are the absolute log ratios of speed and power to the device's medians, and the fraction of readings with a
    missing measure. Missing power counts only if the device has reported power at least once.
    """
    has_baseline = count("*") >= MIN_RIDES_FOR_BASELINE
    baselines = rides.groupBy("device_id").agg(
        when(has_baseline, percentile_approx("mean_speed", 0.5)).alias("usual_speed"),
        when(has_baseline, percentile_approx("mean_power", 0.5)).alias("usual_power"),
        (F.min("power_missing") < 1).alias("has_meter"),
    )
    return rides.join(baselines, "device_id").withColumns(
        {
            "speed_off_habit": F.abs(log(col("mean_speed") / col("usual_speed"))),
            "power_off_habit": F.abs(
                log((col("mean_power") + 50) / (col("usual_power") + 50))
            ),
            "dead_share": greatest(
                "motion_missing", when(col("has_meter"), col("power_missing"))
            ),
        }
    )


def compute_fleet_baselines(rides: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each signal's fleet-wide median and upper spread (p84 - p50), both of which are robust to outliers."""
    percentiles = rides.agg(
        *[
            percentile_approx(signal, [0.5, 0.84]).alias(signal)
            for signal in ANOMALY_SIGNALS
        ]
    ).first()
    return {
        signal: (
            percentiles[signal][0],
            max(percentiles[signal][1] - percentiles[signal][0], min_spread),
        )
        for signal, (_, min_spread) in ANOMALY_SIGNALS.items()
        if percentiles[signal]
    }


def _build_evidence_struct(
    score: Column, signal: str | None, cause: str | None
) -> Column:
    label_cols = [
        lit(value).cast("string").alias(name)
        for name, value in (("sign", signal), ("cause", cause))
    ]
    return struct(score.alias("score"), *label_cols)


def rank_rides_by_anomaly(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Rank all rides by descending anomaly score.

    ``score`` is the robust z-score of the ride's strongest signal, which is named in ``sign``. ``suspicion`` is the
    suspected cause, or null if the score is below the anomaly threshold.
    """
    ride_signals = materialise(compute_ride_signals(readings, thresholds))
    rides = with_device_baseline_signals(ride_signals)
    small_sample_factor = sqrt(1 + (SPARSE_RIDE_READINGS / col("readings")) ** 2)
    evidence = [_build_evidence_struct(lit(0.0), None, None)] + [
        _build_evidence_struct(
            (col(signal) - median) / (spread * small_sample_factor),
            signal,
            ANOMALY_SIGNALS[signal][0],
        )
        for signal, (median, spread) in compute_fleet_baselines(rides).items()
    ]
    strongest = col("strongest")
    scored = rides.withColumn("strongest", array_max(array(*evidence))).select(
        "device_id",
        "started_at",
        "ended_at",
        "readings",
        "mean_speed",
        "mean_power",
        "red_share",
        strongest["score"].alias("score"),
        strongest["sign"].alias("sign"),
        when(strongest["score"] >= ANOMALY_SCORE_THRESHOLD, strongest["cause"]).alias(
            "suspicion"
        ),
    )
    with_sort_key = scored.withColumn("normality", -col("score"))
    ranked = with_running_total(
        with_sort_key,
        ["normality", "device_id", "started_at"],
        lit(1),
        "position",
        ride_signals.count(),
    )
    return ranked.select("position", *scored.columns)


def detect_unusual_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baselines for normal rides and rank all rides by their deviation from them."""
    tables = Tables(spark, data_dir)
    return rank_rides_by_anomaly(tables.readings(), tables.thresholds())
