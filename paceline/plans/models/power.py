"""Model power from speed and climb rate: per-device regressions and imputation of missing power values."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, sqrt, when

from paceline.functions.clock import MICROS_PER_SECOND, micros_between
from paceline.functions.measures import is_moving, is_in_valid_range
from paceline.operators.readings import select_keyed_readings, without_spikes
from paceline.operators.series import (
    Neighbours,
    Series,
    after,
    before,
    apply_ordered_by_key,
)
from paceline.operators.skew import lookup_join
from paceline.schemas import ELEVATION, PLAUSIBLE_RANGES, POWER, SPEED
from paceline.session import materialise
from paceline.sources.tables import Tables

# Elevation has one-metre resolution, so the climb rate is computed over three readings on either side.
CLIMB_NEIGHBOURS = Neighbours(
    back=["ts", ELEVATION], ahead=["ts", ELEVATION], distance=3
)
CLIMB_SPAN_RANGE = (1 * MICROS_PER_SECOND, 90 * MICROS_PER_SECOND)

MIN_SAMPLES = 50

# A term is treated as collinear if the earlier terms leave less than this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-12

HOLD_OUT_EVERY = 5
_MAX_CLIMB_RATE = 2.0

# Shrinkage prior: a device's own calibration weighs as much as the fleet's once its samples total this many watts.
_CALIBRATION_PRIOR_WATTS = 2000.0


def climb_rate() -> Column:
    """Return the climb rate in m/s, or null if the neighbouring readings are too close or too far apart in time."""
    span = micros_between(before("ts"), after("ts"))
    return when(
        span.between(*CLIMB_SPAN_RANGE),
        (after(ELEVATION) - before(ELEVATION)) / (span / MICROS_PER_SECOND),
    )


def _metres_per_second() -> Column:
    return col(SPEED) / 3.6


def _eliminate_term(
    sums: DataFrame, term: str, remaining_terms: list[str]
) -> DataFrame:
    """Apply one Gaussian elimination step to the normal equations, producing nulls if ``term`` is collinear."""
    pivot = col(f"{term}_{term}")
    valid_pivot = when(pivot > col(f"{term}_scale") * _COLLINEARITY_TOLERANCE, pivot)
    return sums.withColumns(
        {
            f"{a}_{b}": col(f"{a}_{b}")
            - col(f"{term}_{a}") * col(f"{term}_{b}") / valid_pivot
            for a, b in combinations_with_replacement(remaining_terms, 2)
        }
    )


def fit_per_device(readings: DataFrame) -> DataFrame:
    """Fit ``power = rolling * v + drag * v^3 + climbing * c`` by least squares for each device with enough samples.

    Ten sums of products are sufficient statistics for the fit. Each device's three normal equations are solved from
    them in column expressions, so a fleet of any size is fitted in a single aggregation.
    """
    v = _metres_per_second()
    variables = {
        "rolling": v,
        "drag": v * v * v,
        "climbing": col("climb"),
        "power": col(POWER).cast("double"),
    }
    *terms, _ = names = list(variables)

    def aggregate_sufficient_stats(df: DataFrame, series: Series) -> DataFrame:
        samples = (
            df.filter(is_moving() & (col(POWER) > 0))
            .withColumn("climb", climb_rate())
            .dropna(subset="climb")
        )
        product_sums = [
            F.sum(variables[a] * variables[b]).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(names, 2)
        ]
        has_varying_speed = F.min(SPEED) < F.max(SPEED)
        return samples.groupBy("device_id").agg(
            count("*").alias("samples"),
            has_varying_speed.alias("varied"),
            *product_sums,
        )

    valid_readings = select_keyed_readings(
        readings.filter(is_in_valid_range(ELEVATION)),
        SPEED,
        ELEVATION,
        *without_spikes(POWER),
    )
    sums = apply_ordered_by_key(
        valid_readings, aggregate_sufficient_stats, CLIMB_NEIGHBOURS
    ).filter(col("samples") >= MIN_SAMPLES)
    sums = sums.withColumns(
        {f"{term}_scale": when(col("varied"), col(f"{term}_{term}")) for term in terms}
    )
    for index, term in enumerate(terms):
        sums = _eliminate_term(sums, term, names[index + 1 :])
    # After elimination, power_power holds the residual sum of squares. It is null unless the solution is unique.
    rss = col("power_power")
    for index, term in reversed(list(enumerate(terms))):
        explained = sum(
            col(f"{term}_{solved_term}") * col(solved_term)
            for solved_term in terms[index + 1 :]
        )
        coefficient = (col(f"{term}_power") - explained) / col(f"{term}_{term}")
        sums = sums.withColumn(term, when(rss.isNotNull(), coefficient))
    rmse = when(rss.isNotNull(), sqrt(greatest(rss, lit(0.0)) / col("samples")))
    return sums.select("device_id", "samples", *terms, rmse.alias("rmse"))


def _clamp_power(watts: Column) -> Column:
    low, high = PLAUSIBLE_RANGES[POWER]
    return least(greatest(watts, lit(float(low))), lit(float(high)))


def _fit_fleet_model(training_df: DataFrame, terms: dict[str, Column]) -> Column:
    """Fit a fleet-wide linear regression of power on ``terms`` in one pass, and return its prediction expression."""
    if training_df.isEmpty():
        return lit(0.0)
    features_df = VectorAssembler(
        inputCols=list(terms), outputCol="features"
    ).transform(training_df.withColumns(terms))
    model = LinearRegression(labelCol=POWER, solver="normal", regParam=1e-6).fit(
        features_df
    )
    weighted_terms = [
        float(weight) * term for weight, term in zip(model.coefficients, terms.values())
    ]
    return sum(weighted_terms, lit(model.intercept))


def impute_power(
    readings: DataFrame, hold_out_every: int = HOLD_OUT_EVERY
) -> DataFrame:
    """Estimate power for readings where it is missing (role "fill") and for a holdout set of the rest (role "test").

    A fleet-wide regression predicts power from speed and climb rate, and a per-device factor calibrates it to the
    rider. Power from neighbouring readings is not used as a feature: a device without a meter has none, and the test
    error should reflect the accuracy of the imputed values.
    """
    valid_readings = select_keyed_readings(
        readings.filter(is_in_valid_range(SPEED)),
        SPEED,
        *without_spikes(POWER, ELEVATION),
    )
    climb = when(F.abs("climb") <= _MAX_CLIMB_RATE, col("climb")).otherwise(0.0)
    df = apply_ordered_by_key(valid_readings, neighbours=CLIMB_NEIGHBOURS).withColumn(
        "climb", climb_rate()
    )
    df = materialise(
        df.select("reading_id", "device_id", SPEED, POWER, climb.alias("climb"))
    )
    role = when(col(POWER).isNull(), "fill").when(
        col("reading_id") % hold_out_every == 0, "test"
    )
    training_df = df.filter(role.isNull())

    # Riders coast downhill rather than produce negative power, so descents are modelled with separate terms.
    v = _metres_per_second()
    ascent = greatest("climb", lit(0.0))
    descent = least("climb", lit(0.0))
    terms = {
        "v": v,
        "v2": v * v,
        "v3": v * v * v,
        "up": ascent,
        "down": descent,
        "down_v": descent * v,
        "down2": descent * descent,
    }
    fleet_prediction = _clamp_power(_fit_fleet_model(training_df, terms))
    factor = (F.sum(POWER) + _CALIBRATION_PRIOR_WATTS) / (
        F.sum(fleet_prediction) + _CALIBRATION_PRIOR_WATTS
    )
    calibration = training_df.groupBy("device_id").agg(factor.alias("factor"))
    return lookup_join(df.filter(role.isNotNull()), calibration, how="left").select(
        "reading_id",
        "device_id",
        role.alias("role"),
        col(POWER).alias("actual_watts"),
        _clamp_power(fleet_prediction * coalesce("factor", lit(1.0))).alias(
            "estimated_watts"
        ),
    )


def fit_power_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power model per device, to compare riders and detect miscalibrated meters."""
    return fit_per_device(Tables(spark, data_dir).readings())


def impute_missing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing power values with model estimates instead of zero-filling them."""
    return impute_power(Tables(spark, data_dir).readings())
