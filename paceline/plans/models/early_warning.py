"""Predict which riders are about to enter the red zone by exceeding their speed threshold."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, log1p, when

from paceline.functions.clock import (
    MICROS_PER_SECOND,
    micros_between,
    add_micros,
    timestamp_literal,
)
from paceline.functions.measures import is_red
from paceline.operators.readings import (
    find_next_event_time,
    select_keyed_readings,
    without_spikes,
)
from paceline.operators.registry import get_min_thresholds
from paceline.operators.series import (
    LATEST,
    Neighbours,
    Series,
    before,
    apply_ordered_by_key,
)
from paceline.schemas import ELEVATION, SPEED
from paceline.session import materialise, new_workspace_path
from paceline.sources.tables import Tables

PREDICTION_HORIZON = 30 * MICROS_PER_SECOND
TRAINING_CUTOFF = datetime(2025, 5, 26)

FEATURES = (
    "margin",
    "log_margin",
    "speed_trend",
    "elevation_trend",
    "log_seconds_since_red",
    "never_red",
)
_TREND_LAG = Neighbours(back=[SPEED, ELEVATION], distance=3)
_MAX_SECONDS_SINCE_RED = 3600


def _fill_and_clamp(value: Column, low: int, high: int, default: int = 0) -> Column:
    return least(greatest(coalesce(value, lit(default)), lit(low)), lit(high)).cast(
        "float"
    )


def build_cases(
    readings: DataFrame, thresholds: DataFrame, horizon: int = PREDICTION_HORIZON
) -> DataFrame:
    """Build a labelled example with backward-looking features for each reading outside the red zone.

    The ``turns_red`` label is true if the device enters the red zone within ``horizon``.
    """

    def build_features_and_label(df: DataFrame, series: Series) -> DataFrame:
        df = series.join(df, get_min_thresholds(thresholds).dropna())
        df = series.running(df, last_red=(LATEST, when(is_red(), col("ts"))))
        examples = find_next_event_time(
            df, series, col(SPEED).isNotNull() & ~is_red(), is_red(), "next_red"
        )
        speed = col(SPEED).cast("long")
        margin = _fill_and_clamp(col("threshold_speed") - speed, 0, 50)
        seconds_since_red = _fill_and_clamp(
            micros_between("last_red", "ts") / MICROS_PER_SECOND,
            0,
            _MAX_SECONDS_SINCE_RED,
            _MAX_SECONDS_SINCE_RED,
        )
        return examples.select(
            "reading_id",
            "device_id",
            "ts",
            coalesce(micros_between("ts", "next_red") <= horizon, lit(False)).alias(
                "turns_red"
            ),
            margin.alias("margin"),
            log1p(margin).alias("log_margin"),
            _fill_and_clamp(speed - before(SPEED), -15, 15).alias("speed_trend"),
            _fill_and_clamp(col(ELEVATION) - before(ELEVATION), -10, 10).alias(
                "elevation_trend"
            ),
            log1p(seconds_since_red).alias("log_seconds_since_red"),
            col("last_red").isNull().alias("never_red"),
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, SPEED, *without_spikes(ELEVATION)),
        build_features_and_label,
        _TREND_LAG,
    )


def train_model(
    examples: DataFrame,
    cutoff: datetime,
    model_path: str,
    horizon: int = PREDICTION_HORIZON,
) -> PipelineModel | None:
    """Fit a logistic regression and save it to ``model_path``. Return ``None`` if there is no training data.

    To avoid label leakage, training uses only examples whose outcome was known before ``cutoff`` (UTC).
    """
    training_df = examples.filter(add_micros("ts", horizon) < timestamp_literal(cutoff))
    if training_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(regParam=1e-3, tol=1e-4)
    model = Pipeline(stages=[assembler, regression]).fit(
        training_df.withColumn("label", col("turns_red").cast("int"))
    )
    model.save(model_path)
    # Reload to drop the training summary: it references the SparkSession, which cannot always be serialised for tasks.
    return PipelineModel.load(model_path)


def score(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict each example's ``probability`` of entering the red zone. Load saved models with ``PipelineModel.load``."""
    if model is None:
        scored = examples.withColumn("probability", lit(0.5))
    else:
        scored = model.transform(examples).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return scored.select("reading_id", "device_id", "ts", "turns_red", "probability")


def predict_red_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on readings before 26 May 2025, and score every later reading outside the red zone."""
    tables = Tables(spark, data_dir)
    examples = materialise(build_cases(tables.readings(), tables.thresholds()))
    model = train_model(
        examples, TRAINING_CUTOFF, new_workspace_path(spark, "red_zone_model")
    )
    return score(
        examples.filter(col("ts") >= timestamp_literal(TRAINING_CUTOFF)), model
    )
