"""Point-in-time classification of readings against the threshold history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from paceline.operators.classify import label
from paceline.operators.envelopes import READING_COLUMNS
from paceline.operators.registry import REMOVE, drop_null_devices
from paceline.operators.series import LATEST, Series, apply_ordered_by_key
from paceline.schemas import CLASSIFIED_COLUMNS
from paceline.sources.tables import Tables

_REGISTRATION_COLUMNS = ("cyclist", "threshold_speed")


def classify_as_of(
    readings: DataFrame, thresholds: DataFrame, changes: DataFrame, at: str = "ts"
) -> DataFrame:
    """Classify each distinct reading using its device's thresholds as of the timestamp in column ``at``.

    Readings with a null timestamp are dropped. Changes and readings are unioned into one ordered sequence per device,
    and the latest change is forward-filled onto each reading. Only readings with no earlier change are joined to the
    initial thresholds table.
    """
    change_events = drop_null_devices(changes).select(
        "device_id",
        col("changed_at").alias("at"),
        lit(False).alias("is_reading"),
        col("change_id").alias("id"),
        struct("change_type", *_REGISTRATION_COLUMNS).alias("edit"),
    )
    reading_events = readings.dropna(subset=["device_id", at]).select(
        col(at).alias("at"),
        lit(True).alias("is_reading"),
        col("reading_id").alias("id"),
        *READING_COLUMNS,
    )
    initial_thresholds = thresholds.select(
        "device_id",
        lit(False).alias("edited"),
        struct(*_REGISTRATION_COLUMNS).alias("start"),
    )

    def classify_events(events: DataFrame, series: Series) -> DataFrame:
        change, initial = col("edit"), col("start")
        df = series.running(events, edit=(LATEST, change)).filter("is_reading")
        df = df.filter(~change["change_type"].eqNullSafe(REMOVE)).withColumn(
            "edited", change.isNotNull()
        )
        df = series.join(df, initial_thresholds, "left", also=["edited"]).filter(
            col("edited") | initial.isNotNull()
        )
        effective_values = {
            name: coalesce(change[name], initial[name])
            for name in _REGISTRATION_COLUMNS
        }
        return label(df.withColumns(effective_values)).select(
            col("id").alias("reading_id"), *CLASSIFIED_COLUMNS
        )

    return apply_ordered_by_key(
        reading_events.unionByName(change_events, allowMissingColumns=True),
        classify_events,
        order=["at", "is_reading", "id"],
    )


def classify_by_threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify archived readings by the thresholds in effect at event time, so later changes do not affect past rides."""
    tables = Tables(spark, data_dir)
    return classify_as_of(tables.readings(), tables.thresholds(), tables.changes())
