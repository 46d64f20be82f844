"""Classify readings as red or safe using the thresholds registered for their devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paceline.functions.measures import zone
from paceline.operators.registry import count_registry_rows, get_strictest_registrations
from paceline.operators.skew import lookup_join
from paceline.schemas import MEASURES


def label(joined_df: DataFrame) -> DataFrame:
    """Add ``zone``, then fill null measures with 0. In this order, a null speed is safe even if the threshold is negative."""
    return joined_df.withColumn("zone", zone()).fillna(0, list(MEASURES))


def classify(
    readings: DataFrame, thresholds: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Return one labelled row per reading and matching threshold row. Unregistered devices are dropped."""
    return label(lookup_join(readings, thresholds, profile=profile))


def classify_by_strictest_registration(
    readings: DataFrame, thresholds: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Return one labelled row per reading of a registered device, using that device's strictest registration."""
    return label(
        lookup_join(readings, get_strictest_registrations(thresholds), profile=profile)
    )


def count_pairs(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row with the number of ``readings`` and the number of ``pairs`` that :func:`classify` would output."""
    device_counts = (
        readings.groupBy("device_id")
        .count()
        .join(count_registry_rows(thresholds), "device_id", "left")
    )
    pair_count = F.sum(col("count") * col("registry_rows"))
    return device_counts.agg(
        F.sum("count").alias("readings"), pair_count.alias("pairs")
    ).fillna(0)
