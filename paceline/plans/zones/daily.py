"""Daily aggregates per device, maintained incrementally from newly arrived readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, try_divide

from paceline.functions.clock import to_date, from_micros
from paceline.functions.measures import is_red, nullify_outliers
from paceline.operators.readings import select_keyed_readings
from paceline.operators.registry import get_min_thresholds
from paceline.operators.skew import lookup_join
from paceline.schemas import POWER, SPEED
from paceline.session import persisted
from paceline.sinks.keyed import KeyedTable
from paceline.sinks.store import DAY, Store
from paceline.sources.tables import Tables

# Means are stored as sums and counts, so that increments merge exactly.
_SUM_COLUMNS = (
    "readings",
    "red_readings",
    "speed_sum",
    "speeds",
    "power_sum",
    "powers",
)
_MAX_COLUMNS = ("max_speed", "last_arrived_at")
_METRIC_FIELDS = (
    ", ".join(f"{name} bigint" for name in _SUM_COLUMNS)
    + ", max_speed int, last_arrived_at timestamp_ntz"
)

DAILY_TOTALS = KeyedTable(
    "daily_totals",
    f"device_id bigint, {DAY} date, {_METRIC_FIELDS}",
    ("device_id", DAY),
    day_from=DAY,
)
LOADED_THROUGH = "loaded_through"


def _aggregate_daily_totals(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    distinct_readings = select_keyed_readings(
        readings, SPEED, POWER, "arrived_at"
    ).distinct()
    enriched_readings = lookup_join(
        distinct_readings, get_min_thresholds(thresholds), profile=readings
    )
    return enriched_readings.groupBy("device_id", to_date("ts").alias(DAY)).agg(
        count("*").alias("readings"),
        count_if(is_red()).alias("red_readings"),
        F.sum(nullify_outliers(SPEED)).alias("speed_sum"),
        count(nullify_outliers(SPEED)).alias("speeds"),
        F.sum(nullify_outliers(POWER)).alias("power_sum"),
        count(nullify_outliers(POWER)).alias("powers"),
        F.max(nullify_outliers(SPEED)).alias("max_speed"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def load_increment(
    readings: DataFrame, thresholds: DataFrame, store: Store, cutoff: datetime
) -> None:
    """Merge readings that arrived after the stored high-water mark and up to ``cutoff`` (UTC) into the daily totals.

    Only the affected day partitions are read and written. The new high-water mark is committed in the same batch, so
    the load is idempotent.
    """
    cutoff_us = (cutoff - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    with store.next_batch() as batch:
        new_readings = readings.filter(col("arrived_at") <= from_micros(cutoff_us))
        if LOADED_THROUGH in batch.counters:
            if cutoff_us <= batch.counters[LOADED_THROUGH]:
                return
            new_readings = new_readings.filter(
                col("arrived_at") > from_micros(batch.counters[LOADED_THROUGH])
            )
        with persisted(_aggregate_daily_totals(new_readings, thresholds)) as increment:
            affected_days = increment.agg(collect_set(DAY)).first()[0]
            key_columns = list(DAILY_TOTALS.key)
            existing_totals = (
                DAILY_TOTALS.read(store)
                .filter(col(DAY).isin(affected_days))
                .join(increment, key_columns, "left_semi")
            )
            merged_totals = (
                existing_totals.unionByName(increment)
                .groupBy(*key_columns)
                .agg(
                    *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
                    *[F.max(name).alias(name) for name in _MAX_COLUMNS],
                )
            )
            DAILY_TOTALS.upsert(batch, merged_totals)
        batch.counters[LOADED_THROUGH] = cutoff_us


def read_summary(store: Store) -> DataFrame:
    return DAILY_TOTALS.read(store).select(
        "device_id",
        DAY,
        "readings",
        "red_readings",
        try_divide("speed_sum", "speeds").alias("mean_speed"),
        "max_speed",
        try_divide("power_sum", "powers").alias("mean_power"),
        "last_arrived_at",
    )


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table from the archive in two incremental loads, the second updating days written by the first."""
    tables = Tables(spark, data_dir)
    store = Store.fresh(spark, "incremental_daily_summary")
    readings = tables.readings()
    first_arrival, last_arrival = readings.agg(
        F.min("arrived_at"), F.max("arrived_at")
    ).first()
    for cutoff in (
        (first_arrival + (last_arrival - first_arrival) / 2, last_arrival)
        if first_arrival
        else (datetime(1970, 1, 1),)
    ):
        load_increment(readings, tables.thresholds(), store, cutoff)
    return read_summary(store)
