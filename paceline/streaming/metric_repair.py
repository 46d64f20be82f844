"""Backfill the stored rider metrics with readings that the streaming job excluded as too late or too early."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from paceline.functions.clock import to_micros
from paceline.functions.measures import RED_ZONE, zone
from paceline.operators.envelopes import READING_COLUMNS
from paceline.operators.ranking import get_top_row_per_key
from paceline.operators.readings import gap_since_previous, measure_deltas
from paceline.operators.registry import riders
from paceline.operators.series import (
    SUM,
    Neighbours,
    Series,
    after,
    before,
    apply_ordered_by_key,
)
from paceline.operators.skew import lookup_join
from paceline.schemas import MEASURE_FIELDS, MEASURES
from paceline.session import materialise, materialise_and_clean_up
from paceline.sinks.store import BATCH, Store
from paceline.sources.replay import replay
from paceline.sources.tables import Tables
from paceline.streaming.event_time import UNTIMELY_READINGS_TABLE, get_watermark
from paceline.streaming.job import StreamJob
from paceline.streaming.rider_metrics import (
    LAST_READINGS_TABLE,
    METRICS_TABLE,
    track_rider_metrics,
)

METRIC_COLUMNS = ("speed_change", "power_change", "elevation_change", "red_zone_us")

_LATE_READING_SCHEMA = (
    f"sequence_number bigint, ts timestamp_ntz, device_id bigint, {MEASURE_FIELDS}"
)
_ORDER_COLUMNS = ("ts", "sequence_number")


def _rider_key() -> Column:
    """Build a composite key from the device ID and cyclist name that distinguishes a null name from an empty one."""
    return concat_ws(":", col("device_id").cast("string"), "cyclist")


def _read_affected_rows(store: Store, added_df: DataFrame) -> DataFrame:
    """Read each rider's stored rows from their first added reading on, plus the preceding row, flagged ``is_anchor``.

    A single aggregation finds both the anchor and the latest version of each row, so earlier history is never sorted.
    """
    sort_key = struct(*_ORDER_COLUMNS)
    first_added_df = materialise(
        added_df.groupBy("rider").agg(F.min(sort_key).alias("start"))
    )
    rows = lookup_join(
        METRICS_TABLE.versions(store).withColumn("rider", _rider_key()),
        first_added_df,
        "rider",
    )
    rows = rows.withColumn(
        "own", when(sort_key > col("start"), col("sequence_number"))
    ).drop("start")
    affected_df = get_top_row_per_key(rows, ["rider", "own"], [*_ORDER_COLUMNS, BATCH])
    return affected_df.withColumn("is_anchor", col("own").isNull()).drop("own", BATCH)


def _recompute_metrics(rows: DataFrame, series: Series) -> DataFrame:
    """Recompute the metrics and return new or changed rows with their ``action``, plus each rider's last row."""
    red_duration = when(before("zone") == RED_ZONE, gap_since_previous()).otherwise(0)
    rows = series.running(
        rows,
        total=(SUM, when(col("is_anchor"), col("red_zone_us")).otherwise(red_duration)),
    )
    rows = rows.withColumn(
        "figures", struct(*measure_deltas(), col("total").alias("red_zone_us"))
    )
    has_changed = ~col("is_anchor") & (col("figures") != struct(*METRIC_COLUMNS))
    action = (
        when(col("is_anchor").isNull(), "added")
        .when(has_changed, "corrected")
        .alias("action")
    )
    output_columns = (
        "sequence_number",
        "cyclist",
        *READING_COLUMNS,
        "zone",
        "figures.*",
    )
    return rows.select(
        *output_columns, action, after("ts").isNull().alias("is_last")
    ).filter("action IS NOT NULL OR is_last")


def repair_metrics(
    store: Store, thresholds_df: DataFrame, stream_has_ended: bool = False
) -> DataFrame:
    """Merge the untimely readings into the stored metrics, and return the rows ``added`` or ``corrected``.

    Run this while the streaming job is stopped; that job then resumes from the corrected totals. Readings at or after
    the watermark are deferred to a later repair unless the stream has ended. Readings from unregistered devices are
    always deferred. The corrections and the removal of their readings from the side table are committed in one batch,
    so the repair is idempotent.
    """
    spark = store.spark
    riders_df = riders(thresholds_df)
    untimely_df = store.read(
        UNTIMELY_READINGS_TABLE, _LATE_READING_SCHEMA, further=True
    )
    is_eligible = (
        lit(True) if stream_has_ended else to_micros("ts") < get_watermark(store)
    )

    def compute_changes() -> DataFrame:
        eligible_df = untimely_df.filter(is_eligible).select(
            "sequence_number", *READING_COLUMNS
        )
        added_df = (
            lookup_join(eligible_df, riders_df)
            .withColumns({"zone": zone(), "rider": _rider_key()})
            .drop("threshold_speed")
        )
        rows = materialise(
            _read_affected_rows(store, added_df).unionByName(
                added_df, allowMissingColumns=True
            )
        )
        neighbours = Neighbours(back=["ts", "zone", *MEASURES], ahead=["ts"])
        return apply_ordered_by_key(
            rows,
            _recompute_metrics,
            neighbours,
            key="rider",
            order=_ORDER_COLUMNS,
            copies=False,
        )

    recomputed_df = materialise_and_clean_up(spark, compute_changes)
    changed_df = recomputed_df.filter(col("action").isNotNull())
    if not changed_df.isEmpty():
        with store.next_batch() as output:
            METRICS_TABLE.upsert(output, changed_df)
            LAST_READINGS_TABLE.upsert(
                output,
                recomputed_df.filter("is_last").withColumn(
                    "is_red", col("zone") == RED_ZONE
                ),
            )
            unregistered_df = lookup_join(
                untimely_df.filter(is_eligible), riders_df, how="left_anti"
            )
            output.replace(
                UNTIMELY_READINGS_TABLE,
                untimely_df.filter(~is_eligible).unionByName(unregistered_df),
            )
    return changed_df.select(
        "sequence_number", "cyclist", "device_id", "ts", "action", *METRIC_COLUMNS
    )


def repair_rider_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rider metrics job over the record stream, backfill the untimely readings, and return the changed rows."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "repair_rider_metrics")
    replay(
        tables.records(),
        lambda records: track_rider_metrics(records, tables.thresholds, job),
        close=True,
    )
    return repair_metrics(job.store, tables.thresholds(), stream_has_ended=True)
