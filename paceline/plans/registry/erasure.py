"""Erase the data of devices removed from the registry, and record the erasure in an audit log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from paceline.functions import csv
from paceline.functions.text import lenient_int
from paceline.operators.envelopes import decode, extract_partition_key_devices, sender
from paceline.operators.projection import with_columns_evaluated_once
from paceline.operators.registry import is_removal, get_latest_changes
from paceline.operators.skew import lookup_join, repartition_if_small
from paceline.schemas import DEVICE_HEADER, get_column_names
from paceline.session import materialise, scratch_scope
from paceline.sinks.store import BATCH, BatchOutput, Store
from paceline.sources.tables import Tables

ERASABLE_TABLES = (
    "telemetry_uploads",
    "stream_records",
    "readings",
    "store_items",
    "static_threshold_data",
)
ERASURE_LOG = "erasure_log"
_LOG_SCHEMA = "device_id bigint, table_name string, rows_erased bigint"

# The first of these columns present in a table determines how it is erased: by CSV line, by stream record or by row.
_FILES, _RECORDS, _ROWS = _OWNING_COLUMNS = "csv_text", "payload", "device_id"
# Job tables that hold no device data. Any other table without one of the columns above aborts the erasure.
ANONYMOUS_TABLES = (
    "batch_sums",
    "counts",
    "device_sketches",
    "ids_at_clock",
    "load_status",
    "milestone_outbox",
    "positions",
    "recent_fingerprints",
    "rejected_cells",
    "starting_positions",
    "total_outbox",
    "upload_outbox",
    "upload_outcomes",
)

_OWNER_COLUMN = "_owner"


def _with_record_owner(records: DataFrame) -> DataFrame:
    """Add each record's device ID from its payload, falling back to the partition key if the payload is unreadable."""
    owner = when(col("readable"), col("device_id")).otherwise(
        lenient_int(sender()).cast("long")
    )
    packed = records.select(
        "sequence_number", "partition_key", "payload", struct("*").alias("record")
    )
    return decode(packed).select("record.*", owner.alias(_OWNER_COLUMN))


def _with_line_owners(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``lines``, including line endings, and their device IDs as ``owners`` (null for the header)."""
    text = col("csv_text")
    files = with_columns_evaluated_once(
        repartition_if_small(uploads, "upload_id"),
        lines=split(text, "(?<=\n)"),
        position=csv.position_of(csv.cells_of(csv.lines_of(text)[0]), DEVICE_HEADER),
    )

    def parse_device_id(line: Column, line_index: Column) -> Column:
        cell = csv.cell_at(
            csv.cells_of(regexp_replace(line, r"\r?\n\z", "")), col("position")
        )
        return when(line_index > 0, lenient_int(cell).cast("long"))

    return with_columns_evaluated_once(
        files, owners=transform("lines", parse_device_id)
    )


def _extract_owners(df: DataFrame) -> DataFrame:
    """Return the device ID of each row, or of each CSV line for upload tables; null where there is none."""
    if _FILES in df.columns:
        lines = F.filter(
            arrays_zip("lines", "owners"), lambda line: line["lines"] != ""
        )
        return _with_line_owners(df).select(explode(lines["owners"]).alias("device_id"))
    if _RECORDS in df.columns:
        return _with_record_owner(df).select(col(_OWNER_COLUMN).alias("device_id"))
    return df.select(_ROWS)


def _exclude_devices(df: DataFrame, removed_devices: DataFrame) -> DataFrame:
    if _RECORDS in df.columns:
        owners = extract_partition_key_devices(df).toDF(_OWNER_COLUMN)
        return lookup_join(
            _with_record_owner(df),
            removed_devices.toDF(_OWNER_COLUMN),
            _OWNER_COLUMN,
            "left_anti",
            owners,
        ).select(*df.columns)
    if _FILES not in df.columns:
        return lookup_join(df, removed_devices, how="left_anti").select(*df.columns)
    files = materialise(_with_line_owners(df).drop("csv_text"))
    upload_devices = files.select(
        "upload_id", explode(array_distinct("owners")).alias("device_id")
    )
    removed_by_upload = (
        lookup_join(upload_devices, removed_devices, how="left_semi")
        .groupBy("upload_id")
        .agg(collect_set("device_id").alias("gone"))
    )

    def should_keep_line(_: Column, line_index: Column) -> Column:
        return ~coalesce(array_contains("gone", col("owners")[line_index]), lit(False))

    redacted = files.join(removed_by_upload, "upload_id", "left").withColumn(
        "csv_text", array_join(F.filter("lines", should_keep_line), "")
    )
    return redacted.select(*df.columns)


def _erase_from_table(
    output: BatchOutput, table: str, df: DataFrame, removed_devices: DataFrame
) -> DataFrame:
    """Rewrite a table without the removed devices, read it back to verify, and return erased row counts per device."""
    remaining = output.rewrite(table, _exclude_devices(df, removed_devices))
    owners = _extract_owners(df).withColumn("is_left", lit(False))
    owners = owners.union(
        _extract_owners(remaining).withColumn("is_left", lit(True))
    ).groupBy("device_id")
    counts = owners.agg(
        count_if(~col("is_left")).alias("before"), count_if("is_left").alias("after")
    )
    counts = counts.join(
        removed_devices.withColumn("has_left", lit(True)), "device_id", "full"
    )
    counts = materialise(counts.fillna(0, ["before", "after"]))
    if not counts.filter(
        col("after") != when(col("has_left"), 0).otherwise(col("before"))
    ).isEmpty():
        raise RuntimeError(
            f"The erasure would keep or lose the wrong rows of {table}; nothing was changed."
        )
    return (
        counts.filter("has_left")
        .select("device_id", lit(table), "before")
        .toDF(*get_column_names(_LOG_SCHEMA))
    )


def _get_tables_with_device_data(store: Store) -> dict[str, DataFrame]:
    stored_tables = {
        table: store.read_batches(table)
        for table in store.tables()
        if table != ERASURE_LOG
    }
    device_tables = {
        table: df
        for table, df in stored_tables.items()
        if set(_OWNING_COLUMNS) & set(df.columns)
    }
    populated_tables = {
        table for table, df in stored_tables.items() if df.columns != [BATCH]
    }
    if unknown_tables := sorted(populated_tables - {*device_tables, *ANONYMOUS_TABLES}):
        raise ValueError(
            f"Cannot tell whose data is in {', '.join(unknown_tables)}; nothing was changed."
        )
    return device_tables


def erase_leavers(store: Store, changes: DataFrame) -> list[str]:
    """Erase devices whose latest change is a removal from all tables in a store, and add the counts to its log.

    All tables and the log are committed in one batch, so the erasure is atomic, and rerunning it is idempotent. The
    remaining rows are not marked as new, so downstream incremental jobs do not reprocess them. Earlier table versions
    written by this ``store`` instance are deleted immediately. Returns the orphaned directories of other runs, which
    may still contain erased data and must be deleted by the operator.
    """
    if not store.last_batch():
        raise ValueError(f"{store.root.path} is not a store.")
    with scratch_scope(store.spark), store.next_batch() as output:
        removed_devices = materialise(
            get_latest_changes(changes).filter(is_removal()).select("device_id")
        )
        logs = [
            _erase_from_table(output, table, df, removed_devices)
            for table, df in _get_tables_with_device_data(store).items()
        ]
        grouped_logs = reduce(
            DataFrame.union, logs, store.read(ERASURE_LOG, _LOG_SCHEMA)
        ).groupBy("device_id", "table_name")
        output.replace(
            ERASURE_LOG, grouped_logs.agg(F.sum("rows_erased").alias("rows_erased"))
        )
    store.remove_replaced(output.replaced)
    return store.leftovers()


def erase_removed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase removed devices from stored copies of the five tables that hold device data, and return the erasure log."""
    tables = Tables(spark, data_dir)
    store = Store.fresh(spark, "erase_removed_devices")
    for table in ERASABLE_TABLES:
        store.seed(table, tables.read(table))
    erase_leavers(store, tables.changes())
    return store.read(ERASURE_LOG, _LOG_SCHEMA)
