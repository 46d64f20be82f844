"""Record stream consumers that classify readings and maintain keyed tables, running counts and shard offsets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from paceline.operators.classify import (
    classify,
    classify_by_strictest_registration,
    count_pairs,
    label,
)
from paceline.operators.envelopes import (
    decode,
    has_reading_key,
    decode_keyed_readings,
    extract_partition_key_devices,
)
from paceline.operators.ranking import get_top_row_per_key
from paceline.operators.registry import EXTRA_FIELDS, is_removal, get_latest_changes
from paceline.operators.skew import repartition_if_small
from paceline.plans.ingest.records import (
    QUARANTINE,
    filter_rejected,
    validate_records,
    filter_accepted,
)
from paceline.plans.ingest.stream_audit import with_unread_flag
from paceline.schemas import (
    CLASSIFIED_SCHEMA,
    CLASSIFIED_COLUMNS,
    SHARD_OFFSETS_SCHEMA,
    get_column_names,
)
from paceline.session import persisted
from paceline.sinks.keyed import (
    ZONE_ITEMS,
    KeyedTable,
    get_extra_item_columns,
    seed_items,
)
from paceline.sinks.outbox import (
    MILESTONE_INTERVAL,
    MILESTONE_SCHEMA,
    MILESTONE_OUTBOX,
    enqueue_milestones_up_to,
    record_rows_written,
)
from paceline.sinks.store import BATCH, DAY, WRITTEN_IN, BatchOutput
from paceline.sources.database import Database, DeviceLookupTable
from paceline.sources.replay import replay
from paceline.sources.tables import BATCH_BYTES, Stream, Tables, create_single_row_df
from paceline.streaming.job import (
    TwoStageAggregation,
    LookupTableProvider,
    StreamJob,
    load_lookup_table,
)

LATEST_ITEMS_TABLE = KeyedTable(
    "latest",
    f"sequence_number bigint, {CLASSIFIED_SCHEMA}",
    key=("device_id",),
    rank=("ts", "sequence_number"),
)

COUNTS_TABLE = "counts"
_COUNT_SCHEMA = "records_read bigint, rows_written bigint"

CLASSIFIED_LOG_TABLE = "classified"
_LOG_SCHEMA = f"sequence_number bigint, shard_id string, {CLASSIFIED_SCHEMA}"
POSITIONS_TABLE = "positions"
STARTING_POSITIONS_TABLE = "starting_positions"


# Extra threshold table columns that collide with these names are prefixed when written to an item.
_RESERVED_ITEM_COLUMNS = {
    *get_column_names(ZONE_ITEMS.schema),
    DAY,
    BATCH,
    WRITTEN_IN,
    "edition",
    "timestamp",
    "key",
    "version",
}


def _lookup_registrations(
    thresholds: LookupTableProvider, records: DataFrame
) -> DataFrame:
    return load_lookup_table(thresholds, lambda: decode(records))


def _upsert_zone_items(output: BatchOutput, labelled_df: DataFrame) -> None:
    extra_names = (
        labelled_df.schema[EXTRA_FIELDS].dataType.names
        if EXTRA_FIELDS in labelled_df.columns
        else []
    )
    extra_columns = {
        f"registry_{name}" if name.lower() in _RESERVED_ITEM_COLUMNS else name: col(
            EXTRA_FIELDS
        )[name]
        for name in extra_names
    }
    ZONE_ITEMS.upsert(
        output, labelled_df.withColumns(extra_columns), list(extra_columns)
    )


def consume(
    records: Stream,
    thresholds: LookupTableProvider,
    job: StreamJob,
    every: int = MILESTONE_INTERVAL,
) -> None:
    """Decode, label and upsert readings, quarantine invalid records, and enqueue a milestone per ``every`` rows.

    A reading counts as one write per threshold row of its device. These writes share a key, so only the one that
    would take precedence is actually stored. Any extra threshold table columns are included in the item.
    """

    def process_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        with persisted(
            validate_records(batch_df, _lookup_registrations(thresholds, batch_df))
        ) as validated_df:
            _upsert_zone_items(output, label(filter_accepted(validated_df)))
            observation = Observation()
            write_count = F.sum(when(col("reason").isNull(), col("registry_rows")))
            output.append(
                QUARANTINE,
                filter_rejected(
                    validated_df.observe(observation, write_count.alias("puts"))
                ),
            )
            record_rows_written(output, observation.get["puts"] or 0, every)

    job.run(records, process_batch)


def track_latest(
    records: Stream, thresholds: LookupTableProvider, job: StreamJob
) -> None:
    """Keep each device's latest classified reading by event time, so late records never overwrite newer ones."""

    def process_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        latest_df = get_top_row_per_key(
            decode_keyed_readings(batch_df),
            LATEST_ITEMS_TABLE.key,
            LATEST_ITEMS_TABLE.rank,
        )
        registry_df = _lookup_registrations(thresholds, batch_df)
        LATEST_ITEMS_TABLE.upsert(
            output,
            classify_by_strictest_registration(
                latest_df, registry_df, profile=extract_partition_key_devices(batch_df)
            ),
        )

    job.run(records, process_batch, compact=[LATEST_ITEMS_TABLE])


def count_records(
    records: Stream,
    thresholds: LookupTableProvider,
    job: StreamJob,
    every: int = MILESTONE_INTERVAL,
) -> None:
    """After each batch, publish running totals of records read and rows written, and any milestones reached.

    Each batch is counted against the thresholds current at that time. The totals are streaming aggregation state.
    """

    def count_batch(batch_df: DataFrame, _: BatchOutput) -> DataFrame:
        devices_df = decode(batch_df).select(
            when(has_reading_key(), col("device_id")).alias("device_id")
        )
        return count_pairs(
            devices_df, _lookup_registrations(thresholds, batch_df)
        ).toDF(*get_column_names(_COUNT_SCHEMA))

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in counts_df.columns]
        )

    def publish_totals(totals_df: DataFrame, output: BatchOutput) -> None:
        observation = Observation()
        output.replace(
            COUNTS_TABLE,
            totals_df.observe(observation, F.max("rows_written").alias("written")),
        )
        enqueue_milestones_up_to(output, observation.get["written"], every)

    job.run_aggregation(
        records,
        TwoStageAggregation(
            count_batch,
            _COUNT_SCHEMA,
            sum_counts,
            publish_totals,
            output_mode="complete",
        ),
    )


def take_over(
    records: Stream,
    offsets_df: DataFrame,
    thresholds: LookupTableProvider,
    job: StreamJob,
) -> None:
    """Resume from another consumer's offsets, appending the classified readings and saving the new offsets.

    The starting offsets are fixed when the checkpoint is created; after that, the checkpoint tracks progress.
    If the checkpoint is lost, a new one starts from the offsets saved by this job.
    """
    if not job.has_started():
        with job.store.next_batch() as output:
            initial_offsets_df = (
                output.store.read(POSITIONS_TABLE)
                if output.store.has(POSITIONS_TABLE)
                else offsets_df
            )
            output.replace(STARTING_POSITIONS_TABLE, initial_offsets_df)

    def process_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        start_offsets_df = output.store.read(
            STARTING_POSITIONS_TABLE, SHARD_OFFSETS_SCHEMA
        )
        unread_df = with_unread_flag(
            repartition_if_small(batch_df, "sequence_number"), start_offsets_df
        ).filter("unread")
        classified_df = classify(
            decode_keyed_readings(unread_df, "shard_id"),
            _lookup_registrations(thresholds, unread_df),
            extract_partition_key_devices(unread_df),
        )
        output.append(
            CLASSIFIED_LOG_TABLE,
            classified_df.select("sequence_number", "shard_id", *CLASSIFIED_COLUMNS),
        )
        batch_offsets_df = batch_df.select(
            "shard_id", col("sequence_number").alias("last_sequence_number")
        )
        all_offsets_df = start_offsets_df.unionByName(
            output.store.read(POSITIONS_TABLE, SHARD_OFFSETS_SCHEMA)
        ).unionByName(batch_offsets_df)
        latest_offsets_df = all_offsets_df.groupBy("shard_id").agg(
            F.max("last_sequence_number").alias("last_sequence_number")
        )
        output.replace(POSITIONS_TABLE, latest_offsets_df)

    job.run(records, process_batch)


def stream_zones_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the record stream into a keyed store seeded with the exported items, and return its contents."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_zones_to_store")
    seed_items(job.store, tables.read("store_items"))
    consume(tables.stream("stream_records"), tables.thresholds, job)
    return ZONE_ITEMS.read(job.store).select(*CLASSIFIED_COLUMNS)


def stream_zones_from_database(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Consume the record stream, enriching items with the columns of a database table of the latest thresholds."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_zones_from_database")
    database = Database.from_settings(spark, temporary=True)
    table_name = f"thresholds_{uuid.uuid4().hex[:12]}"
    database.append_all_or_nothing(
        get_latest_changes(tables.changes()).filter(~is_removal()), table_name
    )

    def run_consumer(records: DataFrame) -> None:
        consume(records, DeviceLookupTable(spark, database, table_name), job)

    replay(
        tables.records(), run_consumer, by="sequence_number", batch_bytes=batch_bytes
    )
    items_df = ZONE_ITEMS.read(job.store)
    if not get_extra_item_columns(items_df):
        items_df = items_df.unionByName(
            tables.changes().limit(0), allowMissingColumns=True
        )
    return items_df.select(
        *CLASSIFIED_COLUMNS[:-1], *get_extra_item_columns(items_df), "zone"
    )


def stream_latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each device's latest classified reading, and return it when the stream ends."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_latest_per_device")
    track_latest(tables.stream("stream_records"), tables.thresholds, job)
    latest_df = LATEST_ITEMS_TABLE.read(job.store)
    return latest_df.select("device_id", *latest_df.drop("device_id").columns)


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read and the rows written across all batches and shards."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_running_count")
    count_records(tables.stream("stream_records"), tables.thresholds, job)
    zero_counts = dict.fromkeys(get_column_names(_COUNT_SCHEMA), lit(0).cast("long"))
    return (
        job.store.read(COUNTS_TABLE, _COUNT_SCHEMA)
        if job.store.has(COUNTS_TABLE)
        else create_single_row_df(spark, **zero_counts)
    )


def stream_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue one notification for every hundred rows written, and return the outbox."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "stream_milestones")
    count_records(tables.stream("stream_records"), tables.thresholds, job)
    return job.store.read(MILESTONE_OUTBOX, MILESTONE_SCHEMA)


def resume_from_shard_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify only the records that a stopped consumer had not read, restarting the job partway through."""
    tables = Tables(spark, data_dir)
    job = StreamJob.fresh(spark, "resume_from_shard_offsets")
    offsets_df = tables.read("shard_offsets")
    replay(
        tables.records(),
        lambda records: take_over(records, offsets_df, tables.thresholds, job),
        by="sequence_number",
    )
    return job.store.read(CLASSIFIED_LOG_TABLE, _LOG_SCHEMA)
