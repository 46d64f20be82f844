"""Deduplicate stream records resent by producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lag, length, sha2, struct, unhex, when

from paceline.functions.clock import (
    MICROS_PER_HOUR,
    floor_to_multiple,
    from_micros,
    micros_between,
    to_micros,
)
from paceline.schemas import STREAM_RECORDS_SCHEMA, get_column_names
from paceline.sinks.store import BatchOutput
from paceline.sources.replay import replay
from paceline.sources.tables import Stream, Tables
from paceline.streaming.event_time import advance_clock
from paceline.streaming.job import StreamJob

DEDUPLICATED_RECORDS_TABLE = "records"
RETRY_WINDOW = MICROS_PER_HOUR

_RECENT_FINGERPRINTS_TABLE = "recent_fingerprints"
_RECENT_FINGERPRINTS_SCHEMA = "fingerprint binary, arrived_at timestamp_ntz"


def _deduplicate_within_window(
    arrivals_df: DataFrame, recent_df: DataFrame, window: int
) -> DataFrame:
    """Return the records of ``arrivals_df`` with no duplicate in the preceding ``window``, in either DataFrame.

    Within a time bucket as long as the window, only the first occurrence can be kept. Duplicates are therefore
    combined map-side per bucket, so a heavily duplicated record cannot skew a task. Rows from ``recent_df`` have a
    null bucket and sort first.
    """
    time_bucket = when(
        col("record").isNotNull(), floor_to_multiple(to_micros("arrived_at"), window)
    )
    buckets_df = (
        arrivals_df.unionByName(recent_df, allowMissingColumns=True)
        .groupBy("fingerprint", time_bucket.alias("period"))
        .agg(F.min("record").alias("first"), F.max("arrived_at").alias("arrived_at"))
        .withColumn(
            "copy_before",
            lag("arrived_at").over(Window.partitionBy("fingerprint").orderBy("period")),
        )
    )
    is_first_in_window = col("copy_before").isNull() | (
        micros_between("copy_before", "first.arrived_at") > window
    )
    return (
        buckets_df.filter(col("first").isNotNull() & is_first_in_window)
        .select("first.*")
        .select(*get_column_names(STREAM_RECORDS_SCHEMA))
    )


def drop_resends(records: Stream, job: StreamJob, window: int = RETRY_WINDOW) -> None:
    """Keep each record unless a duplicate arrived at most ``window`` microseconds before it.

    Unlike Spark's built-in streaming deduplication, every occurrence resets the window, even if it is dropped. The
    state between batches holds only the SHA-256 digests from the last window. Records must be in arrival order.
    """
    hash_input = concat_ws(
        ":", length("partition_key").cast("string"), "partition_key", "payload"
    )
    fingerprint = unhex(sha2(hash_input, 256)).alias("fingerprint")
    record = struct(
        "arrived_at", "sequence_number", "shard_id", "partition_key", "payload"
    ).alias("record")

    def process_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        retention_cutoff = from_micros(advance_clock(output, batch_df) - window)
        arrivals_df = batch_df.dropna(subset="payload").select(
            fingerprint, "arrived_at", record
        )
        recent_df = output.store.read(
            _RECENT_FINGERPRINTS_TABLE, _RECENT_FINGERPRINTS_SCHEMA
        )
        output.append(
            DEDUPLICATED_RECORDS_TABLE,
            _deduplicate_within_window(arrivals_df, recent_df, window),
        )
        unexpired_df = (
            arrivals_df.drop("record")
            .unionByName(recent_df)
            .filter(col("arrived_at") >= retention_cutoff)
        )
        output.replace(
            _RECENT_FINGERPRINTS_TABLE,
            unexpired_df.groupBy("fingerprint").agg(
                F.max("arrived_at").alias("arrived_at")
            ),
        )

    job.run(records, process_batch)


def stream_drop_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the record stream, drop duplicates caused by retries, and return the remaining records."""
    job = StreamJob.fresh(spark, "stream_drop_resent_records")
    replay(
        Tables(spark, data_dir).records(), lambda records: drop_resends(records, job)
    )
    return job.store.read(DEDUPLICATED_RECORDS_TABLE, STREAM_RECORDS_SCHEMA)
