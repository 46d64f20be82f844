"""Read a table from one job's store as a streaming source for another job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paceline.sinks.store import BATCH, PROGRESS_TABLE, WRITTEN_IN, Store
from paceline.sources.tables import MicroBatchSource


def stream_committed_batches(
    store: Store, table: str, schema: str, one_at_a_time: bool = False
) -> MicroBatchSource:
    """Stream each committed batch of a table exactly once, even during concurrent writes and rewrites.

    Spark streams the store's ``progress`` table, and the batches listed there are then read from ``table``.
    """

    def read_committed_rows(progress_df: DataFrame) -> DataFrame:
        first_batch, last_batch = progress_df.agg(
            F.min("number"), F.max("number")
        ).first()
        return store.read_batches(
            table, schema, numbers=range(first_batch, last_batch + 1)
        ).drop(BATCH)

    reader = store.spark.readStream.schema("number int").options(
        **{"maxFilesPerTrigger": 1} if one_at_a_time else {}
    )
    return MicroBatchSource(
        reader.parquet(f"{store.root.path}/{PROGRESS_TABLE}/batch=*"),
        read_committed_rows,
    )


def stream_table_files(store: Store, table: str, schema: str) -> DataFrame:
    """Stream a table's Parquet files directly. Must not run while the table has an uncommitted batch."""
    reader = store.spark.readStream.schema(f"{schema}, {WRITTEN_IN} bigint")
    df = reader.parquet(f"{store.root.path}/{table}/edition=*/batch=*")
    return df.filter(col(WRITTEN_IN).isNull()).drop(WRITTEN_IN)
