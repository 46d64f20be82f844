"""Run streaming queries that write to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paceline.filesystem import HadoopPath
from paceline.session import scratch_scope, temporary_settings, new_workspace_path
from paceline.sinks.keyed import KeyedTable, compact_table
from paceline.sinks.store import BatchOutput, Store
from paceline.sources.database import DeviceLookupTable
from paceline.sources.stores import stream_table_files
from paceline.sources.tables import MicroBatchSource, Stream

# Returns a lookup table's current contents. Jobs call it for every batch, so changes apply without a restart.
LookupTableProvider = Callable[[], DataFrame]
BatchHandler = Callable[[DataFrame, BatchOutput], object]

BATCH_SUMS_TABLE = "batch_sums"

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def load_lookup_table(
    provider: LookupTableProvider, get_devices: Callable[[], DataFrame]
) -> DataFrame:
    """Load a lookup table containing at least the rows for the devices returned by ``get_devices``.

    ``get_devices`` is only called for database-backed tables, to reduce the load on the database.
    """
    return (
        provider.rows_of(get_devices())
        if isinstance(provider, DeviceLookupTable)
        else provider()
    )


@dataclass(frozen=True)
class TwoStageAggregation:
    """A streaming aggregation that pre-aggregates each batch, so state holds only sums and hot keys do not skew tasks.

    ``summarise`` reduces each micro-batch to rows matching ``schema`` and may use any batch operation. These partial
    aggregates are streamed through ``aggregate``, and ``publish`` writes the results emitted in ``output_mode``.
    """

    summarise: Callable[[DataFrame, BatchOutput], DataFrame]
    schema: str
    aggregate: Callable[[DataFrame], DataFrame]
    publish: BatchHandler
    output_mode: str = "append"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's store, checkpoint location and trigger settings.

    With a trigger ``interval`` such as ``"3 seconds"``, the job runs until stopped; without one, it processes the
    available data and exits. Tables that it reads in every batch are compacted every ``compact_every`` batches.
    """

    store: Store
    checkpoint: str
    interval: str | None = None
    compact_every: int = 32

    @classmethod
    def at(
        cls, spark: SparkSession, base_dir: str, interval: str | None = None
    ) -> StreamJob:
        return cls(
            Store(spark, f"{base_dir}/tables"), f"{base_dir}/checkpoint", interval
        )

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamJob:
        """Create a job with an empty store and a new checkpoint in the session's shared workspace."""
        return cls.at(spark, new_workspace_path(spark, name))

    def has_started(self) -> bool:
        return HadoopPath(self.store.spark, self.checkpoint).exists()

    def run(
        self,
        stream: Stream,
        handler: BatchHandler,
        compact: Sequence[KeyedTable | str] = (),
    ) -> None:
        """Pass each micro-batch to ``handler``, which writes the store's next batch. Any error stops the query."""

        def compact_if_due(batch_id: int) -> None:
            for table in compact if (batch_id + 1) % self.compact_every == 0 else ():
                compact_table(self.store, table)

        self._run(stream, handler, compact_if_due)

    def run_aggregation(self, stream: Stream, aggregation: TwoStageAggregation) -> None:
        """Pre-aggregate each micro-batch, then run the final aggregation on the new rows with its own checkpoint."""
        if self.store.has(BATCH_SUMS_TABLE) and not self.has_started():
            raise ValueError(
                f"The job's state is not in {self.checkpoint}. A new checkpoint needs a new store."
            )

        def write_partial_aggregates(batch_df: DataFrame, output: BatchOutput) -> None:
            output.replace(BATCH_SUMS_TABLE, aggregation.summarise(batch_df, output))

        def run_final_aggregation(_: int) -> None:
            aggregated_df = aggregation.aggregate(
                stream_table_files(self.store, BATCH_SUMS_TABLE, aggregation.schema)
            )
            StreamJob(self.store, f"{self.checkpoint}/aggregation")._run(
                aggregated_df, aggregation.publish, mode=aggregation.output_mode
            )

        self._run(stream, write_partial_aggregates, run_final_aggregation)

    def _run(
        self,
        stream: Stream,
        handler: BatchHandler,
        after_batch: Callable[[int], None] = lambda _: None,
        mode: str = "append",
    ) -> None:
        """Run the streaming query, skipping micro-batches that are already committed to the store.

        Spark replays a micro-batch if the query stopped before recording it in the checkpoint's commit log.
        """
        source = (
            stream if isinstance(stream, MicroBatchSource) else MicroBatchSource(stream)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            last_batch_key = (
                f"micro_batch:{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}"
            )
            if batch_id > self.store.counters().get(last_batch_key, -1):
                with scratch_scope(spark), self.store.next_batch() as output:
                    handler(source.rows_of(batch_df), output)
                    output.counters[last_batch_key] = batch_id
            else:
                # Force evaluation: Spark only updates its state store if the micro-batch is computed.
                batch_df.write.format("noop").mode("append").save()
            after_batch(batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = source.stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        with temporary_settings(source.stream.sparkSession, source.settings):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
            try:
                query.awaitTermination()
            finally:
                query.stop()
