"""Job output stored as plain Parquet tables, with one partition per batch.

    <store>/items/edition=1/batch=7/day=2025-06-03/part-....parquet
    <store>/progress/batch=7/part-....parquet

Partitions are written with Spark's standard writer. A batch is committed by writing its row to ``progress``, and readers
only see committed batches. An uncommitted batch is retried under the same number, so its rows appear exactly once.
Overwriting a table creates a new *edition* (table version), and readers use the latest. A store supports only one writer
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit
from pyspark.sql.types import StructType

from paceline.filesystem import HadoopPath
from paceline.session import new_workspace_path
from paceline.sources.tables import as_struct, create_empty_df, create_single_row_df

# Optional partition column within a batch.
DAY = "day"

BATCH = "batch"
# Rewritten rows keep their original batch number in this column, so they are not mistaken for new rows.
WRITTEN_IN = "written_in"

PROGRESS_TABLE = "progress"
_PROGRESS_SCHEMA = "number int, counters map<string, long>"
_UNCOMMITTED = "_unfinished"
# Up to this many batches are read by explicit path, which avoids listing the files of the whole table.
_MAX_LISTED_BATCHES = 100


class Store:
    """A directory of tables written in batches by a single job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self._last = 0
        self._counters: dict[int, dict[str, int]] = {0: {}}
        # Partitions written by this instance. These are the only ones it may delete.
        self._own: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the session's shared directory."""
        return cls(spark, new_workspace_path(spark, purpose))

    def last_batch(self) -> int:
        """Return the number of the last committed batch, or 0 if there is none."""
        step = 1
        while step:
            if (self.root / f"{PROGRESS_TABLE}/batch={self._last + step}").matches(
                "*.parquet"
            ):
                self._last, step = self._last + step, 2 * step
            else:
                step //= 2
        return self._last

    def counters(self) -> dict[str, int]:
        """Return the offsets and timestamps checkpointed by the last committed batch."""
        last_batch = self.last_batch()
        if last_batch not in self._counters:
            progress_df = self.spark.read.schema(_PROGRESS_SCHEMA).parquet(
                f"{self.root.path}/{PROGRESS_TABLE}/batch={last_batch}"
            )
            self._counters = {last_batch: progress_df.first().counters}
        return dict(self._counters[last_batch])

    def tables(self) -> list[str]:
        return [
            name
            for name in self.root.children()
            if name not in (PROGRESS_TABLE, _UNCOMMITTED) and self.has(name)
        ]

    def has(self, table: str) -> bool:
        return bool(self._editions(table))

    def read(
        self, table: str, schema: str | StructType | None = None, further: bool = False
    ) -> DataFrame:
        """Read the columns in ``schema``, plus all other stored columns if ``further`` is set or no schema is given.

        A missing table returns an empty DataFrame if ``schema`` is given, and raises ``KeyError`` otherwise.
        """
        return self.read_batches(table, schema, further).drop(BATCH)

    def read_batches(
        self,
        table: str,
        schema: str | StructType | None = None,
        further: bool = False,
        numbers: range | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include each row's original ``batch`` and optionally filter by batch ``numbers``."""
        fields, editions = list(as_struct(schema or StructType())), self._editions(
            table
        )
        if not editions and not fields:
            raise KeyError(f"{self.root.path} has no table {table!r}")
        batch_range = range(1, self._last + 1) if numbers is None else numbers
        # Only the first batch of an edition contains rows carried over from earlier batches.
        edition = max(editions, default=0)
        edition_dir = self.root / f"{table}/edition={edition}"
        paths = [edition_dir.path] if editions else []
        if numbers is not None and len(numbers) <= _MAX_LISTED_BATCHES:
            batch_list = ",".join(
                str(number) for number in {*numbers, max(edition, numbers.start)}
            )
            paths = [
                partition.path
                for partition in edition_dir.matches(f"batch={{{batch_list}}}")
            ]
        if paths and (further or not fields):
            known_columns = [BATCH, WRITTEN_IN, *(field.name for field in fields)]
            fields += [
                field
                for field in self._stored_schema(edition_dir.path)
                if field.name not in known_columns
            ]
        read_schema = (
            StructType(list(fields)).add(WRITTEN_IN, "long").add(BATCH, "long")
        )
        reader = self.spark.read.schema(read_schema).option(
            "basePath", edition_dir.path
        )
        df = (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, read_schema)
        )
        df = df.filter(
            col(BATCH).between(batch_range.start, max(batch_range.stop - 1, edition))
        )
        df = df.select(
            *[f"`{field.name}`" for field in fields],
            coalesce(WRITTEN_IN, BATCH).alias(BATCH),
        )
        return (
            df
            if numbers is None
            else df.filter(col(BATCH).between(numbers.start, numbers.stop - 1))
        )

    @contextmanager
    def next_batch(self) -> Iterator[BatchOutput]:
        """Start a batch whose writes are committed atomically if the block exits without an error."""
        output = BatchOutput(self, self.last_batch() + 1, self.counters())
        self._clear_the_way(output.number)
        yield output
        if output.written or output.counters != self.counters():
            output.finish()
            self._counters = {output.number: dict(output.counters)}
            # Retain the previous edition, since a reader may still be using it.
            self.remove_replaced(output.replaced, keep=1)

    def seed(self, table: str, df: DataFrame) -> None:
        """Initialise a table with ``df`` unless it already exists."""
        if not self.has(table):
            with self.next_batch() as output:
                output.append(table, df)

    def compact(self, table: str) -> None:
        """Rewrite a table into fewer, larger files."""
        with self.next_batch() as output:
            output.rewrite(table, self.read_batches(table))

    def remove_replaced(self, tables: Sequence[str], keep: int = 0) -> None:
        """Delete superseded editions written entirely by this instance, retaining the ``keep`` most recent."""
        for table in tables:
            for edition in self._editions(table)[: -1 - keep]:
                self._remove_if_own(self.root / f"{table}/edition={edition}")

    def leftovers(self) -> list[str]:
        """List obsolete directories: superseded editions and uncommitted batches from earlier runs."""
        superseded = [
            f"{table}/edition={edition}"
            for table in self.tables()
            for edition in self._editions(table)[:-1]
        ]
        uncommitted = [
            f"{_UNCOMMITTED}/{name}" for name in (self.root / _UNCOMMITTED).children()
        ]
        return [
            f"{self.root.path}/{directory}" for directory in superseded + uncommitted
        ]

    def _editions(self, table: str) -> list[int]:
        last_batch = self.last_batch()
        dir_names = (self.root / table).children()
        editions = [
            int(name.removeprefix("edition="))
            for name in dir_names
            if name.startswith("edition=")
        ]
        return sorted(edition for edition in editions if edition <= last_batch)

    def _stored_schema(self, path: str) -> StructType:
        try:
            df = self.spark.read.parquet(path, mergeSchema=True)
        except AnalysisException as error:
            # An empty table partitioned by day has no files to infer a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType()
        return (
            df.withColumn(DAY, col(DAY).cast("date"))
            if (DAY, "void") in df.dtypes
            else df
        ).schema

    def _remove_if_own(self, directory: HadoopPath) -> bool:
        partitions = {directory.path} & self._own or {
            f"{directory.path}/{name}" for name in directory.children()
        }
        if is_owned := bool(partitions) and partitions <= self._own:
            directory.remove()
            self._own -= partitions
        return is_owned

    def _clear_the_way(self, number: int) -> None:
        """Clean up earlier attempts at this batch. Files written by another run are quarantined instead of deleted."""
        for pattern in (
            f"*/edition={number}",
            f"*/edition=*/batch={number}",
            f"{PROGRESS_TABLE}/batch={number}",
        ):
            for attempt_dir in self.root.matches(pattern):
                if not self._remove_if_own(attempt_dir):
                    attempt_dir.rename_to(
                        self.root / f"{_UNCOMMITTED}/{number}-{uuid.uuid4().hex}"
                    )


class BatchOutput:
    """The writes of one batch, at most one per table. They are not visible in ``store`` until the batch commits.

    ``append`` and ``replace`` return a DataFrame that reads back the written rows.
    """

    def __init__(self, store: Store, number: int, counters: dict[str, int]):
        self.store = store
        self.number = number
        self.counters = counters
        self.written: dict[str, list[str]] = {}
        self.replaced: list[str] = []

    def append(self, table: str, df: DataFrame, by_day: bool = False) -> DataFrame:
        return self._write(
            table, max(self.store._editions(table), default=self.number), df, by_day
        )

    def replace(self, table: str, df: DataFrame, by_day: bool = False) -> DataFrame:
        self.replaced.append(table)
        return self._write(table, self.number, df, by_day)

    def rewrite(
        self, table: str, df: DataFrame, order: Sequence[str] = (), by_day: bool = False
    ) -> DataFrame:
        """Overwrite a table with rows from :meth:`Store.read_batches`, preserving any partitioning by day.

        If ``order`` is given, the output is range-partitioned and sorted by those columns.
        """
        if df.columns == [BATCH]:
            return df
        by_day = by_day or bool(
            (self.store.root / table).matches(f"edition=*/batch=*/{DAY}=*")
        )
        df = df.withColumnRenamed(BATCH, WRITTEN_IN)
        cluster_columns = [DAY, *order] if by_day else order
        if order:
            return self.replace(
                table,
                df.repartitionByRange(*cluster_columns).sortWithinPartitions(
                    *cluster_columns
                ),
                by_day,
            )
        return self.replace(table, df.hint("rebalance", *cluster_columns), by_day)

    def finish(self) -> None:
        partitions = self.store.root.matches(f"*/edition=*/batch={self.number}")
        if {
            partition.path: partition.children() for partition in partitions
        } != self.written:
            self.store._own -= self.written.keys()
            raise FileExistsError(f"Another job is writing to {self.store.root.path}.")
        counters = create_map(
            *[lit(item) for entry in self.counters.items() for item in entry]
        )
        progress_df = create_single_row_df(
            self.store.spark,
            number=self.number,
            counters=counters.cast("map<string, long>"),
        )
        progress_df.write.parquet(
            f"{self.store.root.path}/{PROGRESS_TABLE}/batch={self.number}"
        )

    def _write(
        self, table: str, edition: int, df: DataFrame, by_day: bool
    ) -> DataFrame:
        partition = self.store.root / f"{table}/edition={edition}/batch={self.number}"
        if partition.exists() or self.store.last_batch() >= self.number:
            raise FileExistsError(f"Another job is writing to {self.store.root.path}.")
        self.store._own.add(partition.path)
        df.write.parquet(partition.path, partitionBy=DAY if by_day else None)
        self.written[partition.path] = partition.children()
        written_df = df.sparkSession.read.schema(df.schema).parquet(partition.path)
        return written_df.select(*[f"`{name}`" for name in df.columns])
