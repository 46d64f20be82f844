"""Batch and streaming readers for the input tables, using explicit schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paceline.filesystem import HadoopPath
from paceline.schemas import TABLE_SCHEMAS

# Limit the micro-batch size so that a large backlog is processed and committed incrementally.
BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class MicroBatchSource:
    """A stream with a batch-only transformation, ``rows_of``, that turns each micro-batch into a job's input.

    ``settings`` are applied to the Spark session while the stream is being read.
    """

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    settings: Mapping[str, str] = field(default_factory=dict)


Stream = DataFrame | MicroBatchSource


def as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def batch_limit_options(batch_bytes: int | None) -> dict[str, int]:
    """Return file source options that limit micro-batch size. A batch always reads whole files, and at least one."""
    return {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, directory or glob, starting with the oldest file and picking up new files as they land.

    Without ``batch_bytes``, each batch reads all available files, which jobs that rely on arrival order require.
    """
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**batch_limit_options(batch_bytes))
        .parquet(path)
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_struct(schema)
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


def create_single_row_df(spark: SparkSession, **columns) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in columns.items()]
    )


@dataclass(frozen=True)
class Tables:
    """Reader for a directory that holds each input table as a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.location(name), TABLE_SCHEMAS[name])

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the table as a stream, with no guarantee of row order."""
        return stream_parquet(
            self.spark, self.location(name), TABLE_SCHEMAS[name], batch_bytes
        )

    def readings(self) -> DataFrame:
        return self.read("readings")

    def records(self) -> DataFrame:
        return self.read("stream_records")

    def thresholds(self) -> DataFrame:
        return self.read("static_threshold_data")

    def changes(self) -> DataFrame:
        return self.read("threshold_changes")
