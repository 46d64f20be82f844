"""Validation checks to run on landed files before they are published or loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    count,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from paceline.functions import csv
from paceline.operators.skew import lookup_join, repartition_if_small
from paceline.operators.uploads import data_lines, missing_headers, split_uploads
from paceline.schemas import TELEMETRY_HEADERS
from paceline.session import materialise
from paceline.sources.tables import Tables


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Compare each telemetry file's header with the expected columns, and count its malformed and blank rows."""
    header = col("header")

    def count_matching(array_col: str, predicate):
        return size(F.filter(array_col, predicate)).cast("long")

    files = split_uploads(uploads).withColumn("lines", data_lines())
    files = files.withColumn(
        "widths", transform("lines", lambda line: size(csv.cells_of(line)))
    )
    return files.select(
        "upload_id",
        "has_mark",
        array_join(missing_headers(TELEMETRY_HEADERS), "|").alias("missing_headers"),
        count_matching("header", lambda name: ~name.isin(*TELEMETRY_HEADERS)).alias(
            "extra_columns"
        ),
        size("lines").cast("long").alias("data_rows"),
        count_matching("widths", lambda field_count: field_count < size(header)).alias(
            "short_rows"
        ),
        count_matching("widths", lambda field_count: field_count > size(header)).alias(
            "long_rows"
        ),
        count_matching("lines", lambda line: ~csv.has_value(line, header)).alias(
            "blank_rows"
        ),
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads that duplicate an earlier upload from the same ``source``, ignoring line endings.

    Each file is hashed with SHA-256 map-side, so the comparison shuffles digests rather than file contents.
    """
    lines = col("lines")
    files = repartition_if_small(uploads, "upload_id").withColumn(
        "lines", array_remove(csv.lines_of(col("csv_text")), "")
    )
    digests = materialise(
        files.select(
            "source",
            "upload_id",
            "uploaded_at",
            "object_key",
            sha2(concat_ws("\n", "source", lines), 256).alias("digest"),
            (size(lines) - 1).cast("long").alias("repeated_rows"),
        )
    ).filter(col("repeated_rows") > 0)
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct("uploaded_at", "upload_id", "object_key")).alias("original"),
            count("*").alias("sent"),
        )
        .filter(col("sent") > 1)
    )
    return (
        lookup_join(digests, originals, "digest")
        .filter(col("upload_id") != col("original.upload_id"))
        .select(
            "source",
            "upload_id",
            col("original.upload_id").alias("original_upload_id"),
            (col("object_key") == col("original.object_key")).alias("same_object_key"),
            "repeated_rows",
        )
    )


def validate_telemetry_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landed telemetry files for header drift and malformed rows."""
    return inspect_uploads(Tables(spark, data_dir).read("telemetry_uploads"))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-uploaded telemetry and registry files that would create duplicate rows if loaded."""
    telemetry, registry = (
        Tables(spark, data_dir)
        .read(f"{source}_uploads")
        .withColumn("source", lit(source))
        for source in ("telemetry", "registry")
    )
    return find_duplicate_uploads(telemetry.unionByName(registry))
