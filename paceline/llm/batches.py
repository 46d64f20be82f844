"""Helpers for running NumPy code on text columns inside Spark tasks, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from paceline.llm.rows import to_utf8_bytes

T = TypeVar("T")

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_BYTES = "4m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _DEFAULT_ARROW_BATCH_BYTES)


def chunk_by_size(
    items: Iterable[T], size_func: Callable[[T], int] = len, limit: int = CHUNK_BYTES
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each chunk as soon as its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item) + 1
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def decode_texts(encoded_texts: pa.Array) -> Iterator[str]:
    """Decode a binary column as UTF-8. Nulls become empty strings and invalid bytes the replacement character."""
    return ((value.as_py() or b"").decode(errors="replace") for value in encoded_texts)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[str]]:
    """Iterate over the decoded texts of a partition's ``body`` column in size-bounded chunks."""
    return chunk_by_size(
        text for batch in batches for text in decode_texts(batch["body"])
    )


def per_text(
    text_col: Column | str, func: Callable[[list[str]], Sequence], return_type: str
) -> Column:
    """Apply ``func`` to chunks of ``text_col`` in an Arrow UDF. It must return one ``return_type`` value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def map_texts(encoded_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for chunk in chunk_by_size(decode_texts(encoded_texts))
                for value in func(chunk)
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return map_texts.asNondeterministic()(to_utf8_bytes(text_col))


def sum_partition_vectors(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Compute a vector of length ``size`` for each partition with ``func`` and return the element-wise sum.

    The aggregation runs in Spark, so the driver collects at most ``size`` values regardless of the partition count.
    """

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = func(batches)
        nonzero_indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {
                "cell": nonzero_indices,
                "value": vector[nonzero_indices].astype(np.float64),
            }
        )

    sums_df = (
        df.mapInArrow(emit_nonzero_entries, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    table, total = sums_df.toArrow(), np.zeros(size)
    total[table["cell"].to_numpy()] = table["value"].to_numpy()
    return total
