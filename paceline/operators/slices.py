"""Range-partition sorted data into balanced slices that tasks can process independently.

Spark's range partitioner is similar, but its boundaries differ between plans and its partitions cannot overlap.
Here the boundaries are sampled once and then fixed in the plan, and adjacent slices overlap by a few rows so that
window functions can read across every boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when

from paceline.operators.skew import get_rows_per_task
from paceline.session import get_shuffle_partitions

# Slices are hash-partitioned, so many are needed to fill all partitions evenly.
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 64

# All tied rows at a boundary are replicated, so this fraction of the sample must be distinct on the chosen columns.
_DISTINCT_FRACTION = 0.9

_BOUNDARY_INDEX = "_marks_passed"


def _with_boundary_index(
    df: DataFrame, value: Column, boundaries: np.ndarray, output_column: str
) -> DataFrame:
    """Add the number of ascending ``boundaries`` that are at or below ``value``, using binary search."""
    if not len(boundaries):
        return df.withColumn(output_column, lit(0).cast("long"))
    bucketizer = Bucketizer(
        splits=[-np.inf, *boundaries.tolist(), np.inf],
        inputCol="_value",
        outputCol="_bucket",
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", value))
    return bucketed_df.withColumn(output_column, col("_bucket").cast("long")).drop(
        "_value", "_bucket"
    )


def _primary_slice_id() -> Column:
    return expr(f"({_BOUNDARY_INDEX} + 1) DIV 3")


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for a numeric ``sort_key``.

    Each boundary has three ``marks``: the start of the overlap, the split point, and the end of the overlap.
    ``most_copies`` estimates the maximum number of rows that tie on the full sort key.
    """

    sort_key: Sequence[Column]
    marks: np.ndarray
    most_copies: float

    def assign(self, df: DataFrame, slice_column: str) -> DataFrame:
        """Add each row's slice ID."""
        return (
            self._with_marks_passed(df)
            .withColumn(slice_column, _primary_slice_id())
            .drop(_BOUNDARY_INDEX)
        )

    def assign_with_overlap(
        self, df: DataFrame, slice_column: str, overlap_column: str
    ) -> DataFrame:
        """Add slice IDs and replicate rows near a boundary into the adjacent slice, flagged by ``overlap_column``."""
        left_slice_id = expr(f"{_BOUNDARY_INDEX} DIV 3")
        slice_ids = when(col(_BOUNDARY_INDEX) % 3 == 0, array(left_slice_id)).otherwise(
            array(left_slice_id, left_slice_id + 1)
        )
        df = self._with_marks_passed(df).withColumn(slice_column, explode(slice_ids))
        return df.withColumn(
            overlap_column, col(slice_column) != _primary_slice_id()
        ).drop(_BOUNDARY_INDEX)

    def _with_marks_passed(self, df: DataFrame) -> DataFrame:
        """Add the number of ``marks`` at or below each row's sort key.

        A composite key is first encoded as one mixed-radix number whose digits are the columns' ranks among the marks.
        """
        if len(self.sort_key) == 1:
            return _with_boundary_index(
                df, self.sort_key[0], self.marks[:, 0], _BOUNDARY_INDEX
            )
        df = df.withColumn("_code", lit(0).cast("long"))
        encoded_marks = np.zeros(len(self.marks))
        for column, values in zip(self.sort_key, self.marks.T):
            # Include the next float after each value so that an exact match gets its own rank.
            splits = np.union1d(values, np.nextafter(values, np.inf))
            df = _with_boundary_index(df, column, splits, "_digit")
            df = df.withColumn(
                "_code", col("_code") * (len(splits) + 1) + col("_digit")
            )
            encoded_marks = encoded_marks * (len(splits) + 1) + np.searchsorted(
                splits, values, side="right"
            )
        return _with_boundary_index(
            df, col("_code"), encoded_marks, _BOUNDARY_INDEX
        ).drop("_code", "_digit")


def sample_slice_boundaries(
    df: DataFrame, sort_key: Sequence[Column], row_count: int, overlap: int = 1
) -> SliceBoundaries:
    """Sample boundaries for about ``row_count`` rows, with at least ``overlap`` distinct rows shared on each side.

    The marks are sampled rows spaced ``overlap`` samples apart, which guarantees enough rows between them. The sample
    is capped at about a million rows regardless of input size. Trailing ``sort_key`` columns are only used
    if the leading columns leave many ties.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        row_count // get_rows_per_task(df.sparkSession),
    )
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, _MAX_SLICES)
    sample_size = min(row_count, num_slices * _SAMPLES_PER_SLICE)
    fraction = sample_size / row_count if row_count else 1.0
    sort_key = [
        column.cast("double").alias(f"key_{index}")
        for index, column in enumerate(sort_key)
    ]
    arrow_table = df.sample(fraction, seed=0).select(*sort_key).toArrow()
    sample = np.column_stack([column.to_numpy() for column in arrow_table.columns])

    min_spacing = 2 * overlap + 1
    stride = max(len(sample) // num_slices, min_spacing)
    for prefix_length in range(1, len(sort_key) + 1):
        distinct_keys, key_counts = np.unique(
            sample[:, :prefix_length], axis=0, return_counts=True
        )
        if key_counts.max(initial=0) <= stride and len(
            distinct_keys
        ) >= _DISTINCT_FRACTION * len(sample):
            break
    quantile_indices = np.searchsorted(
        np.cumsum(key_counts), np.arange(stride, len(sample), stride), side="right"
    )
    split_indices = np.unique(quantile_indices // min_spacing * min_spacing)
    split_indices = split_indices[
        (split_indices >= overlap) & (split_indices < len(distinct_keys) - overlap)
    ]
    marks = distinct_keys[
        (split_indices[:, np.newaxis] + [-overlap, 0, overlap]).ravel()
    ]
    return SliceBoundaries(
        sort_key[:prefix_length],
        marks,
        most_copies=(key_counts.max(initial=1) - 1) / fraction,
    )
