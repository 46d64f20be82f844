"""Select the top row per key and assign values to buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when


def bucket_index(value: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Return ``offset`` plus the number of ascending ``boundaries`` below ``value``, using binary search."""
    if not boundaries:
        return lit(offset)
    middle = len(boundaries) // 2
    upper_index = bucket_index(value, boundaries[middle + 1 :], offset + middle + 1)
    return when(value > boundaries[middle], upper_index).otherwise(
        bucket_index(value, boundaries[:middle], offset)
    )


def get_top_row_per_key(
    df: DataFrame, key_columns: Sequence[str], rank_columns: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``rank_columns`` per key. Nulls rank lowest.

    This uses an aggregate instead of a window, so each task emits one candidate per key regardless of skew.
    """
    value_columns = [
        name
        for name in df.columns
        if name not in key_columns and name not in rank_columns
    ]
    top_df = df.groupBy(*key_columns).agg(
        F.max(struct(*rank_columns, *value_columns)).alias("_best")
    )
    return top_df.select(
        *[
            name if name in key_columns else col("_best")[name].alias(name)
            for name in df.columns
        ]
    )
