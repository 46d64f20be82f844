"""Control when expensive expressions are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst's predicate pushdown inlines projected expressions into the filter, even into the body of a lambda,
    so a file would be split again for each of its lines. A generator acts as a barrier to this inlining.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )
