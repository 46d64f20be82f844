"""Helpers for joining results back to documents that may have extra columns and null or duplicate ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# The join key covers both id and text, so it is safe to use with null and duplicate ids.
KEY_COLUMNS = ["id_hash", "text_hash"]


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def keyed(documents: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS`` and ``row``, a struct of the input columns that avoids clashes with operator columns."""
    return documents.select(
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )


def unpack_documents(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``results``, overwriting any columns of the same name."""
    results = results or {}
    overrides = {name.lower(): column for name, column in results.items()}
    original_cols = df.schema["row"].dataType.names
    new_cols = [
        name
        for name in results
        if name.lower() not in {field.lower() for field in original_cols}
    ]
    return df.select(
        *[
            overrides.get(name.lower(), col("row")[name]).alias(name)
            for name in [*original_cols, *new_cols]
        ]
    )


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``documents`` as a column, evaluating the struct only once."""
    df = documents.select(struct("*").alias("row"), struct_col.alias("result"))
    return unpack_documents(
        df, {name: col("result")[name] for name in df.schema["result"].dataType.names}
    )
