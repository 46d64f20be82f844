"""Store the record stream as a table with an inferred nested schema, so new fields need no code changes.

A single aggregation merges the schemas of all parseable payloads. A field that is always an object becomes a struct.
Any other field is a leaf: an array, boolean or integer if it always has that type, a double if it is always numeric,
and otherwise a string. String columns store JSON strings unchanged, and other values as compact JSON with their
original number formatting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    posexplode,
    schema_of_variant_agg,
    struct,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from paceline.functions import json
from paceline.operators.envelopes import flatten
from paceline.operators.projection import with_columns_evaluated_once
from paceline.session import materialise_and_clean_up, temporary_settings
from paceline.sinks.store import Store
from paceline.sources.tables import Tables

RECORD_TABLE = "record_table"

# JSON keys are case-sensitive. Reading a table whose field names differ only in case also needs the first setting.
CASE_SENSITIVE_JSON_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_OBJECT_OR_QUOTED_NAME_PATTERN = re.compile(r"(`(?:[^`]|``)*`)|\bOBJECT<")


def _to_storage_type(data_type: DataType) -> DataType:
    """Map an inferred type to its storage type. Structs with no leaves are dropped, as Parquet forbids empty groups."""
    if isinstance(data_type, StructType):
        fields = [
            StructField(field.name, _to_storage_type(field.dataType))
            for field in data_type
        ]
        return StructType([field for field in fields if field.dataType != StructType()])
    if isinstance(data_type, ArrayType):
        is_primitive = isinstance(
            data_type.elementType, BooleanType | NumericType | StringType
        )
        return ArrayType(
            _to_storage_type(data_type.elementType) if is_primitive else VariantType()
        )
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, BooleanType | LongType) else StringType()


def infer_schema(records: DataFrame) -> StructType:
    """Infer the merged schema of all parseable payloads. The result does not depend on record order."""
    with temporary_settings(records.sparkSession, CASE_SENSITIVE_JSON_CONF):
        readable_records = flatten(records).filter("readable")
        merged_ddl = readable_records.agg(
            schema_of_variant_agg(try_parse_json("payload"))
        ).first()[0]
    inferred_type = _to_storage_type(
        DataType.fromDDL(
            _OBJECT_OR_QUOTED_NAME_PATTERN.sub(
                lambda match: match[1] or "STRUCT<", merged_ddl
            )
        )
    )
    return inferred_type if isinstance(inferred_type, StructType) else StructType()


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def _cast_to_type(value: Column, data_type: DataType, marker: str) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_to_type(value[field.name], field.dataType, marker).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    text = json.unquote_numbers(value, marker)
    return (
        from_json(text, data_type)
        if isinstance(data_type, ArrayType)
        else text.cast(data_type)
    )


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each payload into a ``fields`` struct using ``schema``. Malformed payloads go to ``unreadable_payload``."""
    df = flatten(records)
    is_readable = col("readable")
    payload = col("payload")
    marker = json.generate_marker()
    columns = [
        *records.drop("payload").columns,
        when(~is_readable, payload).alias("unreadable_payload"),
    ]
    if not schema:
        return df.select(*columns)
    options = {"columnNameOfCorruptRecord": marker}
    raw_fields = when(
        is_readable,
        from_json(
            json.quote_numbers(payload, marker), _with_string_leaves(schema), options
        ),
    )
    return with_columns_evaluated_once(df, _texts=raw_fields).select(
        *columns, _cast_to_type(col("_texts"), schema, marker).alias("fields")
    )


def write_record_table(records: DataFrame, store: Store) -> StructType:
    """Overwrite the store's record table with ``records`` and return the inferred payload schema."""
    schema = infer_schema(records)
    with temporary_settings(
        store.spark, CASE_SENSITIVE_JSON_CONF
    ), store.next_batch() as batch:
        batch.replace(RECORD_TABLE, parse_records(records, schema))
    return schema


def _iter_leaf_fields(
    value: Column, data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[str, str, Column]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            escaped_name = field.name.replace("\\", "\\\\").replace(".", "\\.")
            yield from _iter_leaf_fields(
                value[field.name], field.dataType, (*path, escaped_name)
            )
    elif isinstance(data_type, ArrayType):
        yield ".".join(path), "array", to_json(value)
    else:
        yield ".".join(path), data_type.simpleString(), value.cast("string")


def explode_leaf_values(table: DataFrame) -> DataFrame:
    """Explode a record table into one row per record and non-null leaf field, with types from the table's schema."""
    leaves = [(None, "unreadable", col("unreadable_payload"))]
    if "fields" in table.columns:
        leaves += _iter_leaf_fields(col("fields"), table.schema["fields"].dataType, ())
    paths, type_names, values = zip(*leaves)
    exploded = table.select(
        "sequence_number", posexplode(array(*values)).alias("leaf", "value")
    )
    path, type_name = (
        array(*map(lit, labels)).cast("array<string>")[col("leaf")]
        for labels in (paths, type_names)
    )
    leaf_values = exploded.select(
        "sequence_number", path.alias("path"), type_name.alias("column_type"), "value"
    )
    return leaf_values.dropna(subset="value")


def infer_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full record stream with an inferred nested schema, and return every leaf value in the stored table."""
    store = Store.fresh(spark, "infer_record_table")
    write_record_table(Tables(spark, data_dir).records(), store)
    with temporary_settings(spark, CASE_SENSITIVE_JSON_CONF):
        return materialise_and_clean_up(
            spark, lambda: explode_leaf_values(store.read(RECORD_TABLE))
        )
