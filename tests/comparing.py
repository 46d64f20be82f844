"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.expected import build_sql


def archive(data_dir: str) -> pd.DataFrame:
    """Load deduplicated readings sorted by device and time, for checks that cannot be expressed in SQL."""
    readings = pd.read_parquet(f"{data_dir}/readings.parquet").drop_duplicates()
    return readings.sort_values(["device_id", "ts", "reading_id"])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding errors do not change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(a: object, b: object) -> bool:
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, query_name: str, data_dir: str, allow_empty: bool = True
) -> None:
    expected = run_sql(build_sql(query_name), data_dir)
    assert allow_empty or expected.num_rows, "the input does not exercise this query"
    assert_tables_equal(actual.toArrow(), expected)
