"""Compare each query with its reference SQL on typical data, edge cases (using large-input plans) and empty tables."""

from __future__ import annotations

import pytest

from paceline.catalog import QUERIES
from paceline.expected import has_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_when_sliced_and_salted(
    spark, awkward_dir, at_scale, name
):
    result = QUERIES[name](spark, awkward_dir)
    assert_matches_sql(result, name, awkward_dir, allow_empty=False)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if has_sql(name):
        assert_matches_sql(result, name, empty_dir)
    else:
        assert result.isEmpty()
