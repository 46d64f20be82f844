"""Tests for the default database on a cluster: a file in the shared folder. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from paceline.filesystem import HadoopPath
from paceline.sources.database import Database
from paceline.streaming.consumer import stream_zones_from_database
from tests.building import frame, rows_of, thresholds
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def on_a_cluster(monkeypatch, tmp_path) -> None:
    monkeypatch.setattr("paceline.sources.database.is_local", lambda _: False)
    monkeypatch.setattr(
        "paceline.session.shared_folder", lambda _: (tmp_path / "shared").as_uri()
    )


@pytest.fixture
def database(spark) -> Database:
    return Database.from_settings(spark, temporary=True)


def test_consumer_reads_thresholds_from_shared_folder(spark, awkward_dir, tmp_path):
    result_df = stream_zones_from_database(spark, awkward_dir)
    assert_matches_sql(
        result_df, "stream_zones_from_database", awkward_dir, allow_empty=False
    )
    assert list(tmp_path.glob("shared/database-*/rows.db"))


def test_persistent_database_or_unmounted_folder_requires_settings(spark, monkeypatch):
    with pytest.raises(ValueError, match="all executors can reach"):
        Database.from_settings(spark)
    monkeypatch.setattr(HadoopPath, "is_mounted", lambda _: False)
    with pytest.raises(ValueError, match="all executors can reach"):
        Database.from_settings(spark, temporary=True)


def test_round_trip_preserves_schema_and_values(spark, database):
    rows = [
        (2**63 - 1, "007", -(2**31), datetime(1, 1, 1)),
        (-(2**63), "", 0, datetime(2025, 3, 9, 2, 30, 0, 1)),
    ]
    source_df = frame(
        spark,
        [*rows, (None,) * 4],
        "Device bigint, order string, speed int, at timestamp_ntz",
    )
    assert database.append_all_or_nothing(source_df, "riders") == 3
    result_df = database.read(spark, "riders", split_by="device")
    assert (
        result_df.dtypes == source_df.dtypes
        and result_df.exceptAll(source_df).isEmpty()
        and result_df.count() == 3
    )
    with pytest.raises(TypeError, match="share"):
        database.append(source_df.withColumn("share", lit(0.5)), "shares")


def test_atomic_append_inserts_nothing_on_task_failure(spark, database):
    database.append_all_or_nothing(thresholds(spark, [(1, "Ada", 30)]), "riders")
    df = thresholds(
        spark, [(device, "New", 30) for device in range(2, 40)]
    ).repartition(4)
    failing_df = df.withColumn(
        "cyclist", when(col("device_id") == 39, raise_error("bad row")).otherwise("New")
    )
    with pytest.raises(Exception, match="bad row"):
        database.append_all_or_nothing(failing_df, "riders")
    assert rows_of(database.read(spark, "riders")) == [(1, "Ada", 30)]
    assert database.connector.execute("SELECT name FROM sqlite_master") == [("riders",)]


@pytest.mark.parametrize("keys", [0, 1200, 1400])
def test_read_keys_returns_current_rows_with_in_list_and_range_predicates(
    spark, database, monkeypatch, keys
):
    monkeypatch.setattr("paceline.sources.database._MAX_LISTED_KEYS", 1300)
    keys_df = spark.range(0, 2 * keys, 2).toDF("device_id")
    for start, end in ((0, 1000), (1000, 3000)):
        database.append(spark.range(start, end).toDF("device_id"), "riders")
        assert rows_of(database.read_keys("riders", keys_df)) == rows_of(
            keys_df.filter(col("device_id") < end)
        )
