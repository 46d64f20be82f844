"""Tests for loading into a relational database, using an embedded database that needs no server."""

from __future__ import annotations

import sqlite3
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    spark_partition_id,
    when,
)
from paceline.operators.classify import classify_by_strictest_registration
from paceline.sinks import transactions
from paceline.sinks.keyed import ZONE_ITEMS
from paceline.sinks.transactions import (
    Connector,
    connector_from_settings,
    insert_by_unit,
)
from paceline.sources.database import Database, DeviceLookupTable
from paceline.sources.tables import stream_parquet
from paceline.streaming.consumer import consume, stream_zones_from_database
from tests.building import (
    frame,
    payload,
    readings,
    records,
    rows_of,
    thresholds,
    uploads,
)
from tests.comparing import assert_matches_sql, get_physical_plan

REGISTRY_HEADER = "Device ID,Cyclist,Threshold Speed\n"


@pytest.fixture
def database(spark) -> Database:
    return Database.from_settings(spark)


@pytest.fixture
def connector(spark) -> Connector:
    return connector_from_settings(spark)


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


def test_rows_staged_twice_by_task_retry_are_inserted_once(
    spark, database, monkeypatch
):
    original_append = Database.append
    pending_retries = [True]

    def append_with_one_retry(self, rows, table):
        original_append(self, rows, table)
        if not rows.isEmpty() and pending_retries and pending_retries.pop():
            original_append(self, rows, table)

    monkeypatch.setattr(Database, "append", append_with_one_retry)
    assert (
        database.append_all_or_nothing(
            thresholds(spark, [(1, "Ada", 30)] * 2), "riders"
        )
        == 2
    )
    assert rows_of(database.read(spark, "riders")) == [(1, "Ada", 30)] * 2


def test_consumer_reads_rows_inserted_between_batches(spark, database, inbox, job):
    for sequence_number, threshold in enumerate([40, 20], 1):
        database.append(thresholds(spark, [(1, "Ada", threshold)]), "riders")
        stream = inbox.land(
            records(
                spark, [payload(sequence_number, "1", "30")], first_id=sequence_number
            )
        )
        consume(stream, lambda: database.read(spark, "riders"), job)
    items_df = ZONE_ITEMS.read(job.store)
    assert rows_of(items_df, "sequence_number", "zone") == [
        (1, "Safe zone"),
        (2, "Red zone"),
    ]


def test_interrupted_load_resumes_without_duplicates(spark, connector):
    connector.execute("CREATE TABLE numbers (n BIGINT)")
    # Simulate a database error that is not treated as a data rejection.
    outage_trigger = "CREATE TEMP TRIGGER outage BEFORE INSERT ON numbers WHEN NEW.n = 7 BEGIN SELECT json('{'); END"
    df = spark.range(10).selectExpr("id DIV 2 AS unit", "id AS n")
    with pytest.raises(Exception, match="malformed JSON"):
        insert_by_unit(
            df,
            replace(connector, setup=[outage_trigger]),
            "numbers",
            "unit",
            "first load",
        )
    assert connector.execute("SELECT n FROM numbers ORDER BY n") == [
        (n,) for n in range(6)
    ]
    assert insert_by_unit(df, connector, "numbers", "unit", "first load").isEmpty()
    assert connector.execute("SELECT n FROM numbers ORDER BY n") == [
        (n,) for n in range(10)
    ]


@pytest.fixture
def passes(monkeypatch) -> list[list[int]]:
    """Record the row count of each non-empty partition for every database write pass."""
    partition_sizes = []

    def record_partition_sizes(partitioner, *args):
        partitioned_df = partitioner(*args)
        partition_sizes.append(
            [
                count
                for _, count in partitioned_df.groupBy(spark_partition_id())
                .count()
                .collect()
            ]
        )
        return partitioned_df

    for name in ("_in_ranges", "_by_remainder"):
        monkeypatch.setattr(
            transactions,
            name,
            partial(record_partition_sizes, getattr(transactions, name)),
        )
    return partition_sizes


def test_units_with_lock_conflicts_are_retried_not_rejected(
    spark, connector, monkeypatch
):
    connector.execute("CREATE TABLE numbers (n BIGINT CHECK (n % 100 <> 1))")
    no_wait_connector = replace(
        connector, setup=[*connector.setup, "PRAGMA busy_timeout = 0"], connections=4
    )
    lock_holder = sqlite3.connect(connector.target)
    partitioner = transactions._in_ranges
    connection_counts = []

    def lock_during_first_pass(rows, connections, *args):
        lock_holder.rollback()
        if not connection_counts:
            lock_holder.execute("BEGIN IMMEDIATE")
        connection_counts.append(connections)
        return partitioner(rows, connections, *args)

    monkeypatch.setattr(transactions, "_in_ranges", lock_during_first_pass)
    rejected_df = insert_by_unit(
        spark.range(1600).selectExpr("id DIV 2 AS unit", "id AS n"),
        no_wait_connector,
        "numbers",
        "unit",
    )
    lock_holder.close()
    assert connection_counts[:2] == [4, 2]
    assert rows_of(rejected_df) == [
        (unit, "CHECK constraint failed: n % 100 <> 1") for unit in range(0, 800, 50)
    ]
    assert connector.execute("SELECT n FROM numbers ORDER BY n") == [
        (n,) for n in range(1600) if n % 100 > 1
    ]


def test_load_fails_if_lock_is_never_released(spark, connector, passes):
    connector.execute("CREATE TABLE numbers (n BIGINT)")
    df = spark.range(4).selectExpr("id AS unit", "id AS n")
    insert_by_unit(df.filter("unit = 0"), connector, "numbers", "unit")
    with connector.connect() as (_, lock_holder), pytest.raises(
        Exception, match="database is locked"
    ):
        lock_holder.execute("BEGIN IMMEDIATE")
        insert_by_unit(
            df,
            replace(connector, setup=["PRAGMA busy_timeout = 0"], connections=2),
            "numbers",
            "unit",
        )
    assert passes == [[1], [4], [4]] and connector.execute("SELECT n FROM numbers") == [
        (0,)
    ]


def test_large_unit_is_fully_rejected_if_one_chunk_fails_staging(
    spark, connector, at_scale, monkeypatch
):
    original_execute = Connector.execute

    def execute_with_strict_staging(self, statement: str, *parameters):
        """Create staging tables as STRICT, since SQLite, unlike other databases, does not enforce types by default."""
        prefix, as_select, _ = statement.partition(" AS SELECT ")
        return original_execute(
            self,
            f"{prefix} (staged_unit INT, n INT) STRICT" if as_select else statement,
            *parameters,
        )

    monkeypatch.setattr(Connector, "execute", execute_with_strict_staging)
    connector.execute("CREATE TABLE numbers (n INT) STRICT")
    df = spark.range(900).selectExpr(
        "7 * (id DIV 300) AS unit", "if(id = 450, 'many', string(id)) AS n"
    )
    [(unit, reason)] = rows_of(insert_by_unit(df, connector, "numbers", "unit"))
    assert unit == 7 and "cannot store TEXT" in reason
    assert connector.execute("SELECT n FROM numbers ORDER BY n") == [
        (n,) for n in range(900) if n // 300 != 1
    ]


def test_small_batch_pushes_down_device_filter(spark, database, inbox, job):
    # The view raises a divide-by-zero error if any device outside the batch is fetched.
    database.append(
        spark.range(3000).selectExpr("id AS n", "int(id IN (5, 2500)) AS wanted"),
        "numbers",
    )
    with database._connect(spark) as connection:
        columns = """"n" AS "device_id", 'Ada' AS "cyclist", 30 / "wanted" AS "threshold_speed\""""
        connection.commit(f"CREATE VIEW riders AS SELECT {columns} FROM numbers")
    rider_lookup = DeviceLookupTable(spark, database, "riders")
    with pytest.raises(Exception, match="divide by zero"):
        rider_lookup()
    consume(
        inbox.land(
            records(
                spark, [payload(0, "5", "31"), payload(0, "2500.0", "9"), "{broken"]
            )
        ),
        rider_lookup,
        job,
    )
    assert rows_of(ZONE_ITEMS.read(job.store), "device_id", "zone") == [
        (5, "Red zone"),
        (2500, "Safe zone"),
    ]


@pytest.mark.parametrize("keys", [0, 1200, 1400])
def test_read_keys_with_in_list_and_range_predicates(
    spark, database, monkeypatch, keys
):
    monkeypatch.setattr("paceline.sources.database._MAX_LISTED_KEYS", 1300)
    database.append(spark.range(3000).toDF("device_id"), "riders")
    keys_df = spark.range(0, 2 * keys, 2).toDF("device_id")
    assert rows_of(database.read_keys("riders", keys_df)) == rows_of(keys_df)


def test_range_predicates_skip_gaps_between_outlier_keys(spark, database, monkeypatch):
    monkeypatch.setattr("paceline.sources.database._MAX_LISTED_KEYS", 100)
    monkeypatch.setattr("paceline.sources.database._MAX_RANGES", 20)
    database.append(spark.range(-100, 20_000).toDF("device_id"), "riders")
    registered = {-7, 1000, *range(5000, 6000, 2), *range(19_000, 19_300)}
    keys_df = frame(
        spark,
        [(key,) for key in (*registered, None, -(2**63), 2**63 - 1)],
        "device_id bigint",
    )
    fetched = [key for (key,) in rows_of(database.read_keys("riders", keys_df))]
    assert len(fetched) == len(set(fetched)) and registered <= set(
        fetched
    ) <= registered | set(range(5000, 6000))


def test_small_database_table_is_broadcast(spark, database):
    database.append(thresholds(spark, [(1, "Ada", 30)]), "riders")
    registry_df = database.snapshot(spark, "riders", "device_id")
    classified_df = classify_by_strictest_registration(
        readings(spark, [(1, 0, 31, 0, 0)]), registry_df
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        classified_df
    ) and "_salt" not in get_physical_plan(classified_df)


def test_consumer_propagates_extra_registry_columns_and_respects_batch_size(
    spark, database, inbox, job
):
    registry_df = thresholds(spark, [(1, "Ada", 40), (1, "Ada", 20)])
    extra_columns = {"club": concat(lit("Club "), "threshold_speed"), "zone": lit(3)}
    database.append(registry_df.withColumns(extra_columns), "riders")
    for sequence_number in (1, 2, 3):
        schema = inbox.land(
            records(
                spark, [payload(sequence_number, "1", "30")], first_id=sequence_number
            )
        ).schema
    registry_reads = []
    stream = stream_parquet(spark, inbox.folder, schema, batch_bytes=1)
    consume(
        stream,
        lambda: registry_reads.append(1)
        or database.snapshot(spark, "riders", "device_id"),
        job,
    )
    items = rows_of(ZONE_ITEMS.read(job.store), "club", "registry_zone", "zone")
    assert items == [("Club 20", 3, "Red zone")] * 3 and len(registry_reads) == 3


def test_batch_size_limit_does_not_change_results(spark, awkward_dir):
    result_df = stream_zones_from_database(spark, awkward_dir, batch_bytes=20_000)
    assert_matches_sql(
        result_df, "stream_zones_from_database", awkward_dir, allow_empty=False
    )
