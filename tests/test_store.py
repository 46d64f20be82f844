"""Tests that store commits are atomic and upsert conflicts are resolved by the rank columns."""

from __future__ import annotations

from datetime import date, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from paceline.filesystem import HadoopPath
from paceline.operators.skew import MAX_SKEWED_KEYS, KeyCounts
from paceline.session import (
    materialise,
    scratch_scope,
    shared_folder,
    temporary_settings,
)
from paceline.sinks.keyed import KeyedTable
from paceline.sinks.outbox import MILESTONE_OUTBOX, record_rows_written
from paceline.sinks.store import Store
from paceline.sources.stores import stream_committed_batches
from paceline.streaming.job import StreamJob
from tests.building import START_TIME, frame, rows_of
from tests.comparing import get_physical_plan
from tests.streams import crash_at_next_commit


def numbers(spark, *values: int):
    return frame(spark, [(value,) for value in values], "n bigint")


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.seed("a", numbers(spark, 1))
    with pytest.raises(Exception, match="disk full"), store.next_batch() as output:
        output.append("a", numbers(spark, 2))
        output.counters["position"] = 2
        output.append(
            "b",
            numbers(spark, 3).select(raise_error("disk full").cast("long").alias("n")),
        )
    assert rows_of(store.read("a")) == [(1,)]
    assert (store.tables(), store.counters(), store.last_batch()) == (["a"], {}, 1)


@pytest.mark.parametrize("same_run", [True, False])
def test_retry_overwrites_uncommitted_batch_without_duplicates(
    spark, store, monkeypatch, same_run
):
    store.seed("a", numbers(spark, 1))
    crash_at_next_commit(monkeypatch, after_it=False)
    with pytest.raises(OSError), store.next_batch() as output:
        output.append("a", numbers(spark, 2))
        output.replace("b", numbers(spark, 9))
    retry_store = store if same_run else Store(spark, store.root.path)
    with retry_store.next_batch() as output:
        output.append("a", numbers(spark, 2, 3))
    assert rows_of(spark.read.parquet(f"{store.root.path}/a"), "batch", "n") == [
        (1, 1),
        (2, 2),
        (2, 3),
    ]
    assert retry_store.tables() == ["a"] and len(retry_store.leftovers()) == (
        0 if same_run else 2
    )


def test_reads_have_snapshot_isolation(spark, store):
    store.seed("a", numbers(spark, 1))
    snapshot_df = store.read("a")
    with store.next_batch() as output:
        output.replace("a", numbers(spark, 2))
        assert rows_of(store.read("a")) == [(1,)]
    assert (rows_of(snapshot_df), rows_of(store.read("a"))) == ([(1,)], [(2,)])


def test_slower_concurrent_writer_fails(spark, store):
    with pytest.raises(FileExistsError), store.next_batch() as slow_writer:
        slow_writer.append("a", numbers(spark, 1))
        Store(spark, store.root.path).seed("a", numbers(spark, 2))
    assert rows_of(store.read("a")) == [(2,)]


def test_preempted_writer_fails_instead_of_silently_losing_rows(spark, store):
    with pytest.raises(FileExistsError), store.next_batch() as first_writer:
        first_writer.append("a", numbers(spark, 1))
        with Store(spark, store.root.path).next_batch():
            pass
    assert store.last_batch() == 0


def test_new_reader_finds_latest_commit(spark, store):
    for count in range(1, 12):
        with store.next_batch() as output:
            output.counters["count"] = count
        assert Store(spark, store.root.path).counters() == {"count": count}


def test_upserts_resolve_by_rank_and_survive_compaction(spark, store):
    schema = "id bigint, ts timestamp_ntz, version bigint, text string"
    table = KeyedTable(
        "items", schema, key=("id", "ts"), rank=("version",), day_from="ts"
    )
    next_day = START_TIME + timedelta(days=1)
    for rows in (
        [
            (1, START_TIME, 5, "newest"),
            (2, START_TIME, None, "seeded"),
            (1, next_day, 1, "alone"),
        ],
        [(1, START_TIME, 4, "late"), (2, START_TIME, 1, "first")],
        [(2, START_TIME, 1, "corrected")],
    ):
        with store.next_batch() as output:
            table.upsert(output, frame(spark, rows, schema))
    expected = [
        (1, date(2025, 6, 2), "newest"),
        (1, date(2025, 6, 3), "alone"),
        (2, date(2025, 6, 2), "corrected"),
    ]
    assert rows_of(table.read(store), "id", "day", "text") == expected
    table.compact(store)
    assert rows_of(store.read("items"), "id", "day", "text") == expected
    assert get_physical_plan(table.read(store)).count("Exchange") == 1
    assert (
        "(day#"
        in get_physical_plan(table.read(store).filter("day = '2025-06-03'")).partition(
            "PartitionFilters"
        )[2]
    )


def test_long_running_job_keeps_state_directory_count_bounded(spark, inbox, tmp_path):
    table = KeyedTable("state", "id bigint, n bigint", key=("id",), rank=("n",))
    job = StreamJob(
        Store(spark, str(tmp_path / "store")),
        str(tmp_path / "checkpoint"),
        compact_every=4,
    )

    def process_batch(batch_df, output) -> None:
        table.upsert(output, batch_df.withColumn("id", col("n") % 2))
        output.replace(
            "sum",
            output.store.read("sum", "n bigint")
            .union(batch_df)
            .agg(F.sum("n").alias("n")),
        )

    for value in range(18):
        inbox.land(numbers(spark, value))
    job.run(
        spark.readStream.schema("n bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(inbox.folder),
        process_batch,
        [table],
    )
    assert (rows_of(table.read(job.store)), rows_of(job.store.read("sum"))) == (
        [(0, 16), (1, 17)],
        [(153,)],
    )
    assert [
        len(job.store.root.matches(f"{name}/*/batch=*")) for name in ("state", "sum")
    ] == [5 + 3, 2]


def test_stream_reads_committed_batches_exactly_once_despite_rewrites(
    spark, store, job, monkeypatch
):
    def write_batch(*values: int) -> None:
        with Store(spark, store.root.path).next_batch() as output:
            output.append("log", numbers(spark, *values))

    def consume_batches() -> list[int]:
        job.run(
            stream_committed_batches(store, "log", "n bigint", one_at_a_time=True),
            lambda df, output: output.append("seen", df),
        )
        return [value for (value,) in rows_of(job.store.read("seen"))]

    write_batch(1)
    crash_at_next_commit(monkeypatch, after_it=False)
    with pytest.raises(OSError):
        write_batch(2)
    assert consume_batches() == [1]
    write_batch(2, 3)
    store.compact("log")
    write_batch(4)
    assert consume_batches() == [1, 2, 3, 4]
    assert rows_of(store.read_batches("log", numbers=range(2, 5))) == [
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_compacted_files_contain_sorted_key_ranges(spark, store):
    table = KeyedTable("state", "id bigint, version bigint", ("id",), ("version",))
    for version in (1, 2):
        with store.next_batch() as output:
            table.upsert(
                output,
                spark.range(5000)
                .repartition(4)
                .selectExpr("id", f"{version}L AS version"),
            )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.compact(store)
    paths = [path.removeprefix("file://") for path in store.read("state").inputFiles()]
    ids_per_file = sorted(
        pq.ParquetFile(path).read(["id"])["id"].to_pylist() for path in paths
    )
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == list(range(5000))


@pytest.mark.parametrize("size", [0, 1, MAX_SKEWED_KEYS, MAX_SKEWED_KEYS + 1])
def test_read_filters_to_batch_keys_and_pushes_down_small_key_sets(spark, store, size):
    table = KeyedTable("state", "id bigint", ("id",), ())
    with store.next_batch() as output:
        table.upsert(output, spark.range(3000))
    batch_df = spark.range(0, 2 * size, 2).union(frame(spark, [(None,)], "id bigint"))
    actual_df = table.read(store, only=KeyCounts.of(batch_df, "id").narrow)
    assert rows_of(actual_df) == [(key,) for key in range(0, 2 * size, 2)]
    assert ("LeftSemi" in get_physical_plan(actual_df)) == (size > MAX_SKEWED_KEYS)
    assert ("PushedFilters: [In(id" in get_physical_plan(actual_df)) == (
        size == MAX_SKEWED_KEYS
    )


@pytest.mark.parametrize("size", [0, 3, MAX_SKEWED_KEYS + 1, 60 * MAX_SKEWED_KEYS])
def test_observed_key_counts_cover_all_keys_and_detect_skew(spark, at_scale, size):
    df = spark.range(size).union(spark.range(9000).selectExpr("if(id < 5, NULL, -1L)"))
    observation = Observation()
    df.observe(observation, *KeyCounts.figures(col("id"))).write.format("noop").mode(
        "append"
    ).save()
    counts = KeyCounts.observed(df, "id", observation.get)
    assert (
        list(counts.heavy()) == [-1]
        and counts.narrow(spark.range(-9, 100_000)).count() == size + 1
    )


def test_store_removes_only_own_editions_and_retains_previous_for_readers(spark, store):
    Store(spark, store.root.path).seed("a", numbers(spark, 1))
    for value in (2, 3, 4):
        with store.next_batch() as output:
            output.replace("a", numbers(spark, value))
    assert (store.root / "a").children() == ["edition=1", "edition=3", "edition=4"]
    store.remove_replaced(["a"])
    assert store.leftovers() == [f"{store.root.path}/a/edition=1"]


def test_milestone_is_emitted_once_by_batch_that_reaches_it(store):
    outbox_snapshots = []
    for row_count in (99, 1, 0, 250, 49):
        with store.next_batch() as output:
            record_rows_written(output, row_count)
        outbox_snapshots.append(
            [
                row[0]
                for row in rows_of(store.read(MILESTONE_OUTBOX, "milestone bigint"))
            ]
        )
    assert outbox_snapshots == [[], [100], [100], [100, 200, 300], [100, 200, 300]]


def test_intermediate_results_stay_in_shared_folder_until_scope_exits(spark):
    with scratch_scope(spark):
        path = materialise(numbers(spark, 1)).inputFiles()[0]
        assert shared_folder(spark) in path and HadoopPath(spark, path).exists()
    assert not HadoopPath(spark, path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master=master)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
