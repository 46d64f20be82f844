"""Test zone classification rules and batch job correctness and idempotency."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from paceline.operators.skew import SKEW_THRESHOLD_CONF
from paceline.plans.fleet.baseline import compute_speed_baselines
from paceline.plans.ingest.records import ACCEPTED, QUARANTINE, split_records
from paceline.plans.zones import daily, labelling, repair
from paceline.plans.zones.red_time import compute_red_time_per_rider
from paceline.schemas import MEASURES, THRESHOLD_CHANGES_SCHEMA
from paceline.session import temporary_settings
from paceline.sinks.keyed import ZONE_ITEMS, seed_items
from paceline.sinks.outbox import MILESTONE_OUTBOX
from tests.awkward_tables import write_tables
from tests.building import at, payload, readings, records, rows_of, thresholds, uploads
from tests.comparing import assert_matches_sql

TELEMETRY_HEADER = "Device ID,Speed (km/h),Power (watts),Elevation (m)\n"
REGISTRY_HEADER = "Device ID,Cyclist,Threshold Speed\n"


def test_backfill_assigns_expected_zones(spark, store):
    registry_df = thresholds(
        spark, [(1, "a", 30), (3, "c", None), (4, "d", -1), (6, "f", 10), (6, "g", 40)]
    )
    cases = [
        (payload(0, "1", "30", "110", "12"), [(30, 110, 12, "Safe zone")]),
        (payload(1, "1", "31", "150", "15"), [(31, 150, 15, "Red zone")]),
        (payload(2, "1", "30.9", "140", "14"), [(30, 140, 14, "Safe zone")]),
        (payload(3, "1", " 45 ", "", "-2"), [(45, 0, -2, "Red zone")]),
        (payload(4, "1", "1e2", None, "x"), [(0, 0, 0, "Safe zone")]),
        (payload(0, "3", "99", "80", "1"), [(99, 80, 1, "Safe zone")]),
        (payload(0, "4", None, "70", "1"), [(0, 70, 1, "Safe zone")]),
        (
            payload(0, "6", "20", "60", "1"),
            [(20, 60, 1, "Red zone"), (20, 60, 1, "Safe zone")],
        ),
        (payload("junk", "1", "50", "1", "1"), [(50, 1, 1, "Red zone")]),
        (payload(None, "1", "50", "1", "1"), []),
        (payload(0, "9", "50", "1", "1"), []),
        (payload(0, "", "50", "1", "1"), []),
    ]
    for _ in range(2):
        labelling.backfill(
            records(spark, [text for text, _ in cases]), registry_df, store
        )
    expected = [
        (sequence_number, *row)
        for sequence_number, (_, rows) in enumerate(cases, 1)
        for row in rows
    ]
    assert (
        rows_of(
            store.read(labelling.ZONE_HISTORY), "sequence_number", *MEASURES, "zone"
        )
        == expected
    )
    assert (
        len(store.root.matches(f"{labelling.ZONE_HISTORY}/edition=2/*/day=*")) == 2
    ), "one day, and null times"


def test_red_time_accrues_until_next_reading(spark):
    readings_df = readings(
        spark,
        [
            (1, seconds, speed, 0, 0)
            for seconds, speed in [(0, 30), (6, 31), (10, None), (15, 45)]
        ],
    )
    assert rows_of(
        compute_red_time_per_rider(readings_df, thresholds(spark, [(1, "a", 30)]))
    ) == [(1, "a", 30, 4, 2, 4_000_000)]


def test_every_record_is_either_accepted_or_rejected(tables, store):
    split_records(tables.records(), tables.thresholds(), store)
    accepted, rejected = (
        rows_of(store.read(table), "sequence_number")
        for table in (ACCEPTED, QUARANTINE)
    )
    assert sorted(accepted + rejected) == rows_of(tables.records(), "sequence_number")


def test_incremental_load_rewrites_only_affected_partitions_and_is_idempotent(
    tables, store
):
    def load_and_list_partitions(cutoff: datetime) -> list[str]:
        daily.load_increment(tables.readings(), tables.thresholds(), store, cutoff)
        return sorted(
            partition.path
            for partition in store.root.matches(f"{daily.DAILY_TOTALS.name}/*/*/day=*")
        )

    load_and_list_partitions(datetime(2025, 3, 9, 2, 3))
    second_paths = load_and_list_partitions(datetime(2025, 3, 11))
    third_paths = load_and_list_partitions(datetime(2025, 4, 1))
    assert (
        load_and_list_partitions(datetime(2025, 4, 1))
        == load_and_list_partitions(datetime(2025, 3, 11))
        == third_paths
    )
    last_written_days = {path[-10:] for path in third_paths if path not in second_paths}
    assert set(second_paths) < set(third_paths) and {
        path[-10:] for path in second_paths
    } - last_written_days == {"2025-03-10"}
    assert_matches_sql(
        daily.read_summary(store), "incremental_daily_summary", tables.folder
    )


def test_reclassify_updates_only_threshold_and_zone_and_is_idempotent(
    spark, tables, store
):
    seed_items(store, tables.read("store_items"))
    registry_df = thresholds(spark, [(1, "Other Name", 10)])
    changed_count = repair.reclassify(store, registry_df).count()
    items_df = ZONE_ITEMS.read(store)
    exported_df = tables.read("store_items")
    unchanged_columns = exported_df.drop("threshold_speed").columns
    assert (
        changed_count
        == exported_df.filter("device_id = 1").count()
        == items_df.filter("threshold_speed = 10").count()
    )
    assert rows_of(items_df, *unchanged_columns) == rows_of(
        exported_df, *unchanged_columns
    )
    assert items_df.filter(
        "(zone = 'Red zone') != coalesce(speed_km_per_h > threshold_speed, false)"
    ).isEmpty()
    assert repair.reclassify(store, registry_df).isEmpty()


def test_backfill_new_devices_is_idempotent(spark, store):
    records_df = records(
        spark, [payload(0, "1", "40"), payload(0, "2", "40"), payload(0, "2", "10")]
    )
    old_registry_df = thresholds(spark, [(1, "Ada", 30)])
    for _ in range(2):
        repair.backfill_new_devices(
            records_df,
            old_registry_df,
            old_registry_df.union(thresholds(spark, [(2, "Bo", 30)])),
            store,
        )
        items_df = ZONE_ITEMS.read(store)
        assert rows_of(items_df, "device_id", "sequence_number", "zone") == [
            (2, 3, "Safe zone")
        ]


def test_milestones_are_enqueued_once_and_one_reading_can_trigger_several(spark, store):
    readings_df = readings(spark, [(1, 0, 1, 1, 1), (1, 1, 1, 1, 1)])
    registry_df = thresholds(spark, [(1, "Ada", 30)] * 160)
    for _ in range(2):
        labelling.enqueue_new_milestones(
            labelling.find_milestones(readings_df, registry_df), store
        )
    assert rows_of(store.read(MILESTONE_OUTBOX), "milestone", "reading_id") == [
        (100, 1),
        (200, 2),
        (300, 2),
    ]


@pytest.mark.parametrize("rows_per_task", [1, 50_000])
def test_sigma_clipping_keeps_values_at_three_sigma_and_runs_to_convergence(
    spark, rows_per_task
):
    speeds = {
        1: [10] * 9 + [20],
        2: [10] * 10 + [20],
        3: [20, 21] * 10 + [90, 9000, 2**31 - 1],
    }
    readings_df = readings(
        spark,
        [
            (device, 0, speed, 0, 0)
            for device, values in speeds.items()
            for speed in values
        ],
    )
    settings = {
        SKEW_THRESHOLD_CONF: str(rows_per_task),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        assert rows_of(compute_speed_baselines(readings_df)) == [
            (1, 10, 0, 0, 11.0, 3.0, 10, 20),
            (2, 10, 1, 1, 10.0, 0.0, 10, 10),
            (3, 20, 3, 3, 20.5, 0.5, 20, 21),
        ]


def test_exported_archive_compresses_to_under_a_third_of_text_size(
    spark, tmp_path, monkeypatch
):
    tables_dir = write_tables(tmp_path, {})
    readings_df = readings(
        spark, [(1, 3 * n, 20 + n % 17, 100 + n % 91, n % 300) for n in range(5000)]
    )
    pq.write_table(readings_df.toArrow(), f"{tables_dir}/readings.parquet")
    pq.write_table(
        thresholds(spark, [(1, "Ada", 30)]).toArrow(),
        f"{tables_dir}/static_threshold_data.parquet",
    )
    monkeypatch.setattr(
        "paceline.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    items = [
        item
        for (item,) in rows_of(labelling.encode_store_items(spark, tables_dir), "item")
    ]
    (export_dir,) = (tmp_path / "shared").glob("encode_store_items-*")
    assert [
        line for (line,) in rows_of(spark.read.text(str(export_dir)))
    ] == items and len(items) == 5000
    assert (
        sum(file.stat().st_size for file in (tmp_path / "shared").rglob("part-*"))
        < sum(map(len, items)) / 3
    )
