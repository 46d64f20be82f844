"""Tests that erasure deletes only the rows of removed devices and retains no copies of them."""

from __future__ import annotations

import pytest

from paceline.plans.registry.erasure import ERASABLE_TABLES, ERASURE_LOG, erase_leavers
from paceline.schemas import (
    BYTE_ORDER_MARK,
    STREAM_RECORDS_SCHEMA,
    THRESHOLD_CHANGES_SCHEMA,
)
from paceline.sinks.store import Store
from tests.building import at, frame, payload, rows_of, thresholds, uploads
from tests.comparing import assert_matches_sql
from tests.streams import crash_at_next_commit


@pytest.fixture
def changes(spark):
    events = [
        (1, at(0), "remove", 7),
        (2, at(0), "remove", 8),
        (3, at(1), "set", 8),
        (4, at(0), "REMOVE", 9),
    ]
    return frame(
        spark, [(*event, None, None) for event in events], THRESHOLD_CHANGES_SCHEMA
    )


def test_erasure_deletes_csv_lines_and_matches_records_by_payload_before_key(
    spark, store, changes
):
    header = BYTE_ORDER_MARK + "Note,Device ID\r\n"
    store.seed(
        "telemetry_uploads",
        uploads(
            spark, [header + 'a,007\r\n\r\n7,8\r\nb,"7.9"\nc,\n,7', "Other\n7\n", ""]
        ),
    )
    records = [
        ("8:x", payload(None, "7")),
        ("7:x", payload(0, "8")),
        ("7", "{broken"),
        ("7:x", payload(0, "junk")),
    ]
    rows = [(n, "shard", key, at(0), text) for n, (key, text) in enumerate(records)]
    store.seed("stream_records", frame(spark, rows, STREAM_RECORDS_SCHEMA))
    assert erase_leavers(store, changes) == []
    csv_texts = [
        text
        for _, text in rows_of(store.read("telemetry_uploads"), "upload_id", "csv_text")
    ]
    assert csv_texts == [header + "\r\n7,8\r\nc,\n", "Other\n7\n", ""]
    assert rows_of(store.read("stream_records"), "sequence_number") == [(1,), (3,)]
    assert rows_of(store.read(ERASURE_LOG)) == [
        (7, "stream_records", 2),
        (7, "telemetry_uploads", 3),
    ]


def test_rerun_after_crash_is_idempotent_and_purges_old_versions(
    tables, store, monkeypatch
):
    for table in ERASABLE_TABLES:
        store.seed(table, tables.read(table))
    crash_at_next_commit(monkeypatch, after_it=False)
    with pytest.raises(OSError):
        erase_leavers(store, tables.changes())
    for _ in range(2):
        assert erase_leavers(store, tables.changes()) == []
        assert_matches_sql(
            store.read(ERASURE_LOG),
            "erase_removed_devices",
            tables.folder,
            allow_empty=False,
        )
        assert len(store.root.matches("*/edition=*")) == len(ERASABLE_TABLES) + 1


def test_versions_from_other_runs_are_reported_not_deleted(spark, store, changes):
    Store(spark, store.root.path).seed(
        "static_threshold_data", thresholds(spark, [(7, "Gone", 1), (None, "Stays", 1)])
    )
    assert erase_leavers(store, changes) == [
        f"{store.root.path}/static_threshold_data/edition=1"
    ]
    assert rows_of(store.read("static_threshold_data")) == [(None, "Stays", 1)]
    assert (store.root / "static_threshold_data").children() == [
        "edition=1",
        "edition=2",
    ]


def test_erasure_fails_on_table_with_unknown_row_ownership(spark, store, changes):
    with pytest.raises(ValueError, match="not a store"):
        erase_leavers(store, changes)
    store.seed("names", thresholds(spark, [(7, "Gone", 1)]).drop("device_id"))
    with pytest.raises(ValueError, match="whose data is in names"):
        erase_leavers(store, changes)
    assert store.tables() == ["names"]
