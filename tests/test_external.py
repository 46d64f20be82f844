"""Tests for external integrations: the Kafka source and delivery to external services."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from paceline.schemas import STREAM_RECORDS_SCHEMA
from paceline.sinks.external import deliver_messages, forward_items
from paceline.sinks.folder_service import OUTAGE_MESSAGE, FolderService, read_received
from paceline.sinks.keyed import ZONE_ITEMS
from paceline.sinks.outbox import MILESTONE_OUTBOX
from paceline.sinks.store import Store
from paceline.sources import kafka
from paceline.sources.tables import create_empty_df
from paceline.streaming.consumer import consume
from paceline.streaming.forwarding import forward_changes, get_expected_service_state
from tests.building import at, payload, records, rows_of, thresholds


class FakeService:
    """Fake external service whose client writes each task's messages to a folder."""

    def __init__(self, folder: Path):
        self.folder, self.seen = folder, set()
        folder.mkdir()

    def client(self):
        folder = self.folder
        return lambda messages: (folder / uuid.uuid4().hex).write_text(
            "\n".join(messages)
        )

    def news(self) -> list[str]:
        new_files = set(self.folder.iterdir()) - self.seen
        self.seen |= new_files
        return sorted(
            line for file in new_files for line in file.read_text().splitlines()
        )


@pytest.fixture
def service(tmp_path) -> FakeService:
    return FakeService(tmp_path / "service")


@pytest.fixture
def put(spark, inbox, job):
    def ingest_readings(first_id: int, *readings: tuple) -> None:
        stream = inbox.land(
            records(
                spark,
                [payload(time, 1, speed, 0, 0) for time, speed in readings],
                first_id,
            )
        )
        consume(stream, lambda: thresholds(spark, [(1, "Ada", 30)]), job, every=2)

    return ingest_readings


def test_messages_are_retried_after_failure_and_not_resent_after_success(
    job, store, put, service
):
    deliver_messages(job.store, MILESTONE_OUTBOX, store, service.client())
    put(1, (0, 20), (3, 21), (6, 22))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        deliver_messages(job.store, MILESTONE_OUTBOX, store, lambda messages: 1 / 0)
    for _ in range(2):
        deliver_messages(job.store, MILESTONE_OUTBOX, store, service.client())
    assert service.news() == ["2 records have been loaded to the store."]
    put(4, (9, 23))
    deliver_messages(job.store, MILESTONE_OUTBOX, store, service.client())
    assert service.news() == ["4 records have been loaded to the store."]


def test_only_changed_keys_are_forwarded_and_late_record_does_not_overwrite(
    spark, job, put, service, tmp_path
):
    def forward_and_collect() -> list[tuple]:
        forward_items(
            job.store, Store(spark, str(tmp_path / "progress")), service.client()
        )
        return [
            (item["timestamp"], item["speed_km_per_h"], item["Zone"])
            for item in map(json.loads, service.news())
        ]

    first_ts = "2025-06-02T09:00:00.000Z"
    second_ts = "2025-06-02T09:00:03.000Z"
    put(10, (0, 31), (3, 20))
    assert forward_and_collect() == [
        (first_ts, 31, "Red zone"),
        (second_ts, 20, "Safe zone"),
    ]
    put(1, (0, 5))
    assert forward_and_collect() == [(first_ts, 31, "Red zone")]
    assert forward_and_collect() == []


def test_delivery_resumes_after_partial_failure_and_tolerates_stale_replay(
    spark, job, store, put, tmp_path
):
    item_service = FolderService(str(tmp_path / "items"))
    message_service = FolderService(str(tmp_path / "messages"))
    put(1, *[(second + 0.000_001, 20) for second in range(9)])
    with pytest.raises(Exception, match=OUTAGE_MESSAGE):
        forward_changes(
            job.store,
            store,
            FolderService(item_service.folder, fails_after=1),
            message_service,
        )
    stale_items = [row.text for row in read_received(spark, item_service).collect()]
    assert 0 < len(stale_items) < 9 and read_received(spark, message_service).isEmpty()

    put(10, *[(second + 0.000_001, 40) for second in range(9)])
    forward_changes(job.store, store, item_service, message_service)
    item_service(iter(stale_items))
    state_df = get_expected_service_state(
        read_received(spark, item_service), read_received(spark, message_service)
    )
    assert rows_of(state_df.filter("kind = 'item'"), "ts", "zone") == [
        (at(n + 0.000_001), "Red zone") for n in range(9)
    ]
    assert state_df.filter("kind = 'message'").count() == 9

    sent_counts = (
        read_received(spark, item_service).count(),
        read_received(spark, message_service).count(),
    )
    ZONE_ITEMS.compact(job.store)
    job.store.compact(MILESTONE_OUTBOX)
    forward_changes(job.store, store, item_service, message_service)
    assert (
        read_received(spark, item_service).count(),
        read_received(spark, message_service).count(),
    ) == sent_counts


def test_converts_kafka_messages_to_records_and_back(spark):
    rows = [
        (b"1:x", b"{}", "rides", 0, 7),
        (None, b"\xff", "rides", 1, 7),
        (b"k", None, "rides", 0, 8),
    ]
    kafka_df = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long"
    )
    records_df = kafka.from_kafka_messages(
        kafka_df.withColumn("timestamp", lit(f"{at(0)}Z").cast("timestamp"))
    )
    assert records_df.dtypes == create_empty_df(spark, STREAM_RECORDS_SCHEMA).dtypes
    assert rows_of(records_df) == [
        (700_000, "rides-0", "1:x", at(0), "{}"),
        (700_001, "rides-1", "", at(0), "\N{REPLACEMENT CHARACTER}"),
        (800_000, "rides-0", "k", at(0), ""),
    ]
    assert rows_of(kafka.to_kafka_messages(records_df), "key", "value")[1:] == [
        ("1:x", "{}"),
        ("k", ""),
    ]
