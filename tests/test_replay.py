"""Tests for replaying an archive through a streaming job."""

from __future__ import annotations

from paceline.sources.replay import replay
from tests.building import at, readings, rows_of


def test_batches_are_evenly_sized_ordered_and_end_with_heartbeat(
    spark, job, tmp_path, monkeypatch
):
    archive_df = readings(
        spark, [(1, seconds, 20, 0, 0) for seconds in (99, 0, 45, 45, 10, 10**8)]
    )
    batches = []

    def capture_batch(batch_df, _) -> None:
        batches.append([ts for (ts,) in rows_of(batch_df, "ts")])

    monkeypatch.setattr(
        "paceline.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    replay(
        archive_df, lambda stream: job.run(stream, capture_batch), steps=3, close=True
    )
    assert batches == [[at(0), at(10)], [at(45), at(45)], [None, at(99), at(10**8)]]
    assert not list((tmp_path / "shared").iterdir())


def test_batch_count_scales_with_archive_size(tables, monkeypatch):
    monkeypatch.setattr("paceline.sources.replay.BATCH_BYTES", 1000)
    streams = []
    replay(tables.readings(), streams.append)
    assert len(streams) > 2
