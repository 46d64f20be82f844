"""Helpers for supplying test input to streaming jobs and injecting crashes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from paceline.schemas import READINGS_SCHEMA
from paceline.sinks.store import BatchOutput
from paceline.sources.tables import stream_parquet
from tests.building import frame


class StreamInputFolder:
    """A Parquet directory used as a streaming file source."""

    def __init__(self, spark: SparkSession, parent_dir: Path):
        self.spark = spark
        self.folder = str(parent_dir / "inbox")

    def land(self, df: DataFrame) -> DataFrame:
        df.coalesce(1).write.mode("append").parquet(self.folder)
        return stream_parquet(self.spark, self.folder, df.schema)

    def heartbeat(self, timestamp: datetime) -> DataFrame:
        return self.land(frame(self.spark, [(*[None] * 6, timestamp)], READINGS_SCHEMA))


def crash_at_next_commit(
    monkeypatch: pytest.MonkeyPatch, after_it: bool, skip_batches: int = 0
) -> None:
    """Inject one crash after a batch writes all its tables: before its commit or, if ``after_it``, just after.

    Either way, Spark has not yet checkpointed the batch. The first ``skip_batches`` batches commit normally.
    """
    original_finish = BatchOutput.finish
    countdown = iter(range(skip_batches, -1, -1))

    def finish_with_crash(self: BatchOutput) -> None:
        if next(countdown):
            return original_finish(self)
        monkeypatch.setattr(BatchOutput, "finish", original_finish)
        if after_it:
            original_finish(self)
        raise OSError("simulated crash")

    monkeypatch.setattr(BatchOutput, "finish", finish_with_crash)


def with_injected_crashes(
    monkeypatch: pytest.MonkeyPatch, run: Callable, skip_batches: int = 0
) -> Callable[[DataFrame], None]:
    """Wrap ``run`` to crash before commit on the second call and after commit on the third, restarting each time."""
    crash_schedule = iter([None, False, True])

    def run_with_crashes(stream_df: DataFrame) -> None:
        after_commit = next(crash_schedule, None)
        if after_commit is not None:
            crash_at_next_commit(monkeypatch, after_commit, skip_batches)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                run(stream_df)
        run(stream_df)

    return run_with_crashes
