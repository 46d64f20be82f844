"""Transactional outbox for row-count messages, written in the same batch as the rows they count and delivered later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paceline.functions import messages
from paceline.sinks.store import BatchOutput
from paceline.sources.tables import create_single_row_df

MILESTONE_OUTBOX = "milestone_outbox"
TOTAL_OUTBOX = "total_outbox"
MILESTONE_INTERVAL = 100
MILESTONE_SCHEMA = "milestone bigint, message string"

_ANNOUNCED_ROWS_COUNTER = "rows_announced"
_MILESTONES_PER_TASK = 1_000_000


def build_milestone_messages(
    spark: SparkSession,
    previous_total: int,
    total: int,
    interval: int = MILESTONE_INTERVAL,
) -> DataFrame:
    """Return one message for each multiple of ``interval`` in the range ``(previous_total, total]``."""
    num_partitions = (total - previous_total) // interval // _MILESTONES_PER_TASK + 1
    milestones = spark.range(
        (previous_total // interval + 1) * interval, total + 1, interval, num_partitions
    ).toDF("milestone")
    return milestones.withColumn(
        "message",
        messages.format_count_message(messages.MILESTONE_TEMPLATE, "milestone"),
    )


def enqueue_milestones_up_to(
    output: BatchOutput, total: int, interval: int = MILESTONE_INTERVAL
) -> None:
    """Enqueue the milestones up to ``total`` written rows, skipping those enqueued by earlier batches."""
    previous_total, output.counters[_ANNOUNCED_ROWS_COUNTER] = (
        output.counters.get(_ANNOUNCED_ROWS_COUNTER, 0),
        total,
    )
    if total // interval > previous_total // interval:
        output.append(
            MILESTONE_OUTBOX,
            build_milestone_messages(
                output.store.spark, previous_total, total, interval
            ),
        )


def record_rows_written(
    output: BatchOutput, num_rows: int, interval: int = MILESTONE_INTERVAL
) -> None:
    """Add ``num_rows`` to the running total and enqueue any milestones it crosses."""
    enqueue_milestones_up_to(
        output, output.counters.get(_ANNOUNCED_ROWS_COUNTER, 0) + num_rows, interval
    )


def enqueue_total(output: BatchOutput, total: int) -> None:
    total_df = create_single_row_df(output.store.spark, total=lit(total).cast("long"))
    output.append(
        TOTAL_OUTBOX,
        total_df.withColumn(
            "message", messages.format_count_message(messages.TOTAL_TEMPLATE, "total")
        ),
    )
