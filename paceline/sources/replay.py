"""Replay an archived table into a streaming job in its original arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, percentile_approx

from paceline.filesystem import HadoopPath
from paceline.functions.clock import MICROS_PER_DAY, from_micros, to_micros
from paceline.operators.ranking import bucket_index
from paceline.operators.skew import estimate_size_bytes
from paceline.session import new_workspace_path
from paceline.sources.tables import BATCH_BYTES, create_single_row_df, stream_parquet

MIN_STEPS = 2

# Longer than any job waits for late readings or for a window to close.
_CLOSING_DELAY = MICROS_PER_DAY


def replay(
    df: DataFrame,
    consume: Callable[[DataFrame], None],
    by: str = "arrived_at",
    steps: int | None = None,
    close: bool = False,
    batch_bytes: int | None = None,
) -> None:
    """Write ``df`` to a landing directory in ``steps`` quantile ranges of ``by``, calling ``consume`` after each.

    By default, each step is about the size of a micro-batch. ``consume`` receives the directory as a stream and must
    return once it has processed the available data, so each later step restarts it from its checkpoint.
    ``batch_bytes`` sets both the default step size and the maximum micro-batch size. If ``close`` is set, the last
    step includes a heartbeat, a row with only a later ``arrived_at``, which signals the end of the input to jobs
    waiting on event time. The directory is deleted afterwards.
    """
    spark = df.sparkSession
    sort_key = to_micros(by) if dict(df.dtypes)[by] == "timestamp_ntz" else col(by)
    steps = steps or max(
        MIN_STEPS, math.ceil(estimate_size_bytes(df) / (batch_bytes or BATCH_BYTES))
    )
    quantiles = percentile_approx(
        sort_key, [step / steps for step in range(1, steps + 1)], max(100, 10 * steps)
    )
    boundaries, max_key = df.agg(quantiles, F.max(sort_key)).first()
    if max_key is None:
        return
    boundaries = sorted(
        {boundary for boundary in boundaries[:-1] if boundary < max_key}
    )
    bucketed_df = df.withColumn("step", bucket_index(sort_key, boundaries))
    if close:
        heartbeat_df = create_single_row_df(
            spark,
            arrived_at=from_micros(max_key + _CLOSING_DELAY),
            step=len(boundaries),
        )
        bucketed_df = bucketed_df.unionByName(heartbeat_df, allowMissingColumns=True)
    if steps > MIN_STEPS:
        # Rebalance so that each task does not write a small file for every step.
        bucketed_df = bucketed_df.hint("rebalance", "step")

    landing_dir = HadoopPath(spark, new_workspace_path(spark, "replay"))
    try:
        bucketed_df.write.partitionBy("step").parquet(landing_dir.path)
        for step in range(len(boundaries) + 1):
            (landing_dir / f"step={step}").rename_to(landing_dir / f"landed-{step}")
            consume(
                stream_parquet(
                    spark, f"{landing_dir.path}/landed-*", df.schema, batch_bytes
                )
            )
    finally:
        landing_dir.remove()


def restore_upload_files(
    uploads_df: DataFrame, output_dir: str, timestamp_prefix: bool = False
) -> None:
    """Restore archived uploads as ``<upload_id>.csv`` files, renaming each into place once it is fully written.

    With ``timestamp_prefix``, file names start with the original upload time, so their rows keep their timestamps.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, path = (
            fs.FileSystem.from_uri(output_dir)
            if ":" in output_dir
            else (fs.LocalFileSystem(), output_dir)
        )
        for name, content in rows:
            with filesystem.open_output_stream(f"{path}/.{name}") as output:
                output.write(content or b"")
            filesystem.move(f"{path}/.{name}", f"{path}/{name}.csv")

    HadoopPath(uploads_df.sparkSession, output_dir).make_folder()
    file_name = concat_ws(
        "_",
        *[to_micros("uploaded_at").cast("string")] * timestamp_prefix,
        col("upload_id").cast("string"),
    )
    uploads_df.select(file_name, col("csv_text").cast("binary")).foreachPartition(
        write_partition
    )
