"""Spark session configuration and management of intermediate results in the shared directory."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from paceline.filesystem import HadoopPath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression slows down plans that are rebuilt for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A written table is never recomputed, so its shuffle files can be deleted as soon as the write completes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_AQE_COALESCE_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_INPUT_BYTES_PER_FILE = 32 << 20

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scope_folders", default=None
)


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULT_CONF)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(conf or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach."
        )
    return f"{tempfile.gettempdir()}/paceline"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing :func:`scratch_scope`, if any, exits."""
    path = new_workspace_path(spark, prefix)
    scratch_dirs = _scoped_scratch_dirs.get()
    if scratch_dirs is not None:
        scratch_dirs.append(path)
    return path


def _limit_output_files(df: DataFrame) -> DataFrame:
    """Repartition small inputs to avoid writing one small file per shuffle partition when AQE coalescing is off."""
    spark = df.sparkSession
    if all(spark.conf.get(key) == "true" for key in _AQE_COALESCE_CONF_KEYS):
        return df
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_FILE
    )
    return (
        df.repartition(num_files)
        if 4 * num_files < get_shuffle_partitions(spark)
        else df
    )


def _checkpoint_to_parquet(df: DataFrame, path: str, remove_at_exit: bool) -> DataFrame:
    spark = df.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        _limit_output_files(df).write.parquet(path)
    if remove_at_exit:
        HadoopPath(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet in the shared directory and read it back.

    This truncates the lineage, survives executor loss and gives the planner size statistics. The files are deleted
    when the enclosing :func:`scratch_scope` exits, or at application exit if there is no scope.
    """
    return _checkpoint_to_parquet(
        df,
        new_scratch_path(df.sparkSession, "intermediate"),
        _scoped_scratch_dirs.get() is None,
    )


def materialise_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df``, then immediately delete the intermediate results it created."""
    path = new_scratch_path(spark, "intermediate")
    remove_at_exit = _scoped_scratch_dirs.get() is None
    with scratch_scope(spark):
        return _checkpoint_to_parquet(build_df(), path, remove_at_exit)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scratch_dirs:
            HadoopPath(spark, path).remove()


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def temporary_settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply ``conf`` inside the block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value, so it does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
