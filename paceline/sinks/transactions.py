"""Parallel inserts into a relational table, with one transaction per group of rows.

Spark's JDBC writer commits whole partitions and fails the job on the first row the database rejects. Here, each task
instead opens its own connection through a Python DB-API driver (PEP 249) and commits or rolls back one *unit* (group of
rows) at a time.

Concurrent transactions can hit lock conflicts such as deadlocks. These are not data errors, so the affected units are
retried with half as many connections. A unit too large for one task is written to a staging table over all connections,
then copied to the target table in a single transaction.
"""

from __future__ import annotations

import importlib
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
)

from paceline.filesystem import HadoopPath
from paceline.operators.skew import find_skewed_keys
from paceline.session import (
    is_local,
    materialise,
    register_pickle_by_value,
    shared_folder,
    new_workspace_path,
)

register_pickle_by_value(__name__)

MODULE_SETTING = "spark.paceline.dbapi.module"
TARGET_SETTING = "spark.paceline.dbapi.target"

# SQLSTATE classes for rejected rows: invalid data, constraint violations and errors raised by triggers.
_REJECTION_SQLSTATE_CLASSES = ("22", "23", "27", "44", "45", "P0")
# Error codes for conflicts with another transaction: serialisation failures, deadlocks and unavailable locks.
_LOCK_CONFLICT_CODES = ("40001", "40P01", "55P03", "SQLITE_BUSY", "SQLITE_LOCKED")
_PARAM_PLACEHOLDERS = {
    "qmark": "?",
    "format": "%s",
    "pyformat": "%s",
    "numeric": ":{}",
    "named": ":{}",
}

_INSERT_BATCH_SIZE = 10_000
_MIN_UNITS_PER_CONNECTION = 100

_UNIT_COLUMN = "_unit"
_COMMIT_LOG_DDL = "load_name VARCHAR(64) NOT NULL, unit BIGINT NOT NULL, PRIMARY KEY (load_name, unit)"


def _get_error_code(error: Exception) -> str:
    return next(
        filter(
            None,
            (
                getattr(error, name, None)
                for name in ("sqlstate", "pgcode", "sqlite_errorname")
            ),
        ),
        "",
    )


@dataclass(frozen=True)
class Connector:
    """Opens connections with ``<module>.connect(target, **options)`` and runs the ``setup`` statements on each."""

    module: str
    target: str = field(repr=False)
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    setup: Sequence[str] = ()
    connections: int = 8

    @property
    def driver(self):
        return importlib.import_module(self.module)

    @contextmanager
    def connect(self) -> Iterator[tuple]:
        """Yield a connection and a cursor. Uncommitted changes are rolled back on exit."""
        connection = self.driver.connect(self.target, **self.options)
        try:
            cursor = connection.cursor()
            for statement in self.setup:
                cursor.execute(statement)
            yield connection, cursor
        finally:
            connection.close()

    def execute(self, statement: str, *parameters: object) -> list[tuple]:
        """Execute and commit one statement, returning any result rows."""
        with self.connect() as (connection, cursor):
            cursor.execute(statement, *([parameters] if parameters else []))
            rows = cursor.fetchall() if cursor.description else []
            connection.commit()
        return rows

    def columns(self, table: str) -> list[str]:
        with self.connect() as (_, cursor):
            cursor.execute(f"SELECT * FROM {table} WHERE 1 = 0")
            return [column[0].lower() for column in cursor.description]

    def markers(self, count: int) -> list[str]:
        return [
            _PARAM_PLACEHOLDERS[self.driver.paramstyle].format(index + 1)
            for index in range(count)
        ]

    def insertion(self, table: str, columns: Sequence[str]) -> str:
        return f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join(self.markers(len(columns)))})"

    def is_refusal(self, error: Exception) -> bool:
        is_data_error = isinstance(
            error, self.driver.IntegrityError | self.driver.DataError
        )
        return is_data_error or _get_error_code(error).startswith(
            _REJECTION_SQLSTATE_CLASSES
        )


def connector_from_settings(spark: SparkSession, temporary: bool = False) -> Connector:
    """Create a connector from the session config. An unconfigured local session falls back to a new SQLite file.

    A cluster uses the same fallback if ``temporary`` is set. The file stays in the shared directory until the
    application exits, so every executor must have that directory mounted, with working file locks.
    """
    if module := spark.conf.get(MODULE_SETTING, None):
        return Connector(module, spark.conf.get(TARGET_SETTING))
    if not (
        is_local(spark)
        or temporary
        and HadoopPath(spark, shared_folder(spark)).is_mounted()
    ):
        raise ValueError(
            f"Set {MODULE_SETTING} and {TARGET_SETTING} to a database that all executors can reach."
        )
    return create_temp_database(spark, "PRAGMA journal_mode = MEMORY")


def create_temp_database(spark: SparkSession, *setup: str) -> Connector:
    """Create an empty SQLite database in the shared directory. It is deleted on exit, so fsync is disabled."""
    directory = HadoopPath(spark, new_workspace_path(spark, "database"))
    directory.make_folder()
    directory.remove_at_exit()
    setup_statements = (*setup, "PRAGMA synchronous = OFF")
    return Connector(
        "sqlite3",
        f"{directory.path}/rows.db",
        {"timeout": 600, "uri": True},
        setup_statements,
    )


@dataclass(frozen=True)
class _TransactionalLoad:
    """An idempotent load into ``table``. Each transaction records its unit in a commit log to prevent duplicates."""

    connector: Connector
    table: str
    name: str

    @property
    def ledger(self) -> str:
        return f"{self.table}_loads"

    def begin(self) -> None:
        self.connector.execute(
            f"CREATE TABLE IF NOT EXISTS {self.ledger} ({_COMMIT_LOG_DDL})"
        )

    def outstanding(self, units: Sequence[int]) -> list[int]:
        """Return the ``units`` that have not been committed. Intended for short lists."""
        predicate = f"load_name = {self.connector.markers(1)[0]} AND unit IN ({', '.join(map(str, units))})"
        committed = self.connector.execute(
            f"SELECT unit FROM {self.ledger} WHERE {predicate}", self.name
        )
        return sorted(set(units) - {unit for (unit,) in committed})


def _commit_partition(
    load: _TransactionalLoad,
    statement: str,
    allow_retry: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Execute ``statement`` on rows pre-sorted by unit (the first column), and yield the units that fail."""
    connector = load.connector
    log_statement = load.connector.insertion(load.ledger, ["load_name", "unit"])
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    with connector.connect() as (connection, cursor):

        def commit_unit(unit: int, unit_rows: Iterator[tuple]) -> None:
            try:
                cursor.execute(log_statement, (load.name, unit))
            except connector.driver.IntegrityError:
                connection.rollback()
                return
            while chunk := [row[1:] for row in islice(unit_rows, _INSERT_BATCH_SIZE)]:
                cursor.executemany(statement, chunk)
            connection.commit()

        for unit, unit_rows in groupby(rows, itemgetter(0)):
            try:
                commit_unit(unit, unit_rows)
            except connector.driver.Error as error:
                should_retry = allow_retry and _get_error_code(error).startswith(
                    _LOCK_CONFLICT_CODES
                )
                if not (should_retry or connector.is_refusal(error)):
                    raise
                connection.rollback()
                cause = str(error) or type(error).__name__
                yield pa.record_batch(
                    {_UNIT_COLUMN: [unit], "cause": [cause], "deferred": [should_retry]}
                )


def _in_ranges(rows: DataFrame, connections: int, unit: str) -> DataFrame:
    """Range-partition by unit, with at most one partition per connection."""
    num_partitions = math.ceil(
        rows.select(unit).distinct().count() / _MIN_UNITS_PER_CONNECTION
    )
    return rows.repartitionByRange(min(max(num_partitions, 1), connections), unit)


def _by_remainder(rows: DataFrame, connections: int, unit: str) -> DataFrame:
    """Partition by unit modulo ``connections``, so even a few consecutive units are spread across connections."""
    return rows.repartitionById(connections, pmod(unit, lit(connections)).cast("int"))


def _commit_units(
    rows: DataFrame,
    load: _TransactionalLoad,
    statement: str,
    partitioner: Callable[..., DataFrame],
) -> DataFrame:
    """Commit every unit the database accepts, and return the rejected units with their ``cause``.

    The final retry uses a single connection, so a lock conflict there comes from another client and fails the task.
    """
    connections = load.connector.connections
    rejected_dfs = []
    while True:
        sorted_df = partitioner(rows, connections, _UNIT_COLUMN).sortWithinPartitions(
            _UNIT_COLUMN
        )
        commit_fn = partial(_commit_partition, load, statement, connections > 1)
        failed_df = materialise(
            sorted_df.mapInArrow(
                commit_fn, f"{_UNIT_COLUMN} long, cause string, deferred boolean"
            )
        )
        rejected_dfs.append(failed_df.filter("NOT deferred").drop("deferred"))
        if failed_df.filter("deferred").isEmpty():
            return reduce(lambda acc, df: acc.union(df), rejected_dfs)
        rows = rows.join(failed_df.filter("deferred"), _UNIT_COLUMN, "left_semi")
        connections = connections // 2


@contextmanager
def _staging_load(
    load: _TransactionalLoad, columns: str
) -> Iterator[_TransactionalLoad]:
    """Yield a load into a staging table with the target's column types but no constraints, and drop it on exit."""
    staging = _TransactionalLoad(
        load.connector, f"{load.table}_{uuid.uuid4().hex[:12]}", load.name
    )
    schema_query = f"SELECT CAST(0 AS BIGINT) AS staged_unit, {columns} FROM {load.table} WHERE 1 = 0"
    load.connector.execute(f"CREATE TABLE {staging.table} AS {schema_query}")
    try:
        staging.begin()
        yield staging
    finally:
        for table in (staging.table, staging.ledger):
            load.connector.execute(f"DROP TABLE IF EXISTS {table}")


def _commit_via_staging(
    rows: DataFrame, load: _TransactionalLoad, units: list[int]
) -> DataFrame:
    """Like :func:`_commit_units`, but for a few large ``units``, each staged as one chunk per connection."""
    connector = load.connector
    column_names = rows.columns[1:]
    unit = col(_UNIT_COLUMN)
    unit_array = lit(units).cast("array<long>")
    columns = ", ".join(column_names)
    num_chunks = connector.connections
    chunk_id = (
        array_position(unit_array, unit) - 1
    ) * num_chunks + monotonically_increasing_id() % num_chunks
    # Materialise so that each chunk has the same rows if a task is retried.
    chunks_df = materialise(
        rows.filter(unit.isin(units)).select(
            chunk_id.alias(_UNIT_COLUMN), unit.alias("staged_unit"), *column_names
        )
    )
    with _staging_load(load, columns) as staging:
        rejected_df = _commit_units(
            chunks_df,
            staging,
            connector.insertion(staging.table, chunks_df.columns[1:]),
            _by_remainder,
        )
        rejected_df = rejected_df.groupBy(
            unit_array[(unit / num_chunks).cast("int")].alias(_UNIT_COLUMN)
        ).agg(F.min("cause").alias("cause"))
        staged_df = (
            rows.sparkSession.range(1)
            .select(explode(unit_array).alias(_UNIT_COLUMN))
            .join(rejected_df, _UNIT_COLUMN, "left_anti")
        )
        select_sql = f"SELECT {columns} FROM {staging.table} WHERE staged_unit = {connector.markers(1)[0]}"
        insert_sql = f"INSERT INTO {load.table} ({columns}) {select_sql}"
        return rejected_df.union(
            _commit_units(
                staged_df.withColumn("staged_unit", unit),
                load,
                insert_sql,
                _by_remainder,
            )
        )


def insert_by_unit(
    rows: DataFrame, connector: Connector, table: str, unit: str, load_name: str = ""
) -> DataFrame:
    """Insert rows atomically per value of the integer column ``unit``. Return ``(unit, cause)`` for rejected units.

    Only columns that exist in the table are inserted. Each transaction also records its unit in ``<table>_loads``, so
    task retries and repeated calls with the same ``load_name`` are idempotent. If units conflict with each other, the
    first to commit wins; with a single connection, that is always the lowest-numbered one.
    """
    load = _TransactionalLoad(connector, table, load_name)
    load.begin()
    table_columns = connector.columns(table)
    insert_columns = [name for name in rows.columns if name.lower() in table_columns]
    rows = rows.select(rows[unit].cast("long").alias(_UNIT_COLUMN), *insert_columns)
    skewed_units = (
        list(find_skewed_keys(rows, _UNIT_COLUMN)) if connector.connections > 1 else []
    )
    rejected_df = _commit_units(
        rows.filter(~col(_UNIT_COLUMN).isin(skewed_units)),
        load,
        connector.insertion(table, insert_columns),
        _in_ranges,
    )
    if skewed_units and (pending_units := load.outstanding(skewed_units)):
        rejected_df = rejected_df.union(_commit_via_staging(rows, load, pending_units))
    return rejected_df.withColumnRenamed(_UNIT_COLUMN, unit)


def count_by_unit(units_df: DataFrame, connector: Connector, table: str) -> DataFrame:
    """Return ``(unit, count)``, computed in the database, for units in the single-column ``units_df`` that have rows."""
    unit = units_df.columns[0]
    low, high = connector.markers(2)
    query = f"SELECT {unit}, COUNT(*) FROM {table} WHERE {unit} BETWEEN {low} AND {high} GROUP BY {unit}"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bounds := [
            batch[0][index].as_py()
            for batch in batches
            if len(batch)
            for index in (0, -1)
        ]:
            with connector.connect() as (_, cursor):
                cursor.execute(query, (bounds[0], bounds[-1]))
                while chunk := cursor.fetchmany(_INSERT_BATCH_SIZE):
                    yield pa.record_batch(list(map(list, zip(*chunk))), [unit, "count"])

    sorted_df = _in_ranges(units_df, connector.connections, unit).sortWithinPartitions(
        unit
    )
    return sorted_df.mapInArrow(count_partition, f"{unit} long, count long")
