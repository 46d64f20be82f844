"""Access to relational tables, such as the threshold table, through JDBC or a shared SQLite file."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from paceline.filesystem import HadoopPath
from paceline.session import (
    is_local,
    materialise,
    register_pickle_by_value,
    shared_folder,
)
from paceline.sinks.transactions import Connector, create_temp_database

register_pickle_by_value(__name__)

SETTINGS_PREFIX = "spark.paceline.jdbc."

_STAGING_ATTEMPTS = 3

# Up to this many keys are queried with IN lists, each short enough for any database.
_MAX_LISTED_KEYS = 20_000
_KEYS_PER_QUERY = 500
# Larger key sets are covered by up to this many range predicates.
_MAX_RANGES = 4000
_RANGES_PER_QUERY = 100

# Column types that round-trip through SQLite unchanged. Timestamps are stored as microseconds.
_SQLITE_TO_SPARK_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "TEXT": StringType(),
    "TIMESTAMP": TimestampNTZType(),
}
_FETCH_SIZE = 10_000


def _unique_table_name(table: str) -> str:
    return f"{table}_{uuid.uuid4().hex[:12]}"


def _resolve_column_name(df: DataFrame, column: str) -> str:
    return next(name for name in df.columns if name.lower() == column.lower())


def _join_in_chunks(terms: list[str], separator: str, chunk_size: int) -> list[str]:
    return [
        separator.join(terms[start : start + chunk_size])
        for start in range(0, len(terms), chunk_size)
    ]


def _compute_key_ranges(keys: DataFrame, span: int) -> list[Row]:
    """Return ``(low, high)`` per key bucket, using the narrowest buckets that yield at most ``_MAX_RANGES`` ranges.

    ``span`` is the maximum key minus the minimum. An outlier key adds one range instead of a scan of the whole gap.
    """
    max_shift = (span // (_MAX_RANGES - 2)).bit_length()
    exploded_df = keys.toDF("key").withColumn(
        "bits", explode(lit(list(range(max_shift, -1, -2))))
    )
    buckets = exploded_df.groupBy(
        "bits", expr("shiftright(bigint(key), bits)").alias("cell")
    )
    ranges_df = materialise(
        buckets.agg(F.min("key").alias("low"), F.max("key").alias("high"))
    )
    min_shift = (
        ranges_df.groupBy("bits")
        .count()
        .where(col("count") <= _MAX_RANGES)
        .agg(F.min("bits"))
        .first()[0]
    )
    return sorted(
        ranges_df.where(col("bits") == min_shift).select("low", "high").collect()
    )


class _JdbcConnection:
    """A JDBC connection with auto-commit disabled, for statements that run entirely in the database."""

    def __init__(self, jdbc):
        self.jdbc = jdbc
        self._mark = jdbc.getMetaData().getIdentifierQuoteString()

    def quoted(self, *names: str) -> str:
        return ", ".join(f"{self._mark}{name}{self._mark}" for name in names)

    def numbers(self, query: str, num_columns: int = 1) -> list[int]:
        result_set = self.jdbc.createStatement().executeQuery(query)
        result_set.next()
        return [result_set.getLong(index + 1) for index in range(num_columns)]

    def commit(self, statement: str) -> int:
        rows_affected = self.jdbc.createStatement().executeUpdate(statement)
        self.jdbc.commit()
        return rows_affected


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds the credentials and any Spark JDBC source options."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, temporary: bool = False) -> Database:
        """Configure a database from ``spark.paceline.jdbc.url``; other settings with that prefix become properties.

        An unconfigured local session falls back to a new in-memory database visible only to its own process. If
        ``temporary`` is set, a cluster with a mounted shared directory falls back to a :class:`SQLiteDatabase` there.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in settings:
            return cls(settings.pop("url"), settings)
        if not is_local(spark):
            if temporary and HadoopPath(spark, shared_folder(spark)).is_mounted():
                return SQLiteDatabase.fresh(spark)
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
            )
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(f"jdbc:derby:memory:paceline_{uuid.uuid4().hex};create=true")

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read the whole table. If an integer ``split_by`` column is given, each connection reads one range of it."""
        table_df = spark.read.jdbc(self.url, table, properties=self._reading)
        if split_by is None:
            return table_df
        column = _resolve_column_name(table_df, split_by)
        with self._connect(spark) as connection:
            quoted_column = connection.quoted(column)
            low, high = connection.numbers(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table}", 2
            )
        return spark.read.jdbc(
            self.url,
            table,
            column,
            low,
            high,
            self.connections,
            properties=self._reading,
        )

    def read_keys(self, table: str, keys: DataFrame) -> DataFrame:
        """Read rows matching the single integer column of ``keys``, pushing the filter down to the database.

        Key sets too large for IN lists are queried as narrow ranges, which may also return rows for nearby keys.
        """
        spark, key = keys.sparkSession, keys.columns[0]
        keys = materialise(keys.dropna().distinct())
        key_count, min_key, max_key = keys.agg(
            count(key), F.min(key), F.max(key)
        ).first()
        with self._connect(spark) as connection:
            column = connection.quoted(
                _resolve_column_name(self.read(spark, table), key)
            )
        if key_count > _MAX_LISTED_KEYS:
            ranges = _compute_key_ranges(keys, max_key - min_key)
            terms = [
                f"{column} BETWEEN {int(low)} AND {int(high)}" for low, high in ranges
            ]
            predicates = [
                f"({or_clause})"
                for or_clause in _join_in_chunks(terms, " OR ", _RANGES_PER_QUERY)
            ]
        else:
            values = [str(int(value)) for (value,) in sorted(keys.collect())]
            predicates = [
                f"{column} IN ({in_list})"
                for in_list in _join_in_chunks(values, ", ", _KEYS_PER_QUERY)
            ]
        return self._read_where(spark, table, predicates or ["1 = 0"]).coalesce(
            self.connections
        )

    def snapshot(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Materialise the table's current contents, so it is fetched only once and Spark can estimate its size."""
        return materialise(self.read(spark, table, split_by))

    def append(self, df: DataFrame, table: str) -> None:
        """Insert ``df``, creating the table if needed. Tasks commit separately, so a failure can leave partial data."""
        properties = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        df.write.jdbc(self.url, table, mode="append", properties=properties)

    def append_all_or_nothing(self, df: DataFrame, table: str) -> int:
        """Insert ``df`` atomically through a staging table, and return the number of rows inserted."""
        self.append(df.where(lit(False)), table)
        with self._staged(df, table) as staging_table, self._connect(
            df.sparkSession
        ) as connection:
            columns = connection.quoted(*df.columns)
            return connection.commit(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )

    @property
    def _reading(self) -> dict[str, str]:
        return {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.properties}

    def _read_where(
        self, spark: SparkSession, table: str, predicates: list[str]
    ) -> DataFrame:
        """Read the table with one partition per predicate."""
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._reading
        )

    @contextmanager
    def _staged(self, df: DataFrame, table: str) -> Iterator[str]:
        """Yield the name of a staging table containing exactly the rows of ``df``, and drop it on exit.

        A task retried after committing writes duplicate rows. This is detected by checking the row count, and staging
        is retried.
        """
        spark = df.sparkSession
        expected_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = _unique_table_name(table)
            self.append(df.where(lit(False)), staging_table)
            try:
                self.append(df, staging_table)
                with self._connect(spark) as connection:
                    count_matches = connection.numbers(
                        f"SELECT COUNT(*) FROM {staging_table}"
                    ) == [expected_count]
                if count_matches:
                    yield staging_table
                    return
            finally:
                with self._connect(spark) as connection:
                    connection.commit(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows for {table}; the table is unchanged."
        )

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[_JdbcConnection]:
        """Yield a connection. Uncommitted changes are rolled back on exit."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        jdbc = spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            jdbc.setAutoCommit(False)
            yield _JdbcConnection(jdbc)
        finally:
            jdbc.rollback()
            jdbc.close()


def _insert_partition(
    connector: Connector, statement: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Insert all rows of a partition in a single transaction."""
    with connector.connect() as (connection, cursor):
        for batch in batches:
            columns = [
                (
                    column.cast(pa.int64())
                    if pa.types.is_timestamp(column.type)
                    else column
                )
                for column in batch.columns
            ]
            cursor.executemany(
                statement, zip(*(column.to_pylist() for column in columns))
            )
        connection.commit()
    yield from ()


def _fetch_partition(
    connector: Connector,
    queries: list[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run the ``queries`` whose indices are in this partition, and yield their results."""
    with connector.connect() as (_, cursor):
        for query_index in (
            index for batch in batches for index in batch[0].to_pylist()
        ):
            cursor.execute(queries[query_index])
            while chunk := cursor.fetchmany(_FETCH_SIZE):
                yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


class _SQLiteConnection(_JdbcConnection):
    def __init__(self, connector: Connector):
        self.connector = connector
        # Use backticks, because SQLite treats a misspelt double-quoted identifier as a string literal.
        self._mark = "`"

    def numbers(self, query: str, num_columns: int = 1) -> list[int]:
        return [value or 0 for value in self.connector.execute(query)[0][:num_columns]]

    def commit(self, statement: str) -> int:
        with self.connector.connect() as (connection, cursor):
            rows_affected = cursor.execute(statement).rowcount
            connection.commit()
        return rows_affected


@dataclass(frozen=True, kw_only=True)
class SQLiteDatabase(Database):
    """A serverless SQLite database. Every executor must have its directory mounted, with working file locks.

    Spark ships no SQLite JDBC driver, so tasks connect from Python. Reads run concurrently; writes run one at a time.
    """

    connector: Connector

    @classmethod
    def fresh(cls, spark: SparkSession) -> SQLiteDatabase:
        connector = create_temp_database(spark)
        return cls(connector.target, connector=connector)

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read the whole table. Partitioning uses SQLite's rowid, which gives even ranges and needs no index."""
        with self._connect(spark) as connection:
            [max_rowid] = connection.numbers(f"SELECT MAX(_rowid_) FROM {table}")
        num_partitions = self.connections if split_by else 1
        boundaries = [
            max_rowid * index // num_partitions for index in range(num_partitions)
        ]
        range_predicates = [
            f"_rowid_ > {low} AND _rowid_ <= {high}"
            for low, high in zip(boundaries, boundaries[1:])
        ]
        return self._read_where(
            spark, table, [*range_predicates, f"_rowid_ > {boundaries[-1]}"]
        )

    def read_keys(self, table: str, keys: DataFrame) -> DataFrame:
        """Read rows matching ``keys``. The key column is indexed on first use to avoid a full table scan per query."""
        key = keys.columns[0]
        with self._connect(keys.sparkSession) as connection:
            index = connection.quoted(f"{table}_by_{key}")
            column = connection.quoted(key)
            connection.commit(
                f"CREATE INDEX IF NOT EXISTS {index} ON {table} ({column})"
            )
        return super().read_keys(table, keys)

    def append(self, df: DataFrame, table: str) -> None:
        sqlite_types = {
            spark_type: sqlite_type
            for sqlite_type, spark_type in _SQLITE_TO_SPARK_TYPES.items()
        }
        if unsupported_columns := [
            column.name for column in df.schema if column.dataType not in sqlite_types
        ]:
            raise TypeError(
                f"A database file holds whole numbers, text and times without a zone, unlike {unsupported_columns}."
            )
        with self._connect(df.sparkSession) as connection:
            quoted_names = [connection.quoted(name) for name in df.columns]
            column_defs = ", ".join(
                f"{name} {sqlite_types[column.dataType]}"
                for name, column in zip(quoted_names, df.schema)
            )
            connection.commit(f"CREATE TABLE IF NOT EXISTS {table} ({column_defs})")
        insert_fn = partial(
            _insert_partition,
            self.connector,
            self.connector.insertion(table, quoted_names),
        )
        df.coalesce(self.connections).mapInArrow(insert_fn, df.schema).write.format(
            "noop"
        ).mode("append").save()

    def _read_where(
        self, spark: SparkSession, table: str, predicates: list[str]
    ) -> DataFrame:
        table_info = self.connector.execute(
            "SELECT name, type FROM pragma_table_info(?) ORDER BY cid", table
        )
        schema = StructType(
            [
                StructField(name, _SQLITE_TO_SPARK_TYPES[sqlite_type])
                for name, sqlite_type in table_info
            ]
        )
        queries = [
            f"SELECT * FROM {table} WHERE {predicate}" for predicate in predicates
        ]
        indices_df = spark.range(
            len(queries), numPartitions=min(len(queries), self.connections)
        )
        return indices_df.mapInArrow(
            partial(_fetch_partition, self.connector, queries, to_arrow_schema(schema)),
            schema,
        )

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[_JdbcConnection]:
        yield _SQLiteConnection(self.connector)


@dataclass(frozen=True)
class DeviceLookupTable:
    """A database lookup table that lets a streaming job fetch only the rows for the devices in each micro-batch."""

    spark: SparkSession
    database: Database
    name: str

    def __call__(self) -> DataFrame:
        return self.database.snapshot(self.spark, self.name, "device_id")

    def rows_of(self, devices_df: DataFrame) -> DataFrame:
        return materialise(
            self.database.read_keys(self.name, devices_df.select("device_id"))
        )
