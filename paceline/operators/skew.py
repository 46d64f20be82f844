"""Skewed key detection and skew-tolerant joins."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from paceline.session import get_shuffle_partitions

SKEW_THRESHOLD_CONF = "spark.paceline.heavyKeyRows"
DEFAULT_SKEW_THRESHOLD = 50_000

ROWS_PER_TASK_CONF = "spark.paceline.taskRows"
DEFAULT_ROWS_PER_TASK = 250_000

# A key with more rows than fit in this many tasks is skewed, regardless of table size.
_MAX_TASKS_PER_KEY = 4

# A key outside the top 1,000 holds less than 0.1% of the rows.
MAX_SKEWED_KEYS = 1000

# Salts are hash-partitioned, so many are needed to fill all partitions evenly.
_SALTS_PER_PARTITION = 16

_SALT_COLUMN = "_salt"
_MIN_SCAN_SPLIT_BYTES = 4 << 20


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the per-key row count that a single task can always handle."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a task to sort at a time."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` into :func:`get_rows_per_task` rows each, for downstream sorts.

    Spark sizes tasks by compressed bytes, which poorly predict the memory needed to sort narrow rows. Inputs with
    less than one task's worth of rows per core are returned unchanged.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / get_rows_per_task(spark))
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return df
    return df.repartition(num_partitions, *keys)


def bounded_shuffle_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Shuffle join about ``row_count`` rows, co-partitioning both sides with :func:`repartition_by_row_count`."""
    return repartition_by_row_count(df, row_count, *join_keys).join(
        repartition_by_row_count(lookup_df, row_count, *join_keys), join_keys, how
    )


@dataclass(frozen=True)
class KeyCounts:
    """Row counts for the ``largest`` keys of ``rows``, and the ``total`` across all keys. Null keys are excluded."""

    rows: DataFrame
    key: str
    largest: Mapping[object, int]
    total: int

    @classmethod
    def of(cls, df: DataFrame, key: str, above: int = 0) -> KeyCounts:
        """Count rows per key in one pre-aggregated pass over the key column, keeping counts greater than ``above``."""
        counts_df = df.filter(col(key).isNotNull()).rollup(key).count()
        filtered_df = counts_df.filter(col(key).isNull() | (col("count") > above))
        top_counts = dict(
            filtered_df.orderBy(desc("count")).limit(MAX_SKEWED_KEYS + 1).collect()
        )
        total = top_counts.pop(None, 0)
        return cls(df, key, top_counts, total)

    @staticmethod
    def figures(key: Column) -> tuple[Column, Column]:
        """Return the metrics to observe on a write to collect key counts without an extra pass.

        The sketch is exact until it reaches capacity. After that, the counts it drops outweigh any overestimate in
        the few that it reports, so the reported counts sum to the total only if they are complete.
        """
        top_k = call_function(
            "approx_top_k", key, lit(MAX_SKEWED_KEYS), lit(16 * MAX_SKEWED_KEYS)
        )
        return to_json(top_k).alias("largest"), F.count(key).alias("total")

    @classmethod
    def observed(cls, df: DataFrame, key: str, metrics: Mapping) -> KeyCounts:
        top_counts = {
            entry["item"]: entry["count"]
            for entry in json.loads(metrics["largest"])
            if "item" in entry
        }
        return cls(df, key, top_counts, metrics["total"])

    def heavy(self) -> dict[object, int]:
        """Return the skewed keys with their row counts.

        In a large table every key has many rows. So unless the session sets the threshold explicitly, a key must also
        exceed either the average rows per shuffle partition or the capacity of ``_MAX_TASKS_PER_KEY`` tasks.
        """
        spark = self.rows.sparkSession
        avg_partition_rows = (
            0
            if spark.conf.get(SKEW_THRESHOLD_CONF, None)
            else self.total / get_shuffle_partitions(spark)
        )
        threshold = max(
            get_skew_threshold(spark),
            min(avg_partition_rows, _MAX_TASKS_PER_KEY * get_rows_per_task(spark)),
        )
        return {
            value: count for value, count in self.largest.items() if count > threshold
        }

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the keys in ``rows``. If ``largest`` lists them all, use a predicate that can be pushed down."""
        if sum(self.largest.values()) == self.total:
            return df.filter(self._is_listed)
        return df.join(
            self.rows.select(self.key).distinct(), self.key, "left_semi"
        ).select(*df.columns)

    @cached_property
    def _is_listed(self) -> Column:
        """Build the ``IN`` predicate. ``isin`` makes several JVM calls per value, so integers go in one SQL string."""
        if self.largest and all(isinstance(value, int) for value in self.largest):
            return expr(f"`{self.key}` IN ({', '.join(map(str, self.largest))})")
        return col(self.key).isin(list(self.largest))


def find_skewed_keys(df: DataFrame, key: str) -> dict[object, int]:
    """Return the skewed keys of ``df`` with their row counts, as defined by :meth:`KeyCounts.heavy`."""
    return KeyCounts.of(df, key, above=get_skew_threshold(df.sparkSession)).heavy()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which for file sources is based on file size. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _hashable_columns(df: DataFrame) -> Iterator[Column | str]:
    """Yield every column, casting those that contain maps or variants to string because Spark cannot hash them."""
    for field in df.schema:
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        yield (
            quoted_name
            if _is_hashable(field.dataType)
            else col(quoted_name).cast("string")
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    skewed_keys: Mapping[object, int],
    how: str = "inner",
    row_count: int = 0,
) -> DataFrame:
    """Shuffle join that salts the rows of ``skewed_keys`` and replicates their matching lookup rows for each salt.

    Skew is handled on the first of ``join_keys``. Skewed keys share a fixed number of salts in proportion to their
    row counts, which bounds replication. Null keys are also salted, since an outer join keeps them. If the
    ``row_count`` of ``df`` is not given, Spark sizes the partitions.
    """
    key = col(join_keys[0])
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_salts = lit(1)
    skewed_row_count = sum(skewed_keys.values())
    if skewed_keys:
        salt_counts = [
            math.ceil(total_salts * count / skewed_row_count)
            for count in skewed_keys.values()
        ]
        salts_for_key = map_from_arrays(lit(list(skewed_keys)), lit(salt_counts))[key]
        num_salts = when(key.isin(*skewed_keys), salts_for_key).otherwise(num_salts)
    row_salt = pmod(
        F.hash(*_hashable_columns(df)),
        when(key.isNull(), total_salts).otherwise(num_salts),
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    df = df.withColumn(_SALT_COLUMN, row_salt)
    lookup_df = lookup_df.withColumn(_SALT_COLUMN, exploded_salts)
    return bounded_shuffle_join(
        df, lookup_df, [*join_keys, _SALT_COLUMN], row_count, how
    ).drop(_SALT_COLUMN)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str = "device_id",
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``df`` to a lookup table that grows with the fleet.

    Spark broadcasts the lookup table if it is small enough. Otherwise this falls back to a salted join. Skewed keys
    are detected in ``df``, or in ``profile``, an optional DataFrame with the same keys that is cheaper to scan.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    return salted_join(
        df,
        lookup_df,
        [key],
        find_skewed_keys(df if profile is None else profile, key),
        how,
    )


def lookup_join_with_counts(
    df: DataFrame, lookup_df: DataFrame, key: str, count_column: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, for a stored table whose ``count_column`` is an upper bound on each key's rows in ``df``."""
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    skewed_df = lookup_df.filter(
        col(count_column) > get_skew_threshold(df.sparkSession)
    ).select(key, count_column)
    return salted_join(
        df,
        lookup_df,
        [key],
        dict(skewed_df.orderBy(desc(count_column)).limit(MAX_SKEWED_KEYS).collect()),
        how,
    )


def lookup_join_distinct(
    df: DataFrame, lookup_df: DataFrame, key: str = "device_id"
) -> DataFrame:
    """Run an inner :func:`lookup_join` on the distinct rows of ``df``. ``lookup_df`` must have unique keys.

    A broadcast join runs before deduplication, as it may drop most rows. A shuffle join runs after map-side
    deduplication, because all duplicates of a row get the same salt.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, key).distinct()
    return lookup_join(df.distinct(), lookup_df, key, profile=df)


def _is_small_input(df: DataFrame) -> bool:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        not df.isStreaming
        and estimate_size_bytes(df) < num_cores * _MIN_SCAN_SPLIT_BYTES
    )


def _repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    spark = df.sparkSession
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)), *keys
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores, ahead of expensive text parsing."""
    return _repartition_across_cores(df, key) if _is_small_input(df) else df


def rebalance(df: DataFrame, source_df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``df`` into even partitions. Spark sizes them, unless ``source_df`` is so small that cores would idle."""
    return (
        _repartition_across_cores(df, *keys)
        if _is_small_input(source_df)
        else df.hint("rebalance", *keys)
    )
