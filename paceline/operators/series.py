"""Ordered per-key processing that splits skewed keys across multiple tasks.

A window partitioned by device sorts all of a device's rows in one task, and one factory ID can hold a third of the
archive. A job is therefore written once against :class:`Series`, and :func:`apply_ordered_by_key` runs it twice:

* non-skewed keys use plain windows, with one shuffle and one sort for the whole job;
* skewed keys use a :class:`SlicedSeries`, which range-partitions them into slices by their full sort key. Slices are
  balanced however the rows are distributed in time, and slicing does not change the result.

In both cases the task count scales with the row count, so per-task sort memory is independent of the archive size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from paceline.functions.clock import to_micros
from paceline.operators.skew import (
    KeyCounts,
    bounded_shuffle_join,
    fits_broadcast,
    get_skew_threshold,
    repartition_by_row_count,
    salted_join,
)
from paceline.operators.slices import sample_slice_boundaries
from paceline.session import materialise

_SLICE_PREFIX = "_slice_by_"


def before(column: str) -> Column:
    """Return the lag value of a column requested from :func:`apply_ordered_by_key` via ``Neighbours.back``."""
    return col(f"{column}_before")


def after(column: str) -> Column:
    """Return the lead value of a column requested from :func:`apply_ordered_by_key` via ``Neighbours.ahead``."""
    return col(f"{column}_after")


@dataclass(frozen=True)
class Neighbours:
    """The lag (``back``) and lead (``ahead``) columns that a job needs, at an offset of ``distance`` rows."""

    back: Sequence[str] = ()
    ahead: Sequence[str] = ()
    distance: int = 1

    def over(self, window: WindowSpec) -> dict[str, Column]:
        lag_columns = {
            f"{name}_before": lag(name, self.distance).over(window)
            for name in self.back
        }
        return lag_columns | {
            f"{name}_after": lead(name, self.distance).over(window)
            for name in self.ahead
        }


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate: a window function, a per-slice aggregate, and an ordered merge of two partial results."""

    along: Callable[[Column], Column]
    total: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = RunningAggregate(
    F.sum, lambda value, position: F.sum(value), lambda a, b: coalesce(a + b, a, b)
)
MAX = RunningAggregate(F.max, lambda value, position: F.max(value), greatest)
LATEST = RunningAggregate(
    lambda value: last(value, ignorenulls=True),
    lambda value, position: max_by(value, when(value.isNotNull(), position)),
    lambda a, b: coalesce(b, a),
)


@dataclass(frozen=True)
class Series:
    """Window operations over about ``row_count`` rows, sorted by ``order``, which must be unique within each key."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    row_count: int = 0

    def by(self, *order: str) -> Series:
        """Return a series with the same keys and a different sort order, for events derived from the rows."""
        return replace(self, order=order)

    def per(self, *columns: str) -> Series:
        """Return a series with the same sort order and ``columns`` added to the partition keys."""
        return replace(self, keys=(*self.keys, *columns))

    def arrange(self, df: DataFrame, neighbours: Neighbours, copies: bool) -> DataFrame:
        """Deduplicate if ``copies`` is set, then add lag and lead columns. Duplicates are adjacent, so one sort does both."""
        window = self._window()
        if copies:
            is_duplicate = reduce(
                and_,
                [col(name).eqNullSafe(lag(name).over(window)) for name in self.order],
            )
            df = (
                df.withColumn("_repeats", is_duplicate)
                .filter("NOT _repeats")
                .drop("_repeats")
            )
        return df.withColumns(neighbours.over(window))

    def running(
        self, df: DataFrame, **aggregates: tuple[RunningAggregate, Column]
    ) -> DataFrame:
        """For each ``name=(agg, value)``, add the running aggregate of the value up to and including the current row."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                name: agg.along(value).over(running_window)
                for name, (agg, value) in aggregates.items()
            }
        )

    def number_runs(self, df: DataFrame, **start_conditions: Column) -> DataFrame:
        """For each ``name=condition``, add a run ID that increments at every row where the condition is true or null."""
        increments = {
            name: (SUM, when(~condition, 0).otherwise(1))
            for name, condition in start_conditions.items()
        }
        return self.running(df, **increments)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the first key and ``also``. On the key alone, even a shuffle join reuses the window shuffle.

        This requires co-partitioning ``lookup_df`` with ``df``. Otherwise Spark reshuffles ``df`` whenever ``lookup_df``
        has more partitions and then coalesces by compressed size, so all downstream sorts grow with the archive.
        """
        join_keys = [self.keys[0], *also]
        if fits_broadcast(lookup_df):
            return df.join(lookup_df, join_keys, how)
        if also:
            return bounded_shuffle_join(df, lookup_df, join_keys, self.row_count, how)
        return df.join(self._dealt(lookup_df), join_keys, how)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return repartition_by_row_count(df, self.row_count, self.keys[0])

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


@dataclass(frozen=True)
class SlicedSeries(Series):
    """An :class:`Series` over the skewed keys in ``heavy``, which have about ``row_count`` rows.

    Without keys, the ordering is global.
    """

    heavy: Mapping[object, int] = field(default_factory=dict)

    def arrange(self, df: DataFrame, neighbours: Neighbours, copies: bool) -> DataFrame:
        """Extend each slice with overlap rows from adjacent slices, compute lag and lead, then drop the overlap."""
        boundaries = sample_slice_boundaries(
            df, self._sort_key(df), self.row_count, neighbours.distance
        )
        if copies and boundaries.most_copies > get_skew_threshold(df.sparkSession):
            # Duplicates of one row cannot be split across slices, so deduplicate them map-side first.
            df = df.distinct()
        df = self._dealt(boundaries.assign_with_overlap(df, self._slice, "_borrowed"))
        windowed_df = super().arrange(df, neighbours, copies)
        return windowed_df.filter("NOT _borrowed").drop("_borrowed")

    def running(
        self, df: DataFrame, **aggregates: tuple[RunningAggregate, Column]
    ) -> DataFrame:
        """Compute running aggregates within each slice and merge them with the aggregate of all preceding slices."""
        is_sliced = self._slice in df.columns
        if not is_sliced:
            df = materialise(df)
            df = sample_slice_boundaries(df, self._sort_key(df), self.row_count).assign(
                df, self._slice
            )
        partitioned_df = df if is_sliced else self._dealt(df)
        # Spark may sort a task's whole input for any aggregate but a sum, and a stored split can hold millions of rows.
        agg_input_df = (
            df if all(agg is SUM for agg, _ in aggregates.values()) else partitioned_df
        )
        slice_keys = [*self.keys, self._slice]
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(self._slice)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        position = struct(*self.order)
        prefix_df = materialise(
            agg_input_df.groupBy(*slice_keys)
            .agg(
                *[
                    agg.total(value, position).alias(name)
                    for name, (agg, value) in aggregates.items()
                ]
            )
            .withColumns(
                {
                    name: agg.along(col(name)).over(preceding_window)
                    for name, (agg, _) in aggregates.items()
                }
            )
        )
        prefix_df = prefix_df.toDF(*[f"_carried_{name}" for name in prefix_df.columns])
        if len(self.keys) <= 1:
            # The slice and skewed key counts are bounded, and a shuffle join would lose the row-count partitioning.
            prefix_df = broadcast(prefix_df)
        join_condition = [
            col(name).eqNullSafe(col(f"_carried_{name}")) for name in slice_keys
        ]
        merged_columns = {
            name: agg.merge(col(f"_carried_{name}"), col(name))
            for name, (agg, _) in aggregates.items()
        }
        partial_df = super().running(partitioned_df, **aggregates)
        return (
            partial_df.join(prefix_df, join_condition, "left")
            .withColumns(merged_columns)
            .drop(*prefix_df.columns)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join to the lookup rows of the skewed keys. These nearly always fit a broadcast; if not, use a salted join."""
        key = self.keys[0]
        lookup_df = lookup_df.filter(col(key).isin(*self.heavy))
        if not fits_broadcast(lookup_df):
            lookup_df = materialise(lookup_df)
        if fits_broadcast(lookup_df):
            return super().join(df, lookup_df, how, also)
        joined_df = salted_join(
            df, lookup_df, [key, *also], self.heavy, how, self.row_count
        )
        return self._dealt(joined_df) if self._slice in joined_df.columns else joined_df

    def _dealt(self, df: DataFrame) -> DataFrame:
        return repartition_by_row_count(df, self.row_count, *self.keys, self._slice)

    def _sort_key(self, df: DataFrame) -> list[Column]:
        """Return numeric columns that preserve the row order. A single skewed key is constant, so it is omitted."""
        dtypes = dict(df.dtypes)
        sort_columns = [
            to_micros(name) if dtypes[name] == "timestamp_ntz" else col(name)
            for name in self.order
        ]
        if len(self.heavy) > 1:
            sort_columns.insert(
                0, array_position(lit(list(self.heavy)), col(self.keys[0]))
            )
        return sort_columns

    @property
    def _slice(self) -> str:
        return _SLICE_PREFIX + "_".join(self.order)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, self._slice).orderBy(*self.order)


def _drop_slice_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[name for name in df.columns if name.startswith(_SLICE_PREFIX)])


def apply_ordered_by_key(
    df: DataFrame,
    transform: Callable[[DataFrame, Series], DataFrame] = lambda df, series: df,
    neighbours: Neighbours = Neighbours(),
    key: str = "device_id",
    order: Sequence[str] = ("ts", "reading_id"),
    copies: bool = True,
    profile: DataFrame | None = None,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Sort each ``key``'s rows by ``order``, add the lag and lead columns in ``neighbours``, and apply ``transform``.

    The key and order columns must not be null, and the order columns must be timestamps or numbers. If ``copies`` is
    set, rows that tie on the order are treated as duplicates and only one is kept. Unless ``counts`` is given, keys
    are counted in ``df``, or in ``profile``, an optional DataFrame with the same keys that is cheaper to scan.
    """

    def apply_transform(subset_df: DataFrame, series: Series) -> DataFrame:
        return transform(series.arrange(subset_df, neighbours, copies), series)

    if counts is None:
        counts = KeyCounts.of(
            df if profile is None else profile,
            key,
            above=get_skew_threshold(df.sparkSession),
        )
    skewed_keys = counts.heavy()
    plain_series = Series(
        (key,), tuple(order), counts.total - sum(skewed_keys.values())
    )
    if not skewed_keys:
        return apply_transform(
            repartition_by_row_count(df, plain_series.row_count, key), plain_series
        )
    sliced_series = SlicedSeries(
        plain_series.keys, plain_series.order, sum(skewed_keys.values()), skewed_keys
    )
    is_skewed = col(key).isin(*skewed_keys)
    non_skewed_df = repartition_by_row_count(
        df.filter(~is_skewed), plain_series.row_count, key
    )
    return apply_transform(non_skewed_df, plain_series).unionByName(
        _drop_slice_columns(apply_transform(df.filter(is_skewed), sliced_series))
    )


def with_running_total(
    df: DataFrame,
    order: Sequence[str],
    value: Column,
    output_column: str,
    row_count: int,
) -> DataFrame:
    """Add the inclusive running sum of ``value`` over about ``row_count`` rows, sorted globally by ``order``."""
    return _drop_slice_columns(
        SlicedSeries((), tuple(order), row_count).running(
            df, **{output_column: (SUM, value)}
        )
    )
