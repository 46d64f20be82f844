"""Shrinking elevation traces to the few readings that redraw them.

A long ride is thinned in pieces that share their end points. Each piece reports the convex hulls of its first and last
line, from which the shared points that one line can pass are found and dropped. It also reports a lower bound on the
points that it needs, and the sum of these over all rides proves the result to be within twice the fewest. Only if it
does not are the rides to blame thinned again in longer pieces, and no piece ever outgrows a task.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from paceline.functions.clock import from_micros, to_micros
from paceline.functions.measures import is_in_valid_range
from paceline.operators.readings import (
    is_last_at_timestamp,
    select_keyed_readings,
    with_ride_start,
)
from paceline.operators.series import SUM, Neighbours, Series, apply_ordered_by_key
from paceline.operators.skew import lookup_join
from paceline.plans.rides import polylines
from paceline.schemas import ELEVATION
from paceline.session import materialise, register_pickle_by_value
from paceline.sources.tables import Tables

TOLERANCE_M = 2
READINGS_PER_CHUNK = 50_000
MAX_PIECE_READINGS = 800_000

_RIDE_KEY = ["device_id", "started_at"]
_HULL_TYPE = pa.list_(pa.list_(pa.int64()))
_SIMPLIFIED_CHUNK_TYPE = pa.struct(
    [
        ("kept", pa.list_(pa.int32())),
        ("needed", pa.int64()),
        ("head", _HULL_TYPE),
        ("tail", _HULL_TYPE),
    ]
)


def _simplify_chunks(points: DataFrame, tolerance: int, size: int) -> DataFrame:
    """Per ride and ``piece`` of ``size`` points: the ``kept`` points, the ``needed`` ones, and its two hulls."""

    @arrow_udf(
        "kept array<int>, needed long, head array<array<long>>, tail array<array<long>>"
    )
    def thin(all_times: pa.Array, all_heights: pa.Array) -> pa.Array:
        results = []
        for times, heights in (
            (t.as_py(), h.as_py()) for t, h in zip(all_times, all_heights)
        ):
            needed = polylines.inner_points_lower_bound(times, heights, tolerance)
            kept = polylines.simplify_polyline(times, heights, tolerance, needed)
            if len(kept) > 2 * (needed + 2):
                needed = polylines.count_min_inner_points(times, heights, tolerance)
            lines = [slice(ends[0], ends[-1] + 1) for ends in (kept[:2], kept[-2:])]
            results.append(
                (
                    kept,
                    needed,
                    *[
                        polylines.convex_hull(list(zip(times[line], heights[line])))
                        for line in lines
                    ],
                )
            )
        return pa.array(results, _SIMPLIFIED_CHUNK_TYPE)

    index = col("count") - 1
    own = floor(index / size)
    pieces = when((index > 0) & (index % size == 0), array(own - 1, own)).otherwise(
        array(own)
    )
    trace = sort_array(collect_list(struct("micros", ELEVATION, "reading_id"))).alias(
        "trace"
    )
    traces = (
        points.withColumn("piece", explode(pieces))
        .groupBy(*_RIDE_KEY, "piece")
        .agg(trace)
    )
    traces = traces.filter((col("piece") == 0) | (F.size("trace") > 1))
    traces = traces.withColumn("thinned", thin("trace.micros", f"trace.{ELEVATION}"))
    kept = transform("thinned.kept", lambda at: get("trace", at)).alias("kept")
    return traces.select(
        *_RIDE_KEY, "piece", kept, "thinned.needed", "thinned.head", "thinned.tail"
    )


def _merge_ride_chunks(pieces: DataFrame, tolerance: int) -> DataFrame:
    """Per ride, the times of its ``needless`` border points, and its largest possible ``excess`` over twice its fewest.

    That of a ride of one piece is never above 0.
    """

    @arrow_udf("array<long>")
    def needless(rides: pa.Array) -> pa.Array:
        ends = (
            [(piece["head"], piece["tail"]) for piece in ride.as_py()] for ride in rides
        )
        return pa.array(
            [polylines.find_redundant_boundaries(ride, tolerance) for ride in ends],
            pa.list_(pa.int64()),
        )

    rides = pieces.groupBy(*_RIDE_KEY).agg(
        sort_array(collect_list(struct("piece", "head", "tail"))).alias("ends"),
        (F.sum(F.size("kept") - 1) + 1).alias("points"),
        (F.sum("needed") + 2).alias("needed"),
    )
    is_long = F.size("ends") > 1
    rides = rides.withColumn("needless", needless(F.filter("ends", lambda _: is_long)))
    excess = col("points") - F.size("needless") - 2 * least("needed", "points")
    excess = when(is_long, excess).otherwise(least(excess, lit(0)))
    return rides.select(*_RIDE_KEY, "needless", excess.alias("excess"))


def simplify_profiles(
    readings: DataFrame, tolerance: int = TOLERANCE_M, piece: int = READINGS_PER_CHUNK
) -> DataFrame:
    """A subset of each ride's readings whose connecting lines pass all others within ``tolerance`` metres.

    In all, it has at most twice as many readings as the smallest such subset. If that cannot be shown with pieces that
    fit a task, which takes a table of little else but one endless zigzag at the very tolerance, the job stops.
    """
    register_pickle_by_value(polylines.__name__)

    def number(rows: DataFrame, series: Series) -> DataFrame:
        rows = with_ride_start(rows, series).filter(is_last_at_timestamp())
        rows = series.per("started_at").running(rows, count=(SUM, lit(1)))
        return rows.select(
            *_RIDE_KEY,
            "count",
            to_micros("ts").alias("micros"),
            ELEVATION,
            "reading_id",
        )

    known = select_keyed_readings(
        readings.filter(is_in_valid_range(ELEVATION)), ELEVATION
    )
    points = apply_ordered_by_key(known, number, Neighbours(back=["ts"], ahead=["ts"]))
    results = []
    pending = points
    while True:
        pieces = materialise(_simplify_chunks(pending, tolerance, piece))
        rides = materialise(_merge_ride_chunks(pieces, tolerance))
        is_proven = (rides.agg(F.sum("excess")).first()[0] or 0) <= 0
        unproven = rides.filter(lit(not is_proven) & (col("excess") > 0)).select(
            *_RIDE_KEY
        )
        needless = rides.select(*_RIDE_KEY, explode("needless").alias("micros"))
        # The first point of a later piece is the last of the piece before it.
        own = F.filter("kept", lambda _, at: (at > 0) | (col("piece") == 0))
        kept = pieces.join(unproven, _RIDE_KEY, "left_anti").select(
            *_RIDE_KEY, inline(own)
        )
        results.append(kept.join(needless, [*_RIDE_KEY, "micros"], "left_anti"))
        if is_proven:
            break
        if 4 * piece > MAX_PIECE_READINGS:
            raise RuntimeError(
                f"Pieces of {piece} readings do not thin these rides to twice their fewest points."
            )
        again = lookup_join(points, unproven.toDF("device_id", "again"), profile=known)
        pending = again.filter(col("started_at") == col("again"))
        piece = 4 * piece
    return reduce(DataFrame.union, results).select(
        "reading_id",
        "device_id",
        col("started_at").alias("ride_started_at"),
        from_micros(col("micros")).alias("ts"),
        ELEVATION,
    )


def thin_elevation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each ride's elevation trace to within two metres, for charts and long-term storage."""
    return simplify_profiles(Tables(spark, data_dir).readings())
