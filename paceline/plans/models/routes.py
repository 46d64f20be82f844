"""Group rides by route, using only elevation over distance.

Riders on the same route start at the same point but stop at different ones, and their speedometers differ by a few
percent. A ride's *profile* is therefore its mean elevation in sections that grow with the distance ridden, and a ride
*follows* a longer one if it stays close to that ride's profile over its whole length.

Locality-sensitive hashing (LSH) on shifted grids puts similar profiles in shared buckets. Within a bucket, each ride is
compared with the next longer ride and with the longest, which matches nearly all rides on a popular route at linear
cost. The remaining rides fall back to the exhaustive search in :mod:`~paceline.plans.models.route_search`, so every
ride that follows a longer one is linked to a parent. The resulting trees are the routes. A short ride that matches two
routes is assigned to only one and cannot merge them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    map_entries,
    map_filter,
    map_from_entries,
    size,
    struct,
    transform_values,
    when,
    xxhash64,
)

from paceline.operators.components import connected_components
from paceline.operators.ranking import get_top_row_per_key
from paceline.operators.readings import (
    MAX_RIDE_GAP,
    gap_since_previous,
    select_keyed_readings,
    with_ride_start,
    without_spikes,
)
from paceline.operators.series import (
    LATEST,
    SUM,
    Neighbours,
    Series,
    before,
    apply_ordered_by_key,
)
from paceline.operators.skew import lookup_join
from paceline.plans.models.route_search import (
    MIN_AGREEMENT,
    TOLERANCE_M,
    find_best_leaders,
)
from paceline.schemas import ELEVATION, SPEED
from paceline.session import materialise
from paceline.sources.tables import Tables

# Sections start at this length and grow by 10% each, so even a round-the-world ride has only about a hundred.
FIRST_SECTION_M = 150.0
SECTION_GROWTH = 0.1
# Rides with fewer sections (about 500 metres) match many routes.
MIN_SECTIONS = 4

# Each bucket hashes the quantised elevation of four sections, sampled from the first `depth` sections.
_HASH_DEPTHS = (4, 8, 16, 32, 64)
_HASH_GRIDS = 4
_HASH_CELL_M = 12.0
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def build_ride_profiles(readings: DataFrame) -> DataFrame:
    """Return one row per ride, keyed by its first reading, with a ``profile`` map from section to mean elevation."""

    def aggregate_profiles(df: DataFrame, series: Series) -> DataFrame:
        df = with_ride_start(df, series)
        step_distance = when(
            gap_since_previous() <= MAX_RIDE_GAP,
            coalesce(before(SPEED), SPEED) * gap_since_previous(),
        )
        df = series.per("started_at").running(
            df, ridden=(SUM, coalesce(step_distance, lit(0)))
        )
        metres = col("ridden") / 3_600_000
        section = floor(
            log1p(metres * SECTION_GROWTH / FIRST_SECTION_M)
            / math.log1p(SECTION_GROWTH)
        ).cast("int")
        sections = df.groupBy("device_id", "started_at", section.alias("section")).agg(
            avg(ELEVATION).alias("elevation"),
            F.max(metres).alias("metres"),
            F.min("reading_id").alias("ride_id"),
        )
        profile_entry = when(
            col("elevation").isNotNull(), struct("section", "elevation")
        )
        return sections.groupBy("device_id", "started_at").agg(
            F.min("ride_id").alias("ride_id"),
            (F.max("metres") / 1000).alias("distance_km"),
            map_from_entries(collect_list(profile_entry)).alias("profile"),
        )

    return apply_ordered_by_key(
        select_keyed_readings(readings, *without_spikes(SPEED, ELEVATION)),
        aggregate_profiles,
        Neighbours(back=["ts", SPEED]),
    )


def _lsh_buckets(profile: Column) -> Column:
    """Return one hash per depth and grid, skipping those with a missing section, plus a few fine-grid hashes.

    The fine-grid hashes cover the whole profile and its first sections. Their cell size does not exceed the tolerance,
    so among near-identical rides, and among very short ones, all but the longest are guaranteed a match.
    """
    fine_cells = array_sort(
        map_entries(
            transform_values(profile, lambda _, value: floor(value / TOLERANCE_M))
        )
    )
    hashes = [
        xxhash64(fine_cells),
        *(xxhash64(F.slice(fine_cells, 1, depth)) for depth in range(1, MIN_SECTIONS)),
    ]
    for depth in _HASH_DEPTHS:
        for grid in range(_HASH_GRIDS):
            sections = [
                min(depth - 1, point * depth // 4 + grid * depth // (4 * _HASH_GRIDS))
                for point in range(4)
            ]
            shifts = [
                (grid / _HASH_GRIDS + point * _GOLDEN_RATIO * grid) % 1
                for point in range(4)
            ]
            cells = [
                floor(profile[section] / _HASH_CELL_M + shift)
                for section, shift in zip(sections, shifts)
            ]
            hashes.append(
                when(sum(cells).isNotNull(), xxhash64(lit(depth), lit(grid), *cells))
            )
    return array_distinct(array_compact(array(*hashes)))


def agreement(profile: Column, reference: Column) -> Column:
    """Return the fraction of ``profile`` sections within tolerance of ``reference``, allowing a half-section offset."""

    def is_within_tolerance(section: Column, elevation: Column) -> Column:
        centre = coalesce(
            reference[section], (reference[section - 1] + reference[section + 1]) / 2
        )
        samples = [
            centre,
            (centre + reference[section - 1]) / 2,
            (centre + reference[section + 1]) / 2,
        ]
        return elevation.between(
            least(*samples) - TOLERANCE_M, greatest(*samples) + TOLERANCE_M
        )

    return size(map_filter(profile, is_within_tolerance)) / size(profile)


def _find_candidate_pairs(rides: DataFrame) -> DataFrame:
    """Pair each ride with the next longer and the longest ride (``other``) in each of its LSH buckets."""

    def pair_within_bucket(members: DataFrame, series: Series) -> DataFrame:
        next_longer = before("ride_id")
        members = series.running(
            members, longest=(LATEST, when(next_longer.isNull(), col("ride_id")))
        )
        candidates = explode(array(next_longer, col("longest"))).alias("other")
        return members.filter(next_longer.isNotNull()).select("ride_id", candidates)

    buckets = explode(_lsh_buckets(col("profile"))).alias("bucket")
    members = rides.select("ride_id", (-col("distance_km")).alias("shortness"), buckets)
    order_cols = ["shortness", "ride_id"]
    return apply_ordered_by_key(
        members,
        pair_within_bucket,
        Neighbours(back=["ride_id"]),
        "bucket",
        order_cols,
        copies=False,
    ).distinct()


def link_rides(profiles: DataFrame) -> DataFrame:
    """Return one ``(ride_id, other, agreement)`` row for every ride that follows a longer one."""
    other_profiles = profiles.select(
        col("ride_id").alias("other"), col("profile").alias("longer")
    )
    pairs = lookup_join(
        materialise(_find_candidate_pairs(profiles)), other_profiles, "other"
    ).join(profiles, "ride_id")
    scored = pairs.select(
        "ride_id", "other", agreement(col("profile"), col("longer")).alias("agreement")
    )
    lsh_matches = materialise(
        get_top_row_per_key(scored, ["ride_id"], ["agreement"]).filter(
            col("agreement") >= MIN_AGREEMENT
        )
    )
    return lsh_matches.unionByName(
        find_best_leaders(profiles.join(lsh_matches, "ride_id", "left_anti"), profiles)
    )


def group_routes(readings: DataFrame) -> DataFrame:
    """Return every ride with its ``route_id`` and the number of ``rides`` on that route.

    ``agreement`` measures how well the ride matches its parent, and is null for a route's longest ride. Rides with
    fewer than four sections are matched as usual but flagged with ``thin_evidence``. A ride with no elevation data
    cannot be compared and forms its own route.
    """
    rides = materialise(build_ride_profiles(readings))
    links = materialise(link_rides(rides.filter(size("profile") > 0)))
    roots = connected_components(links.select("ride_id", "other")).toDF(
        "ride_id", "root"
    )
    rides_with_route = materialise(
        rides.join(links, "ride_id", "left")
        .join(roots, "ride_id", "left")
        .withColumn("route_id", coalesce("root", "ride_id"))
        .withColumn("thin_evidence", size("profile") < MIN_SECTIONS)
        .select(
            "ride_id",
            "device_id",
            "started_at",
            "distance_km",
            "route_id",
            "agreement",
            "thin_evidence",
        )
    )
    route_sizes = rides_with_route.groupBy("route_id").agg(count("*").alias("rides"))
    return lookup_join(rides_with_route, route_sizes, "route_id").select(
        *rides_with_route.columns, "rides"
    )


def match_rides_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rides that followed the same route, so that riders can be compared on one course."""
    return group_routes(Tables(spark, data_dir).readings())
