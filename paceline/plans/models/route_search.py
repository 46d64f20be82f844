"""Exhaustive search for a longer ride (the leader) that a given ride (the follower) matches.

A follower may mismatch its leader in up to a fifth of its sections. Any sample of one section more than that therefore
contains a match, at an elevation that the leader also passes through. This allows the elevation bins of the early
sections to serve as blocking keys. A follower with too few early sections is compared with all rides instead.

The rides in a bin are compared in tiles of bounded size, and each tile emits only the best match per follower. The same
pigeonhole argument prunes most pairs within a tile: if a follower's sections are split into more blocks than the number
of allowed mismatches, at least one block must match in full. Bitmasks test this for 64 leaders at a time, and only the
candidates that pass are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_sort,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from paceline.operators.ranking import get_top_row_per_key
from paceline.operators.skew import lookup_join_with_counts
from paceline.session import materialise, register_pickle_by_value

TOLERANCE_M = 2.0
MIN_AGREEMENT = 0.8

_EARLY_SECTIONS = 8
_ELEVATION_BIN_M = 32.0
# Catch-all bin that contains every ride as a leader.
_WILDCARD_BIN = 1 << 40
_TILE_RIDES = 16_384

# Prevents floating-point error from rounding up a ratio of exactly MIN_AGREEMENT.
_EPSILON = 1e-9
# Its multiples are evenly distributed modulo 1, so each block gets sections from across the whole ride.
_HASH_MULTIPLIER = 0.6180339887
_ALL_BITS = ~np.uint64(0)

_MATCH_SCHEMA = pa.schema(
    {
        "ride_id": pa.int64(),
        "other": pa.int64(),
        "agreement": pa.float64(),
        "other_km": pa.float64(),
    }
)


def _build_elevation_matrix(rides: pa.Table, length: int) -> np.ndarray:
    """Return one row per ride with the elevations of its first ``length`` sections, or NaN where missing."""
    row_indices = np.repeat(
        np.arange(len(rides)), pc.list_value_length(rides["sections"]).to_numpy()
    )
    sections, values = (
        pc.list_flatten(rides[name]).to_numpy() for name in ("sections", "elevations")
    )
    elevations = np.full((len(rides), length), np.nan)
    in_range = sections < length
    elevations[row_indices[in_range], sections[in_range]] = values[in_range]
    return elevations


def compute_tolerance_bands(
    rides: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max matching elevation per section, allowing a half-section offset; NaN if there is none."""
    padded = np.pad(
        _build_elevation_matrix(rides, length + 1),
        ((0, 0), (1, 0)),
        constant_values=np.nan,
    )
    previous = padded[:, :-2]
    current = padded[:, 1:-1]
    following = padded[:, 2:]
    centre = np.where(np.isnan(current), (previous + following) / 2, current)
    samples = [centre, (centre + previous) / 2, (centre + following) / 2]
    return np.fmin.reduce(samples) - TOLERANCE_M, np.fmax.reduce(samples) + TOLERANCE_M


def _build_overlap_bitmasks(
    elevations: np.ndarray, low: np.ndarray, high: np.ndarray, num_words: int
) -> np.ndarray:
    """Return a bitmask per elevation, with a bit set for each band that overlaps its one-metre interval.

    A cumulative XOR over the sorted intervals sets each band's bit at its start and clears it after its end.
    """
    metres, inverse_indices = np.unique(np.floor(elevations), return_inverse=True)
    word, bit = np.divmod(np.arange(len(low)), 64)
    toggles = np.zeros((len(metres) + 1, num_words), np.uint64)
    for boundary in (
        np.searchsorted(metres, np.floor(low)),
        np.searchsorted(metres, high, "right"),
    ):
        np.bitwise_xor.at(
            toggles, (boundary, word), np.uint64(1) << bit.astype(np.uint64)
        )
    return np.bitwise_xor.accumulate(toggles)[inverse_indices]


def _build_candidate_bitmasks(
    elevations: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a bitmask per follower, marking the leaders whose bands overlap it in every section of some block."""
    has_elevation = ~np.isnan(elevations)
    section_counts = has_elevation.sum(axis=1)
    num_words = (len(low) + 63) // 64
    block_counts = (
        section_counts
        - np.ceil(MIN_AGREEMENT * section_counts - _EPSILON).astype(int)
        + 1
    )
    block_masks = np.full((len(elevations), num_words), _ALL_BITS)
    candidates = np.zeros((len(elevations), num_words), np.uint64)
    block_progress = np.zeros(len(elevations), int)
    for section in np.argsort(np.arange(elevations.shape[1]) * _HASH_MULTIPLIER % 1):
        rows = np.flatnonzero(has_elevation[:, section])
        block_masks[rows] &= _build_overlap_bitmasks(
            elevations[rows, section], low[:, section], high[:, section], num_words
        )
        block_progress[rows] += block_counts[rows]
        completed = rows[block_progress[rows] >= section_counts[rows]]
        block_progress[completed] -= section_counts[completed]
        candidates[completed] |= block_masks[completed]
        block_masks[completed] = _ALL_BITS
    return candidates.astype("<u8", copy=False).view(np.uint8)


def _find_best_matches_in_tile(tile: pa.Table) -> pa.Table:
    """Return each follower's best match among the leaders sorted before it (longest first); ties go to the first."""
    tile = tile.sort_by(
        [
            ("distance_km", "descending"),
            ("ride_id", "ascending"),
            ("follows", "descending"),
        ]
    )
    is_follower = tile["follows"].to_numpy()
    matches = []
    followers = tile.filter(is_follower)
    leaders = tile.filter(~is_follower)
    if len(followers) and len(leaders):
        length = pc.max(pc.list_flatten(followers["sections"])).as_py() + 1
        elevations, (low, high) = _build_elevation_matrix(
            followers, length
        ), compute_tolerance_bands(leaders, length)
        section_counts = (~np.isnan(elevations)).sum(axis=1)
        num_longer = np.cumsum(~is_follower)[is_follower]
        leader_ids = leaders["ride_id"].to_numpy()
        distances = leaders["distance_km"].to_numpy()
        follower_ids = followers["ride_id"].to_numpy()
        candidate_masks = _build_candidate_bitmasks(elevations, low, high)
        for i in np.flatnonzero(candidate_masks.any(axis=1) & (num_longer > 0)):
            candidates = np.flatnonzero(
                np.unpackbits(
                    candidate_masks[i], count=num_longer[i], bitorder="little"
                ).view(bool)
            )
            scores = (
                (low[candidates] <= elevations[i]) & (elevations[i] <= high[candidates])
            ).sum(axis=1) / section_counts[i]
            if scores.max(initial=0) >= MIN_AGREEMENT:
                best = candidates[scores.argmax()]
                matches.append(
                    (follower_ids[i], leader_ids[best], scores.max(), distances[best])
                )
    return pa.table(
        [[match[index] for match in matches] for index in range(len(_MATCH_SCHEMA))],
        schema=_MATCH_SCHEMA,
    )


def _elevation_bin(elevation: Column) -> Column:
    return floor(elevation / _ELEVATION_BIN_M)


def _filter_early_sections(profile: Column, num_sections: int) -> Column:
    return map_filter(profile, lambda section, _: section < num_sections)


def _follower_bins(profile: Column) -> Column:
    """Return the elevation bins of a follower's first sections, taking one more section than may mismatch."""
    sample_size = (
        size(profile) - ceil(MIN_AGREEMENT * size(profile) - _EPSILON).cast("int") + 1
    )
    entries = array_sort(map_entries(_filter_early_sections(profile, _EARLY_SECTIONS)))
    bins = array_distinct(
        transform(
            F.slice(entries, 1, sample_size),
            lambda entry: _elevation_bin(entry["value"]),
        )
    )
    return when(size(entries) >= sample_size, bins).otherwise(array(lit(_WILDCARD_BIN)))


def _leader_bins(profile: Column) -> Column:
    """Return all bins that a leader's early tolerance bands can overlap. The last band depends on the next section."""
    elevations = map_values(_filter_early_sections(profile, _EARLY_SECTIONS + 1))
    bins = sequence(
        _elevation_bin(array_min(elevations) - TOLERANCE_M),
        _elevation_bin(array_max(elevations) + TOLERANCE_M),
    )
    return array_append(coalesce(bins, array().cast("array<long>")), lit(_WILDCARD_BIN))


def assign_blocking_keys(followers: DataFrame, rides: DataFrame) -> DataFrame:
    """Add a blocking ``key`` and a ``follows`` flag. Each follower shares a key with every ride it matches."""

    def select_members(df: DataFrame, is_follower: bool, keys: Column) -> DataFrame:
        profile_cols = [
            map_keys("profile").alias("sections"),
            map_values("profile").alias("elevations"),
        ]
        return df.select(
            "ride_id",
            "distance_km",
            *profile_cols,
            lit(is_follower).alias("follows"),
            keys.alias("keys"),
        )

    profile = col("profile")
    members = select_members(followers, True, _follower_bins(profile)).union(
        select_members(rides, False, _leader_bins(profile))
    )
    return materialise(members).withColumn("key", explode("keys")).drop("keys")


def _count_key_members(members: DataFrame) -> DataFrame:
    """Return member counts for the keys that pair a follower with at least one other ride."""
    is_follower = col("follows")
    key_counts = members.groupBy("key").agg(
        count("*").alias("members"),
        count_if(is_follower).alias("followers"),
        count_if(~is_follower).alias("leaders"),
        (F.min("ride_id") < F.max("ride_id")).alias("several"),
    )
    return materialise(
        key_counts.filter(
            (col("followers") > 0) & (col("leaders") > 0) & col("several")
        )
    )


def find_best_leaders(followers: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the best match as ``(ride_id, other, agreement)`` for each follower that matches a longer ride.

    Ties are broken by longest distance, then by lowest ride ID.
    """
    register_pickle_by_value(__name__)
    members = assign_blocking_keys(followers, rides)
    is_follower = col("follows")
    num_rows, num_cols = (
        ceil(col(side) / _TILE_RIDES) for side in ("followers", "leaders")
    )
    salt = pmod(xxhash64("ride_id"), when(is_follower, num_rows).otherwise(num_cols))
    replicas = sequence(lit(0), when(is_follower, num_cols).otherwise(num_rows) - 1)
    tile_ids = transform(
        replicas,
        lambda i: when(is_follower, salt * num_cols + i).otherwise(i * num_cols + salt),
    )
    with_counts = lookup_join_with_counts(
        members, _count_key_members(members), "key", "members"
    )
    tiled = with_counts.select(
        *members.columns, explode(tile_ids).alias("tile")
    ).groupBy("key", "tile")
    matches = tiled.applyInArrow(
        _find_best_matches_in_tile,
        "ride_id long, other long, agreement double, other_km double",
    )
    with_tiebreaker = matches.withColumn("earliness", bitwise_not("other"))
    return get_top_row_per_key(
        with_tiebreaker, ["ride_id"], ["agreement", "other_km", "earliness"]
    ).drop("other_km", "earliness")
