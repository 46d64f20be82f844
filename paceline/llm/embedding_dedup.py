"""Cluster embeddings by cosine similarity threshold, using an exact tiled comparison in the principal-axis basis.

1. Identical vectors are deduplicated, and the principal axes are computed from the vectors' second moments.
2. Vectors are sorted along a space-filling curve over the leading axes and partitioned into task-sized *panels*.
3. Panel pairs are pruned when their bounding boxes rule out any link. Each panel is compared with only a few others
   per *wave*, so the shuffle files stay a small multiple of the input regardless of the number of panels.
4. A task compares its panels tile by tile (:mod:`paceline.llm.cosine_tiles`). It returns a count and one edge for each
   linked vector, so a large cluster of near-duplicates is never expanded into a list of pairs.

No link is missed. The trade-off is that no panel pairs can be pruned for data without dominant axes, such as pure
noise: the bound still skips at least half of the products, but their number grows quadratically with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from paceline.llm.batches import sum_partition_vectors
from paceline.llm.cosine_tiles import (
    TOLERANCE,
    PrincipalAxes,
    LinkAccumulator,
    Tile,
    find_tile_links,
    rescale_vectors,
)
from paceline.operators.components import connected_components
from paceline.operators.series import with_running_total
from paceline.operators.skew import lookup_join_with_counts
from paceline.session import materialise, materialise_and_clean_up

_TILE_ROWS = 512
_MIN_PANEL_ROWS = 4 * _TILE_ROWS
_PROBE_PANELS_PER_WAVE = 2
_WAVES_PER_MERGE = 16
_CURVE_BITS = 40
_BOX_AXES = 16
# The moment matrix of longer vectors would be too large to collect, so they are compared without rotation.
_MAX_ROTATED_LENGTH = 4096

_COMPONENT_COLUMNS = ("digest", "copies", "n_links", "component_id")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix, norms = rescale_vectors(_to_matrix(vectors))
    return matrix / norms[:, None]


def _group_indices_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[np.ndarray]:
    """Yield the row indices for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if it is invalid. Spark orders NaN above infinity."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    is_valid = (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )
    return when(
        is_valid,
        concat_ws(":", *[F.hex(xxhash64(lit(seed), vector)) for seed in (1, 2)]),
    )


def compute_principal_axes(vectors: DataFrame, length: int) -> PrincipalAxes:
    """Compute the principal axes of all valid ``vector`` values of the given ``length``, after normalising them."""
    if length > _MAX_ROTATED_LENGTH:
        return PrincipalAxes(np.ones((1, 1)), np.ones(1))

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        unit_matrices = (
            _to_unit_vectors(batch["vector"]) for batch in batches if len(batch)
        )
        return sum(
            (matrix.T @ matrix for matrix in unit_matrices), np.zeros((length, length))
        ).ravel()

    same_length_df = vectors.select("vector").filter(size("vector") == length)
    return PrincipalAxes.of(
        sum_partition_vectors(same_length_df, compute_moments, length**2).reshape(
            length, length
        )
    )


def curve_positions(unit_vectors: np.ndarray, spreads: np.ndarray) -> np.ndarray:
    """Return each vector's position on a space-filling curve.

    Each bit bisects the currently widest axis, so neighbours on the curve share a small bounding box.
    """
    residuals = unit_vectors.T.copy()
    spreads = spreads[: unit_vectors.shape[1]].copy()
    positions = np.zeros(len(unit_vectors), np.int64)
    for _ in range(_CURVE_BITS):
        axis = spreads.argmax()
        in_upper_half = residuals[axis] >= 0
        residuals[axis] -= np.where(in_upper_half, spreads[axis], -spreads[axis])
        spreads[axis] /= 2
        positions = 2 * positions + in_upper_half
    return positions


def _assign_panels(df: DataFrame, axes: PrincipalAxes, panel_values: int) -> DataFrame:
    """Deduplicate vectors and add a ``node`` id, a ``curve`` position and a ``panel`` of about ``panel_values`` values."""

    @arrow_udf("long")
    def curve_udf(vectors: pa.Array) -> pa.Array:
        positions = np.zeros(len(vectors), np.int64)
        for indices in _group_indices_by_length(vectors):
            positions[indices] = curve_positions(
                axes.rotated(_to_unit_vectors(vectors.take(indices))),
                np.sqrt(axes.variance),
            )
        return pa.array(positions)

    aggregations = [
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    ]
    nodes_df = materialise(
        df.groupBy("digest")
        .agg(*aggregations)
        .withColumn("node", monotonically_increasing_id())
    )
    positions_df = nodes_df.select(
        "node", size("vector").alias("length"), curve_udf("vector").alias("curve")
    )
    # Cap each vector's weight at the panel size so that panel ids stay contiguous.
    weight = least("length", lit(panel_values))
    positions_df = with_running_total(
        positions_df, ["length", "curve", "node"], weight, "values", nodes_df.count()
    )
    return nodes_df.join(
        positions_df.select(
            "node", "curve", expr(f"(`values` - 1) DIV {panel_values} AS panel")
        ),
        "node",
    )


def _leading_coordinates(
    axes: PrincipalAxes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leading = np.zeros((_BOX_AXES, len(batch)))
        for indices in _group_indices_by_length(batch["vector"]):
            coordinates = axes.rotated(
                _to_unit_vectors(batch["vector"].take(indices))
            ).T[:_BOX_AXES]
            leading[: len(coordinates), indices] = coordinates
        yield pa.record_batch(
            {
                "panel": batch["panel"],
                **{f"axis{i}": values for i, values in enumerate(leading)},
            }
        )


def plan_meetings(
    nodes_df: DataFrame, axes: PrincipalAxes, threshold: float
) -> DataFrame:
    """Return ``(home, panel, wave)`` for each candidate panel pair that may contain a link, including self-pairs.

    Panels are arranged in a ring and each is paired with the half that follows it, so every pair is compared once and
    the work is roughly balanced.
    """
    axis_columns = [f"axis{i}" for i in range(_BOX_AXES)]
    schema = ", ".join(["panel long", *(f"{name} double" for name in axis_columns)])
    box = array(
        *[
            struct(F.min(name).alias("low"), F.max(name).alias("high"))
            for name in axis_columns
        ]
    ).alias("box")
    coordinates_df = nodes_df.select("panel", "vector").mapInArrow(
        partial(_leading_coordinates, axes), schema
    )
    boxes_df = materialise(coordinates_df.groupBy("panel").agg(box))

    def interval_gap(a: Column, b: Column) -> Column:
        return greatest(a["low"] - b["high"], b["low"] - a["high"], lit(0.0))

    num_panels = boxes_df.count()
    home = col("home")
    step = col("step")
    pairs_df = boxes_df.toDF("home", "home_box").withColumn(
        "step", explode(sequence(lit(0), lit(num_panels // 2)))
    )
    pairs_df = pairs_df.filter((2 * step < num_panels) | (home < step)).withColumn(
        "panel", (home + step) % num_panels
    )
    max_cosine = (
        1
        - aggregate(
            zip_with("home_box", "box", interval_gap),
            lit(0.0),
            lambda acc, gap: acc + gap * gap,
        )
        / 2
    )
    candidates_df = pairs_df.join(boxes_df, "panel").filter(
        max_cosine >= threshold - TOLERANCE
    )
    probe_index = greatest(
        row_number().over(Window.partitionBy("home").orderBy("step")) - 2, lit(0)
    )
    return candidates_df.select(
        "home", "panel", floor(probe_index / _PROBE_PANELS_PER_WAVE).alias("wave")
    )


def _compare(
    table: pa.Table, axes: PrincipalAxes, threshold: float, with_itself: bool
) -> pa.Table:
    """Find the links between a home panel and its probe panels, and within the home panel if ``with_itself`` is set."""
    table = table.sort_by([("panel", "ascending"), ("curve", "ascending")])
    panel_ids = table["panel"].to_numpy()
    home_id = table["home"][0].as_py()
    accumulator = LinkAccumulator(table["copies"].to_numpy())
    for indices in _group_indices_by_length(table["vector"]):
        matrix = _to_matrix(table["vector"].take(indices))
        stops = axes.stops(matrix.shape[1], threshold)

        def build_tiles(selected: np.ndarray) -> Iterator[tuple[np.ndarray, Tile]]:
            chunks = (
                selected[start : start + _TILE_ROWS]
                for start in range(0, len(selected), _TILE_ROWS)
            )
            return (
                (indices[chunk], Tile.of(matrix[chunk], axes, stops))
                for chunk in chunks
            )

        def compare_tiles(
            probe_indices: np.ndarray,
            probe_tile: Tile,
            candidates: list[tuple[np.ndarray, Tile]],
        ) -> None:
            for tile_indices, tile in candidates:
                if tile is not probe_tile and tile.is_close_to(probe_tile, threshold):
                    accumulator.add_all(tile_indices, probe_indices)
                elif not tile.is_far_from(probe_tile, threshold):
                    rows, columns, link_mask = find_tile_links(
                        tile, probe_tile, threshold
                    )
                    if link_mask.any():
                        accumulator.add(
                            tile_indices[rows], probe_indices[columns], link_mask
                        )

        home_tiles = list(build_tiles(np.flatnonzero(panel_ids[indices] == home_id)))
        for i, tile in enumerate(home_tiles if with_itself else []):
            compare_tiles(*tile, home_tiles[: i + 1])
        for tile in build_tiles(np.flatnonzero(panel_ids[indices] != home_id)):
            compare_tiles(*tile, home_tiles)
    linked_indices = np.flatnonzero(accumulator.links)
    node_ids = table["node"].to_numpy()
    return pa.table(
        {
            "node": node_ids[linked_indices],
            "root": node_ids[accumulator.roots(linked_indices)],
            "links": accumulator.links[linked_indices],
        }
    )


def _compute_links(
    nodes_df: DataFrame,
    pairs_df: DataFrame,
    axes: PrincipalAxes,
    threshold: float,
    waves: range,
) -> DataFrame:
    """Return ``(node, root, links)`` for these ``waves``: spanning edges, and the number of rows each vector links to."""
    spark = nodes_df.sparkSession
    if len(waves) > 1:
        chunk_size = math.ceil(len(waves) / _WAVES_PER_MERGE)
        chunks = [
            waves[start : start + chunk_size]
            for start in range(0, len(waves), chunk_size)
        ]
        link_dfs = [
            materialise_and_clean_up(
                spark,
                partial(_compute_links, nodes_df, pairs_df, axes, threshold, chunk),
            )
            for chunk in chunks
        ]
        combined_df = reduce(lambda left, right: left.union(right), link_dfs)
        return combined_df.groupBy("node", "root").agg(F.sum("links").alias("links"))

    def compare_panels(table: pa.Table) -> pa.Table:
        return _compare(table, axes, threshold, with_itself=waves[0] == 0)

    exploded_panel = explode(array("home", "panel")).alias("panel")
    task_panels_df = materialise(
        pairs_df.filter(col("wave") == waves[0])
        .select(col("home").cast("int"), exploded_panel)
        .distinct()
    )
    num_tasks = task_panels_df.agg(count_distinct("home")).first()[0]
    partitioned_df = (
        nodes_df.drop("digest", "first_id")
        .join(task_panels_df, "panel")
        .repartitionById(num_tasks, "home")
    )
    return partitioned_df.groupBy("home").applyInArrow(
        compare_panels, "node long, root long, links long"
    )


def _compute_components(
    valid_df: DataFrame, threshold: float, panel_values: int
) -> DataFrame:
    """Return ``(digest, copies, n_links, component_id)`` for each distinct vector in ``valid_df``."""
    spark = valid_df.sparkSession
    total_values, length = valid_df.agg(
        F.sum(size("vector")), mode(size("vector"), True)
    ).first()
    if not total_values:
        return valid_df.selectExpr("digest", "0L", "0L", "vec_id").toDF(
            *_COMPONENT_COLUMNS
        )
    # Smaller panels keep all cores busy on a small table.
    values_per_core = max(
        math.ceil(total_values / spark.sparkContext.defaultParallelism),
        _MIN_PANEL_ROWS * length,
    )
    axes = compute_principal_axes(valid_df, length)
    nodes_df = materialise_and_clean_up(
        spark,
        lambda: _assign_panels(valid_df, axes, min(panel_values, values_per_core)),
    )
    pairs_df = materialise(plan_meetings(nodes_df, axes, threshold))
    waves = range(pairs_df.agg(F.max("wave")).first()[0] + 1)
    links_df = materialise_and_clean_up(
        spark, lambda: _compute_links(nodes_df, pairs_df, axes, threshold, waves)
    )

    members_df = nodes_df.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    members_df = members_df.join(
        connected_components(links_df.select("node", "root")), "node", "left"
    )
    members_df = materialise(
        members_df.drop("vector", "curve").withColumn(
            "component", coalesce("component", "node")
        )
    )
    components_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("name"), count("*").alias("size")
    )
    joined_df = lookup_join_with_counts(
        members_df,
        materialise(components_df.filter(col("size") > 1)),
        "component",
        "size",
        "left",
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return joined_df.select(
        "digest", "copies", n_links, coalesce("name", "first_id")
    ).toDF(*_COMPONENT_COLUMNS)


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, panel_values: int = 1 << 21
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows and return each row's ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``; identical vectors
    are always linked. ``component_id`` is the smallest id in the connected component, and the row with that id is
    kept. ``panel_values`` is the number of coordinates per panel; a task holds three panels. It does not affect the
    result.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors may have any
    length, but only those of equal length can be linked. Rows with duplicate ids are all counted. A row with a null id
    is linked like any other, but never supplies the component id and is never kept. Other columns are ignored, and
    empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    vectors_df = embeddings.select(
        "vec_id", vector.alias("vector"), _digest(vector).alias("digest")
    )
    valid_df = vectors_df.filter(col("digest").isNotNull())
    components_df = materialise_and_clean_up(
        embeddings.sparkSession,
        lambda: _compute_components(valid_df, threshold, panel_values),
    )
    joined_df = lookup_join_with_counts(
        vectors_df.drop("vector"), components_df, "digest", "copies", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return joined_df.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )
