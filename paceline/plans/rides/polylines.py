"""Polyline simplification: select a subset of points that approximates a trace within a vertical tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np

Point = tuple[int, int]

_BLOCK_POINTS = 128


def _find_reachable_points(
    times: list[int], heights: list[int], start: int, tolerance: int
) -> list[int]:
    """Return the indices reachable from ``start`` by a segment within ``tolerance`` of every intermediate point."""
    start_time = times[start]
    start_height = heights[start]
    min_slope = -math.inf
    max_slope = math.inf
    reachable = []
    for end in range(start + 1, len(times)):
        dt = times[end] - start_time
        dh = heights[end] - start_height
        if min_slope <= dh / dt <= max_slope:
            reachable.append(end)
        min_slope = max(min_slope, (dh - tolerance) / dt)
        max_slope = min(max_slope, (dh + tolerance) / dt)
        if min_slope > max_slope:
            break
    return reachable


def inner_points_lower_bound(
    times: list[int], heights: list[int], tolerance: int
) -> int:
    """Return a lower bound on the number of inner points in any valid simplification.

    The bound holds even if the trace extends beyond both ends. Any two points covered by one valid segment are
    mutually reachable at twice the tolerance, so each break in reachability requires another point.
    """
    start, num_segments = 0, 0
    while start < len(times) - 1:
        reachable = _find_reachable_points(times, heights, start, 2 * tolerance)
        start += sum(
            end == expected for expected, end in enumerate(reachable, start + 1)
        )
        num_segments += 1
    return max(num_segments - 1, 0)


def _compute_shortest_paths(
    times: list[int], heights: list[int], tolerance: int, lines: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Update ``lines`` in place with the minimum number of segments needed to reach each point.

    Returns each point's predecessor and the open start points. A start is *open* while some line from it stays within
    tolerance of all later points; the slopes of those lines form its feasible cone.

    Points are processed in blocks. Earlier starts are tried in order of segment count until the whole block is reached,
    and only the block's convex hull narrows their cones. This keeps long flat sections, where all starts stay open, cheap.
    """
    t = np.array(times) - times[0]
    h = np.array(heights)
    predecessors = np.zeros(len(times), int)
    starts, min_slope, max_slope = np.empty(0, int), np.empty(0), np.empty(0)

    def slope_matrix(
        from_idx: np.ndarray, to_idx: np.ndarray, offset: int = 0
    ) -> np.ndarray:
        dt = t[to_idx] - t[from_idx, None]
        return (h[to_idx] - h[from_idx, None] + offset) / np.where(dt > 0, dt, np.nan)

    for block_start in range(0, len(t), _BLOCK_POINTS):
        block = np.arange(block_start, min(block_start + _BLOCK_POINTS, len(t)))
        lower, direct, upper = (
            slope_matrix(block, block, offset) for offset in (-tolerance, 0, tolerance)
        )
        ends = block
        end_lower = np.fmax.reduce(lower, initial=-np.inf)
        end_upper = np.fmin.reduce(upper, initial=np.inf)
        for batch in np.split(
            np.argsort(lines[starts], kind="stable"), 4 ** np.arange(2, 16)
        ):
            if len(batch) and len(ends):
                slopes = slope_matrix(starts[batch], ends)
                feasible = (np.maximum(min_slope[batch, None], end_lower) <= slopes) & (
                    slopes <= np.minimum(max_slope[batch, None], end_upper)
                )
                best = starts[batch[feasible.argmax(axis=0)]]
                reached = feasible.any(axis=0)
                improved = reached & (lines[best] + 1 < lines[ends])
                lines[ends[improved]], predecessors[ends[improved]] = (
                    lines[best[improved]] + 1,
                    best[improved],
                )
                ends = ends[~reached]
                end_lower = end_lower[~reached]
                end_upper = end_upper[~reached]

        lower = np.fmax.accumulate(lower, axis=1)
        upper = np.fmin.accumulate(upper, axis=1)
        feasible = (lower <= direct) & (direct <= upper)
        for end, start_mask in zip(block[1:], feasible.T[1:]):
            best = block[start_mask][lines[block[start_mask]].argmin()]
            if lines[best] + 1 < lines[end]:
                lines[end], predecessors[end] = lines[best] + 1, best

        hull_idx = np.searchsorted(
            t,
            [
                time
                for time, _ in convex_hull(
                    list(zip(t[block].tolist(), h[block].tolist()))
                )
            ],
        )
        min_slope = np.append(
            np.maximum(
                min_slope, slope_matrix(starts, hull_idx, -tolerance).max(axis=1)
            ),
            [*lower[:-1, -1], -np.inf],
        )
        max_slope = np.append(
            np.minimum(
                max_slope, slope_matrix(starts, hull_idx, tolerance).min(axis=1)
            ),
            [*upper[:-1, -1], np.inf],
        )
        starts, min_slope, max_slope = (
            values[min_slope <= max_slope]
            for values in (np.append(starts, block), min_slope, max_slope)
        )
    return predecessors, starts


def simplify_optimal(times: list[int], heights: list[int], tolerance: int) -> list[int]:
    """Return the indices of the smallest subset that approximates the trace within ``tolerance``."""
    predecessors, _ = _compute_shortest_paths(
        times, heights, tolerance, np.arange(len(times)) * len(times)
    )
    path = [len(times) - 1]
    while path[-1]:
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def count_min_inner_points(times: list[int], heights: list[int], tolerance: int) -> int:
    """Return the minimum number of inner points when segments may enter and leave the trace at any slope.

    This is the exact counterpart of :func:`inner_points_lower_bound`.
    """
    hull_times, hull_heights = np.array(
        convex_hull([(time - times[0], height) for time, height in zip(times, heights)])
    ).T
    for vertex_time, vertex_height in zip(hull_times, hull_heights):
        # The narrowest band enclosing the hull is parallel to one of its edges.
        widths = np.ptp(
            np.outer(hull_times - vertex_time, hull_heights)
            - np.outer(hull_heights - vertex_height, hull_times),
            axis=1,
        )
        if (
            (widths <= 2 * tolerance * (hull_times - vertex_time))
            & (hull_times > vertex_time)
        ).any():
            return 0
    lines = np.arange(len(times)) * len(times)
    reverse_starts = _compute_shortest_paths(
        [-time for time in times[::-1]], heights[::-1], tolerance, lines.copy()
    )[1]
    lines[len(times) - 1 - reverse_starts] = 1
    return (
        int(lines[_compute_shortest_paths(times, heights, tolerance, lines)[1]].min())
        if len(times) > 1
        else 0
    )


def simplify_polyline(
    times: list[int], heights: list[int], tolerance: int, lower_bound: int | None = None
) -> list[int]:
    """Return indices that approximate a trace within ``tolerance``, using at most twice the optimal number of points.

    Greedily choosing the farthest reachable point is fast, and ``lower_bound`` on the inner points almost always
    proves the result is a 2-approximation. If it does not, fall back to the exact search.
    """
    indices = [0]
    while indices[-1] < len(times) - 1:
        indices.append(
            _find_reachable_points(times, heights, indices[-1], tolerance)[-1]
        )
    lower_bound = (
        inner_points_lower_bound(times, heights, tolerance)
        if lower_bound is None
        else lower_bound
    )
    return (
        indices
        if len(indices) <= 2 * (lower_bound + 2)
        else simplify_optimal(times, heights, tolerance)
    )


def convex_hull(points: Sequence[Point]) -> list[Point]:
    """Return the convex hull vertices of time-ordered points.

    A line within tolerance of these vertices is within tolerance of all the points.
    """
    vertices = set()
    for orientation in (1, -1):
        chain: list[Point] = []
        for time, height in points:
            while len(chain) > 1:
                (t0, h0), (t1, h1) = chain[-2:]
                if (
                    orientation * ((t1 - t0) * (height - h0) - (h1 - h0) * (time - t0))
                    > 0
                ):
                    break
                chain.pop()
            chain.append((time, height))
        vertices.update(chain)
    return sorted(vertices)


def find_redundant_boundaries(
    chunks: Iterable[tuple[Sequence[Point], Sequence[Point]]], tolerance: int
) -> list[int]:
    """Return the times of the chunk boundary points that can be dropped without exceeding ``tolerance``.

    Each chunk is given as the convex hulls of its first and last segments, which are equal if it has only one segment.
    """
    redundant_times, origin, min_slope, max_slope = [], None, -math.inf, math.inf

    def narrow_slope_range(
        points: Sequence[Point], min_slope: float, max_slope: float
    ) -> tuple[float, float]:
        for time, height in points:
            if dt := time - origin[0]:
                dh = height - origin[1]
                min_slope = max(min_slope, (dh - tolerance) / dt)
                max_slope = min(max_slope, (dh + tolerance) / dt)
        return min_slope, max_slope

    for head, tail in chunks:
        is_redundant = False
        if origin is not None:
            min_slope, max_slope = narrow_slope_range(head, min_slope, max_slope)
            is_redundant = (
                min_slope
                <= (head[-1][1] - origin[1]) / (head[-1][0] - origin[0])
                <= max_slope
            )
            redundant_times += [head[0][0]] * is_redundant
        if not is_redundant or head != tail:
            origin = tail[0]
            min_slope, max_slope = narrow_slope_range(tail, -math.inf, math.inf)
    return redundant_times
