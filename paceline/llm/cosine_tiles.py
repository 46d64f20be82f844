"""Compare two tiles of vectors along their principal axes, pruning pairs that cannot reach the cosine threshold.

Given the dot product of the leading coordinates of two unit vectors, the remaining coordinates can add at most the
product of their norms, the *suffix norms* (Cauchy-Schwarz). This holds in any orthonormal basis, but prunes earliest
in the principal one. Suffix norms are stored as extra columns next to the coordinates, so one matrix product gives
all upper bounds at a split point.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Prune at the points where the remaining axes hold these fractions of the variance.
_RESIDUAL_SHARES = (0.5, 0.25, 0.1)
# Also prune at an earlier point if an unrelated pair would survive it with at most this probability.
_FALSE_POSITIVE_RATE = 1e-5

# Bounds are computed in single precision, so they are widened by more than the accumulated rounding error.
TOLERANCE = 1e-3


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as float64, each scaled by a power of two so squaring cannot overflow, and their norms."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


@dataclass(frozen=True)
class PrincipalAxes:
    """Principal axes as columns of ``basis``, by descending ``variance``. Vectors of other lengths are not rotated."""

    basis: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(cls, second_moments: np.ndarray) -> PrincipalAxes:
        """Compute the axes from uncentered second moments, since centering would change the cosine similarities."""
        variance, basis = np.linalg.eigh(second_moments)
        return cls(basis[:, ::-1].copy(), variance[::-1].clip(0) / variance.sum())

    def rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (
            unit_vectors @ self.basis
            if unit_vectors.shape[1] == len(self.basis)
            else unit_vectors
        )

    def stops(self, num_dims: int, threshold: float) -> list[int]:
        """Return the split points: the numbers of leading coordinates after which the bound is checked.

        They only affect performance, never the result. A pair is pruned once its leading coordinates alone are too
        far apart. A Chernoff bound for normally distributed coordinates estimates how many are needed to prune
        nearly all unrelated pairs.
        """
        variance = (
            self.variance
            if num_dims == len(self.basis)
            else np.full(num_dims, 1 / num_dims)
        )
        variance_splits = (
            np.searchsorted(np.cumsum(variance), 1 - np.array(_RESIDUAL_SHARES)) + 1
        )
        tilts = np.geomspace(1, 64 * num_dims, 24)[:, None]
        log_prob_bounds = (
            tilts * (1 - threshold)
            - np.log1p(2 * tilts * variance[: variance_splits[0] - 1]).cumsum(axis=1)
            / 2
        )
        first_split = 1 + np.count_nonzero(
            log_prob_bounds.min(axis=0) > np.log(_FALSE_POSITIVE_RATE)
        )
        return sorted({int(first_split), *variance_splits.tolist()} - {num_dims})


@dataclass(frozen=True)
class Tile:
    """A block of vectors with the bounding box and bounding cone of their directions.

    ``stretches`` holds the coordinate segments between split points. Each segment's last column is the suffix norm
    after it.
    """

    vectors: np.ndarray
    norms: np.ndarray
    stretches: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    angle: float

    @classmethod
    def of(
        cls, vectors: np.ndarray, axes: PrincipalAxes, split_points: list[int]
    ) -> Tile:
        vectors, norms = rescale_vectors(vectors)
        unit_vectors = axes.rotated(vectors / norms[:, None])
        segments = [
            np.column_stack(
                [
                    unit_vectors[:, start:stop],
                    np.linalg.norm(unit_vectors[:, stop:], axis=1),
                ]
            ).astype(np.float32)
            for start, stop in pairwise([0, *split_points])
        ]
        cone_axis = unit_vectors[(unit_vectors @ unit_vectors.mean(axis=0)).argmax()]
        cone_angle = float(np.arccos((unit_vectors @ cone_axis).min().clip(-1, 1)))
        return cls(
            vectors,
            norms,
            segments,
            unit_vectors.min(axis=0),
            unit_vectors.max(axis=0),
            cone_axis,
            cone_angle,
        )

    def is_far_from(self, other: Tile, threshold: float) -> bool:
        """Return whether the bounding boxes are so far apart that no pair can reach ``threshold``."""
        gaps = np.maximum(self.low - other.high, other.low - self.high).clip(0)
        return 1 - gaps @ gaps / 2 < threshold - TOLERANCE

    def is_close_to(self, other: Tile, threshold: float) -> bool:
        """Return whether the bounding cones are so close together that every pair reaches ``threshold``."""
        max_angle = (
            np.arccos((self.centre @ other.centre).clip(-1, 1))
            + self.angle
            + other.angle
        )
        return max_angle + TOLERANCE < np.arccos(threshold)


def prune_candidates(
    a: Tile, b: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile's row indices that, at every split point, could still match some row of the other tile."""
    rows = np.arange(len(a.norms))
    columns = np.arange(len(b.norms))
    partial_dots = None
    for left, right in zip(a.stretches, b.stretches):
        left, right = (
            (left, right) if partial_dots is None else (left[rows], right[columns])
        )
        upper_bounds = (
            left @ right.T if partial_dots is None else left @ right.T + partial_dots
        )
        if upper_bounds.max() < threshold - TOLERANCE:
            return rows[:0], columns[:0]
        is_candidate = upper_bounds >= threshold - TOLERANCE
        candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
        candidate_columns = np.flatnonzero(is_candidate.any(axis=0))
        partial_dots = upper_bounds[candidate_rows][:, candidate_columns] - np.outer(
            left[candidate_rows, -1], right[candidate_columns, -1]
        )
        rows = rows[candidate_rows]
        columns = columns[candidate_columns]
    return rows, columns


def find_tile_links(
    a: Tile, b: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate row indices of ``a`` and ``b`` and a mask of their linked pairs. No other row has a link."""
    rows, columns = prune_candidates(a, b, threshold)
    is_linked = (
        a.vectors[rows]
        @ b.vectors[columns].T
        / np.outer(a.norms[rows], b.norms[columns])
        >= threshold
    )
    return rows, columns, is_linked & (rows[:, None] < columns) if a is b else is_linked


class LinkAccumulator:
    """Track per-vector link counts and connected components (union-find) without materializing the list of pairs."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.links = np.zeros(len(copies), np.int64)
        self._parents = np.arange(len(copies))

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parents[nodes]
        while not np.array_equal(parents := self._parents[roots], roots):
            roots = self._parents[nodes] = parents
        return roots

    def add(self, rows: np.ndarray, columns: np.ndarray, is_linked: np.ndarray) -> None:
        self.links[rows] += is_linked @ self.copies[columns]
        self.links[columns] += (self.copies[rows, None] * is_linked).sum(axis=0)
        while True:
            left_roots = self.roots(rows)
            right_roots = self.roots(columns)
            needs_merge = is_linked & (left_roots[:, None] != right_roots)
            pending_rows = np.flatnonzero(needs_merge.any(axis=1))
            pending_columns = np.flatnonzero(needs_merge.any(axis=0))
            if not len(pending_rows):
                return
            left_roots = left_roots[
                np.append(pending_rows, needs_merge.argmax(axis=0)[pending_columns])
            ]
            right_roots = right_roots[
                np.append(needs_merge.argmax(axis=1)[pending_rows], pending_columns)
            ]
            np.minimum.at(
                self._parents,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )

    def add_all(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Link every vector in ``rows`` to every vector in ``columns``. The two must be disjoint."""
        self.links[rows] += self.copies[columns].sum()
        self.links[columns] += self.copies[rows].sum()
        roots = self.roots(np.append(rows, columns))
        self._parents[roots] = roots.min()
