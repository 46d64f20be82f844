"""Test embedding clustering against brute-force pairwise comparison. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from paceline.llm import embedding_dedup, queries
from paceline.llm.cosine_tiles import (
    PrincipalAxes,
    LinkAccumulator,
    Tile,
    find_tile_links,
    prune_candidates,
)
from paceline.llm.embedding_dedup import cluster_embeddings
from tests.building import rows_of


def embeddings(spark, vectors, ids=None):
    vectors = pa.array(
        [None if vector is None else list(vector) for vector in vectors],
        pa.list_(pa.float64()),
    )
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def brute_force_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    labels = np.arange(len(vectors))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return [
        (n, int(n_links) - 1, int(label), n == label)
        for n, (n_links, label) in enumerate(zip(adjacency.sum(axis=1), labels))
    ]


def make_mixed_vectors() -> np.ndarray:
    """Generate noise, a loose cluster (cosine near 0.9), a large tight cluster, exact duplicates, and a chain along an arc."""
    rng = np.random.default_rng(3)
    loose_cluster = rng.normal(size=24) + rng.normal(size=(500, 24)) * 0.45
    tight_cluster = rng.normal(size=24) + rng.normal(size=(1700, 24)) * 0.01
    angles = np.linspace(0, 2.9, 9)
    chain = np.outer(np.cos(angles), np.eye(24)[0]) + np.outer(
        np.sin(angles), np.eye(24)[1]
    )
    return rng.permutation(
        np.vstack(
            [
                rng.normal(size=(900, 24)),
                loose_cluster,
                loose_cluster[:40].repeat(3, axis=0),
                tight_cluster,
                chain,
            ]
        )
    )


@pytest.mark.parametrize(
    ("threshold", "panel_rows"), [(0.9, 10_000), (0.9, 390), (0.6, 700)]
)
def test_clusters_match_brute_force(spark, at_scale, threshold, panel_rows):
    vectors = make_mixed_vectors()
    actual = cluster_embeddings(
        embeddings(spark, vectors), threshold, panel_values=24 * panel_rows
    )
    assert rows_of(actual) == brute_force_dedup(vectors, threshold)


def test_prunes_distant_panel_pairs(spark, monkeypatch):
    original_planner = embedding_dedup.plan_meetings
    pair_counts = []
    monkeypatch.setattr(
        embedding_dedup,
        "plan_meetings",
        lambda *args: pair_counts.append(original_planner(*args).count())
        or original_planner(*args),
    )
    rng = np.random.default_rng(4)
    vectors = (
        rng.normal(size=(1200, 12))
        * np.array([1, 1] + [0.001] * 10)
        @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    )
    actual = cluster_embeddings(embeddings(spark, vectors), 0.999, panel_values=12 * 50)
    assert rows_of(actual) == brute_force_dedup(vectors, 0.999)
    assert pair_counts[0] < 24 * 25 / 2 / 3


def test_similarity_bound_prunes_early_without_dropping_links():
    rng = np.random.default_rng(5)
    left, right = rng.normal(size=(2, 400, 64))
    right[7] = left[300] + rng.normal(size=64) * 0.4
    axes = PrincipalAxes.of(left.T @ left + right.T @ right)
    prefix_lengths = axes.stops(64, 0.9)
    rows, columns = prune_candidates(
        Tile.of(left, axes, prefix_lengths), Tile.of(right, axes, prefix_lengths), 0.9
    )
    assert (rows.tolist(), columns.tolist()) == ([300], [7]) and prefix_lengths[0] <= 32


def test_prunes_unrelated_high_dimensional_vectors_within_first_fifth_of_dimensions():
    left, right = np.random.default_rng(7).normal(size=(2, 512, 768))
    axes = PrincipalAxes.of(np.eye(768))
    prefix_lengths = axes.stops(768, 0.9)[:1]
    rows, _ = prune_candidates(
        Tile.of(left, axes, prefix_lengths), Tile.of(right, axes, prefix_lengths), 0.9
    )
    assert len(rows) <= 5 and axes.stops(768, 0.99)[0] < prefix_lengths[0] <= 768 / 5


@settings(deadline=None)
@given(
    st.integers(0, 999), st.sets(st.integers(1, 39)), st.sampled_from([0.3, 0.9, 0.999])
)
def test_keeps_links_just_above_threshold_for_any_prefix_lengths(
    seed, prefix_lengths, threshold
):
    rng = np.random.default_rng(seed)
    left, orthogonal = np.split(np.linalg.qr(rng.normal(size=(40, 40)))[0], 2)
    cosines = threshold + np.resize([1e-12, -1e-12], (20, 1))
    right = cosines * left + np.sqrt(1 - cosines**2) * orthogonal
    axes = PrincipalAxes.of(left.T @ left + right.T @ right)
    rows, columns, adjacency = find_tile_links(
        *(Tile.of(side, axes, sorted(prefix_lengths)) for side in (left, right)),
        threshold,
    )
    assert [(rows[i], columns[j]) for i, j in np.argwhere(adjacency)] == [
        (n, n) for n in range(0, 20, 2)
    ]


def test_link_accumulator_counts_duplicates_and_merges_long_path():
    accumulator = LinkAccumulator(np.full(600, 2))
    nodes = np.random.default_rng(6).permutation(600)
    accumulator.add(
        nodes[:300], nodes[300:], np.eye(300, dtype=bool) | np.eye(300, k=1, dtype=bool)
    )
    assert (
        set(accumulator.roots(np.arange(600))) == {0}
        and sorted(accumulator.links) == [2, 2] + [4] * 598
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    cases = [(n, vector, 0, n) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [3.0, 4.0], 4, 20),
        (21, [3e300, 4e300], 4, 20),
        (22, [3e-320, 4e-320], 4, 20),
        (22, [3e-320, 4e-320], 4, 20),
        (None, [3.0, 4.1], 4, 20),
        (23, [3.0, 4.0, 0.0], 0, 23),
        (24, [1.0] * 50_000, 1, 24),
        (25, [1.0] * 49_999 + [2.0], 1, 24),
        (26, [-5.0], 1, 26),
        (27, [-6.0], 1, 26),
        (None, [7.0], 0, None),
    ]
    df = embeddings(
        spark, [vector for _, vector, *_ in cases], [vec_id for vec_id, *_ in cases]
    )
    df = df.withColumns(
        {name: lit("clash") for name in ("vector", "digest", "node", "kept", "n_links")}
    )
    actual = [tuple(row) for row in cluster_embeddings(df, panel_values=1000).collect()]
    expected = [
        (vec_id, n_links, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, _, n_links, component_id in cases
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert rows_of(cluster_embeddings(df.where("vec_id = 0"))) == [(0, 0, 0, True)]
    assert cluster_embeddings(df.limit(0)).isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    actual = cluster_embeddings(
        embeddings(spark, [[1.0, 0.0], [4.0, 3.0], [4.0, -3.000001]]), 0.8
    )
    assert rows_of(actual, "vec_id", "component_id") == [(0, 0), (1, 0), (2, 2)]


def test_embedding_components_matches_brute_force_on_sample_data(spark, data_dir):
    table = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    actual = queries.embedding_components(spark, data_dir)
    ids = table.vec_id.tolist()
    expected = brute_force_dedup(np.stack(table.embedding).astype(float), 0.9)
    assert rows_of(actual) == [
        (ids[n], n_links, ids[label], is_kept)
        for n, n_links, label, is_kept in expected
    ]
    assert (
        actual.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
