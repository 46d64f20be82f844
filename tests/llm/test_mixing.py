"""Tests for source mixing: target sizes against an iterative reference allocation, and the resulting copy counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from paceline.llm import mixing
from tests.building import frame, rows_of
from tests.comparing import get_physical_plan
from tests.llm.corpus import DOCUMENT_SCHEMA


def reference_targets(
    sizes: dict, weights: dict, share: float, max_rate: float
) -> dict:
    targets, budget, uncapped_weights = {}, share * sum(sizes.values()), dict(weights)
    while over_cap := [
        source
        for source in uncapped_weights
        if budget * uncapped_weights[source] / sum(uncapped_weights.values())
        > max_rate * sizes[source]
    ]:
        for source in over_cap:
            targets[source] = max_rate * sizes[source]
            budget -= targets[source]
            del uncapped_weights[source]
    return targets | {
        source: budget * weight / sum(uncapped_weights.values())
        for source, weight in uncapped_weights.items()
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    source_counts = {
        "big": 3000,
        "Z": 400,
        "é": 900,
        "": 30,
        None: 1200,
        "\N{GRINNING FACE}": 700,
        "ｚ": 500,
    }
    rng = random.Random(6)
    doc_sources = [
        source for source, count in source_counts.items() for _ in range(count)
    ]
    non_empty_rows = [
        (n, "w\t" * rng.randint(1, 20), None, source, 0)
        for n, source in enumerate(doc_sources)
    ]
    return [*non_empty_rows, (-1, None, None, "empty", 0)]


def test_mix_matches_reference_targets_and_is_deterministic(spark, rows, at_scale):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: [5, 2, 1][n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    corpus_df = frame(spark, rows, DOCUMENT_SCHEMA)
    weight_fn = mixing.round_robin_weights([5, 2, 1])
    plan_df = mixing.plan_mix(corpus_df, weight_fn, 1.5, 2)
    sampled_sizes = Counter()
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "Arrow" not in get_physical_plan(plan_df)
    for row in plan_df.collect():
        rate = row.target / (row.source_size or 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 2
        sampled_sizes[row.source] += row.size * row.copies
    assert {source: sampled_sizes[source] for source in targets} == pytest.approx(
        targets, rel=0.05
    )

    mixed_df = mixing.mix_sources(corpus_df.repartition(3), weight_fn, 1.5, 2)
    expected = [
        (doc_id, copy)
        for doc_id, copies in rows_of(plan_df, "doc_id", "copies")
        for copy in range(copies)
    ]
    assert rows_of(mixed_df, "doc_id", "copy") == expected


def test_named_weights_downsample_listed_sources_and_drop_others(spark, rows):
    weight_fn = mixing.weights_by_name({"big": 1, "é": 1})
    mixed_df = mixing.mix_sources(
        frame(spark, rows, DOCUMENT_SCHEMA), weight_fn, share=0.2, seed=1
    )
    counts = dict(rows_of(mixed_df.groupBy("source").count()))
    assert counts == pytest.approx({"big": 673, "é": 673}, rel=0.1)


def test_share_above_max_rate_caps_every_source(spark, rows):
    plan_df = mixing.plan_mix(
        frame(spark, rows[:-1], DOCUMENT_SCHEMA),
        mixing.round_robin_weights([1, 9]),
        share=5,
        max_rate=3,
    )
    assert rows_of(plan_df.select("copies").distinct()) == [(3,)]
