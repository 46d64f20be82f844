"""Tests for SimHash fingerprints and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from paceline.llm import simhash
from paceline.operators.components import connected_components
from paceline.session import materialise
from tests.building import frame, rows_of
from tests.llm.corpus import documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    component_ids = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and component_ids[a] != component_ids[b]:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def test_fingerprints_and_groups_match_reference(spark, at_scale):
    rng, texts = random.Random(1), [
        None,
        "",
        "One",
        "oNE",
        "É é",
        "é É",
        "a\N{NO-BREAK SPACE}b\vc\fd",
        "a b c d e",
    ]
    for seed in range(6):
        words = prose(seed, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "edited"
            texts.append(" ".join(words))
    texts += [texts[-1].upper()] * 150
    fingerprints = [plain_fingerprint(text) for text in texts]
    actual = rows_of(simhash.find_near_duplicate_groups(documents(spark, texts)))
    assert [row[1] % 2**64 for row in actual] == fingerprints
    expected = reference_components(fingerprints, 4)
    assert [row[2] for row in actual] == expected and 6 < len(set(expected)) < 40
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, texts))
    assert rows_of(deduplicated_df, "doc_id") == [(n,) for n in sorted(set(expected))]


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(4, 16), (4, 2048), (2, 4), (0, 1)]
)
def test_splitting_skewed_buckets_preserves_components(spark, distance, bucket_rows):
    """Half of the fingerprints differ only in their lowest 24 bits, which skews the buckets of the other segments."""
    rng = random.Random(2)
    fingerprints = {rng.getrandbits(rng.choice([24, 63])) for _ in range(300)}
    for base in rng.choices(sorted(fingerprints), k=300):
        fingerprints.add(
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(3, 5) if distance == 4 else 2
                )
            )
        )
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    fingerprints_df = frame(spark, [(value,) for value in signed], "fingerprint bigint")
    edges_df = simhash.find_links(fingerprints_df, distance, bucket_rows)
    roots = dict(connected_components(edges_df).collect())
    expected = reference_components([value % 2**64 for value in signed], distance)
    assert [roots.get(value, value) for value in signed] == [
        signed[root_index] for root_index in expected
    ]


def test_large_near_duplicate_group_is_split_into_few_small_buckets(spark):
    """Near-duplicates differ in the same few unstable bits, plus an occasional random bit flip."""
    rng = random.Random(3)
    unstable_mask = sum(1 << bit for bit in rng.sample(range(63), 14))
    fingerprints = sorted(
        {
            rng.getrandbits(63) & unstable_mask
            ^ (rng.random() < 0.2) << rng.randrange(63)
            for _ in range(9000)
        }
    )
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges_df = materialise(simhash.find_links(fingerprints_df, bucket_rows=256))
    assert edges_df.count() < 100 * len(fingerprints)
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        fingerprints[1:], fingerprints[0]
    )


def test_rejects_unsatisfiable_bucket_limit(spark):
    with pytest.raises(ValueError, match="bucket_rows"):
        simhash.find_links(frame(spark, [], "fingerprint bigint"), 4, 15)
