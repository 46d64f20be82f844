"""Tests for repeated span detection and bounded longest common prefix (LCP) arrays against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paceline.llm.burrows_wheeler import compute_bounded_lcp, build_suffix_array
from paceline.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from tests.building import rows_of
from tests.llm.corpus import collect_by_id, documents, prose


def reference_remove_spans(texts: list[str | None], length: int) -> list[bytes]:
    bodies = [(text or "").encode() for text in texts]
    window_counts = Counter(
        body[start : start + length]
        for body in bodies
        for start in range(len(body) - length + 1)
    )
    deduplicated = []
    for body in bodies:
        repeated_mask = np.zeros(len(body), bool)
        for start in range(len(body) - length + 1):
            repeated_mask[start : start + length] |= (
                window_counts[body[start : start + length]] > 1
            )
        deduplicated.append(np.frombuffer(body, np.uint8)[~repeated_mask].tobytes())
    return deduplicated


@given(st.lists(st.integers(1, 3), max_size=120), st.integers(1, 12))
def test_bounded_lcp_matches_direct_suffix_comparison(letters, threshold):
    text = [*letters, 0]
    symbols = np.array(text, np.uint16)
    suffix_array = build_suffix_array(symbols, threshold)
    suffixes = [text[start : start + threshold] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:]))]
    assert (
        compute_bounded_lcp(symbols[suffix_array - 1], threshold).tolist() == expected
    )


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(200, 1 << 20), (200, 500), (12, 40)]
)
def test_spans_match_reference_even_with_skewed_anchors(
    spark, at_scale, length, anchor_bytes
):
    rng = random.Random(3)
    passage = prose("shared", 70, "cc")
    other_passage = prose("other", 80)
    texts = [None, "", "a" * 199, "b" * 200, "c" * 201, "xy" * 3000]
    texts += [
        other_passage[:200],
        f"<{other_passage[:199]}>",
        f"{other_passage[300:500]}!" * 2,
    ]
    texts += [
        f"{prose(n, 30)} {passage[: rng.randint(60, 400)]} {prose(-n, 30)}"
        for n in range(1, 150)
    ]
    texts += [prose("copy", 100)] * 130 + [
        prose("halves", 100)[part] for part in np.s_[:150, 150:300, :]
    ]
    rows_by_id = collect_by_id(
        find_repeated_spans(documents(spark, texts), length, anchor_bytes=anchor_bytes)
    )
    assert [
        bytes(rows_by_id[n].kept) for n in range(len(texts))
    ] == reference_remove_spans(texts, length)
    for n, text in enumerate(texts):
        boundaries = [offset for span in rows_by_id[n].spans for offset in span]
        assert boundaries == sorted(set(boundaries))
        assert sum(boundaries[1::2]) - sum(boundaries[::2]) == len(
            (text or "").encode()
        ) - len(rows_by_id[n].kept)


def test_finds_repeated_span_across_chunk_boundary(spark):
    rng = random.Random(4)
    long_text = "".join(rng.choices("abcdefgh", k=600_000))
    rows_by_id = collect_by_id(
        find_repeated_spans(
            documents(spark, [long_text, f"<{long_text[262_000:262_300]}>"])
        )
    )
    assert [[tuple(span) for span in rows_by_id[n].spans] for n in (0, 1)] == [
        [(262_000, 262_300)],
        [(1, 301)],
    ]


def test_removal_respects_utf8_boundaries_and_drops_documents_left_blank(spark):
    shared = prose("shared", 60)[:250]
    texts = [
        f"left é{shared}ä right",
        f"other ©{shared}ö side",
        shared + "\n",
        None,
        "short",
    ]
    assert rows_of(
        remove_repeated_spans(documents(spark, texts)), "doc_id", "text"
    ) == [(0, "left  right"), (1, "other  side"), (3, None), (4, "short")]


def test_heavily_duplicated_row_is_indexed_once(spark):
    duplicates_df = spark.range(12_000).selectExpr(
        "7L AS doc_id", f"'{prose(1, 60)}' AS text"
    )
    spans_df = find_repeated_spans(
        duplicates_df.union(documents(spark, [prose(2, 60)]).select("doc_id", "text"))
    )
    assert rows_of(spans_df.groupBy("doc_id", "kept").count()) == [
        (0, prose(2, 60).encode(), 1),
        (7, b"", 12_000),
    ]
