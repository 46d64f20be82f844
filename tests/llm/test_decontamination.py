"""Test alignment against a reference Smith-Waterman implementation, and leak detection against all-pairs alignment."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from paceline.llm import decontamination
from paceline.llm.bloom import BloomFilter
from paceline.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    Rules,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from tests.building import frame, rows_of
from tests.llm.corpus import documents, prose

ITEM_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i][j] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    return max(map(max, scores))


def split_words(text: str) -> list[str]:
    return text.lower().replace(".", " ").replace(",", " ").split()


def edited(rng: random.Random, text: str, edit_rate: float) -> str:
    edits = (lambda word: "changed", lambda word: "", lambda word: f"{word}, inserted")
    return " ".join(
        rng.choice(edits)(word) if rng.random() < edit_rate else word
        for word in text.split()
    )


@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_find_leaks_matches_brute_force(spark, at_scale):
    rng = random.Random(5)
    items = [prose(f"item {n}", rng.randint(15, 50)) for n in range(6)]
    texts = [prose(n, 120) for n in range(30)]
    for n in range(42):
        leak = (
            edited(rng, items[n % 6], [0, 0.1, 0.2][n % 3])
            if n < 36
            else " ".join(items[n % 6].split()[:13])
        )
        texts.append(
            f"{prose(-n, 40)} {leak.upper() if n % 2 else leak} {prose(n + 0.5, 40)}"
        )
    pairs = [
        (n, k, split_words(text), split_words(item))
        for n, text in enumerate(texts)
        for k, item in enumerate(items)
    ]
    scored = [
        (n, k, reference_alignment_score(item, text), Rules().points_needed(len(item)))
        for n, k, text, item in pairs
    ]
    expected = [
        (n, k, score) for n, k, score, min_score in scored if score >= min_score
    ]
    corpus = documents(spark, texts)
    benchmark = frame(spark, list(enumerate(items)), ITEM_SCHEMA)
    assert (
        rows_of(find_leaks(corpus, benchmark), "doc_id", "item_id", "points")
        == expected
    )
    assert [n for n, *_ in expected] == list(range(30, 72))
    assert rows_of(drop_contaminated(corpus, benchmark), "doc_id") == [
        (n,) for n in range(30)
    ]


def test_finds_frequent_item_in_every_contaminated_document(spark):
    item = prose("popular", 20).rstrip(".")
    texts = [f"é {item} {n}" for n in range(300)] + [prose(n, 50) for n in range(20)]
    actual = find_leaks(
        documents(spark, texts),
        frame(spark, [(7, item), (8, item), (9, "ka lo")], ITEM_SCHEMA),
    )
    assert rows_of(actual, "doc_id", "item_id", "score", "start", "end") == [
        (n, item_id, 1.0, 2, 2 + len(item)) for n in range(300) for item_id in (7, 8)
    ]


def test_reports_shared_passage_for_every_item(spark, at_scale):
    # A synthetic reading-comprehension passage that appears at a different offset in each question.
    passage = prose("reading", 30, "bb")
    items = [
        f"{prose(f'lead {n}', 5 + 9 * n, 'cc')} {passage} {prose(f'ask {n}', 12, 'cc')}"
        for n in range(25)
    ]
    texts = [prose(n, 120) for n in range(5)]
    texts += [
        f"{prose('a', 600)} {leak} {prose('b', 40)}"
        for leak in (passage, edited(random.Random(1), passage, 0.1))
    ]
    texts += [items[3], " ".join(items[7].split()[-12:]), " ".join(passage.split()[:6])]
    pairs = [
        (n, k, split_words(text), split_words(item))
        for n, text in enumerate(texts)
        for k, item in enumerate(items)
    ]
    scored = [
        (n, k, reference_alignment_score(item, text), Rules().points_needed(len(item)))
        for n, k, text, item in pairs
    ]
    expected = [
        (n, k, score) for n, k, score, min_score in scored if score >= min_score
    ]
    assert [n for n, *_ in expected] == [5] * 25 + [6] * 25 + [7] * 25 + [8]
    corpus = documents(spark, texts)
    benchmark = frame(spark, list(enumerate(items)), ITEM_SCHEMA)
    assert (
        rows_of(find_leaks(corpus, benchmark), "doc_id", "item_id", "points")
        == expected
    )
    assert rows_of(drop_contaminated(corpus, benchmark), "doc_id") == [
        (n,) for n in (0, 1, 2, 3, 4, 9)
    ]


def test_seed_ngrams_do_not_cross_document_boundaries(spark):
    corpus = documents(spark, ["one two", "three", "one two three"]).coalesce(1)
    assert rows_of(
        find_leaks(corpus, frame(spark, [(1, "One, two, three!")], ITEM_SCHEMA)),
        "doc_id",
    ) == [(2,)]


def test_reports_first_passage_when_scores_tie(spark):
    item = prose("tie", 20).rstrip(".")
    actual = find_leaks(
        documents(spark, [f"{item} {prose(1, 900, 'bb')} {item}"]),
        frame(spark, [(1, item)], ITEM_SCHEMA),
    )
    assert rows_of(actual, "start", "end") == [(0, len(item))]


def test_finds_all_verbatim_and_most_edited_leaks_of_common_word_items(spark):
    rng = random.Random(8)

    def sample_common_words(count: int) -> list[str]:
        return [f"w{word_id}" for word_id in rng.choices(range(60), k=count)]

    items = [sample_common_words(60) for _ in range(20)] + [
        sample_common_words(20),
        sample_common_words(5),
    ]
    verbatim_spans = [
        (n % 20, items[n % 20][n % 49 : n % 49 + 12]) for n in range(98)
    ] + [(20, items[20][7:15]), (21, items[21])]
    edited_spans = [
        (
            n % 20,
            edited(rng, " ".join(items[n % 20][9:40]), [0.1, 0.2, 0.3][n % 3]).split(),
        )
        for n in range(240)
    ]
    contaminated_docs = [
        (item_id, sample_common_words(30) + span + sample_common_words(30))
        for item_id, span in verbatim_spans + edited_spans
    ]
    texts = [" ".join(words) for _, words in contaminated_docs] + [
        " ".join(sample_common_words(5000)) for _ in range(200)
    ]
    benchmark = frame(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    actual = set(
        rows_of(find_leaks(documents(spark, texts), benchmark), "doc_id", "item_id")
    )
    min_scores = [Rules().points_needed(len(item)) for item in items]
    expected = [
        (n, k)
        for n, (k, words) in enumerate(contaminated_docs)
        if reference_alignment_score(items[k], words) >= min_scores[k]
    ]
    assert [n for n, _ in expected[:100]] == list(range(100)) and actual.issuperset(
        expected[:100]
    )
    for rate_index in range(3):
        assert (
            np.mean(
                [
                    leak in actual
                    for leak in expected[100:]
                    if (leak[0] - 100) % 3 == rate_index
                ]
            )
            >= 0.9
        )


def test_large_unrelated_benchmark_yields_few_alignment_candidates(spark):
    items = frame(
        spark, [(n, prose(f"item {n}", 50)) for n in range(10_000)], ITEM_SCHEMA
    )
    corpus = documents(spark, [prose(n, 400) for n in range(2000)])
    assert (
        decontamination._find_candidates(
            corpus, decontamination._add_item_hash(items), Rules()
        ).count()
        < 20
    )


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(400_000).selectExpr("xxhash64(id) AS key", "id")
    matched_indices = BloomFilter.of(
        hashes.filter("id < 200000").select("key")
    ).passing(hashes.toArrow()["key"].to_numpy())
    assert (
        matched_indices[:200_000].tolist() == list(range(200_000))
        and len(matched_indices) < 200_100
    )
