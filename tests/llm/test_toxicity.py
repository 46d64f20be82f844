"""Test text normalization, term matching and lexicon learning. The insults are synthetic test data."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paceline.llm import toxicity
from tests.building import frame
from tests.llm.corpus import collect_by_id, documents, prose


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("1d10t", "idiot"),
        ("ІDІОТ", "idiot"),
        ("ｉｄ\N{ZERO WIDTH SPACE}ｉｏｔ!!", "idiot"),
        ("$tup!d, l0s3r5", "stupid losers"),
        ("!stop$$$ for 455 @ 7", "stop for 455 7"),
        ("Re\N{COMBINING ACUTE ACCENT}el", "réel"),
    ],
)
def test_normalizes_obfuscated_words(text, words):
    assert toxicity.normalize_words(text) == words.split()


@given(st.lists(st.sampled_from(["a", "b", "ab", "abc"]), max_size=30))
def test_term_counts_match_brute_force(words):
    term_counts, word_count = toxicity.TermMatcher(
        ["a", "ab*", "a b", "b b"], ["abc a"]
    ).count(", ".join(words))
    bigrams = list(zip(words, [*words[1:], ""]))
    excluded_positions = {
        i + offset
        for i, bigram in enumerate(bigrams)
        if bigram == ("abc", "a")
        for offset in (0, 1)
    }
    candidates = [
        bigram for i, bigram in enumerate(bigrams) if i not in excluded_positions
    ]
    expected = [
        sum(a == "a" for a, _ in candidates),
        sum(a[:2] == "ab" for a, _ in candidates),
    ]
    expected += [candidates.count(("a", "b")), candidates.count(("b", "b"))]
    assert [
        term_counts[term_id] for term_id in range(4)
    ] == expected and word_count == len(words)


def test_scores_account_for_length_word_boundaries_and_exceptions():
    texts = [
        "you are tr4sh",
        f"{prose(1, 2000)} trash",
        "put it in the trash can",
        "a trashy jerkin",
        "",
    ]
    scores = [score for score, _ in toxicity.Lexicon().score(texts)]
    assert (
        scores[0]
        > toxicity.TOXICITY_THRESHOLD
        > scores[1]
        > scores[2]
        == scores[3]
        == scores[4]
        > 0
    )


def test_learned_foreign_stems_generalize_to_held_out_texts(spark):
    rng, texts = random.Random(7), []
    for n in range(400):
        words = prose(n, rng.randint(30, 400)).split()
        for _ in range(2 + len(words) // 60 if n % 5 == 0 else 0):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["gnarf", "wuzz"]) + "".join(rng.choices("bdfgh", k=3)),
            )
        texts.append(" ".join(words))
    corpus_df = documents(spark, texts)
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    labels_df = frame(spark, label_rows, "doc_id bigint, toxic int")
    scored_by_id = collect_by_id(
        toxicity.score_toxicity(corpus_df, toxicity.learn_lexicon(corpus_df, labels_df))
    )
    assert [
        scored_by_id[n].score >= toxicity.TOXICITY_THRESHOLD for n in range(300, 400)
    ] == [n % 5 == 0 for n in range(300, 400)]
    assert (
        toxicity.learn_lexicon(corpus_df, labels_df.filter("toxic = 0"))
        == toxicity.Lexicon()
    )


@given(
    st.lists(
        st.sampled_from(["gnarf", "GN4RF", "wuzzle", "wuzz", "kind", "soap"]),
        max_size=40,
    )
)
def test_score_matches_per_word_reference(words):
    normalized = [word.lower().replace("4", "a") for word in words]
    bigrams = zip(["", *normalized], normalized)
    weights = [
        3 * (word == "gnarf" and prev_word != "soap") + 0.5 * word.startswith("wuzz")
        for prev_word, word in bigrams
    ]
    ((score, _),) = toxicity.Lexicon(
        {"gnarf": 3, "wuzz*": 0.5}, -2, ["soap gnarf"]
    ).score([" ".join(words)])
    assert score == pytest.approx(
        1 / (1 + math.exp(2 - 100 * sum(weights) / (len(words) + 100)))
    )


def test_selects_all_discriminative_terms_regardless_of_count_or_length(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("bcdfghjklm", k=9)) for _ in range(4000)] + ["x" * 60]
    examples = [(" ".join(words) + "." * n, True) for n in range(2)] + [
        (prose(n, 20), False) for n in range(9)
    ]
    assert set(words) <= set(
        toxicity._select_discriminative_terms(
            spark.createDataFrame(examples, "text string, toxic boolean")
        )
    )
