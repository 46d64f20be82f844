"""Test spelling variant detection against a brute-force all-pairs reference. All words are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, create_map, lit

from paceline.llm import spelling
from paceline.llm.automata import Acceptor, find_one_edit_pairs
from paceline.llm.spelling import (
    group_variants,
    find_near_pairs,
    correct_spelling,
    extract_word_occurrences,
)
from tests.building import frame, rows_of
from tests.llm.corpus import documents, make_edge_case_documents, prose


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) > 1 and len(b) > 1 and a[0] != b[0] and a[-1] != b[-1]:
        return False
    a, b = sorted((a, b), key=len)
    prefix_len = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        a != b
        and len(b) - len(a) <= 1
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def reference_variants(counts: Counter) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_matches = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in best_matches.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def make_occurrences_df(spark, counts: Counter):
    return frame(spark, [(word,) for word in counts.elements()], "word string")


def word_set_strategy(length: int):
    return st.sets(
        st.text("abé\N{GRINNING FACE}", min_size=length, max_size=length),
        min_size=1,
        max_size=40,
    )


@settings(deadline=None)
@given(
    st.integers(0, 4).flatmap(
        lambda length: st.tuples(
            word_set_strategy(length), word_set_strategy(length + 1)
        )
    )
)
def test_find_one_edit_pairs_returns_each_pair_once(word_sets):
    words = [word + "\0" for word_set in word_sets for word in sorted(word_set)]
    is_set_start = np.isin(np.arange(len(words)), [0, len(word_sets[0])])
    actual = np.sort(
        find_one_edit_pairs(words, is_set_start, np.array([[0, 0], [1, 0]]))
    ).tolist()
    pairs = combinations(range(len(words)), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if a < len(word_sets[0]) and is_one_edit_apart(words[a], words[b])
    ]
    assert sorted(actual) == expected


@settings(deadline=None)
@given(word_set_strategy(4))
def test_minimal_acceptor_has_one_state_per_suffix_set(words):
    acceptor = Acceptor.minimal(sorted(words), np.arange(len(words)) == 0)
    suffix_sets = {
        frozenset(w[n:] for w in words if w[:n] == word[:n])
        for word in words
        for n in range(5)
    }
    assert len(acceptor.first) - 1 == len(suffix_sets)


@pytest.mark.parametrize("partition_words", [20_000, 12])
def test_group_variants_matches_brute_force(spark, at_scale, partition_words):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabÿ", k=rng.randint(5, 8))) for _ in range(700)}
    words |= {"sameopening" + "".join(suffix) for suffix in product("xyz", repeat=4)}
    counts = Counter(
        {word: rng.choice([3, 3, 5, 6, 6, 12, 24, 50]) for word in sorted(words)}
    )
    short_or_rare_counts = Counter({"aaaa": 99, "aaaaz": 2})
    variants_df = group_variants(
        make_occurrences_df(spark, counts + short_or_rare_counts),
        partition_words=partition_words,
    )
    assert rows_of(variants_df) == reference_variants(counts)


def test_partitioning_caps_size_without_missing_or_duplicate_pairs(spark):
    words = [
        "un" + "".join(middle) + "able"
        for length in (3, 4)
        for middle in product("abcd", repeat=length)
    ]
    occurrences_df = make_occurrences_df(spark, Counter(words))
    sizes_df = (
        spelling._partition_vocabulary(occurrences_df.withColumn("n", lit(1)), 25)
        .groupBy("partition")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 25
    actual = sorted(
        sorted(pair) for pair in find_near_pairs(occurrences_df, 25).collect()
    )
    assert actual == sorted(
        sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )


def test_group_variants_resolves_forms_ties_and_roots(spark):
    counts = Counter(
        {
            "colour": 24,
            "color": 12,
            "colar": 6,
            "colir": 6,
            "colur": 3,
            "polar": 3,
            "molar": 4,
        }
    )
    assert rows_of(
        group_variants(make_occurrences_df(spark, counts)), "word", "form", "root"
    ) == [
        ("colar", "color", "colour"),
        ("colir", "color", "colour"),
        ("color", "colour", "colour"),
        ("colour", None, "colour"),
        ("colur", "colour", "colour"),
        ("molar", None, "molar"),
        ("polar", "colar", "colour"),
    ]


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    words_df = extract_word_occurrences(
        documents(spark, ["ÉCOLES, tiny Straße9Gasse wordĀwords", None, ""])
    )
    assert sorted(row.word for row in words_df.collect()) == [
        "gasse",
        "straße",
        "words",
        "Écoles",
    ]


def test_group_variants_handles_edge_cases(spark):
    long_word = "".join(random.Random(1).choices("ab", k=5000))
    counts = Counter(
        {long_word: 6, long_word[:2500] + long_word[2501:]: 3, "z" * 300_000: 3}
    )
    occurrences_df = make_occurrences_df(
        spark, counts + Counter({None: 5, "": 5, "abc\0de": 5})
    )
    occurrences_df = occurrences_df.withColumns(
        {name: lit("clash") for name in ("n", "length", "low", "partition", "form")}
    )
    assert rows_of(group_variants(occurrences_df)) == reference_variants(counts)
    assert group_variants(occurrences_df.limit(0)).isEmpty()
    words_df = extract_word_occurrences(
        make_edge_case_documents(spark).withColumn("run", lit("clash"))
    )
    counts = Counter(
        {word: n for word, n in words_df.groupBy("word").count().collect() if n >= 3}
    )
    assert rows_of(group_variants(words_df)) == reference_variants(counts)


def test_correct_spelling_fixes_injected_typos_despite_many_duplicates(spark, at_scale):
    clean_texts = [prose(n, 60) + " mountain harbour" for n in range(400)] + [
        "a mountain road"
    ] * 150
    typos = [("mountain", "mountan"), ("harbour", "harbqur"), ("harbour", "harbbour")]
    noisy_texts = [
        text.replace(*typos[n % 3]) if n < 12 else text
        for n, text in enumerate(clean_texts[:400])
    ]
    docs_df = documents(spark, noisy_texts + ["a mountein road"] * 150).withColumn(
        "tags", create_map("doc_id", "doc_id")
    )
    corrected_df = correct_spelling(
        docs_df,
        group_variants(extract_word_occurrences(docs_df)).filter(
            col("root").isin("mountain", "harbour")
        ),
    )
    assert rows_of(corrected_df, "doc_id", "text", "n_respelt") == [
        (n, t, not 12 <= n < 400) for n, t in enumerate(clean_texts)
    ]


def test_correct_spelling_replaces_whole_words_and_preserves_case_and_other_bytes(
    spark,
):
    roots = [
        ("color", "colour"),
        ("color", "dolor"),
        ("écolle", "école"),
        ("plain", None),
        (None, "null"),
        ("", "x"),
    ]
    original = (
        "Color, COLOR\tcoLor9color colors écolle Écolle plain\n".encode()
        + b"\xffcolor\xfe"
    )
    expected = (
        "Colour, COLOUR\tcolour9colour colors école Écolle plain\n".encode()
        + b"\xffcolour\xfe"
    )
    docs_df = spark.range(1).select(lit(original).cast("string").alias("text"))
    corrected_df = correct_spelling(
        docs_df, frame(spark, roots, "word string, root string")
    )
    assert tuple(
        corrected_df.select(col("text").cast("binary"), "n_respelt").first()
    ) == (expected, 6)


def test_correct_spelling_handles_edge_cases(spark):
    docs_df = make_edge_case_documents(spark).withColumns(
        {name: lit("clash") for name in ("word", "corrections", "n_respelt")}
    )
    roots_df = extract_word_occurrences(docs_df).select(
        "word", concat("word", lit("x")).alias("root")
    )
    corrected_df = correct_spelling(docs_df, roots_df)
    expected = []
    for doc_id, text in rows_of(docs_df, "doc_id", "text"):
        expected.append(
            (
                doc_id,
                *(re.subn("([A-Za-zÀ-ÿ]{5,})", r"\1x", text) if text else (text, 0)),
                "clash",
            )
        )
    assert Counter(
        rows_of(corrected_df, "doc_id", "text", "n_respelt", "word")
    ) == Counter(expected)
    assert (
        corrected_df.columns == docs_df.columns
        and correct_spelling(docs_df.limit(0), roots_df).isEmpty()
    )
    assert rows_of(
        correct_spelling(docs_df, roots_df.limit(0)), "doc_id", "text"
    ) == rows_of(docs_df, "doc_id", "text")
