"""Tests for quality metrics against pure-Python references, and for filtering synthetic low-quality text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from paceline.llm import quality
from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_by_id, documents, prose

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_distance(observed: list[float], reference: list[float]) -> float:
    terms = [
        share * math.log2(2 * share / (p + q))
        for p, q in zip(observed, reference)
        for share in (p, q)
        if share
    ]
    return math.sqrt(sum(terms) / 2)


def test_counts_match_python_reference(spark):
    rng = random.Random(8)
    fragments = [
        "a",
        "b",
        "A",
        "é#",
        "<|>",
        "\N{GRINNING FACE}",
        "\N{NO-BREAK SPACE}",
        " ",
        " ",
    ]
    fragments += [" ", "\n", "\r\n", "\t", "\v", "\x85"]
    texts = [
        "".join(rng.choices(fragments[: rng.choice([9, 15])], k=rng.randrange(120)))
        for _ in range(150)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(150)]
    text_at_repeat_limit = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [
        "",
        "x " * 5,
        "x " * 6,
        "ab c d e f a bc d e f",
        text_at_repeat_limit,
        text_at_repeat_limit.replace(" 39", ""),
    ]
    assessed_df = quality.assess_quality(documents(spark, texts))
    assert "Python" not in get_physical_plan(
        assessed_df
    ) and "Arrow" not in get_physical_plan(assessed_df)
    rows_by_id = collect_by_id(assessed_df)
    assert [
        tuple(rows_by_id[n][name] for name in COUNT_COLUMNS) for n in range(len(texts))
    ] == list(map(plain_counts, texts))
    assert [rows_by_id[len(texts) - n].base_failed for n in (2, 1)] == [False, True]


def test_distance_from_language_reference_rejects_junk_and_keeps_prose(spark, at_scale):
    langs = ["aa", "cc"] * 100
    texts = [prose(n, 15 + 4 * n, lang) for n, lang in enumerate(langs)]
    words = prose("junk", 300).split()
    junk = [
        " ".join(f"{word}$$$" for word in words),
        " ".join(words).upper(),
        " | ".join(words),
        prose(1, 300, "cc"),
    ]
    junk += [
        " ".join(word for word in words if len(word) > 6),
        " ".join(map(str, range(300))),
    ]
    corpus_df = documents(
        spark,
        [*texts, *junk, junk[0], junk[0]],
        [*langs, *["aa"] * len(junk), None, "rare"],
    )
    rows_by_id = collect_by_id(quality.assess_quality(corpus_df))
    assert [rows_by_id[n].kept for n in range(208)] == [True] * 200 + [False] * 6 + [
        True
    ] * 2
    assert (
        rows_by_id[0].word_distance is None
        and rows_by_id[206].character_distance is rows_by_id[207].word_distance is None
    )

    reference = collect_by_id(quality.build_language_references(corpus_df), "lang")[
        "aa"
    ]
    word_counts = Counter(" ".join(texts[::2] + junk).split())
    assert (
        reference.common_words
        == sorted(word_counts, key=lambda word: (-word_counts[word], word))[:12]
    )
    doc_shares = [
        texts[100].split().count(word) / 415 for word in reference.common_words
    ]
    lang_shares = [
        word_counts[word] / word_counts.total() for word in reference.common_words
    ]
    assert rows_by_id[100].word_distance == pytest.approx(
        reference_distance(
            [*doc_shares, 1 - sum(doc_shares)], [*lang_shares, 1 - sum(lang_shares)]
        )
    )


def test_report_matches_assessment_without_text_column(spark, at_scale):
    texts = [
        *(prose(n, 20 + 9 * n) for n in range(40)),
        prose(1, 300).upper(),
        "a\tb\r\nc\n\nd",
        "",
        None,
    ]
    corpus_df = documents(
        spark, [*texts, texts[30], texts[30]], [*["aa"] * len(texts), None, "rare"]
    )
    corpus_df = corpus_df.union(corpus_df.filter("doc_id < 3")).selectExpr(
        "*", "text AS words", "doc_id AS row"
    )
    report_df = quality.build_quality_report(corpus_df)
    assert "Python" not in get_physical_plan(
        report_df
    ) and "Arrow" not in get_physical_plan(report_df)
    assert Counter(report_df.collect()) == Counter(
        quality.assess_quality(corpus_df).select(report_df.columns).collect()
    )
    assert (
        not collect_by_id(report_df)[40].kept
        and quality.build_quality_report(corpus_df.filter("false")).isEmpty()
    )


@pytest.mark.parametrize("frequent", ["the", "nevertheless"])
def test_finds_most_common_words_regardless_of_length(spark, frequent):
    text = " ".join(
        [frequent] * 60
        + ["a"] * 50
        + ["b"] * 40
        + [f"rare-word-{n}" for n in range(2000)]
    )
    (reference,) = quality.build_language_references(
        documents(spark, [text]), quality.QualityThresholds(common_words=2)
    ).collect()
    assert (reference.common_words, reference.word_shares) == (
        [frequent, "a"],
        [60 / 2150, 50 / 2150],
    )
