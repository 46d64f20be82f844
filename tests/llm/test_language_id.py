"""Tests for language identification and mixture estimation on texts of known composition."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from paceline.llm import language_id
from paceline.llm.words import TokenizedTexts, normalize_letter
from tests.building import rows_of
from tests.llm.corpus import SYLLABLES, documents, prose


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 10
    texts = [prose(n, 200, lang) for n, lang in enumerate(langs)]
    return language_id.train_language_model(
        documents(spark, [*texts, prose(0, 900), "123"], [*langs, None, "none"])
    )


def test_training_skips_languages_without_letters(model):
    assert model.languages == ("aa", "bb", "cc")


def test_predicts_language_of_unseen_monolingual_texts(model):
    langs = [*SYLLABLES] * 30
    predictions = model.predict(
        [prose(f"new {n}", 3 + n, lang).upper() for n, lang in enumerate(langs)]
    )
    assert [(lang, mixture) for lang, _, mixture in predictions] == [
        (lang, [(lang, 1.0)]) for lang in langs
    ]
    assert min(score for _, score, _ in predictions) > 0.9


@pytest.mark.parametrize(
    "shares",
    [{"aa": 70, "bb": 30}, {"cc": 50, "aa": 30, "bb": 20}, {"bb": 95, "cc": 5}],
)
def test_estimates_language_proportions_of_mixed_text(model, shares):
    text = " ".join(prose(lang, 4 * percent, lang) for lang, percent in shares.items())
    ((lang, score, mixture),) = model.predict([text])
    assert dict(mixture) == pytest.approx(
        {lang: percent / 100 for lang, percent in shares.items()}, abs=0.02
    )
    assert (lang, score) == mixture[0] and lang == next(iter(shares))


def test_one_foreign_word_does_not_add_a_language(model):
    assert model.predict([f"{prose(1, 300)} schungberkeit"])[0][2] == [("aa", 1.0)]


def test_mixture_log_likelihood_matches_grid_search():
    likelihoods = (
        np.random.default_rng(0)
        .choice([0.01, 1.0], (2, 200), p=[0.5, 0.5])
        .astype(np.float32)
    )
    _, (log_likelihood,) = language_id.estimate_mixtures(
        likelihoods, np.array([200]), np.ones((2, 1), bool)
    )
    grid_scores = [
        np.log(np.array([share, 1 - share]) @ likelihoods).sum()
        for share in np.linspace(0, 1, 1001)
    ]
    assert log_likelihood == pytest.approx(max(grid_scores), abs=0.01)


def test_filter_drops_texts_without_dominant_language_and_fills_null_labels(
    spark, model
):
    evenly_mixed = " ".join(prose(1, 100, lang) for lang in SYLLABLES)
    texts = [
        prose(1, 50),
        prose(2, 50, "cc"),
        evenly_mixed,
        "これは 日本語 です",
        "12 + 3",
        "\N{COMBINING ACUTE ACCENT}",
    ]
    filtered_df = language_id.filter_by_language_score(
        documents(spark, texts, ["given", None, "aa", "aa", "aa", "aa"]), model
    )
    assert rows_of(filtered_df, "doc_id", "lang") == [(0, "given"), (1, "cc")]


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language_id.train_language_model(
            documents(spark, ["a"] * 3, ["x", "y", "z"]), max_languages=2
        )


def test_language_selection_matches_exhaustive_search(model):
    def penalised_log_likelihood(likelihoods: np.ndarray) -> float:
        shares = np.full(len(likelihoods), 1 / len(likelihoods))
        for _ in range(300):
            shares *= (likelihoods / (shares @ likelihoods)).mean(axis=1)
        return np.log(shares @ likelihoods).sum() - (
            len(shares) - 1
        ) * model.penalty * np.log1p(likelihoods.shape[1])

    subsets = [
        list(subset) for size in (1, 2, 3) for subset in combinations(range(3), size)
    ]
    for seed, sizes in enumerate(
        np.random.default_rng(1).choice([0, 1, 3, 10, 80], (40, 3)) + [1, 0, 0]
    ):
        text = " ".join(prose(seed, size, lang) for size, lang in zip(sizes, SYLLABLES))
        likelihoods = np.exp(
            model._word_evidence(TokenizedTexts.of([text], normalize_letter)),
            dtype=float,
        )
        best_subset = max(
            subsets, key=lambda subset: penalised_log_likelihood(likelihoods[subset])
        )
        assert sorted(dict(model.predict([text])[0][2])) == [
            model.languages[i] for i in best_subset
        ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = language_id.train_language_model(
        documents(spark, [prose(1, 99)] * 2, ["zz", "yy"])
    )
    assert tied_model.predict([prose(2, 20)]) == [("yy", 0.5, [("yy", 1.0)])]


def test_filter_keeps_all_texts_with_letters_when_corpus_is_unlabelled(spark):
    unlabelled_df = documents(
        spark, [prose(1, 50), "日本語", "12 + 3", None], [None] * 4
    )
    assert (
        rows_of(
            language_id.filter_by_language_score(
                unlabelled_df, language_id.train_language_model(unlabelled_df)
            )
        )
        == rows_of(unlabelled_df)[:2]
    )
