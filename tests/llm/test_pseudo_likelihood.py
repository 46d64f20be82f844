"""Tests for the masked language model's gradients, probabilities, and scores on text with a known word order."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from paceline.llm import pseudo_likelihood as masked
from tests.llm.corpus import collect_by_id, documents, prose


def make_phrases(seed: int, count: int = 60) -> list[str]:
    """Return the tokens of random three-word phrases in which any one word determines the other two."""
    rng = random.Random(seed)
    return [
        f"{prefix}{phrase_id}"
        for phrase_id in rng.choices(range(15), k=count)
        for prefix in "abc"
    ]


def collect_scores(spark, model, texts: list[str]) -> list[tuple]:
    rows_by_id = collect_by_id(masked.score_documents(documents(spark, texts), model))
    return [
        (rows_by_id[n].n_tokens, rows_by_id[n].log_likelihood, rows_by_id[n].perplexity)
        for n in range(len(texts))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return masked.train_masked_model(
        documents(spark, [" ".join(make_phrases(n, 600)) for n in range(400)])
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = masked.WindowNetwork.untrained(rng.integers(1, 9, 192), 2, 3, 4, 0)
    network = replace(network, parameters=network.parameters.astype(np.float64))
    contexts = rng.integers(0, 6, (20, 4))
    classes = rng.integers(0, 192, 20)
    gradient = network.gradient(contexts, classes)
    for i in rng.choice(np.flatnonzero(gradient), 60).tolist() + list(range(18)):
        step = 1e-6 * (np.arange(len(gradient)) == i)
        network_plus, network_minus = (
            replace(network, parameters=network.parameters + sign * step)
            for sign in (1, -1)
        )
        loss_delta = (
            network_minus.log_probabilities(contexts, classes).sum()
            - network_plus.log_probabilities(contexts, classes).sum()
        )
        assert gradient[i] == pytest.approx(loss_delta / 2e-6, abs=1e-5)


def test_unseen_ordered_text_has_lower_perplexity_than_shuffled_or_foreign_text(
    spark, model
):
    words = make_phrases(1000)
    texts = [
        " ".join(words),
        " ".join(random.Random(1).sample(words, len(words))),
        "qwerty zxcvb " * 90,
    ]
    (n_tokens, _, ordered_ppl), (_, _, shuffled_ppl), (_, _, foreign_ppl) = (
        collect_scores(spark, model, texts)
    )
    assert n_tokens == 180 and ordered_ppl < 5 and 45 < shuffled_ppl < foreign_ppl


def test_predicts_token_from_left_or_right_context_and_probabilities_sum_to_one(model):
    def predict_probabilities(template: str, mask_index: int) -> dict[str, float]:
        candidates = [
            f"{prefix}{phrase_id}" for prefix in "abc" for phrase_id in range(15)
        ]
        words, inputs, classes, in_class_log_probs = model.vocabulary.encode(
            [template.format(word) for word in candidates]
        )
        positions = words.bounds[:-1] + mask_index
        class_log_probs = model.network.log_probabilities(
            model.network.contexts(words, inputs, positions), classes[positions]
        )
        return dict(
            zip(candidates, np.exp(class_log_probs + in_class_log_probs[positions]))
        )

    for template, expected in (("b1 c1 {} b7 c7", "a7"), ("a7 b7 {} a2 b2", "c7")):
        probs = predict_probabilities(template, 2)
        assert max(probs, key=probs.get) == expected and sum(
            probs.values()
        ) == pytest.approx(1, abs=0.01)


def test_score_does_not_depend_on_neighbouring_texts(spark, model):
    texts = [" ".join(make_phrases(n, n)) for n in range(5)]
    batch_scores = [
        log_likelihood for _, log_likelihood, _ in collect_scores(spark, model, texts)
    ]
    assert batch_scores == [
        collect_scores(spark, model, [text])[0][1] for text in texts
    ]


def test_vocabulary_counts_tokens_from_every_document(spark):
    texts_df = (
        documents(spark, ["a a b", "a b c", None, "a\nd"])
        .selectExpr("cast(text as binary) as body")
        .repartition(3)
    )
    vocabulary = masked.build_vocabulary(texts_df, size=1)
    assert len(vocabulary.tokens) == 2 and vocabulary.class_counts[0] == 4
    assert (
        vocabulary.class_counts.sum() == 8 + 128
    ), "all tokens, and one unseen token for each class of endings"


def test_out_of_vocabulary_tokens_are_scored_by_count_or_per_character_if_unseen(
    spark, at_scale
):
    # The synthetic words have the same length and suffix, so their scores differ only by count.
    corpus_df = documents(
        spark, ["the " * 500 + "aaing " * 150 + "bbing " * 3 + "ccing"]
    )
    model = masked.train_masked_model(corpus_df, vocabulary_size=1)
    texts = [
        f"the {word} the {word}"
        for word in ("aaing", "bbing", "ccing", "zzing", "aaing")
    ]
    rows_by_id = collect_by_id(masked.score_documents(documents(spark, texts), model))
    frequent, rare, singleton, unseen, duplicate = (
        rows_by_id[n].log_likelihood / 2 for n in range(5)
    )
    assert [
        frequent - singleton,
        rare - singleton,
        singleton - unseen,
    ] == pytest.approx(np.log([150, 3, 30**6]), abs=1e-4)
    assert duplicate == frequent and all(
        row.n_tokens == 4 for row in rows_by_id.values()
    )
    assert rows_by_id[0].perplexity == pytest.approx(math.exp(-frequent / 2))


def test_scores_match_for_in_memory_and_joined_token_counts(spark):
    corpus_df = documents(
        spark, [prose(n, 2000, lang) for n in range(15) for lang in ("aa", "bb", "cc")]
    ).coalesce(1)
    small_model, large_model = (
        masked.train_masked_model(corpus_df, vocabulary_size=size)
        for size in (1500, 100_000)
    )
    assert (
        1024 < len(small_model.vocabulary.tokens) < len(large_model.vocabulary.tokens)
    )
    joined, in_memory = (
        collect_by_id(masked.score_documents(corpus_df, model))
        for model in (small_model, large_model)
    )
    assert all(
        joined[n].log_likelihood == pytest.approx(in_memory[n].log_likelihood, abs=1e-2)
        for n in range(45)
    )


def test_score_equals_sum_of_token_log_probabilities(spark, model):
    tokens = [*make_phrases(77, 9), "unheard"]
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        model.network.layers(model.network.parameters.astype(float))
    )
    inputs, classes, in_class_log_probs = zip(
        *(
            [value[0] for value in model.vocabulary.encode([token])[1:]]
            for token in tokens
        )
    )
    total = 0.0
    for i in range(len(tokens)):
        context = [
            inputs[n] if 0 <= n < len(tokens) else -1
            for n in (i - 2, i - 1, i + 1, i + 2)
        ]
        exp_logits = np.exp(
            np.tanh(embeddings[context].ravel() @ hidden_weights + hidden_bias)
            @ output_weights
            + output_bias
        )
        total += (
            math.log(exp_logits[classes[i]] / exp_logits.sum()) + in_class_log_probs[i]
        )
    assert collect_scores(spark, model, [" ".join(tokens)]) == [
        pytest.approx((28, total, math.exp(-total / 28)), rel=1e-4)
    ]
