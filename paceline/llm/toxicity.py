"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on text normalized to remove obfuscation.

A text's score is the sigmoid of its weighted matches per 100 words. The weights are learned from labelled texts,
which also supply terms for languages that the base lexicon does not cover.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    when,
    xxhash64,
)

from paceline.llm.batches import per_text
from paceline.llm.rows import with_struct_fields
from paceline.operators.skew import repartition_if_small
from paceline.session import materialise, scratch_scope

# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВьΒ",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# Digits and symbols that replace letters in leetspeak.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Seed list of common English insults. A trailing "*" makes a term a prefix match.
TOXIC_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown",
    "cretin*",
    "disgusting",
    "dumb",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "jerk",
    "kill yourself",
    "loser*",
    "moron*",
    "pathetic",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
# Allowlist of phrases in which those terms are not toxic.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can*",
)

TOXICITY_THRESHOLD = 0.3

_DEFAULT_WEIGHT, _DEFAULT_BIAS = 6.0, -4.0
# Smoothing term added to the word count to limit the effect of a single match in a very short text.
_PRIOR_WORDS = 100
_STEM_LENGTHS = range(4, 9)

_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)


class _NormalizationTable(dict):
    """Translation table that lazily computes and caches the normalized form of each character."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._plain, unicodedata.normalize("NFKC", chr(code_point)))
        )
        return self[code_point]

    @staticmethod
    def _plain(character: str) -> str:
        if unicodedata.category(character) == "Cf":
            return ""
        if (
            unicodedata.category(character)[0] not in "LMN"
            and character not in LEET_SUBSTITUTIONS
        ):
            return " "
        forms = (character, character.lower())
        return next(
            (
                latin
                for form in forms
                for latin, homoglyphs in HOMOGLYPHS.items()
                if form in homoglyphs
            ),
            forms[1],
        )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak characters before a letter, and digits after one. Treat the rest as numbers or punctuation."""
    text, symbols = run.string, run[0]
    if text[run.end()].isalpha():
        return (
            symbols if text[run.start() - 1].isalpha() else symbols.lstrip("!")
        ).translate(_LEET_TABLE)
    digits = symbols.rstrip("@$!")
    return (
        digits.translate(_LEET_TABLE) if text[run.start() - 1].isalpha() else digits
    ) + " "


def normalize_words(
    text: str, char_table: _NormalizationTable | None = None
) -> list[str]:
    """Split a text into lowercase words, replacing homoglyphs and leetspeak and removing invisible characters."""
    normalized = unicodedata.normalize("NFC", f" {text} ").translate(
        _NormalizationTable() if char_table is None else char_table
    )
    return _LEET_PATTERN.sub(_decode_leetspeak, normalized).split()


class TermMatcher:
    """Matches all ``terms`` in a single pass over a text, skipping matches inside ``allowed_phrases``."""

    def __init__(self, terms: Sequence[str], allowed_phrases: Iterable[str]):
        self._folding = _NormalizationTable()
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in allowed_phrases),
        ]:
            pattern = (
                " "
                + " ".join(normalize_words(phrase, self._folding))
                + ("" if phrase.endswith("*") else " ")
            )
            self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def count(self, text: str) -> tuple[Counter, int]:
        """Return the match counts keyed by term index, and the text's word count."""
        words = normalize_words(text, self._folding)
        matches, allowed_positions = [], set()
        for end, (term_id, length) in (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        ):
            if term_id is None:
                allowed_positions.update(range(end - length + 1, end))
            else:
                matches.append((term_id, end - length + 1))
        return Counter(
            term_id for term_id, start in matches if start not in allowed_positions
        ), len(words)


def _length_normalizer(word_count):
    return 100 / (word_count + _PRIOR_WORDS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


@dataclass(frozen=True)
class Lexicon:
    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(TOXIC_TERMS, _DEFAULT_WEIGHT)
    )
    bias: float = _DEFAULT_BIAS
    exceptions: Sequence[str] = ALLOWED_PHRASES

    @cached_property
    def _matcher(self) -> TermMatcher:
        return TermMatcher(list(self.weights), self.exceptions)

    def count(self, texts: list[str]) -> list[tuple[list[int], list[float]]]:
        """Return the indices of the matched terms and their matches per 100 words for each text."""
        results = map(self._matcher.count, texts)
        return [
            (
                list(matches),
                [count * _length_normalizer(word_count) for count in matches.values()],
            )
            for matches, word_count in results
        ]

    def score(self, texts: list[str]) -> list[tuple[float, list[str]]]:
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))
        features = self.count(texts)
        scores = _sigmoid(
            self.bias
            + np.array([weights[term_ids] @ rates for term_ids, rates in features])
        )
        return [
            (score, sorted(terms[i] for i in term_ids))
            for score, (term_ids, _) in zip(scores.tolist(), features)
        ]


def _distinct_words(texts: list[str]) -> list[list[str]]:
    char_table = _NormalizationTable()
    return [list(set(normalize_words(text, char_table))) for text in texts]


def _select_discriminative_terms(examples_df: DataFrame) -> list[str]:
    """Return all words and stems that are over-represented in the toxic examples."""
    words_df = examples_df.select(
        "toxic",
        explode(per_text("text", _distinct_words, "array<string>")).alias("word"),
    )
    words_df = words_df.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    stems = [
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms_df = words_df.select(
        explode(array_compact(array("word", *stems))).alias("term"), "toxic", "clean"
    )
    terms_df = terms_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_count, clean_count = examples_df.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    lift = (col("toxic") / (toxic_count + 1)) / (
        (col("clean") + 0.5) / (clean_count + 1)
    )
    return sorted(
        terms_df.filter((col("toxic") >= 2) & (lift >= 3))
        .select("term")
        .toArrow()["term"]
        .to_pylist()
    )


def fit_weights(
    text_ids: np.ndarray,
    terms: np.ndarray,
    rates: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    max_iter: int = 600,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights on a sparse matrix of match rates.

    An L1 penalty selects a few terms that explain many texts. Terms with a ``prior`` weight are regularized towards it.
    """
    l1_penalty = 0.02 * np.sqrt(len(labels))
    weights, bias = prior.copy(), _DEFAULT_BIAS
    squared_gradient_sum = np.full(len(prior), 1e-8)
    for _ in range(max_iter):
        probabilities = _sigmoid(
            bias + np.bincount(text_ids, weights[terms] * rates, len(labels))
        )
        penalty_gradient = np.where(prior > 0, 0.02 * (weights - prior), l1_penalty)
        gradient = (
            np.bincount(terms, (probabilities - labels)[text_ids] * rates, len(prior))
            + penalty_gradient
        )
        squared_gradient_sum += gradient**2
        weights = np.maximum(weights - 2 * gradient / np.sqrt(squared_gradient_sum), 0)
        bias -= ((probabilities - labels).sum() + 0.5 * (bias - _DEFAULT_BIAS)) / (
            (probabilities * (1 - probabilities)).sum() * 4 + 2
        )
    return weights, float(bias)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = 20_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using ``documents`` joined on ``doc_id`` to ``labels`` (``toxic`` 0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash. Every discriminative term in their full texts is a
    candidate, and the L1 penalty selects among them. Null labels and ids are ignored, identical texts are deduplicated,
    and conflicting labels resolve to toxic. Returns ``base_lexicon`` unless both classes are present.
    """
    valid_labels_df = labels.filter(
        col("doc_id").isNotNull() & col("toxic").isNotNull()
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels_df = broadcast(
        valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    with scratch_scope(documents.sparkSession):
        examples_df = documents.select("doc_id", "text").join(
            sampled_labels_df, "doc_id"
        )
        examples_df = repartition_if_small(
            materialise(examples_df.groupBy("text").agg(F.max("toxic").alias("toxic"))),
            "text",
        )
        if examples_df.select("toxic").distinct().count() < 2:
            return base_lexicon
        new_terms = dict.fromkeys(_select_discriminative_terms(examples_df), 0.0)
        candidates = Lexicon(
            {**new_terms, **base_lexicon.weights}, 0, base_lexicon.exceptions
        )
        matches = per_text(
            "text", candidates.count, "terms array<int>, rates array<double>"
        ).alias("matches")
        table = (
            examples_df.select("toxic", matches).select("toxic", "matches.*").toArrow()
        )
    terms, rates = (table[name].combine_chunks() for name in ("terms", "rates"))
    text_ids = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
    targets = table["toxic"].to_numpy().astype(float)
    prior = np.array(list(candidates.weights.values()))
    weights, bias = fit_weights(
        text_ids, terms.flatten().to_numpy(), rates.flatten().to_numpy(), targets, prior
    )
    learned_weights = {
        term: weight
        for term, weight in zip(candidates.weights, weights.tolist())
        if weight > 0.01
    }
    return Lexicon(learned_weights, bias, base_lexicon.exceptions)


def score_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``terms`` to ``documents``, based only on the ``text`` column.

    Texts are not truncated. Null and empty texts score the same as texts with no matches. Duplicate rows and other
    columns pass through, but existing ``score`` and ``terms`` columns are overwritten. Empty input produces empty
    output.
    """
    scorer = Lexicon(lexicon.weights, lexicon.bias, lexicon.exceptions)
    return with_struct_fields(
        documents, per_text("text", scorer.score, "score double, terms array<string>")
    )
