"""Language identification that models a document as a mixture of languages.

Each language is a distribution over hashed character trigrams, which gives every word a likelihood in every
language. Expectation-maximisation estimates each document's mixture proportions. Languages are then added greedily
in descending order of proportion while the likelihood gain exceeds a penalty, following
Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, struct

from paceline.llm.batches import (
    decode_texts,
    chunk_by_size,
    per_text,
    sum_partition_vectors,
)
from paceline.llm.rows import unpack_documents, to_utf8_bytes, with_struct_fields
from paceline.llm.words import TokenizedTexts, normalize_letter, mix_hash

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Interpolation weight of the background distribution, which is pooled over all languages.
_SMOOTHING = 0.02
# Adjacent trigrams overlap, so each counts as half an observation.
_EVIDENCE_WEIGHT = 0.5
# Names and loanwords occur in any language, so one word's evidence against a language is capped at this many nats.
_MAX_WORD_EVIDENCE = 10.0
_EM_STEPS = 10

_RESULT_SCHEMA = "lang_pred string, score double, mixture map<string, double>"


def _trigram_buckets(words: TokenizedTexts) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each character. Non-word characters get reserved bucket 0."""
    codes = words.codes.astype(np.uint64)
    trigrams = (
        (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    )
    buckets = np.zeros(len(codes), np.intp)
    buckets[1:-1] = mix_hash(trigrams) >> np.uint64(64 - _BUCKET_BITS)
    return (buckets + 1) * (words.codes != 0)


def estimate_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on a batch of documents and return their mixture proportions and log-likelihoods.

    ``likelihoods`` has shape (languages, words), with the documents concatenated. ``word_counts`` gives the number of
    words in each document, which must be at least one. ``language_mask`` has shape (languages, documents) and marks
    the languages allowed in each document.
    """
    starts = np.cumsum(word_counts) - word_counts
    proportions = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    for _ in range(_EM_STEPS):
        joint = np.repeat(proportions, word_counts, axis=1) * likelihoods
        joint /= joint.sum(axis=0)
        proportions = np.add.reduceat(joint, starts, axis=1) / word_counts.astype(
            np.float32
        )
    marginals = (np.repeat(proportions, word_counts, axis=1) * likelihoods).sum(axis=0)
    return proportions, np.add.reduceat(np.log(marginals), starts, dtype=np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """A hashed character trigram model for language identification.

    ``log_probabilities`` has shape (languages, trigram buckets). ``penalty`` is the log-likelihood cost of each
    additional language, scaled by the log of the word count.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float

    def _word_evidence(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's log-likelihood relative to its most likely language, with shape (languages, words)."""
        buckets = _trigram_buckets(words)
        evidence = np.stack(
            [
                np.add.reduceat(log_probs[buckets], words.starts)
                for log_probs in self.log_probabilities
            ]
        )
        return np.maximum(
            _EVIDENCE_WEIGHT * (evidence - evidence.max(axis=0)), -_MAX_WORD_EVIDENCE
        )

    def _select(
        self, evidence: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select each document's languages and return their proportions and the confidence in the main language."""
        monolingual_scores = np.add.reduceat(
            evidence, np.cumsum(word_counts) - word_counts, axis=1, dtype=np.float64
        )
        best_scores = monolingual_scores.max(axis=0)
        likelihoods = np.exp(evidence)
        confidence = 1 / np.exp(monolingual_scores - best_scores).sum(axis=0)
        proportions = (
            np.arange(len(monolingual_scores))[:, None]
            == monolingual_scores.argmax(axis=0)
        ).astype(np.float64)

        full_proportions, upper_bounds = estimate_mixtures(
            likelihoods, word_counts, np.ones(monolingual_scores.shape, bool)
        )
        ranks = np.argsort(np.argsort(-full_proportions, axis=0, kind="stable"), axis=0)
        penalties = self.penalty * np.log1p(word_counts)
        for num_languages in range(2, len(monolingual_scores) + 1):
            # No subset of languages fits better than the full mixture, so this bound prunes most documents early.
            can_improve = upper_bounds - (num_languages - 1) * penalties > best_scores
            if not can_improve.any():
                break
            candidates = np.flatnonzero(can_improve)
            word_mask = np.repeat(can_improve, word_counts)
            mixtures, scores = estimate_mixtures(
                likelihoods[:, word_mask],
                word_counts[candidates],
                ranks[:, candidates] < num_languages,
            )
            scores -= (num_languages - 1) * penalties[candidates]
            is_better = scores > best_scores[candidates]
            improved = candidates[is_better]
            proportions[:, improved], best_scores[improved], confidence[improved] = (
                mixtures[:, is_better],
                scores[is_better],
                mixtures[:, is_better].max(axis=0),
            )
        return proportions, np.minimum(confidence, 1.0)

    def predict(
        self, texts: list[str]
    ) -> list[tuple[str, float, list[tuple[str, float]]]]:
        """Return the main language, its confidence score and the language proportions for each text."""
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        words = TokenizedTexts.of(texts, normalize_letter)
        if not self.languages or not len(words.starts):
            return results
        non_empty_indices = np.flatnonzero(words.per_text)
        proportions, confidence = self._select(
            self._word_evidence(words), words.per_text[non_empty_indices]
        )
        for i, text_proportions, score in zip(
            non_empty_indices.tolist(), proportions.T.tolist(), confidence.tolist()
        ):
            if any(map(str.isalpha, texts[i])):
                mixture = sorted(
                    (pair for pair in zip(self.languages, text_proportions) if pair[1]),
                    key=lambda pair: -pair[1],
                )
                results[i] = (mixture[0][0], score, mixture)
        return results


def train_language_model(
    examples: DataFrame, penalty: float = 2.0, max_languages: int = 500
) -> LanguageModel:
    """Train a model by counting the trigrams of ``text`` per ``lang``. Rows with a null ``lang`` are ignored.

    Every task holds the model in memory, so more than ``max_languages`` distinct languages raise a ``ValueError``.
    """
    labelled_df = examples.dropna(subset="lang").select(
        col("lang").cast("string"), to_utf8_bytes("text").alias("body")
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values.")
    language_to_id = {name: i for i, name in enumerate(languages)}

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((len(language_to_id), _NUM_BUCKETS + 1), np.int64)
        for batch in batches:
            language_ids = np.array(
                [language_to_id[name] for name in batch["lang"].to_pylist()]
            )
            for language_id in np.unique(language_ids):
                for texts in chunk_by_size(
                    decode_texts(
                        batch["body"].filter(pa.array(language_ids == language_id))
                    )
                ):
                    counts[language_id] += np.bincount(
                        _trigram_buckets(TokenizedTexts.of(texts, normalize_letter)),
                        minlength=_NUM_BUCKETS + 1,
                    )
        return counts[:, 1:].ravel()

    counts = sum_partition_vectors(
        labelled_df, count_trigrams, len(languages) * _NUM_BUCKETS
    ).reshape(len(languages), _NUM_BUCKETS)
    has_trigrams = counts.sum(axis=1) > 0
    frequencies = counts[has_trigrams] / counts[has_trigrams].sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(frequencies) + 1)
    log_probs = np.pad(
        np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background),
        ((0, 0), (1, 0)),
    )
    return LanguageModel(
        tuple(name for name, has_data in zip(languages, has_trigrams) if has_data),
        log_probs.astype(np.float32),
        penalty,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the ``mixture`` of languages by proportion of words.

    Only ``text`` is read, in full and at any length. The score is the main language's proportion for a multilingual
    document, and the language's probability otherwise. A text that is null or has no letters gets ``und`` with score
    0, as does every text if the model has no languages. Ties go to the first language by name. Duplicate rows and
    other columns are preserved, but existing columns with an output name are overwritten. Empty input gives empty
    output.
    """
    return with_struct_fields(
        documents, per_text("text", model.predict, _RESULT_SCHEMA)
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the ``documents`` whose main language scores at least ``min_score`` in :func:`identify_languages`.

    A null ``lang`` is filled with the prediction. A model with no languages, such as one trained without labels, only
    filters out texts that have no letters.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(
        documents.select("text", struct("*").alias("row")), model
    )
    filtered_df = scored_df.filter((size("mixture") > 0) & (col("score") >= min_score))
    return unpack_documents(filtered_df, {"lang": coalesce("row.lang", "lang_pred")})
