"""Score documents by masked pseudo-likelihood: how well each token is predicted from its left and right context.

A small network predicts the *class* of a masked token from its context window. The most frequent tokens each have their
own class, and the rest are bucketed by suffix. A token's probability within its class comes from corpus-wide counts:
those of frequent tokens are shipped with the tasks, and the rest are joined from a lookup table. Only tokens unseen in
the corpus fall back to a per-character penalty. This keeps the output layer small while assigning a probability to
every text.

Training is data-parallel. In each round, every task trains a replica of the network on its partition with a fraction of
the tokens masked, and Spark averages the parameters. The rounds of one epoch together read every document once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    least,
    lit,
    log,
    pmod,
    rint,
    struct,
    when,
    xxhash64,
)

from paceline.llm.batches import (
    decode_texts,
    chunk_by_size,
    sum_partition_vectors,
    iter_text_chunks,
)
from paceline.llm.rows import unpack_documents, to_utf8_bytes
from paceline.llm.words import TokenizedTexts, mix_hash, sum_segments, visible
from paceline.operators.skew import lookup_join, lookup_join_with_counts
from paceline.session import materialise, materialise_and_clean_up

_OWN_CLASSES, _ENDING_CLASSES = 64, 128
_NUM_CLASSES = _OWN_CLASSES + _ENDING_CLASSES
# More tokens get a dedicated embedding than a dedicated class. The last embedding pads positions outside the text.
_OWN_INPUTS, _ENDING_INPUTS = 1024, 1024
_PADDING_ID = _OWN_INPUTS + _ENDING_INPUTS
_OOV_NATS_PER_CHAR = math.log(30)
_MASK_RATE = 0.15
_TRAINING_BATCH, _SCORING_BATCH = 256, 1024
_LEARNING_RATE = 0.1
_COUNT_BATCH_SIZE = 1 << 21
# Multiples of this value sum without floating-point error, so scores do not depend on aggregation order.
_NATS_RESOLUTION = 2.0**-20

_TERMS_SCHEMA = "text_hash long, token long, times long, nats double"


def _tokenize(texts: list[str]) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokens (runs of visible characters), their hashes, and 16-bit hashes of their last two characters."""
    tokenized = TokenizedTexts.of(texts, visible)
    suffixes = (
        tokenized.codes[tokenized.ends - 2].astype(np.uint64) << np.uint64(21)
        | tokenized.codes[tokenized.ends - 1]
    )
    return (
        tokenized,
        tokenized.hashes().view(np.int64),
        (mix_hash(suffixes) >> np.uint64(48)).astype(np.int32),
    )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens``, sorted by hash, with their frequency ``ranks`` and within-class log-probabilities.

    ``unknown`` holds the per-class log-probability of a token unseen in the corpus. The ``unlisted`` lookup table holds
    ``count`` and ``within_class`` for every other ``token`` in the corpus.
    """

    tokens: np.ndarray
    ranks: np.ndarray
    within_class: np.ndarray
    unknown: np.ndarray
    class_counts: np.ndarray
    unlisted: DataFrame | None

    def encode(
        self, texts: list[str]
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokenized texts and each token's input id, class and within-class log-probability.

        For out-of-vocabulary tokens, the log-probability is a fallback that applies unless ``unlisted`` has the token.
        """
        tokenized, hashes, suffix_hashes = _tokenize(texts)
        return tokenized, *self.look_up(tokenized, hashes, suffix_hashes)[1:]

    def look_up(
        self, tokenized: TokenizedTexts, hashes: np.ndarray, suffix_hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return an in-vocabulary mask, followed by the per-token arrays described in :meth:`encode`."""
        sort_order = np.argsort(hashes)
        vocab_indices = np.empty(len(hashes), np.intp)
        vocab_indices[sort_order] = np.searchsorted(
            self.tokens[:-1], hashes[sort_order]
        )
        in_vocab = self.tokens[vocab_indices] == hashes
        ranks = np.where(in_vocab, self.ranks[vocab_indices], _OWN_INPUTS)
        classes = _get_token_classes(ranks, suffix_hashes)
        fallback_log_probs = self.unknown[classes] - _OOV_NATS_PER_CHAR * (
            tokenized.ends - tokenized.starts + 1
        )
        input_ids = np.where(
            ranks < _OWN_INPUTS, ranks, _OWN_INPUTS + suffix_hashes % _ENDING_INPUTS
        )
        return (
            in_vocab,
            input_ids,
            classes,
            np.where(in_vocab, self.within_class[vocab_indices], fallback_log_probs),
        )


def _get_token_classes(ranks: np.ndarray, suffix_hashes: np.ndarray) -> np.ndarray:
    return np.where(
        ranks < _OWN_CLASSES, ranks, _OWN_CLASSES + suffix_hashes % _ENDING_CLASSES
    )


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashed_chunks = (_tokenize(texts)[1:] for texts in iter_text_chunks(batches))
    for chunks in chunk_by_size(
        hashed_chunks, lambda chunk: len(chunk[0]), _COUNT_BATCH_SIZE
    ):
        hashes, suffix_hashes = map(np.concatenate, zip(*chunks))
        grouped = pa.table({"token": hashes, "ending": suffix_hashes}).group_by(
            ["token", "ending"], use_threads=False
        )
        yield from grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "count"}
        ).to_batches()


def _min_vocabulary_count(counts_df: DataFrame, size: int) -> int:
    """Return the lowest count threshold, at least 2, that keeps at most ``size`` tokens."""
    cumulative_tokens = 0
    for count, num_tokens in sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_tokens += num_tokens
        if cumulative_tokens > size:
            return count + 1
    return 2


def build_vocabulary(texts_df: DataFrame, size: int) -> Vocabulary:
    """Count the tokens in ``body``. Collect up to ``size`` of the most frequent and keep the rest in a lookup table."""
    partial_counts_df = texts_df.mapInArrow(
        _token_counts, "token long, ending int, count long"
    )
    counts_df = materialise(
        partial_counts_df.groupBy("token").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )
    in_vocab = col("count") >= _min_vocabulary_count(counts_df, size)
    vocab_table = (
        counts_df.filter(in_vocab)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    tokens, suffix_hashes, counts = (
        vocab_table[name].to_numpy() for name in ("token", "ending", "count")
    )
    oov_df = counts_df.filter(~in_vocab).withColumn(
        "class", _OWN_CLASSES + col("ending") % _ENDING_CLASSES
    )
    oov_totals = oov_df.groupBy("class").agg(F.sum("count").alias("count")).toArrow()

    ranks = np.arange(len(tokens))
    sort_order = np.argsort(tokens)
    classes = _get_token_classes(ranks, suffix_hashes)
    # Add one pseudo-count to each suffix class to reserve probability mass for unseen tokens.
    class_counts = (np.arange(_NUM_CLASSES) >= _OWN_CLASSES) + np.bincount(
        classes, counts, _NUM_CLASSES
    ).astype(np.float64)
    class_counts[oov_totals["class"].to_numpy()] += oov_totals["count"].to_numpy()
    within_class = log(col("count") / lit(class_counts.tolist())[col("class")]).alias(
        "within_class"
    )
    # Append a sentinel so lookups stay in bounds for hashes larger than any in the vocabulary.
    columns = [
        (tokens, np.int64),
        (ranks, np.int32),
        (np.log(counts / class_counts[classes]), np.float32),
    ]
    padded = [
        np.append(column[sort_order], 0).astype(dtype) for column, dtype in columns
    ]
    unseen_log_probs = -np.log(np.maximum(class_counts, 1))
    return Vocabulary(
        *padded,
        unseen_log_probs,
        class_counts,
        oov_df.select("token", "count", within_class),
    )


@dataclass(frozen=True)
class WindowNetwork:
    """An embedding layer, one hidden layer and a softmax over the classes. All weights are views of ``parameters``."""

    reach: int
    width: int
    hidden: int
    parameters: np.ndarray

    @staticmethod
    def _shapes(
        context_radius: int, embedding_dim: int, hidden_dim: int
    ) -> list[tuple[int, ...]]:
        return [
            (_PADDING_ID + 1, embedding_dim),
            (2 * context_radius * embedding_dim, hidden_dim),
            (hidden_dim,),
            (hidden_dim, _NUM_CLASSES),
            (_NUM_CLASSES,),
        ]

    @classmethod
    def untrained(
        cls,
        class_counts: np.ndarray,
        context_radius: int,
        embedding_dim: int,
        hidden_dim: int,
        seed: int,
    ) -> WindowNetwork:
        """Initialise a network that predicts roughly the corpus frequency of each class, regardless of context."""
        num_parameters = sum(
            map(math.prod, cls._shapes(context_radius, embedding_dim, hidden_dim))
        )
        network = cls(
            context_radius,
            embedding_dim,
            hidden_dim,
            np.random.default_rng(seed)
            .normal(0, 0.1, num_parameters)
            .astype(np.float32),
        )
        network.layers(network.parameters)[-1][:] = np.log(
            (class_counts + 1e-3) / (class_counts.sum() + 1)
        )
        return network

    def layers(self, flat_parameters: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes(self.reach, self.width, self.hidden)
        parts = np.split(flat_parameters, np.cumsum(list(map(math.prod, shapes)))[:-1])
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def contexts(
        self,
        tokenized: TokenizedTexts,
        input_ids: np.ndarray,
        masked_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the input ids on both sides of each masked token. Context windows never cross text boundaries."""
        positions = np.arange(len(input_ids)) + self.reach * (tokenized.owners() + 1)
        padded = np.full(
            len(input_ids) + self.reach * len(tokenized.bounds), _PADDING_ID, np.int16
        )
        padded[positions] = input_ids
        return padded[
            positions[masked_indices, None]
            + [offset for offset in range(-self.reach, self.reach + 1) if offset]
        ]

    def _forward(
        self, layers: list[np.ndarray], contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context embeddings, hidden activations and unnormalised class probabilities."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = layers
        context_embeddings = embeddings.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        hidden = np.tanh(context_embeddings @ hidden_weights + hidden_bias)
        logits = hidden @ output_weights
        logits += output_bias
        return (
            context_embeddings,
            hidden,
            np.exp(np.clip(logits, -60, 60, out=logits), out=logits),
        )

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Score ``classes`` in batches padded to a fixed size, so rounding does not depend on a token's position."""
        layers = self.layers(self.parameters)
        log_probs = np.empty(len(classes))
        padded = np.pad(contexts, ((0, -len(classes) % _SCORING_BATCH), (0, 0)))
        for start in range(0, len(classes), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            exp_logits = self._forward(layers, padded[batch])[2][: len(classes) - start]
            log_probs[batch] = np.log(
                exp_logits[np.arange(len(exp_logits)), classes[batch]]
            ) - np.log(exp_logits.sum(axis=1))
        return log_probs

    def gradient(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood of ``classes``, in the layout of ``parameters``."""
        layers = self.layers(self.parameters)
        context_embeddings, hidden, output_error = self._forward(layers, contexts)
        output_error /= output_error.sum(axis=1, keepdims=True)
        output_error[np.arange(len(classes)), classes] -= 1
        hidden_error = (output_error @ layers[3].T) * (1 - hidden * hidden)
        flat_indices = contexts.astype(np.intp).reshape(-1, 1) * self.width + np.arange(
            self.width
        )
        embedding_grad = np.bincount(
            flat_indices.ravel(), (hidden_error @ layers[1].T).ravel(), layers[0].size
        )
        grads = (
            embedding_grad,
            context_embeddings.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ output_error,
            output_error.sum(axis=0),
        )
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=self.parameters.dtype
        )


@dataclass(frozen=True)
class MaskedModel:
    vocabulary: Vocabulary
    network: WindowNetwork

    def for_tasks(self) -> MaskedModel:
        """Return a fixed-size copy, without the ``unlisted`` DataFrame, that can be serialised to executors."""
        return replace(self, vocabulary=replace(self.vocabulary, unlisted=None))


def _train_copy(
    model: MaskedModel, seed: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Run AdaGrad on one partition. Return the parameters scaled by the masked token count, followed by that count."""
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    network = replace(model.network, parameters=model.network.parameters.copy())
    parameters = network.parameters
    squared_grad_sum = np.ones_like(network.parameters)
    num_masked = 0
    for texts in iter_text_chunks(batches):
        tokenized, input_ids, classes, _ = model.vocabulary.encode(texts)
        masked_indices = rng.permutation(
            np.flatnonzero(rng.random(len(input_ids)) < _MASK_RATE)
        )
        contexts = network.contexts(tokenized, input_ids, masked_indices)
        classes = classes[masked_indices]
        for start in range(0, len(masked_indices), _TRAINING_BATCH):
            batch = slice(start, start + _TRAINING_BATCH)
            grad = network.gradient(contexts[batch], classes[batch])
            squared_grad_sum += grad * grad
            parameters -= _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        num_masked += len(masked_indices)
    return np.append(parameters.astype(np.float64), 1) * num_masked


def train_masked_model(
    documents: DataFrame,
    vocabulary_size: int = 100_000,
    context_radius: int = 2,
    embedding_dim: int = 12,
    hidden_dim: int = 24,
    rounds: int = 3,
    epochs: int = 1,
    seed: int = 0,
) -> MaskedModel:
    """Train on the full ``text`` of all ``documents``, using ``context_radius`` tokens of context on each side.

    Null texts are treated as empty, duplicate rows are not deduplicated, and an empty corpus yields an untrained model.
    Counts for up to ``vocabulary_size`` tokens are shipped with the tasks. The rest are materialised in the shared
    folder until the enclosing scratch scope exits or, if there is none, the application ends.
    """
    texts_df = documents.select(to_utf8_bytes("text").alias("body"))
    vocabulary = build_vocabulary(texts_df, vocabulary_size)
    model = MaskedModel(
        vocabulary,
        WindowNetwork.untrained(
            vocabulary.class_counts, context_radius, embedding_dim, hidden_dim, seed
        ),
    )
    for step in range(epochs * rounds):
        shard_df = texts_df.filter(pmod(xxhash64("body"), rounds) == step % rounds)
        weighted_sums = sum_partition_vectors(
            shard_df,
            partial(_train_copy, model.for_tasks(), (seed, step)),
            len(model.network.parameters) + 1,
        )
        if weighted_sums[-1]:
            model = replace(
                model,
                network=replace(
                    model.network,
                    parameters=(weighted_sums[:-1] / weighted_sums[-1]).astype(
                        np.float32
                    ),
                ),
            )
    return model


def _compute_likelihood_terms(
    model: MaskedModel, text_hashes: np.ndarray, texts: list[str]
) -> pa.RecordBatch:
    """Return, per text, one row per distinct out-of-vocabulary token and a null-token row for terms needing no join."""
    tokenized, hashes, suffix_hashes = _tokenize(texts)
    in_vocab, input_ids, classes, within_class = model.vocabulary.look_up(
        tokenized, hashes, suffix_hashes
    )
    contexts = model.network.contexts(tokenized, input_ids, np.arange(len(input_ids)))
    partial_log_likelihoods = sum_segments(
        model.network.log_probabilities(contexts, classes) + in_vocab * within_class,
        tokenized.bounds,
    )

    text_indices = tokenized.owners()
    oov_indices = np.flatnonzero(~in_vocab)
    oov_indices = oov_indices[
        np.lexsort((hashes[oov_indices], text_indices[oov_indices]))
    ]
    group_starts = np.flatnonzero(
        (np.diff(text_indices[oov_indices], prepend=-1) != 0)
        | (np.diff(hashes[oov_indices], prepend=0) != 0)
    )
    first_indices = oov_indices[group_starts]
    oov_counts = np.diff(group_starts, append=len(oov_indices))
    return pa.record_batch(
        {
            "text_hash": np.append(
                text_hashes, text_hashes[text_indices[first_indices]]
            ),
            "token": pa.concat_arrays(
                [pa.nulls(len(texts), pa.int64()), pa.array(hashes[first_indices])]
            ),
            "times": np.append(
                sum_segments(in_vocab.astype(np.int64), tokenized.bounds), oov_counts
            ),
            "nats": np.rint(
                np.append(
                    partial_log_likelihoods, oov_counts * within_class[first_indices]
                )
                / _NATS_RESOLUTION
            )
            * _NATS_RESOLUTION,
        }
    )


def _iter_likelihood_terms(
    model: MaskedModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["text_hash"].to_pylist(), decode_texts(batch["body"]))
    )
    for chunk in chunk_by_size(rows, lambda row: len(row[1])):
        text_hashes, texts = zip(*chunk)
        yield _compute_likelihood_terms(
            model, np.array(text_hashes, np.int64), list(texts)
        )


def _sum_log_likelihoods(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``(text_hash, n_tokens, log_likelihood)`` for each distinct text."""
    texts_df = documents.select(
        xxhash64("text").alias("text_hash"), to_utf8_bytes("text").alias("body")
    )
    terms_df = texts_df.mapInArrow(
        partial(_iter_likelihood_terms, model.for_tasks()), _TERMS_SCHEMA
    )
    lookup_nats = (
        rint(col("times") * col("within_class") / _NATS_RESOLUTION) * _NATS_RESOLUTION
    )
    # Each duplicate of a text emits the same rows, exactly one of which has a null token.
    num_copies = count_if(col("token").isNull())
    return (
        lookup_join_with_counts(
            terms_df, model.vocabulary.unlisted, "token", "count", "left"
        )
        .groupBy("text_hash")
        .agg(
            (F.sum("times") / num_copies).cast("long").alias("n_tokens"),
            (F.sum(coalesce(lookup_nats, "nats")) / num_copies).alias("log_likelihood"),
        )
    )


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` and ``perplexity`` columns to ``documents``.

    ``n_tokens`` counts the runs of visible characters in ``text``, ``log_likelihood`` sums their conditional
    log-probabilities, and ``perplexity`` is ``exp(-log_likelihood / n_tokens)``. Null or empty text yields 0, 0 and
    null. Text length is unlimited. Duplicate rows are preserved, and other columns pass through unless an output column
    of the same name overwrites them. Empty input produces empty output.
    """
    totals_df = materialise_and_clean_up(
        documents.sparkSession, lambda: _sum_log_likelihoods(documents, model)
    )
    packed_df = documents.select(
        xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    n_tokens = col("n_tokens")
    log_likelihood = col("log_likelihood")
    perplexity = when(n_tokens > 0, exp(least(-log_likelihood / n_tokens, lit(700.0))))
    score_columns = {
        "n_tokens": n_tokens,
        "log_likelihood": log_likelihood,
        "perplexity": perplexity,
    }
    return unpack_documents(
        lookup_join(packed_df, totals_df, "text_hash"), score_columns
    )
