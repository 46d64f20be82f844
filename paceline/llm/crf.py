"""A linear-chain conditional random field (CRF) with binary labels.

An item's emission score for label 1 is the sum of its feature weights. Each pair of adjacent labels has two
transition scores: one for items that are *joined* and one for items that are not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# An item's feature names, and whether it is joined to the previous item.
SequenceItem = tuple[Sequence[str], bool]


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters. ``transitions[joined][a][b]`` is the score of label ``b`` following label ``a``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def viterbi(self, items: Sequence[SequenceItem]) -> list[int]:
        """Return the highest-scoring label sequence, breaking ties in favor of label 0."""
        score_0, score_1, backpointers = 0.0, 0.0, []
        for features, is_joined in items:
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[is_joined] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            emission = sum(self.weights.get(feature, 0.0) for feature in features)
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels, label = [], score_1 > score_0
        for prev_labels in reversed(backpointers):
            labels.append(int(label))
            label = prev_labels[labels[-1]]
        return labels[::-1]


def compute_marginals(
    emissions: np.ndarray, transition_scores: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on a batch of sequences and return the unary and pairwise label marginals.

    ``timesteps[t]`` holds the indices of the items at position ``t`` of their sequences. For ``t > 0``, item ``i`` is
    preceded by item ``i - 1``.
    """
    unary_potentials = np.exp(
        np.stack([-emissions, emissions], axis=1).clip(-60, 60) / 2
    )
    factors = np.exp(transition_scores) * unary_potentials[:, None, :]
    forward = unary_potentials / unary_potentials.sum(axis=1, keepdims=True)
    backward = np.ones_like(unary_potentials)
    pairwise_marginals = np.zeros_like(factors)
    for indices in timesteps[1:]:
        forward_scores = (forward[indices - 1, :, None] * factors[indices]).sum(axis=1)
        forward[indices] = forward_scores / forward_scores.sum(axis=1, keepdims=True)
    for indices in timesteps[:0:-1]:
        backward_scores = factors[indices] * backward[indices, None, :]
        backward[indices - 1] = (
            backward_scores.sum(axis=2) / backward_scores.sum(axis=(1, 2))[:, None]
        )
        pairwise_marginals[indices] = forward[indices - 1, :, None] * backward_scores
    unary_marginals = forward * backward
    pairwise_marginals /= np.maximum(
        pairwise_marginals.sum(axis=(1, 2), keepdims=True), 1e-300
    )
    return (
        unary_marginals / unary_marginals.sum(axis=1, keepdims=True),
        pairwise_marginals,
    )


def fit_crf(
    sequences: Sequence[Sequence[SequenceItem]],
    labels: Sequence[Sequence[int]],
    l2_penalty: float = 0.3,
    num_iterations: int = 200,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of ``labels`` with Adam."""
    items = [item for sequence in sequences for item in sequence]
    feature_names = sorted({feature for features, _ in items for feature in features})
    feature_to_id = {name: index for index, name in enumerate(feature_names)}
    item_indices = np.repeat(
        np.arange(len(items)), [len(features) for features, _ in items]
    )
    feature_ids = np.array(
        [feature_to_id[feature] for features, _ in items for feature in features],
        np.intp,
    )
    is_joined = np.array([flag for _, flag in items], np.intp)
    targets = np.array([label for sequence in labels for label in sequence], np.intp)
    positions = np.array(
        [position for sequence in sequences for position in range(len(sequence))],
        np.intp,
    )
    timesteps = [
        np.flatnonzero(positions == position)
        for position in range(positions.max(initial=-1) + 1)
    ]
    non_initial = np.flatnonzero(positions)
    transition_counts = np.bincount(
        4 * is_joined[non_initial]
        + 2 * targets[non_initial - 1]
        + targets[non_initial],
        minlength=8,
    )

    params, first_moment, second_moment = np.zeros((3, len(feature_names) + 8))
    for iteration in range(1, num_iterations + 1 if items else 0):
        weights = params[:-8]
        transitions = params[-8:].reshape(2, 2, 2)
        unary_marginals, pairwise_marginals = compute_marginals(
            np.bincount(item_indices, weights[feature_ids], len(items)),
            transitions[is_joined],
            timesteps,
        )
        feature_grad = np.bincount(
            feature_ids,
            (unary_marginals[:, 1] - targets)[item_indices],
            len(feature_names),
        )
        transition_grad = (
            np.concatenate(
                [
                    pairwise_marginals[is_joined == flag].sum(axis=0).ravel()
                    for flag in (0, 1)
                ]
            )
            - transition_counts
        )
        grad = np.concatenate([feature_grad, transition_grad]) + l2_penalty * params
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        params = params - 0.2 * (1 - iteration / num_iterations) * first_moment / (
            np.sqrt(second_moment) + 1e-9
        )
    return LinearChainCRF(
        dict(zip(feature_names, params[:-8].tolist())),
        params[-8:].reshape(2, 2, 2).tolist(),
    )
