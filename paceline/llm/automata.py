"""A minimal finite-state acceptor for word sets, and its composition with a one-edit transducer and itself.

All steps are vectorised over whole layers of states.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paceline.llm.words import concat_ranges

# The acceptor's only final state, and the transducer's two states (EDITED is final).
FINAL_STATE = 0
UNEDITED, EDITED = 0, 1

_LABEL_BITS = 21


@dataclass(frozen=True)
class Acceptor:
    """A deterministic, acyclic acceptor with one ``initial`` state per word set.

    The arcs of state ``s`` are ``first[s]:first[s + 1]``, sorted by label. An arc's ``skipped`` counts the words
    reachable through the state's preceding arcs, so the sum along a path is the word's index in its sorted set.
    """

    initial: np.ndarray
    first: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    keys: np.ndarray

    @classmethod
    def minimal(cls, words: list[str], is_set_start: np.ndarray) -> Acceptor:
        """Build and minimise a trie of word sets. Words in each set must be distinct, sorted and of equal length.

        States are merged bottom-up, and are equivalent if their arcs match once deeper states are merged (Revuz, 1992).
        """
        code_points = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.cumsum(lengths)
        is_branch_start = is_set_start.copy()
        layers = []
        for suffix_length in range(lengths.max(), 0, -1):
            active_words = np.flatnonzero(lengths >= suffix_length)
            labels = code_points[word_ends[active_words] - suffix_length]
            is_state_start = is_branch_start[active_words]
            is_branch_start[active_words] = is_arc_start = is_state_start | (
                np.diff(labels, prepend=-1) != 0
            )
            layers.append(
                (
                    active_words[is_arc_start],
                    labels[is_arc_start],
                    np.flatnonzero(is_state_start[is_arc_start]),
                )
            )

        # Each trie state is identified by the index of the first word that passes through it.
        state_ids = np.full(len(words), FINAL_STATE)
        num_states = 1
        layer_arcs = []
        for first_words, labels, starts in reversed(layers):
            targets = state_ids[first_words]
            offsets = np.append(starts, len(labels))
            buffers = [
                None,
                pa.py_buffer(8 * offsets),
                pa.py_buffer(targets << _LABEL_BITS | labels),
            ]
            signatures = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
            class_ids = signatures.dictionary_encode().indices.to_numpy()
            representatives = np.unique(class_ids, return_index=True)[1]
            degrees = np.diff(offsets)[representatives]
            arcs = concat_ranges(starts[representatives], degrees)
            skipped = first_words[arcs] - np.repeat(
                first_words[starts[representatives]], degrees
            )
            layer_arcs.append((degrees, labels[arcs], targets[arcs], skipped))
            state_ids[first_words[starts]] = num_states + class_ids
            num_states += len(representatives)
        degrees, labels, targets, skipped = map(np.concatenate, zip(*layer_arcs))
        keys = np.repeat(np.arange(1, num_states), degrees) << _LABEL_BITS | labels
        return cls(
            state_ids[is_set_start],
            np.append([0, 0], np.cumsum(degrees)),
            labels,
            targets,
            skipped,
            keys,
        )

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``states`` as parallel arrays of (index into ``states``, arc)."""
        degrees = self.first[states + 1] - self.first[states]
        return np.repeat(np.arange(len(states)), degrees), concat_ranges(
            self.first[states], degrees
        )

    def common_arcs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match the arcs of each state pair by label, returning parallel arrays of (pair index, left arc, right arc)."""
        pair_indices, left_arcs = self.arcs_of(left)
        lookup_keys = right[pair_indices] << _LABEL_BITS | self.labels[left_arcs]
        right_arcs = np.searchsorted(self.keys, lookup_keys).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[right_arcs] == lookup_keys
        return pair_indices[is_match], left_arcs[is_match], right_arcs[is_match]


class _ComposedArcs(NamedTuple):
    """Arcs of the composition: source state, last acceptor arc taken on each side, and words skipped by a deletion."""

    sources: np.ndarray
    left_arcs: np.ndarray
    right_arcs: np.ndarray
    skipped_by_deletion: np.ndarray | int = 0


def _copy_arcs(
    acceptor: Acceptor, left: np.ndarray, right: np.ndarray
) -> _ComposedArcs:
    return _ComposedArcs(*acceptor.common_arcs(left, right))


def _replace(acceptor: Acceptor, left: np.ndarray, right: np.ndarray) -> _ComposedArcs:
    """Return arcs that substitute a letter with one that sorts later. Before an edit, equal-length words share a state."""
    same_length = np.flatnonzero(left == right)
    state_indices, arcs = acceptor.arcs_of(left[same_length])
    num_later_arcs = acceptor.first[left[same_length] + 1][state_indices] - arcs - 1
    return _ComposedArcs(
        np.repeat(same_length[state_indices], num_later_arcs),
        np.repeat(arcs, num_later_arcs),
        concat_ranges(arcs + 1, num_later_arcs),
    )


def _deletion_arcs(
    acceptor: Acceptor, left: np.ndarray, right: np.ndarray
) -> _ComposedArcs:
    """Return arcs that delete a letter and copy a different one, so only the last in a run of equal letters is deleted."""
    left_longer = np.flatnonzero(left != right)
    state_indices, deleted_arcs = acceptor.arcs_of(left[left_longer])
    deletion_indices, left_arcs, right_arcs = acceptor.common_arcs(
        acceptor.targets[deleted_arcs], right[left_longer][state_indices]
    )
    labels_differ = (
        acceptor.labels[left_arcs] != acceptor.labels[deleted_arcs[deletion_indices]]
    )
    deletion_indices = deletion_indices[labels_differ]
    return _ComposedArcs(
        left_longer[state_indices[deletion_indices]],
        left_arcs[labels_differ],
        right_arcs[labels_differ],
        acceptor.skipped[deleted_arcs[deletion_indices]],
    )


# Transducer transitions. Insertion and substitution with an earlier letter are omitted: they are the inverses of
# these edits and would emit each pair twice.
ONE_EDIT_TRANSDUCER = (
    (UNEDITED, _copy_arcs, UNEDITED),
    (UNEDITED, _replace, EDITED),
    (UNEDITED, _deletion_arcs, EDITED),
    (EDITED, _copy_arcs, EDITED),
)


class _Layer(NamedTuple):
    """The states of the composition at one depth, and their arcs into the next layer."""

    accepts: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray


def _compose(acceptor: Acceptor, left: np.ndarray, right: np.ndarray) -> list[_Layer]:
    """Expand the reachable ``(left, transducer, right)`` states breadth-first, deduplicating within each layer."""
    size = len(acceptor.first)
    edit_states = np.full(len(left), UNEDITED)
    layers = []
    while len(left):
        sources, next_states, skipped = [], [], []
        for from_state, transition, to_state in ONE_EDIT_TRANSDUCER:
            active = np.flatnonzero(edit_states == from_state)
            arcs = transition(acceptor, left[active], right[active])
            sources.append(active[arcs.sources])
            next_states.append(
                2
                * (
                    acceptor.targets[arcs.left_arcs] * size
                    + acceptor.targets[arcs.right_arcs]
                )
                + to_state
            )
            skipped_per_side = (
                acceptor.skipped[arcs.left_arcs] + arcs.skipped_by_deletion,
                acceptor.skipped[arcs.right_arcs],
            )
            skipped.append(np.stack(skipped_per_side, axis=1, dtype=np.int32))
        states, targets = np.unique(np.concatenate(next_states), return_inverse=True)
        accepts = (
            (left == FINAL_STATE) & (edit_states == EDITED) & (right == FINAL_STATE)
        )
        layers.append(
            _Layer(accepts, np.concatenate(sources), targets, np.concatenate(skipped))
        )
        (left, right), edit_states = np.divmod(states // 2, size), states % 2
    return layers


def _trim_dead_arcs(layers: list[_Layer]) -> None:
    """Prune arcs that cannot reach an accepting state and sort the rest by source, updating ``layers`` in place."""
    is_live = np.empty(0, bool)
    for depth in reversed(range(len(layers))):
        accepts, sources, targets, skipped = layers[depth]
        live_arcs = np.flatnonzero(is_live[targets])
        live_arcs = live_arcs[np.argsort(sources[live_arcs], kind="stable")]
        layers[depth], is_live = (
            _Layer(accepts, sources[live_arcs], targets[live_arcs], skipped[live_arcs]),
            accepts.copy(),
        )
        is_live[sources[live_arcs]] = True


def find_one_edit_pairs(
    words: list[str], is_set_start: np.ndarray, set_pairs: np.ndarray
) -> np.ndarray:
    """Return the indices into ``words`` of all pairs at edit distance 1, without duplicates.

    Each row of ``set_pairs`` is an initial state of the composition: two set indices, where either both are the same or
    the first set's words are one letter longer. A deleted letter must be followed by another character, such as an
    end-of-word marker.
    """
    acceptor = Acceptor.minimal(words, is_set_start)
    layers = _compose(acceptor, *acceptor.initial[set_pairs].T)
    _trim_dead_arcs(layers)
    states = np.arange(len(set_pairs))
    pairs = np.flatnonzero(is_set_start)[set_pairs]
    accepted = [np.empty((0, 2), np.int64)]
    for layer in layers:
        accepted.append(pairs[layer.accepts[states]])
        degrees = np.bincount(layer.sources, minlength=len(layer.accepts))
        arcs = concat_ranges((np.cumsum(degrees) - degrees)[states], degrees[states])
        states, pairs = (
            layer.targets[arcs],
            np.repeat(pairs, degrees[states], axis=0) + layer.skipped[arcs],
        )
    return np.concatenate(accepted)
