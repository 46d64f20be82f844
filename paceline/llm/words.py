"""Vectorized tokenization and word and n-gram hashing for batches of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# The fractional part of the golden ratio in 64 bits. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values so that their high bits are evenly distributed."""
    return (values ^ (values >> np.uint64(29))) * np.uint64(_HASH_BASE)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, base, np.uint64))


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of ``window_size`` values."""
    num_windows = len(values) - window_size + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _compute_powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    return mix_hash(
        (prefix_sums[window_size:] - prefix_sums[:num_windows])
        * _compute_powers(_HASH_BASE_INVERSE, num_windows)
    )


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the last axis between consecutive ``bounds``, which must span the whole axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(bounds) - 1), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    if len(non_empty):
        sums[..., non_empty] = np.add.reduceat(values, bounds[non_empty], axis=-1)
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def _make_char_normalizer(categories: str) -> Callable[[str], int]:
    return lambda character: (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in categories
        else 0
    )


normalize_letter = _make_char_normalizer("LM")
normalize_alphanumeric = _make_char_normalizer("LMN")


def visible(character: str) -> int:
    return 0 if character.isspace() else ord(character)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words.

    ``codes`` holds one code per character, with 0 for separators. Word ``i`` is ``codes[starts[i]:ends[i]]``, and
    text ``t`` contains the words from index ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str], encode_char: Callable[[str], int]) -> TokenizedTexts:
        """Tokenize ``texts``. ``encode_char`` is called once per distinct character and returns 0 for separators."""
        code_points = np.frombuffer(
            "\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        lookup_table = np.zeros(code_points.max() + 1, np.uint32)
        lookup_table[code_points] = 1
        distinct_code_points = np.flatnonzero(lookup_table)
        lookup_table[distinct_code_points] = [
            encode_char(chr(code_point)) for code_point in distinct_code_points.tolist()
        ]
        codes = lookup_table[code_points]
        is_word_char = codes != 0
        word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            codes,
            starts,
            ends,
            np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)])),
        )

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        sums = np.add.reduceat(
            self.codes * _compute_powers(_HASH_BASE, len(self.codes)), self.starts
        )
        return mix_hash(
            sums * _compute_powers(_HASH_BASE_INVERSE, len(self.codes))[self.starts]
        )
