"""Compute a bounded longest common prefix (LCP) array from the Burrows-Wheeler transform (BWT) of one shard.

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013), vectorized over each level of the breadth-first search.
"""

from __future__ import annotations

import numpy as np

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` symbols.

    The last symbol must be 0 and all others positive. Each iteration packs as many ranks from the previous one as
    fit in a sort key alongside the position, which at least doubles the sorted prefix length.
    """
    num_symbols = len(symbols)
    if num_symbols > MAX_SYMBOLS:
        raise ValueError(f"A shard may have {MAX_SYMBOLS} symbols, not {num_symbols}.")
    position_bits = (num_symbols - 1).bit_length()
    positions = np.arange(num_symbols)
    ranks = symbols.astype(np.int64)
    max_rank = int(symbols.max())
    sorted_depth = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for slot in range(1, ranks_per_key):
            keys <<= rank_bits
            shifted_ranks = ranks[slot * sorted_depth :]
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array = keys & ((1 << position_bits) - 1)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        keys >>= position_bits
        dense_ranks = np.cumsum(keys[1:] != keys[:-1])
        max_rank = int(dense_ranks[-1]) if num_symbols > 1 else 0
        if max_rank == num_symbols - 1:
            return suffix_array
        ranks[suffix_array[1:]] = dense_ranks


def compute_bounded_lcp(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the length of the prefix each sorted suffix shares with its predecessor, capped at ``threshold``.

    Level ``n`` holds the intervals of suffixes that start with the same ``n`` symbols. Extending them backwards by
    every preceding symbol gives the next level. Where an extended interval ends at an unvisited boundary, the LCP
    across that boundary is ``n``. Only those intervals are extended further.
    """
    num_symbols = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(num_symbols, np.int32)
    lf_mapping[symbol_order] = np.arange(num_symbols, dtype=np.int32)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_occurrence = np.full(num_symbols, -1, np.int32)
    next_occurrence = np.full(num_symbols, num_symbols, np.int32)
    prev_occurrence[symbol_order[1:]] = np.where(is_same_symbol, symbol_order[:-1], -1)
    next_occurrence[symbol_order[:-1]] = np.where(
        is_same_symbol, symbol_order[1:], num_symbols
    )

    lcp = np.full(num_symbols + 1, threshold, np.int32)
    lcp[[0, num_symbols]] = 0
    low = np.array([0], np.int32)
    high = np.array([num_symbols], np.int32)
    for level in range(threshold):
        sizes = high - low
        interval_ids = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(interval_ids)) + (high - np.cumsum(sizes))[interval_ids]
        # A symbol's first and last row within an interval map to the two ends of the extended interval.
        mapped_rows = lf_mapping[rows]
        low = np.sort(mapped_rows[prev_occurrence[rows] < low[interval_ids]])
        high = np.sort(mapped_rows[next_occurrence[rows] >= high[interval_ids]]) + 1
        is_unvisited = lcp[high] == threshold
        low, high = low[is_unvisited], high[is_unvisited]
        if not len(low):
            break
        lcp[high] = level
    return lcp[:num_symbols]


def find_repeat_starts(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in ``data`` that start a substring of ``length`` bytes occurring at least twice.

    Position ``i`` counts as ``weights[i]`` occurrences. Positions with weight 0 are neither counted nor reported.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    interval_ids = np.cumsum(
        compute_bounded_lcp(symbols[suffix_array - 1], length) < length
    )
    sorted_weights = np.append(weights, 0)[suffix_array]
    is_repeat = np.zeros(len(symbols), bool)
    is_repeat[suffix_array] = (
        np.bincount(interval_ids, sorted_weights)[interval_ids] >= 2
    ) & (sorted_weights > 0)
    return is_repeat[:-1]
