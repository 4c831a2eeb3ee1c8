"""Repeated substring detection within one text shard, using the Burrows-Wheeler transform (BWT).

Longest common prefixes (LCP) are computed in order of length by breadth-first backward extension of
intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform", 2013). The text is cyclic, so it needs no sentinel and may contain any byte.
"""

from __future__ import annotations

import numpy as np

from shelfrank.llm.arrays import run_start_mask


def has_earlier_occurrence(
    text: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Flag each `is_start` position whose next `length` bytes also occur at an earlier start position."""
    suffix_array = build_suffix_array(text, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(text[suffix_array - 1], length) < length
    )
    first_positions = np.minimum.reduceat(
        np.where(is_start[suffix_array], suffix_array, len(text)), group_starts
    )
    is_repeat = np.empty(len(text), bool)
    is_repeat[suffix_array] = suffix_array > np.repeat(
        first_positions, np.diff(group_starts, append=len(text))
    )
    return is_repeat & is_start


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of the cyclic text, sorted by at least the first `depth` bytes.

    Each iteration packs as many ranks as fit into one sort key. Sorting deeper is unnecessary, since
    backward extension only uses whole intervals of shorter strings.
    """
    ranks, sorted_depth = text.astype(np.uint64), 1
    while True:
        bits_per_rank = max(1, int(ranks.max()).bit_length())
        ranks_per_key = min(64 // bits_per_rank, -(-depth // sorted_depth))
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= np.uint64(bits_per_rank)
            keys |= np.roll(ranks, -step * sorted_depth)
        suffix_array = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array])) - 1


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted rotation with its predecessor, capped at `max_lcp`.

    Step n extends intervals to strings of n + 1 bytes. The row after such an interval has an LCP of
    exactly n, unless it was set earlier, in which case the interval is pruned. Rows still unset after
    `max_lcp` steps have an LCP of at least `max_lcp`.
    """
    levels = _build_wavelet_levels(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, -1]] = 0
    starts = np.zeros(1, np.int32)
    ends = np.full(1, len(bwt), np.int32)
    for prefix_length in range(max_lcp):
        starts, ends = _extend_backwards(levels, starts, ends)
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        if len(unvisited) == 0:
            break
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = prefix_length
    return lcp[:-1]


def _build_wavelet_levels(bwt: np.ndarray) -> list[np.ndarray]:
    """Build a wavelet matrix: prefix counts of zeros for each symbol bit, least significant first."""
    codes = np.cumsum(np.bincount(bwt) > 0) - 1
    symbols = codes.astype(np.uint8).take(bwt)
    levels = []
    for bit in range(int(codes[-1]).bit_length()):
        is_zero = symbols & (1 << bit) == 0
        levels.append(np.concatenate([[0], np.cumsum(is_zero)], dtype=np.int32))
        symbols = np.concatenate(
            [symbols.compress(is_zero), symbols.compress(~is_zero)]
        )
    return levels


def _extend_backwards(
    levels: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intervals of all substrings formed by prepending one byte to the intervals' strings.

    The levels are a stable radix sort of the BWT, so following an interval through them, and
    splitting it where its symbols differ, performs the last-to-first (LF) mapping.
    """
    for zero_counts in levels:
        zero_starts = zero_counts.take(starts)
        zero_ends = zero_counts.take(ends)
        starts = np.concatenate([zero_starts, zero_counts[-1] + starts - zero_starts])
        ends = np.concatenate([zero_ends, zero_counts[-1] + ends - zero_ends])
        non_empty = np.flatnonzero(starts < ends)
        starts = starts.take(non_empty)
        ends = ends.take(non_empty)
    return starts, ends
