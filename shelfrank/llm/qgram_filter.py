"""Approximate matching of item passages in texts, within a maximum edit distance. Runs on executors.

By the q-gram lemma, a passage of m characters that matches with k edits shares at least
m + 1 - q (k + 1) q-grams with the text, and these lie on at most k + 1 adjacent diagonals. Shared q-grams
are therefore counted in overlapping bands of diagonals, and only bands that reach this threshold are
aligned (Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All ε-Matches over a Given
Length", 2006). The filter has no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import (
    expand_counts,
    hash_windows,
    lengths_to_offsets,
    run_start_mask,
)
from shelfrank.llm.exchange import as_records
from shelfrank.llm.texts import normalize_texts

# Maximum q-gram hits before a text range is split in half, and number of bands aligned per batch.
# Both limit memory use and do not affect the result.
HITS_AT_ONCE = 1_000_000
_BANDS_PER_BATCH = 8192

# Padding sentinel. It is not a valid code point, so it never matches a character.
_GAP = 2**31


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a text contains part of an item.

    Both are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An item is
    split into passages of `passage_chars`, one every `stride` characters plus one at its end. A passage
    matches a text if at most `error_rate` edits per character turn it into a substring. A shorter item is
    a single passage. Items shorter than `min_chars` are ignored because they would match by chance.
    """

    passage_chars: int = 64
    stride: int = 8
    error_rate: float = 0.08
    min_chars: int = 32
    q: int = 9

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if len(lengths) == 0 or self.least_shared(lengths).min() < 1:
            raise ValueError(
                "with so many edits, a passage need not share any q-gram; lower q or error_rate"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def least_shared(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, by the q-gram lemma."""
        return lengths + 1 - self.q * (self.budget(lengths) + 1)


class QGramIndex:
    """Index of the passages and q-grams in a block of items. Items are identified by position."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        self.rule = rule
        self.codes, self.item_starts = normalize_texts(items, str.isalnum)
        lengths = np.diff(self.item_starts) - 1
        lengths[lengths < rule.min_chars] = 0

        max_start = np.maximum(lengths - rule.passage_chars, 0)
        self.first_passage = lengths_to_offsets(
            np.where(lengths > 0, 1 - (-max_start // rule.stride), 0)
        )
        self.passage_item, local_idx = expand_counts(np.diff(self.first_passage))
        self.passage_start = self.item_starts[self.passage_item]
        self.passage_start += np.minimum(
            local_idx * rule.stride, max_start[self.passage_item]
        )
        self.passage_length = np.minimum(lengths, rule.passage_chars)[self.passage_item]
        # A band spans two adjacent bins of diagonals, so every alignment fits within one band.
        self.bin_width = int(rule.budget(np.array(rule.passage_chars))) + 1

        item_idx, local_idx = expand_counts(np.maximum(lengths - rule.q + 1, 0))
        positions = self.item_starts[item_idx] + local_idx
        hashes = hash_windows(self.codes, rule.q)[positions]
        order = np.argsort(hashes)
        self.gram_hash = hashes[order]
        self.gram_place = positions[order]
        self.gram_item = item_idx[order]
        slot_bits = len(hashes).bit_length() + 3
        self.slot_shift = np.uint64(64 - slot_bits)
        slot_sizes = np.bincount(
            (self.gram_hash >> self.slot_shift).view(np.int64), minlength=2**slot_bits
        )
        self.slot_is_used = slot_sizes > 0
        self.slot_starts = lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, passage, minimum edit distance) record for each matching text and passage."""
        codes, offsets = normalize_texts(texts, str.isalnum)
        # Replace each text's trailing space with a gap wide enough that no band spans two texts.
        band_span = self.rule.passage_chars + 2 * self.bin_width
        gap = np.full(2 * band_span, _GAP, np.uint32)
        chunks = [text_codes[:-1] for text_codes in np.split(codes, offsets[1:-1])]
        padded_codes = np.concatenate(
            [gap, *(part for chunk in chunks for part in (chunk, gap))]
        )
        text_starts = band_span + lengths_to_offsets(
            [len(chunk) + len(gap) for chunk in chunks]
        )

        passages, diagonals = self._bands(hash_windows(padded_codes, self.rule.q), 0)
        distances = np.empty(len(passages), np.int64)
        for start in range(0, len(passages), _BANDS_PER_BATCH):
            batch = slice(start, start + _BANDS_PER_BATCH)
            distances[batch] = self._align(
                padded_codes, passages[batch], diagonals[batch]
            )
        matches = as_records(
            np.searchsorted(text_starts, diagonals, side="right") - 1,
            passages,
            distances,
        )
        matches = matches[
            :, distances <= self.rule.budget(self.passage_length[passages])
        ]
        matches = matches[:, np.lexsort(matches[::-1])]
        return matches[:, run_start_mask(matches[0], matches[1])]

    def _bands(self, hashes: np.ndarray, offset: int) -> np.ndarray:
        """Return (passage, lowest diagonal) records for the bands that reach the q-gram threshold."""
        slots = (hashes >> self.slot_shift).view(np.int64)
        probed = np.flatnonzero(self.slot_is_used.take(slots))
        starts = self.slot_starts[slots[probed]]
        sizes = self.slot_starts[slots[probed] + 1] - starts
        overlap = self.rule.passage_chars + self.bin_width
        if sizes.sum() > HITS_AT_ONCE and len(hashes) > 4 * overlap:
            mid = len(hashes) // 2
            return np.hstack(
                [
                    self._bands(hashes[: mid + overlap], offset),
                    self._bands(hashes[mid:], offset + mid),
                ]
            )

        parent_idx, local_idx = expand_counts(sizes)
        positions = probed[parent_idx]
        grams = starts[parent_idx] + local_idx
        is_hit = self.gram_hash[grams] == hashes[positions]
        positions = positions[is_hit]
        grams = grams[is_hit]
        # Shift the diagonals and pad the bin count to leave an empty bin at each end.
        diagonal_shift = len(self.codes) + self.bin_width
        bins = (positions - self.gram_place[grams] + diagonal_shift) // self.bin_width
        n_bins = (len(hashes) + diagonal_shift) // self.bin_width + 2

        # Prefilter by item to prune most hits: a passage only reaches the threshold where its item does.
        items = self.gram_item[grams]
        min_hits = self.rule.least_shared(
            self.passage_length[self.first_passage[items]]
        )
        _, inverse, lower, upper = _band_counts(items * n_bins + bins)
        is_candidate = np.maximum(lower, upper)[inverse] >= min_hits
        parent_idx, passages = self._passages_holding(grams[is_candidate])

        keys, _, lower, upper = _band_counts(
            passages * n_bins + bins[is_candidate][parent_idx]
        )
        min_hits = self.rule.least_shared(self.passage_length[keys // n_bins])
        passages, bins = np.divmod(
            np.union1d(keys[lower >= min_hits] - 1, keys[upper >= min_hits]), n_bins
        )
        return as_records(
            passages,
            offset
            + bins * self.bin_width
            - diagonal_shift
            + self.passage_start[passages],
        )

    def _passages_holding(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = self.gram_place[grams]
        first_passages = np.searchsorted(
            self.passage_start + self.passage_length, positions + self.rule.q
        )
        gram_idx, local_idx = expand_counts(
            np.maximum(
                np.searchsorted(self.passage_start, positions, side="right")
                - first_passages,
                0,
            )
        )
        return gram_idx, first_passages[gram_idx] + local_idx

    def _align(
        self, padded_codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute the banded edit distance between each passage and its best-matching substring."""
        lanes = np.arange(2 * self.bin_width, dtype=np.int32)[:, None]
        lengths = self.passage_length[passages]
        starts = self.passage_start[passages]
        region = padded_codes.take(
            diagonals + np.arange(lengths.max() + len(lanes))[:, None]
        )
        costs = np.zeros((len(lanes), len(passages)), np.int32)
        distances = np.empty(len(passages), np.int64)
        for row in range(lengths.max()):
            row_costs = costs + (
                region[row : row + len(lanes)]
                != self.codes.take(starts + row, mode="clip")
            )
            np.minimum(row_costs[:-1], costs[1:] + 1, out=row_costs[:-1])
            costs = np.minimum.accumulate(row_costs - lanes, axis=0) + lanes
            is_last_row = lengths == row + 1
            distances[is_last_row] = costs[:, is_last_row].min(axis=0)
        return distances


def _band_counts(
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bins, inverse indices, and hit counts of the bands ending and starting at each bin."""
    bins, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_adjacent = np.diff(bins) == 1
    lower, upper = counts.copy(), counts.copy()
    lower[1:] += counts[:-1] * is_adjacent
    upper[:-1] += counts[1:] * is_adjacent
    return bins, inverse, lower, upper
