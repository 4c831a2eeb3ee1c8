"""Split texts into segments so that equal fixed-length byte windows can be grouped by a shared key.

The anchor of a window is its minimizer: the smallest hash among its substrings of a third of its length
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). Equal
windows have equal anchors, and adjacent windows usually share one. A segment is a run of consecutive
windows in one document with the same anchor. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    find,
    hash_ranges,
    sliding_uint64,
    run_start_mask,
    find_runs,
)
from shelfrank.llm.exchange import as_records
from shelfrank.llm.texts import concat_bytes, slice_batches

# Segment record fields. STRINGS counts the windows that start in the segment; CONTENT is a hash of its bytes.
DOC, START, STRINGS, KIND, ANCHOR, CONTENT = FIELDS = range(6)

# Segment kinds. A PERIODIC segment has a recurring anchor, so it may repeat itself. A COPY is an excess duplicate.
PLAIN, PERIODIC, COPY = range(3)

# Maximum number of identical segments to sort. Further copies can only duplicate those, and a large
# number of them would overload their shard.
SORTED_COPIES = 8

# Number of windows processed per chunk. Keeps the working arrays small regardless of text length.
STRIDE = 2**16


def split_into_segments(
    batches: Iterable[pa.RecordBatch], length: int, sorted_hot_anchors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the segment records for the given documents.

    A window whose anchor is a hot key uses the hash of all its bytes as its anchor instead, which
    splits the hot key as finely as possible.
    """
    for batch in slice_batches(batches):
        doc_ids, (data, offsets) = batch["doc_id"].to_numpy(), concat_bytes(
            batch["text"]
        )
        # Windows of document i start in the range [bounds[2 * i], bounds[2 * i + 1]).
        bounds = np.stack(
            [offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])], 1
        ).ravel()
        for chunk_start in range(0, len(data) - length + 1, STRIDE):
            chunk = data[chunk_start : chunk_start + STRIDE + length - 1]
            records = _segment_chunk(
                chunk, bounds - chunk_start, length, sorted_hot_anchors
            )
            records[START] += chunk_start - offsets[records[DOC]]
            records[DOC] = doc_ids[records[DOC]]
            yield records


def mark_excess_duplicates(records: np.ndarray) -> None:
    """Mark identical segments after the first `SORTED_COPIES` as `COPY` and clear their hashes, in place."""
    unmarked_rows = np.flatnonzero(records[KIND] != COPY)
    order = unmarked_rows[np.argsort(records[CONTENT, unmarked_rows])]
    _, counts = find_runs(records[CONTENT, order])
    frequent_rows = order[np.repeat(counts > SORTED_COPIES, counts)]
    frequent_rows = frequent_rows[
        np.lexsort(
            [records[field, frequent_rows] for field in (START, DOC, ANCHOR, CONTENT)]
        )
    ]
    _, ranks = expand_counts(
        find_runs(records[CONTENT, frequent_rows], records[ANCHOR, frequent_rows])[1]
    )
    excess_rows = frequent_rows[ranks >= SORTED_COPIES]
    (
        records[KIND, excess_rows],
        records[ANCHOR, excess_rows],
        records[CONTENT, excess_rows],
    ) = (COPY, 0, 0)


def merge_adjacent(records: np.ndarray, is_mergeable: np.ndarray) -> np.ndarray:
    """Merge each segment into the previous one if both are mergeable, share an anchor, and are contiguous."""
    extends_previous = (
        (records[START, 1:] == (records[START] + records[STRINGS])[:-1])
        & is_mergeable[1:]
        & is_mergeable[:-1]
    )
    group_starts = np.flatnonzero(
        np.append(True, ~extends_previous)
        | run_start_mask(records[DOC], records[ANCHOR], records[KIND] == COPY)
    )
    merged = records.take(group_starts, axis=1)
    merged[STRINGS] = np.add.reduceat(records[STRINGS], group_starts)
    return merged


def _segment_chunk(
    data: np.ndarray, bounds: np.ndarray, length: int, sorted_hot_anchors: np.ndarray
) -> np.ndarray:
    hashes, minimizer_positions = _minimizers(data, length)
    is_start = run_start_mask(minimizer_positions)
    is_start[bounds[(bounds >= 0) & (bounds < len(minimizer_positions))]] = True
    starts = np.flatnonzero(is_start)
    intervals = np.searchsorted(bounds, starts, side="right") - 1
    anchors = (
        hashes[minimizer_positions[starts]] * GOLDEN_GAMMA >> np.uint64(16)
    ).view(np.int64)

    run_starts, run_lengths = find_runs(anchors, intervals)
    window_counts = np.diff(starts[run_starts], append=len(minimizer_positions))
    kinds = np.where(run_lengths > 1, PERIODIC, PLAIN)
    records = as_records(
        intervals[run_starts] // 2,
        starts[run_starts],
        window_counts,
        kinds,
        anchors[run_starts],
        anchors[run_starts],
    )
    records = records[:, intervals[run_starts] % 2 == 0]

    is_hot = find(sorted_hot_anchors, records[ANCHOR]) >= 0
    source_rows, window_offsets = expand_counts(np.where(is_hot, records[STRINGS], 1))
    records = records.take(source_rows, axis=1)
    is_hot = is_hot[source_rows]
    records[START] += window_offsets
    records[STRINGS, is_hot], records[KIND, is_hot] = 1, PLAIN
    ends = records[START] + records[STRINGS] + length - 1
    records[CONTENT] = hash_ranges(data, records[START], ends).view(np.int64)
    records[ANCHOR, is_hot] = records[CONTENT, is_hot]
    return records


def _minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position and the position of each window's leftmost minimum."""
    hashes = sliding_uint64(data)[: len(data) - 7] * GOLDEN_GAMMA
    width = 8
    while 2 * width <= length // 3:
        hashes ^= hashes >> np.uint64(32)
        hashes = (hashes[:-width] * GOLDEN_GAMMA + hashes[width:]) * GOLDEN_GAMMA
        width *= 2
    position_mask = np.uint64(2 ** len(data).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, length - width + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return hashes, (minima & position_mask).view(np.int64)
