"""Executor-side helpers that convert Arrow text columns to NumPy arrays of bytes, words or characters.

Null texts are treated as empty throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.arrays import (
    hash_ranges,
    lengths_to_offsets,
    find_runs,
    find_true_ranges,
)

# Approximate amount of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 2**19

SPACE = ord(" ")


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about `target_bytes` bytes in the `text` column."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts, _ = find_runs(lengths_to_offsets(lengths + 1)[:-1] // target_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks, and Arrow would otherwise hold on to unused memory.
    pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by `terminator`, and return the byte array and text offsets."""
    encoded_texts = as_bytes(texts)
    lengths = np.array(
        [len(text) + len(terminator) for text in encoded_texts], np.int64
    )
    return np.frombuffer(
        terminator.join([*encoded_texts, b""]), np.uint8
    ), lengths_to_offsets(lengths)


class Words:
    """The words in a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = concat_bytes(texts, b" ")
        in_word = (self.data != SPACE) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        self.starts, self.ends = find_true_ranges(in_word)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalize_texts(
    texts: pa.Array, keep_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and filter the texts, and return their concatenated code points and offsets.

    Only runs of characters accepted by `keep_char` are retained, each followed by a single space.
    """
    strings = [text.decode(errors="replace") + " " for text in as_bytes(texts)]
    codes = code_points("".join(strings))
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(distinct_codes[-1] + 1, "<u4")
    lookup[distinct_codes] = [
        ord(char.lower()[0]) if keep_char(char) else SPACE
        for char in map(chr, distinct_codes)
    ]
    codes = lookup.take(codes)
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    starts = lengths_to_offsets([len(string) for string in strings])[:-1]
    return codes[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )
