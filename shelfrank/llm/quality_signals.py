"""Per-text statistics used by the quality rules. Runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import (
    expand_counts,
    hash_windows,
    mix64,
    run_start_mask,
    find_runs,
)
from shelfrank.llm.texts import Words, as_bytes

SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur more than once",
    "n_lines": "lines with a word",
    "n_letters": "ASCII letters, and all characters beyond ASCII",
    "n_capitals": "the letters A to Z",
    "n_exclamations": "exclamation marks",
    "n_letter_words": "words with a letter",
    "n_sentence_ends": "words that end in a full stop, a question mark or an exclamation mark",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before them",
}

_REPEAT_WORDS = 5
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# In UTF-8, a non-ASCII character is one lead byte (>= 0xC0) followed by continuation bytes (0x80-0xBF).
_LETTERS = _CAPITALS + _CAPITALS.lower() + bytes(range(0xC0, 0x100))
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def compute_signals(texts: pa.Array) -> pa.StructArray:
    """Compute the `SIGNALS` for each text. All signals are 0 for a null text."""
    words = Words(texts)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    histogram = np.stack(
        [
            np.bincount(data, minlength=256)
            for data in np.split(words.data, words.byte_offsets[1:-1])
        ]
    )
    lines = [
        [line for line in text.split(b"\n") if line.strip()] for text in as_bytes(texts)
    ]

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return histogram[:, list(byte_set)].sum(axis=1)

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, word_values, len(texts))

    counts = {
        "n_words": words.counts,
        "word_chars": sum_by_text(words.ends - words.starts)
        - count_bytes(_UTF8_CONTINUATION_BYTES),
        "n_symbols": count_bytes(b"#*$%&|<>"),
        "n_dup_lines": [len(text_lines) - len(set(text_lines)) for text_lines in lines],
        "n_repeat_words": sum_by_text(_in_repeated_window(words)),
        "n_lines": [len(text_lines) for text_lines in lines],
        "n_letters": count_bytes(_LETTERS),
        "n_capitals": count_bytes(_CAPITALS),
        "n_exclamations": count_bytes(b"!"),
        "n_letter_words": sum_by_text(
            np.logical_or.reduceat(_in_byte_set(words.data, _LETTERS), words.starts)
        ),
        "n_sentence_ends": sum_by_text(
            _in_byte_set(words.data[words.ends - 1], b".?!")
        ),
        "n_top_word": _top_word_counts(words, text_idx),
        "n_stutters": sum_by_text(~run_start_mask(text_idx, words.hashes)),
    }
    return pa.StructArray.from_arrays(
        [np.asarray(counts[name], np.int64) for name in SIGNALS], list(SIGNALS)
    )


def _in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set)).take(data)


def _in_repeated_window(words: Words) -> np.ndarray:
    text_idx, window_idx = expand_counts(
        np.maximum(words.counts - _REPEAT_WORDS + 1, 0)
    )
    starts = words.offsets[text_idx] + window_idx
    keys = hash_windows(words.hashes, _REPEAT_WORDS)[starts] + mix64(text_idx)
    order = np.argsort(keys)
    _, occurrences = find_runs(keys[order])
    repeated_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[repeated_starts + np.arange(_REPEAT_WORDS)[:, None]] = True
    return is_covered


def _top_word_counts(words: Words, text_idx: np.ndarray) -> np.ndarray:
    index_bits = np.uint64(len(words.counts).bit_length())
    keys = np.sort(
        text_idx.view(np.uint64) << (64 - index_bits) | words.hashes >> index_bits
    )
    starts, occurrences = find_runs(keys)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_idx[starts], occurrences)
    return max_counts
