"""Executor-side helpers that encode texts as token ids."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from shelfrank.llm.arrays import find, hash_ranges
from shelfrank.llm.texts import Words, as_bytes

# A task clears its word cache once the cached token ids exceed this size.
REMEMBERED_BYTES = 32 * 2**20

_TRAILING_PUNCTUATION = list(b".,;:!?")
_NON_LETTER_SENTINEL = "\0"
_WORDS_PER_BATCH = 512
_PROBE_TEXT = " It's  a test,\tisn't it?!\r\n\nÉté: 2024... x=(1+2); so; is: it? yes! McΣß the end.\x0b\x0c"


def id_format(tokenizer: Tokenizer, eos_id: int) -> str:
    """Return the `struct` format code of the narrowest unsigned type (16 or 32 bits) that fits every id."""
    return "H" if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else "I"


class _LetterNormalizationTable(dict):
    """A `str.translate` table that maps each cased letter to its normalized, pre-tokenized form.

    Cased letters never combine, so a word containing only those can be passed directly to the tokenizer's
    model, which skips most of the work. Any other character maps to `_NON_LETTER_SENTINEL`.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        has_alphabetic_added_tokens = any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._applies = (
            self._normalizer is not None
            and self._splitter is not None
            and not has_alphabetic_added_tokens
        )

    def __missing__(self, code: int) -> str:
        self[code] = _NON_LETTER_SENTINEL
        if self._applies and unicodedata.category(chr(code)) in ("Lu", "Ll"):
            pre_tokens = self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(f"a{chr(code)}a")
            )
            if len(pre_tokens) == 1 and (
                match := re.fullmatch("a(.+)a", pre_tokens[0][0])
            ):
                self[code] = match[1]
        return self[code]


class Encoder:
    """Encodes texts without truncation as little-endian token ids, followed by `eos_id`.

    Many tokenizers drop whitespace and never merge tokens across it, or between a letter and trailing
    punctuation. For those, each distinct word is tokenized once and cached by its 64-bit hash, which is
    several times faster. A probe text determines whether the tokenizer supports this fast path.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(f"<{id_format(self._tokenizer, eos_id)}")
        self._end = np.array(eos_id, self.id_type).tobytes()
        self._model, self._spelling = self._tokenizer.model, _LetterNormalizationTable(
            self._tokenizer
        )
        self._forget()
        self.by_word = self._of_words(pa.array([_PROBE_TEXT])) == self._of_texts(
            [_PROBE_TEXT.encode()]
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the serialized token ids of each text."""
        id_lists = (
            self._of_words(texts) if self.by_word else self._of_texts(as_bytes(texts))
        )
        id_arrays = np.split(
            id_lists.values.to_numpy().astype(self.id_type),
            id_lists.offsets.to_numpy()[1:-1],
        )
        return [ids.tobytes() + self._end for ids in id_arrays]

    def _forget(self) -> None:
        """Reset the word cache. `_hashes` is kept sorted, and `_rows` maps each hash to its row in `_ids`."""
        self._hashes, self._rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids = self._of_texts([])

    def _as_lists(self, ids: Iterable[list[int]]) -> pa.ListArray:
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _of_text(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _of_texts(self, texts: list[bytes]) -> pa.ListArray:
        return self._as_lists(map(self._of_text, texts))

    def _of_word(self, word: bytes) -> list[int]:
        normalized = word.decode(errors="replace").translate(self._spelling)
        if _NON_LETTER_SENTINEL in normalized:
            return self._of_text(word)
        return [token.id for token in self._model.tokenize(normalized)]

    def _of_words(self, texts: pa.Array) -> pa.ListArray:
        words = Words(texts)
        penultimate_lower = words.data[words.ends - 2] | 0x20
        follows_letter = (penultimate_lower >= ord("a")) & (
            penultimate_lower <= ord("z")
        )
        has_trailing_punct = (
            np.isin(words.data[words.ends - 1], _TRAILING_PUNCTUATION) & follows_letter
        )
        split_indices = np.flatnonzero(has_trailing_punct)
        punct_offsets = words.ends[split_indices] - 1
        starts = np.insert(words.starts, split_indices + 1, punct_offsets)
        ends = np.insert(words.ends, split_indices, punct_offsets)

        word_codes, hashes = pd.factorize(
            hash_ranges(words.data, starts, ends), sort=True
        )
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[word_codes] = np.arange(len(word_codes))
        ids_per_word = self._look_up(
            hashes, words.data.tobytes(), starts[unique_indices], ends[unique_indices]
        ).take(word_codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(np.searchsorted(starts, words.byte_offsets)),
            ids_per_word.values,
        )

    def _look_up(
        self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of distinct words in hash order, encoding and caching any cache misses."""
        if self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        misses = np.flatnonzero(find(self._hashes, hashes) < 0)
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._rows = np.insert(
            self._rows, insert_positions, len(self._ids) + np.arange(len(misses))
        )
        words = [
            data[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        batches = (
            words[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(words), _WORDS_PER_BATCH)
        )
        encoded = (self._as_lists(map(self._of_word, batch)) for batch in batches)
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(self._rows[find(self._hashes, hashes)])
