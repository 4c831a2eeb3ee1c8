"""Brute-force reference implementations of the operators in pure Python, for small inputs only."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the distinct word n-grams. A non-empty text with fewer than `width` words yields one shingle."""
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_near_duplicate_components(
    texts: dict[int, str | None], width: int = 5, threshold: str = "3/4"
) -> dict:
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    min_jaccard = Fraction(threshold)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), overlap in overlaps.items():
        if (
            overlap
            >= min_jaccard * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and components[a] is not components[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def remove_repeated_substrings(texts: dict[int, str | None], length: int = 100) -> dict:
    """Map each document ID to the byte ranges that duplicate an earlier substring, and the remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(substring)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated
    return result


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)
