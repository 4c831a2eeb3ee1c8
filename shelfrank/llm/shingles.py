"""Per-document word shingle sets, ordered by corpus-wide document frequency."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import exchange
from shelfrank.llm.arrays import (
    to_list_array,
    find,
    hash_windows,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    find_runs,
)
from shelfrank.llm.corpus import count_rows_and_bytes
from shelfrank.llm.texts import Words, slice_batches
from shelfrank.session import compute_task_count

# Each bucket holds the shingles of at most this many bytes of text.
BUCKET_TEXT_BYTES = 4 * 2**20

# Shingles above this document frequency are salted across buckets to avoid skew. They are detected on a sample
# sized for `_HOT_SAMPLE_OCCURRENCES` expected hits. Which ones are detected affects performance, not the result.
HOT_SHINGLE_DOCUMENTS = 200_000
_HOT_SAMPLE_OCCURRENCES = 32

# Within a bucket, a shingle is keyed by the low 48 bits of its hash.
_KEY_MASK = np.uint64(2**48 - 1)

# A token packs its shingle's frequency level, bucket and index in that bucket, so rare shingles sort first.
_LEVEL_SHIFT = 56
_BUCKET_SHIFT = 28
_HOT_LEVEL = 127
_LEVELS_PER_DOUBLING = 3


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each document's `n_shingles` and globally ordered shingle set. `doc_id` must be unique.

    Shingles unique to one document sort first and cannot match, so `tokens` omits them. The first
    `n_prefix` tokens are used for prefix filtering: two sets that reach `threshold` must share a prefix
    token. Documents with the same set size and prefix share a `group_key`. They also share a `set_key` if
    they match each other and have identical tokens, so that either can represent both.
    A document with too few tokens to match any other gets empty `tokens` and null keys.
    """
    spark = docs.sparkSession
    n_docs, n_bytes = count_rows_and_bytes(docs)
    n_buckets = compute_task_count(
        spark, n_bytes + 8 * n_docs, max(1, BUCKET_TEXT_BYTES // 16), BUCKET_TEXT_BYTES
    )
    hot_keys = spark.sparkContext.broadcast(_find_hot_keys(docs, width, n_docs))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in exchange.buffer_records(
            _build_postings(batches, width, n_buckets, np.sort(hot_keys.value))
        ):
            yield exchange.pack(records[2], records[:2])

    def emit_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (ids, keys) in exchange.unpack(batches, 2):
            tokens = _assign_tokens(keys, bucket, hot_keys.value)
            doc_tokens = exchange.as_records(ids[tokens != 0], tokens[tokens != 0])
            yield exchange.pack(
                exchange.assign_buckets(doc_tokens[0], n_buckets), doc_tokens
            )

    def group_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, (ids, tokens) in exchange.unpack(batches, 2):
            yield _build_set_batch(ids, tokens, threshold)

    postings = exchange.repartition_by_bucket(
        docs.mapInArrow(emit_postings, exchange.PACKED_SCHEMA), n_buckets
    )
    doc_tokens = exchange.repartition_by_bucket(
        postings.mapInArrow(emit_tokens, exchange.PACKED_SCHEMA), n_buckets
    )
    key_fields = "group_key binary, set_key binary"
    schema = (
        f"doc_id long, n_shingles long, n_prefix int, tokens array<long>, {key_fields}"
    )
    return doc_tokens.mapInArrow(group_by_document, schema)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct shingles, and the count per text."""
    words = Words(pc.ascii_lower(texts))
    windows = hash_windows(words.hashes, width)
    shingle_sets = []
    for start, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        if n_words >= width:
            hashes = np.sort(windows[start : start + n_words - width + 1])
            shingle_sets.append(hashes[run_start_mask(hashes)])
        else:
            shingle_sets.append(
                hash_windows(words.hashes[start : start + n_words], max(n_words, 1))
            )
    return np.concatenate(shingle_sets), np.array(
        [len(hashes) for hashes in shingle_sets]
    )


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _KEY_MASK).view(np.int64)


def _find_hot_keys(docs: DataFrame, width: int, n_docs: int) -> np.ndarray:
    if n_docs <= HOT_SHINGLE_DOCUMENTS:
        return np.empty(0, np.int64)

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [_hashes_to_keys(_hash_shingles(batch["text"], width)[0])], ["key"]
            )

    fraction = min(1.0, _HOT_SAMPLE_OCCURRENCES / HOT_SHINGLE_DOCUMENTS)
    sampled_keys = docs.sample(fraction, seed=0).mapInArrow(emit_keys, "key long")
    loads = sampled_keys.groupBy("key").agg(F.count("*").alias("load"))
    return exchange.collect_hot_keys(
        loads.filter(F.col("load") >= fraction * HOT_SHINGLE_DOCUMENTS)
    )


def _build_postings(
    batches: Iterable[pa.RecordBatch],
    width: int,
    n_buckets: int,
    sorted_hot_keys: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield (id, key, bucket) records. An extra record per document encodes its set size as key -1 - size."""
    for batch in slice_batches(batches):
        ids = batch["doc_id"].to_numpy()
        hashes, sizes = _hash_shingles(batch["text"], width)
        shingle_doc_ids = np.repeat(ids, sizes)
        keys = _hashes_to_keys(hashes)
        is_hot = find(sorted_hot_keys, keys) >= 0
        hashes[is_hot] += mix64(shingle_doc_ids[is_hot])
        yield exchange.as_records(
            ids, -1 - sizes, exchange.assign_buckets(ids, n_buckets)
        )
        yield exchange.as_records(
            shingle_doc_ids, keys, exchange.assign_buckets(hashes, n_buckets)
        )


def _assign_tokens(keys: np.ndarray, bucket: int, hot_keys: np.ndarray) -> np.ndarray:
    """Map each key in a bucket to its token, or 0 if only one document has it. Encoded sizes pass through."""
    order = np.argsort(keys)
    starts, frequencies = find_runs(keys[order])
    distinct_keys = keys[order[starts]]
    is_shared = frequencies > 1
    levels = (_LEVELS_PER_DOUBLING * np.log2(frequencies[is_shared])).astype(np.int64)
    key_tokens = np.zeros(len(distinct_keys), np.int64)
    key_tokens[is_shared] = (
        levels << _LEVEL_SHIFT | bucket << _BUCKET_SHIFT | np.arange(len(levels))
    )
    hot_idx = find(distinct_keys, hot_keys[::-1])
    key_tokens[hot_idx[hot_idx >= 0]] = _HOT_LEVEL << _LEVEL_SHIFT | np.flatnonzero(
        hot_idx >= 0
    )
    tokens = np.empty_like(keys)
    tokens[order] = np.repeat(
        np.where(distinct_keys < 0, distinct_keys, key_tokens), frequencies
    )
    return tokens


def _build_set_batch(
    ids: np.ndarray, tokens: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    order = np.lexsort((tokens, ids))
    tokens = tokens[order]
    starts, counts = find_runs(ids[order])
    ids = ids[order[starts]]
    sizes = -1 - tokens[starts]
    n_shared = counts - 1
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
    tokens = tokens[np.repeat(prefix_lengths > 0, counts) & (tokens > 0)]
    n_shared[prefix_lengths == 0] = 0
    can_share_set_key = (
        n_shared * threshold.denominator >= (2 * sizes - n_shared) * threshold.numerator
    )

    offsets = lengths_to_offsets(n_shared)
    group_keys = [None] * len(ids)
    set_keys = [None] * len(ids)
    for row in np.flatnonzero(prefix_lengths):
        doc_tokens = tokens[offsets[row] : offsets[row + 1]]
        encoded_size = sizes[row].tobytes()
        id_suffix = b"" if can_share_set_key[row] else b"#" + ids[row].tobytes()
        group_keys[row] = xxhash.xxh3_128_digest(
            encoded_size + doc_tokens[: prefix_lengths[row]].tobytes()
        )
        set_keys[row] = xxhash.xxh3_128_digest(
            encoded_size + doc_tokens.tobytes() + id_suffix
        )
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "n_prefix": prefix_lengths.astype(np.int32),
            "tokens": to_list_array(n_shared, tokens),
            "group_key": pa.array(group_keys, pa.binary()),
            "set_key": pa.array(set_keys, pa.binary()),
        }
    )
