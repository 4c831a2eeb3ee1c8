"""Exact substring deduplication with sharded suffix arrays, keeping each passage's first occurrence.

A suffix array of the whole corpus does not fit on one machine. Suffixes are therefore sharded by the
anchor of their first `min_length` bytes (see `stretches`), which co-locates all that share that prefix.
Each shard's repeats are then found from its Burrows-Wheeler transform (see `burrows_wheeler`).

Anchors are compared before any text is shuffled. Text with a unique anchor has nothing to be compared
with and is not sent to a shard. Large groups of identical segments are pruned to their earliest few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.llm import exchange, stretches
from shelfrank.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_runs,
    find_true_ranges,
)
from shelfrank.llm.burrows_wheeler import has_earlier_occurrence
from shelfrank.llm.corpus import count_rows_and_bytes, deduplicate_by_id, stored
from shelfrank.llm.stretches import (
    ANCHOR,
    CONTENT,
    COPY,
    DOC,
    KIND,
    PERIODIC,
    START,
    STRINGS,
)
from shelfrank.llm.texts import as_bytes, slice_batches
from shelfrank.session import task_count, compute_task_count

# Approximate number of substrings covered by one bucket's segment records, at the default length.
BUCKET_STRINGS = 16 * 2**20

# A shard is flushed once it holds this much text.
SHARD_BYTES = 2**18

# Hot anchors, whose distinct segments would fill half a shard, are split to limit skew. They are detected
# on a sample of the documents. Which ones are detected affects performance, not the result.
HOT_ANCHOR_BYTES = SHARD_BYTES // 2
HOT_ANCHOR_SAMPLE = 0.02

# Anchors share a shard key if they first occur in the same byte range of a document and each has at most
# `_MAX_SHARERS` segments. Together, these limits bound the amount of text per shard key.
_SHARD_KEY_RANGE_BYTES = 4096
_MAX_SHARERS = 64

_DEFAULT_LENGTH = 100
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SPANS = "array<struct<start: long, end: long>>"


def remove_repeats(docs: DataFrame, min_length: int = _DEFAULT_LENGTH) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings may
    overlap, never cross documents, and are matched against the original input. Returns one row per document
    with `doc_id`, `n_bytes`, `removed` (sorted, merged byte ranges) and `kept`, which is binary because a
    removal may split a character. Null text counts as empty. Rows with a null id are dropped, duplicate ids
    keep the row with the maximum `text`, and other columns are ignored.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    docs = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    classified = stored(_classify_passages(docs, min_length))

    # Both joins have the same left side, so the texts are shuffled only once.
    candidates = docs.join(
        classified.filter("size(starts) > 0").drop("spans").hint("shuffle_hash"),
        "doc_id",
    )
    repeat_spans = _find_repeat_spans(candidates, min_length)
    copy_spans = classified.selectExpr("doc_id", "inline(spans)")
    spans = (
        repeat_spans.unionByName(copy_spans)
        .groupBy("doc_id")
        .agg(*exprs("collect_list(struct(start, end)) AS spans"))
    )
    docs_with_spans = docs.join(spans.hint("shuffle_hash"), "doc_id", "left")
    return docs_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {_SPANS}, kept binary"
    )


def _classify_passages(docs: DataFrame, length: int) -> DataFrame:
    """Return each document's known duplicate `spans` and the candidate passages that need suffix sorting."""
    spark = docs.sparkSession
    workload = count_rows_and_bytes(docs)[1] * _DEFAULT_LENGTH // length
    n_buckets = compute_task_count(
        spark, workload, max(1, BUCKET_STRINGS // 32), BUCKET_STRINGS
    )
    hot_anchors = spark.sparkContext.broadcast(np.sort(_find_hot_anchors(docs, length)))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in exchange.buffer_records(
            stretches.split_into_segments(batches, length, hot_anchors.value)
        ):
            stretches.mark_excess_duplicates(records)
            records = stretches.merge_adjacent(records, records[KIND] == COPY)
            keys = np.where(records[KIND] == COPY, records[DOC], records[ANCHOR])
            yield exchange.pack(exchange.assign_buckets(keys, n_buckets), records)

    def classify_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, records in exchange.unpack(batches, len(stretches.FIELDS)):
            stretches.mark_excess_duplicates(records)
            segments = _assign_shard_keys(records[:CONTENT])
            yield exchange.pack(
                exchange.assign_buckets(segments[DOC], n_buckets), segments
            )

    def group_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, records in exchange.unpack(batches, CONTENT):
            records = records[:, np.lexsort(records[[START, DOC]])]
            records = stretches.merge_adjacent(records, np.ones(records.shape[1], bool))
            run_starts, counts = find_runs(records[DOC])
            is_copy = records[KIND] == COPY
            n_copies = np.add.reduceat(is_copy, run_starts, dtype=np.int64)
            starts = records[START, is_copy]
            n_strings = records[STRINGS, is_copy]
            spans = pa.StructArray.from_arrays(
                [starts, starts + n_strings + length - 1], fields=list(_SPAN)
            )
            candidate_columns = [
                to_list_array(counts - n_copies, records[field, ~is_copy])
                for field in (START, STRINGS, ANCHOR)
            ]
            columns = [
                records[DOC, run_starts],
                to_list_array(n_copies, spans),
                *candidate_columns,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "spans", "starts", "strings", "homes"]
            )

    # A record's bucket depends on its neighbours in the buffer, so task retries must see the same order.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    postings = exchange.repartition_by_bucket(
        sorted_docs.mapInArrow(emit_postings, exchange.PACKED_SCHEMA), n_buckets
    )
    segments = exchange.repartition_by_bucket(
        postings.mapInArrow(classify_segments, exchange.PACKED_SCHEMA), n_buckets
    )
    candidate_fields = "starts array<long>, strings array<long>, homes array<long>"
    return segments.mapInArrow(
        group_by_document, f"doc_id long, spans {_SPANS}, {candidate_fields}"
    )


def _assign_shard_keys(records: np.ndarray) -> np.ndarray:
    """Drop segments that cannot repeat, and replace each candidate's anchor with a shard key.

    Anchors that first occur near each other share a key, so a duplicated passage is sorted as a whole
    rather than as many overlapping segments. An anchor with many segments gets its own key.
    """
    is_copy = records[KIND] == COPY
    _, anchor_idx, counts = np.unique(
        records[ANCHOR], return_inverse=True, return_counts=True
    )
    candidates = records[
        :, ~is_copy & ((records[KIND] == PERIODIC) | (counts[anchor_idx] > 1))
    ]
    candidates = candidates[:, np.lexsort(candidates[[START, DOC, ANCHOR]])]
    starts, counts = find_runs(candidates[ANCHOR])
    range_keys = (
        mix64(candidates[DOC, starts]).view(np.int64)
        + candidates[START, starts] // _SHARD_KEY_RANGE_BYTES
    )
    candidates[ANCHOR] = np.repeat(
        np.where(counts > _MAX_SHARERS, candidates[ANCHOR, starts], range_keys), counts
    )
    return np.hstack([records[:, is_copy], candidates])


def _find_hot_anchors(docs: DataFrame, length: int) -> np.ndarray:
    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in stretches.split_into_segments(
            batches, length, np.empty(0, np.int64)
        ):
            columns = [records[ANCHOR], records[CONTENT], records[STRINGS] + length - 1]
            yield pa.record_batch(columns, ["key", "content", "size"])

    sample = docs.sample(HOT_ANCHOR_SAMPLE, seed=0)
    distinct_segments = sample.mapInArrow(
        emit_segments, "key long, content long, size long"
    ).distinct()
    loads = distinct_segments.groupBy("key").agg(F.sum("size").alias("load"))
    return exchange.collect_hot_keys(
        loads.filter(F.col("load") > HOT_ANCHOR_SAMPLE * HOT_ANCHOR_BYTES)
    )


def _find_repeat_spans(candidates: DataFrame, length: int) -> DataFrame:
    """Find the repeated byte ranges in the candidate segments, using one suffix array per shard."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = as_bytes(batch["text"])
            row_idx = np.repeat(
                np.arange(len(batch)), batch["starts"].value_lengths().to_numpy()
            )
            starts, n_strings, shard_keys = (
                batch[name].flatten() for name in ("starts", "strings", "homes")
            )
            ranges = zip(row_idx.tolist(), starts.to_pylist(), n_strings.to_pylist())
            passages = [
                texts[row][start : start + count + length - 1]
                for row, start, count in ranges
            ]
            columns = [
                batch["doc_id"].take(row_idx),
                starts,
                pa.array(passages, pa.binary()),
                shard_keys,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "text", "home"])

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            ids, starts, passages, _ = zip(*sorted(shard))
            offsets = lengths_to_offsets([len(passage) for passage in passages])
            is_start = np.arange(offsets[-1]) + length <= np.repeat(
                offsets[1:], np.diff(offsets)
            )
            run_starts, run_ends = find_true_ranges(
                has_earlier_occurrence(
                    np.frombuffer(b"".join(passages), np.uint8), is_start, length
                )
            )
            passage = np.searchsorted(offsets, run_starts, side="right") - 1
            shift = np.array(starts)[passage] - offsets[passage]
            columns = [
                np.array(ids)[passage],
                run_starts + shift,
                run_ends + shift + length - 1,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "end"])

    passages = candidates.mapInArrow(
        extract_passages, "doc_id long, start long, text binary, home long"
    )
    partitioned = passages.repartition(
        task_count(candidates.sparkSession), "home"
    ).sortWithinPartitions("home")
    return partitioned.mapInArrow(search_shards, "doc_id long, start long, end long")


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield (id, start, text, shard key) rows in shards of about `SHARD_BYTES`, never splitting a key."""
    rows = (
        row
        for batch in slice_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )
    shard, size = [], 0
    for _, group in groupby(rows, itemgetter(3)):
        for row in group:
            shard.append(row)
            size += len(row[2])
        if size >= SHARD_BYTES:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = as_bytes(batch["text"])
        removed_spans = []
        deduped_texts = []
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            merged: list[tuple[int, int]] = []
            for start, end in sorted(
                (span["start"], span["end"]) for span in spans or ()
            ):
                if merged and start <= merged[-1][1]:
                    merged[-1] = merged[-1][0], max(end, merged[-1][1])
                else:
                    merged.append((start, end))
            bounds = [0, *(bound for span in merged for bound in span), len(text)]
            removed_spans.append(merged)
            deduped_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, pa.list_(_SPAN)),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
