"""Shuffle utilities for large numbers of small records, such as one per shingle.

The overhead of a Spark row exceeds the size of such a record, so each task packs its records into one
compressed row per bucket. Spark shuffles those rows, and the receiving task unpacks one bucket at a
time. The bucket count scales with the input size, which bounds per-task memory.

Records are stored as the columns of an int64 matrix whose first row holds document ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import mix64, find_runs
from shelfrank.session import task_count

PACKED_SCHEMA = "bucket int, records binary"

# Bytes of records that a task buffers before packing them.
BUFFER_BYTES = 8 * 2**20

# Maximum number of hot keys broadcast to all tasks (8 MB). Any key beyond this limit accounts for at
# most about a millionth of the records.
MAX_HOT_KEYS = 2**20


def as_records(*fields: np.ndarray) -> np.ndarray:
    """Stack equal-length integer arrays into a record matrix."""
    return np.stack(fields, dtype=np.int64, casting="unsafe")


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each 64-bit key to a bucket id."""
    return (mix64(keys) % np.uint64(n_buckets)).view(np.int64)


def buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record matrices into batches of about `BUFFER_BYTES`."""
    buffer, n_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_bytes += chunk.nbytes
        if n_bytes >= BUFFER_BYTES:
            batch, buffer, n_bytes = np.hstack(buffer), [], 0
            yield batch
    if n_bytes:
        yield np.hstack(buffer)


def pack(bucket_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Compress records into one `PACKED_SCHEMA` row per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(bucket_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, count in zip(starts, counts):
        chunk = records.take(order[start : start + count], axis=1)
        # Delta-encoding the ids and byte-shuffling the values greatly improves compression.
        chunk[0] = np.diff(chunk[0], prepend=0)
        payloads.append(
            compressor.compress(chunk.view(np.uint8).reshape(-1, 8).T.tobytes())
        )
    target_buckets = pa.array(bucket_ids[order[starts]], pa.int32())
    return pa.record_batch(
        [target_buckets, pa.array(payloads, pa.binary())], ["bucket", "records"]
    )


def repartition_by_bucket(packed: DataFrame, n_buckets: int) -> DataFrame:
    """Assign buckets to partitions round-robin and sort each partition by bucket."""
    n_partitions = min(n_buckets, task_count(packed.sparkSession))
    return packed.repartitionById(n_partitions, "bucket").sortWithinPartitions("bucket")


def unpack(
    batches: Iterable[pa.RecordBatch], n_fields: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(bucket, records)` for each bucket in a partition produced by `repartition_by_bucket`."""
    decompressor = zstandard.ZstdDecompressor()

    def decode_payload(payload: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
            8, -1
        )
        chunk = byte_planes.T.copy().view(np.int64).reshape(n_fields, -1)
        chunk[0] = np.cumsum(chunk[0])
        return chunk

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for bucket, group in groupby(rows, itemgetter(0)):
        yield bucket, np.hstack([decode_payload(payload) for _, payload in group])


def collect_hot_keys(key_loads: DataFrame) -> np.ndarray:
    """Collect up to `MAX_HOT_KEYS` values of `key`, in descending order of `load`."""
    top_keys = key_loads.orderBy(F.desc("load"), "key").limit(MAX_HOT_KEYS)
    return top_keys.select("key").toArrow()["key"].to_numpy()
