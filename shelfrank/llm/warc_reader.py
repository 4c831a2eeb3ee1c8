"""Read WARC archives in parallel splits, with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it only
emits candidates, each with the offset of its successor. The real records are those reachable from the
start of the file. Pointer jumping finds them: first within each split, until every candidate points past
the split, then across splits, using a number of joins logarithmic in the split count. No index is
needed, and each task reads only its own split and the record that crosses its end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm import shared_files, warc_format
from shelfrank.llm.arrays import find
from shelfrank.session import checkpoint, task_count

SPLIT_BYTES = 4 * 2**20

_PAYLOAD_BYTES_PER_BATCH = 8 * 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and `n_bytes` of files matching a glob pattern, for archives without a manifest."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path", "length AS n_bytes")
    )


def read_records(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every record in `archives` (`path`, `n_bytes`) as `path`, `offset`, `fields` and `payload`.

    Field names are lowercased. A .gz file must contain one gzip member per record. Reading fails if the
    record chain breaks before the end of a file, or if a response's payload does not match its declared
    SHA-1. Empty files yield no records.
    """
    archives = checkpoint(
        archives.where("n_bytes > 0").select("path", "n_bytes").distinct()
    )
    splits_per_file = f"(n_bytes - 1) div {split_bytes} + 1"
    n_splits, max_splits = archives.selectExpr(
        f"sum({splits_per_file})", f"max({splits_per_file})"
    ).first()
    n_partitions = min(n_splits or 1, task_count(archives.sparkSession))

    def build_splits(df: DataFrame, start_expr: str) -> DataFrame:
        ranges = df.selectExpr("path", "n_bytes", f"{start_expr} AS start")
        end_expr = f"least((start div {split_bytes} + 1) * {split_bytes}, n_bytes)"
        return ranges.selectExpr("path", "start", f"{end_expr} AS end").repartition(
            n_partitions
        )

    splits = build_splits(
        archives, f"explode(sequence(0L, n_bytes - 1, {split_bytes}L))"
    )
    exits = checkpoint(
        splits.mapInArrow(
            _find_candidate_exits, "path string, offset long, target long"
        )
    )
    entries = _find_entry_offsets(
        archives.selectExpr("path", "0L AS offset"), exits, (max_splits or 1) - 1
    )
    verified = entries.join(archives, "path").where("offset < n_bytes")
    return build_splits(verified, "offset").mapInArrow(
        _read_record_chains, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read pages written by `write_pages`. Revisits have null `html` but keep the payload's size and digest."""
    return read_records(archives, split_bytes).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        "if(fields['warc-type'] = 'revisit', bigint(fields['payload-length']), length(payload))"
        " AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "bigint(fields['refers-to-page-id']) AS refers_to",
        "fields['warc-target-uri'] AS url",
        "if(fields['warc-type'] = 'revisit', NULL, string(payload)) AS html",
    )


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, warc_format.Split]]:
    for batch in batches:
        for path, start, end in zip(*batch.to_pydict().values()):
            with shared_files.open_input(path) as file:
                yield path, start, end, warc_format.Split(
                    file, path.endswith(".gz"), start, end
                )


def _find_candidate_exits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate whose record chain exits its split, with the chain's first offset past the split."""
    for path, _, end, split in _open_splits(batches):
        links = [
            (offset, next_offset)
            for offset in split.magic_offsets()
            if (next_offset := split.successor(offset))
        ]
        offsets, targets = np.array(links, np.int64).reshape(-1, 2).T.copy()
        while (can_jump := (target_indices := find(offsets, targets)) >= 0).any():
            targets[can_jump] = targets[target_indices[can_jump]]
        exits_split = targets >= end
        columns = [
            pa.repeat(path, exits_split.sum()),
            offsets[exits_split],
            targets[exits_split],
        ]
        yield pa.record_batch(columns, ["path", "offset", "target"])


def _find_entry_offsets(
    file_starts: DataFrame, exits: DataFrame, max_hops: int
) -> DataFrame:
    """Find the offsets at which the record chain from the start of each file enters a split.

    After n iterations, all entry offsets within 2^n - 1 hops are known, and every pointer spans 2^n hops.
    """
    target_exprs = ("path", "target AS offset")
    candidate_entries = exits.selectExpr(*target_exprs).union(file_starts).distinct()
    reachable = file_starts
    pointers = exits.join(candidate_entries, ["path", "offset"], "left_semi")
    for _ in range(max_hops.bit_length()):
        pointers = checkpoint(pointers)
        reachable = checkpoint(
            reachable.union(
                reachable.join(pointers, ["path", "offset"]).selectExpr(*target_exprs)
            )
        )
        next_hops = pointers.selectExpr("path", "offset AS target", "target AS onward")
        pointers = pointers.join(next_hops, ["path", "target"]).selectExpr(
            "path", "offset", "onward AS target"
        )
    return reachable


def _read_record_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, offset, end, split in _open_splits(batches):
        rows, buffered_bytes = [], 0
        while offset < end:
            if (record := split.record(offset)) is None or not _has_valid_digest(
                record, payload := record.payload
            ):
                raise ValueError(f"{path} has no intact record at offset {offset}")
            rows.append(
                {
                    "path": path,
                    "offset": offset,
                    "fields": record.fields,
                    "payload": payload,
                }
            )
            offset = record.end
            buffered_bytes = buffered_bytes + len(payload)
            if buffered_bytes >= _PAYLOAD_BYTES_PER_BATCH or offset >= end:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0


def _has_valid_digest(record: warc_format.Record, payload: bytes) -> bool:
    algorithm, _, expected_digest = record.fields.get(
        "warc-payload-digest", ""
    ).partition(":")
    if record.fields.get("warc-type") != "response" or algorithm != "sha1":
        return True
    digest = hashlib.sha1(payload)
    return expected_digest in (warc_format.base32(digest.digest()), digest.hexdigest())
