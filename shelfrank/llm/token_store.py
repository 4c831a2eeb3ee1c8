"""On-disk token id store that compresses each document separately with a shared Zstandard dictionary.

Short documents compress poorly on their own. A dictionary trained on the corpus's token ids supplies the
missing context, and any document can still be read with a single seek. A store directory contains:

- `dictionary.zdict`: the compression dictionary.
- `NAME.ids`: a header (magic bytes, the `struct` format of a token id, the dictionary's SHA-256), then one
  Zstandard frame per document, in ascending `doc_id` order within and across files.
- `NAME.idx`: one `_INDEX_ENTRY_DTYPE` entry per document, with the offset of its frame.
- `manifest`: a Parquet table with one row per shard (an `.ids`/`.idx` pair). It is written last.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.functions.draws import DEFAULT_SEED, uniform
from shelfrank.llm import shared_files
from shelfrank.llm.arrays import lengths_to_offsets, find_runs
from shelfrank.llm.corpus import count_rows_and_bytes
from shelfrank.llm.texts import slice_batches
from shelfrank.llm.tokenizing import Encoder, id_format
from shelfrank.operators.numbering import with_exclusive_prefix_sum
from shelfrank.session import checkpoint, compute_task_count

# Approximate upper bound on the amount of input text per shard.
SHARD_TEXT_BYTES = 160 * 2**20

_MAGIC = b"TOKENS1"
_HEADER_FORMAT = "<7sc32s"
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("has_id", "?"),
        ("doc_id", "<i8"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_MANIFEST_SCHEMA = "name string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, n_bytes long"

_DICTIONARY_FILE = "dictionary.zdict"
_MAX_SAMPLE_BYTES = 8192
_ENCODE_BATCH_BYTES = 2**20
_READ_BATCH_TOKENS = 2**20


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    dictionary_bytes: int = 112_640,
    sample_documents: int = 2048,
    level: int = 3,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, write to a new `store_dir`, and return the manifest.

    `tokenizer_file` is a local file in the `tokenizers` library's format. The dictionary is trained on at
    most `sample_documents` random texts of up to 8 KB and affects only file size. Null texts are treated
    as empty. Every row is written: null ids first, and rows with duplicate ids in a deterministic order.
    Columns other than `doc_id` and `text` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    store_dir = shared_files.create_output_dir(spark, store_dir)
    n_docs, text_bytes = count_rows_and_bytes(docs)

    samples = _sample_token_ids(docs, tokenizer_json, eos_id, sample_documents, n_docs)
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    with shared_files.open_output(f"{store_dir}/{_DICTIONARY_FILE}") as file:
        file.write(dictionary)
    format_code = id_format(Tokenizer.from_str(tokenizer_json.value), eos_id)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        format_code.encode(),
        hashlib.sha256(dictionary).digest(),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, _ENCODE_BATCH_BYTES)
        if (first_slice := next(slices, None)) is not None:
            compressor = zstandard.ZstdCompressor(
                level,
                zstandard.ZstdCompressionDict(dictionary),
                write_checksum=True,
                write_dict_id=False,
            )
            yield _write_shard(
                chain([first_slice], slices),
                store_dir,
                header,
                Encoder(tokenizer_json.value, eos_id),
                compressor,
            )

    # Salt with the input partition id to spread identical rows, which may be too many for one task.
    keyed = docs.selectExpr(
        "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
    )
    sort_keys = ("doc_id", "text_hash", "origin")
    n_partitions = compute_task_count(
        spark,
        text_bytes + _INDEX_ENTRY_DTYPE.itemsize * n_docs,
        max(1, SHARD_TEXT_BYTES // 128),
        SHARD_TEXT_BYTES,
    )
    sorted_docs = (
        keyed.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = checkpoint(sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    with_exclusive_prefix_sum(shards, ["name"], "n_tokens", "start").write.parquet(
        f"{store_dir}/manifest"
    )
    return spark.read.parquet(f"{store_dir}/manifest")


def read_tokens(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the documents in a store. If `doc_ids` is given, read only the frames of those documents.

    Each row has `doc_id`, `start` (the token count of all preceding documents), `n_tokens`, `frame_bytes`,
    and `ids` as little-endian uint32 values. A corrupt frame or a mismatched dictionary raises an error.
    """
    store_dir = shared_files.qualify_path(spark, store_dir)
    shards = spark.read.parquet(f"{store_dir}/manifest")
    requested_ids = None if doc_ids is None else np.array(doc_ids, np.int64)
    if requested_ids is not None:
        ids_col = F.lit(requested_ids.tolist()).cast("array<long>")
        shards = shards.filter(
            F.exists(
                ids_col,
                lambda doc_id: doc_id.between(
                    F.col("first_doc_id"), F.col("last_doc_id")
                ),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    store_dir, shard["name"], shard["start"], requested_ids
                )

    shard_number = F.expr("int(substring_index(name, '-', 1))")
    partitioned_shards = shards.select("name", "start").repartitionById(
        max(1, shards.count()), shard_number
    )
    return partitioned_shards.mapInArrow(
        read_partition,
        "doc_id long, start long, n_tokens long, frame_bytes long, ids binary",
    )


def _sample_token_ids(
    docs: DataFrame,
    tokenizer_json: Broadcast,
    eos_id: int,
    sample_size: int,
    n_docs: int,
) -> list[bytes]:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json.value, eos_id)
        for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
            yield pa.record_batch(
                [pa.array(encoder.encode(batch["text"]), pa.binary())], ["ids"]
            )

    randomized = docs.selectExpr(
        "text", f"{uniform(DEFAULT_SEED, 'dictionary', 'doc_id')} AS draw"
    )
    candidates = randomized.filter(
        f"draw < {2 * sample_size / max(n_docs, 1)}D AND octet_length(text) <= {_MAX_SAMPLE_BYTES}"
    )
    sample = (
        candidates.orderBy("draw", "text")
        .limit(sample_size)
        .mapInArrow(encode_partition, "ids binary")
    )
    return [bytes(row.ids) for row in sample.collect()]


def _train_dictionary(samples: list[bytes], dictionary_bytes: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on. Fall back to a raw content dictionary, which Zstandard also accepts.
        return bytes(8) + b"".join(samples)[:dictionary_bytes]


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    store_dir: str,
    header: bytes,
    encoder: Encoder,
    compressor: zstandard.ZstdCompressor,
) -> pa.RecordBatch:
    name = shared_files.task_attempt_file_name("")
    index_chunks = []
    with shared_files.open_output(f"{store_dir}/{name}.ids") as file:
        bytes_written = file.write(header)
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            frames = [compressor.compress(token_ids) for token_ids in encoded]
            entries = np.empty(len(batch), _INDEX_ENTRY_DTYPE)
            entries["has_id"], entries["doc_id"] = batch["doc_id"].is_valid(), batch[
                "doc_id"
            ].fill_null(0)
            entries["n_tokens"] = [
                len(token_ids) // encoder.id_type.itemsize for token_ids in encoded
            ]
            entries["size"] = [len(frame) for frame in frames]
            entries["offset"] = bytes_written + lengths_to_offsets(entries["size"])[:-1]
            bytes_written += file.write(b"".join(frames))
            index_chunks.append(entries)
    index = np.concatenate(index_chunks)
    with shared_files.open_output(f"{store_dir}/{name}.idx") as file:
        file.write(index.tobytes())
    doc_ids = index["doc_id"][index["has_id"]]
    stats = {
        "first_doc_id": doc_ids[0] if len(doc_ids) else None,
        "last_doc_id": doc_ids[-1] if len(doc_ids) else None,
        "n_documents": len(index),
        "n_tokens": index["n_tokens"].sum(),
        "n_bytes": bytes_written,
    }
    return pa.record_batch(
        {"name": [name]}
        | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    )


def _read_shard(
    store_dir: str, name: str, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    with shared_files.open_input(f"{store_dir}/{_DICTIONARY_FILE}") as file:
        dictionary = file.read()
    with shared_files.open_input(f"{store_dir}/{name}.idx") as file:
        index = np.frombuffer(file.read(), _INDEX_ENTRY_DTYPE)
    starts = token_offset + lengths_to_offsets(index["n_tokens"])[:-1]
    rows = np.arange(len(index))
    if requested_ids is not None:
        rows = rows[index["has_id"] & np.isin(index["doc_id"], requested_ids)]

    with shared_files.open_input(f"{store_dir}/{name}.ids") as file:
        magic, format_code, digest = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name}.ids was not written with this store's dictionary")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        # Coalesce adjacent frames into a single read.
        for run_start, run_length in zip(
            *find_runs(rows - np.arange(len(rows)), starts[rows] // _READ_BATCH_TOKENS)
        ):
            batch_rows = rows[run_start : run_start + run_length]
            entries = index[batch_rows]
            bounds = lengths_to_offsets(entries["size"])
            block = file.read_at(bounds[-1], entries["offset"][0])
            frames = (
                decompressor.decompress(block[start:end])
                for start, end in zip(bounds, bounds[1:])
            )
            token_arrays = [
                np.frombuffer(frame, f"<{format_code.decode()}").astype("<u4")
                for frame in frames
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": starts[batch_rows],
                    "n_tokens": pa.array(map(len, token_arrays), pa.int64()),
                    "frame_bytes": np.diff(bounds),
                    "ids": pa.array(
                        [token_ids.tobytes() for token_ids in token_arrays], pa.binary()
                    ),
                }
            )
