"""Transform rows in Arrow batches and write the batches as Parquet.

Spark's writer encodes nested columns value by value, which can cost several times as much as
computing them. PyArrow encodes whole columns, so tasks use it when the output folder is mounted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.sources.files import Folder

# Approximate number of bytes that a task buffers before flushing a row group.
ROW_GROUP_BYTES = 32 * 2**20

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]


@dataclass(frozen=True)
class BatchedRows:
    """The lazy result of applying the `finish` transform to the Arrow batches of `source`.

    The output matches `schema`, although string columns may be dictionary-encoded.
    """

    source: DataFrame
    finish: BatchTransform
    schema: StructType

    def to_frame(self) -> DataFrame:
        """Return the transformed rows as a DataFrame."""
        transform = partial(
            _transform_and_cast_batches, self.finish, to_arrow_schema(self.schema)
        )
        return self.source.mapInArrow(transform, self.schema)

    def write_parquet(self, path: str) -> None:
        """Write the transformed rows to a new folder as Parquet.

        Uses PyArrow on mounted file systems, and Spark's writer and credentials otherwise.
        """
        folder = Folder(self.source.sparkSession, path)
        if mounted_path := folder.mounted_path():
            folder.create()
            written_files = self.source.mapInArrow(
                partial(_write_partition, self.finish, mounted_path), "file string"
            )
            written_files.write.format("noop").mode("append").save()
        else:
            self.to_frame().write.parquet(path)


def _transform_and_cast_batches(
    finish: BatchTransform, schema: pa.Schema, batches: Batches
) -> Batches:
    for batch in finish(batches):
        yield batch.cast(schema)


def _write_partition(finish: BatchTransform, folder: str, batches: Batches) -> Batches:
    """Write a partition to a single Parquet file, atomically and idempotently.

    Data goes to a temporary file that readers ignore. Every task attempt renames its file to the
    same final name, so retries do not duplicate rows.
    """
    transformed = finish(batches)
    if (first_batch := next(transformed, None)) is None:
        return
    temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
    flat_columns = [
        field.name for field in first_batch.schema if not pa.types.is_nested(field.type)
    ]
    with pq.ParquetWriter(
        temp_path, first_batch.schema, write_statistics=flat_columns, store_schema=False
    ) as writer:
        for row_group in _iter_row_groups(chain([first_batch], transformed)):
            writer.write_table(row_group)
    file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
    os.replace(temp_path, f"{folder}/{file_name}")
    yield pa.record_batch({"file": [file_name]})


def _iter_row_groups(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
