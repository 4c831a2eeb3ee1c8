"""Lossless CSV import and export for exchanging tables with other systems.

Files are UTF-8 with a header and RFC 4180 quoting. A null is an empty field and the
empty string is `""`, as in PostgreSQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from shelfrank.functions import exprs
from shelfrank.functions.records import with_null_flags
from shelfrank.operators.joins import row_size_expr
from shelfrank.session import run_concurrently, repartition_small_scan

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Limit file size: multiline CSV is not splittable, so a single task must read each file.
FILE_BYTES = 64 * 2**20

_ROWS_PER_CHUNK = 4096


class TransferError(RuntimeError):
    """Raised when the rows read back differ from the rows written."""


def write_csv(rows: DataFrame, path: str) -> Row:
    """Write `rows` to a new folder, in files of up to roughly `FILE_BYTES`, and return their checksum.

    The checksum is computed before writing, in the same pass that estimates row sizes.
    """
    stats, repartitioned = run_concurrently(
        rows.sparkSession,
        lambda: _compute_row_stats(rows),
        lambda: repartition_small_scan(rows),
    )
    repartitioned.write.options(
        **DIALECT,
        **TIME_FORMATS,
        maxRecordsPerFile=_estimate_rows_per_file(stats.widest),
    ).csv(path)
    return Row(rows=stats.rows, hash=stats.hash)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files with the given schema, failing on mismatched headers or malformed records."""
    # The reader treats every field that equals `nullValue` as null. Use a sentinel that never
    # occurs in the data so that only unquoted empty fields are parsed as null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": uuid.uuid4().hex,
    }
    options = {**DIALECT, **TIME_FORMATS, **strict_options, "multiLine": "true"}
    return spark.read.schema(schema).options(**options).csv(paths)


def compute_checksum(rows: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    return rows.selectExpr(
        "count(*) AS rows", f"sum({_row_hash_expr(rows)}) AS hash"
    ).first()


def write_verified(rows: DataFrame, path: str) -> None:
    """Write `rows` to a new folder, read them back, and raise `TransferError` if the checksums differ."""
    expected_checksum = write_csv(rows, path)
    actual_checksum = compute_checksum(read_csv(rows.sparkSession, path, rows.schema))
    if actual_checksum != expected_checksum:
        raise TransferError(
            f"{path}: wrote {expected_checksum} but read {actual_checksum}"
        )


def _row_hash_expr(rows: DataFrame) -> str:
    return f"CAST(xxhash64({with_null_flags(rows.columns)}) AS decimal(28))"


def _compute_row_stats(rows: DataFrame) -> Row:
    """Return the checksum fields and `widest`, the byte size of the largest chunk of consecutive rows."""
    chunk_id_expr = f"monotonically_increasing_id() div {_ROWS_PER_CHUNK} AS stretch"
    return (
        rows.selectExpr(
            chunk_id_expr,
            f"{_row_hash_expr(rows)} AS hash",
            f"{row_size_expr(rows.schema)} AS size",
        )
        .groupBy("stretch")
        .agg(*exprs("count(*) AS rows", "sum(hash) AS hash", "sum(size) AS size"))
        .selectExpr(
            "coalesce(sum(rows), 0) AS rows",
            "sum(hash) AS hash",
            "coalesce(max(size), 1) AS widest",
        )
        .first()
    )


def _estimate_rows_per_file(max_chunk_bytes: int) -> int:
    """Estimate rows per file from the largest chunk, since an average would hide clusters of wide rows."""
    return max(1, FILE_BYTES * _ROWS_PER_CHUNK // max_chunk_bytes)
