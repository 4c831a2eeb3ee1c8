"""Write web pages to WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions import exprs
from shelfrank.llm import shared_files, warc_format
from shelfrank.operators.joins import Dimension

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ROWS_PER_BATCH = 256


def write_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new `output_dir`, one archive per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets
    the response record, and the others get revisit records that refer to it. `Page-ID`,
    `Refers-To-Page-ID` and `Payload-Length` are extension fields. Archives are uncompressed if
    `gzip_level` is None. Returns the manifest, with columns `path` and `n_bytes`.

    A null html is treated as empty, a null url becomes about:blank, and a null id sorts lowest. Every row
    is written, so rows that tie for the largest id are all responses. Other columns are ignored.
    """
    output_dir = shared_files.create_output_dir(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    records = records.selectExpr("*", "sha1(payload) AS digest")

    by_digest = records.filter(f"length(payload) >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    originals = by_digest.agg(
        *exprs("max(page_id) AS original", "count(*) AS copies")
    ).filter("copies > 1")
    records = Dimension.build(originals.drop("copies")).attach(records, "digest")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        if (first_slice := next(slices, None)) is None:
            return
        path = f"{output_dir}/{shared_files.task_attempt_file_name('.warc' if gzip_level is None else '.warc.gz')}"
        with shared_files.open_output(path) as file:
            for batch_slice in chain([first_slice], slices):
                for page in batch_slice.to_pylist():
                    file.write(
                        warc_format.encode(
                            *_build_record_headers(date=date, **page), gzip_level
                        )
                    )
            bytes_written = file.tell()
        yield pa.record_batch({"path": [path], "n_bytes": [bytes_written]})

    records.mapInArrow(write_partition, "path string, n_bytes long").write.parquet(
        f"{output_dir}/manifest"
    )
    return pages.sparkSession.read.parquet(f"{output_dir}/manifest")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page/{page_id}/{digest}').urn}>"


def _build_record_headers(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> tuple[dict[str, object], bytes]:
    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{warc_format.base32(bytes.fromhex(digest))}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
        "Payload-Length": len(payload),
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    if not is_revisit:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "Refers-To-Page-ID": original,
    }
    return fields | revisit_fields, http_header
