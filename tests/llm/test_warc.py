"""Test that WARC archives round-trip exactly, regardless of split boundaries or records embedded in payloads.

The pages and corrupt files in this module are synthetic test data.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfrank.llm import warc_format
from shelfrank.llm.queries import web_archives
from shelfrank.llm.warc_reader import list_archives, read_pages, read_records
from shelfrank.llm.warc_writer import write_pages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, gzip_level: int | None = None) -> bytes:
    return warc_format.encode(
        {"WARC-Type": "resource", "Page-ID": 666}, block, gzip_level
    )


def expected_records(pages, min_revisit_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    latest_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    return {
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )
        for page_id, payload in payloads.items()
        for is_revisit in [
            latest_id_by_payload[payload] != page_id
            and len(payload) >= min_revisit_bytes
        ]
        for type_and_ref in [
            (
                ("revisit", latest_id_by_payload[payload])
                if is_revisit
                else ("response", None)
            )
        ]
    }


def test_round_trips_sample_pages(spark, medium_shop, tmp_path):
    pages = {
        row["page_id"]: row["html"]
        for row in pq.read_table(f"{medium_shop}/pages.parquet").to_pylist()
    }
    actual = web_archives(spark, medium_shop, str(tmp_path)).collect()
    assert len(actual) == len(pages) and {
        row[:5] for row in actual
    } == expected_records(pages)

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.count(
        b"\r\nWARC-Record-ID: <urn:uuid:"
    ) == len(pages)


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 311), (None, 10**6), (6, 997)]
)
def test_round_trips_pages_with_embedded_records(
    spark, tmp_path, lower_limits, gzip_level, split_bytes
):
    lower_limits()
    embedded_record = record(b"a page that does not exist").decode()
    # Without its trailing line breaks, an embedded record ends at the same offset as the enclosing record.
    adversarial_payloads = [
        embedded_record * 40,
        (embedded_record * 3)[:-4],
        "WARC/1.1\r\n" * 99,
        "WARC/1.1\r\nContent-Length: 999999999\r\n\r\n",
    ]
    pages = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *adversarial_payloads,
                generate_text(0, 8_000),
                *(generate_text(i % 9, 30) for i in range(40)),
            ]
        )
    )
    rows = [
        (page_id, f"http://example.com/{'x' * 200 * page_id} é\r\nPage-ID: 1", html)
        for page_id, html in pages.items()
    ]
    archives_df = write_pages(
        table(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        gzip_level=gzip_level,
        min_revisit_bytes=1,
    )

    actual = read_pages(archives_df, split_bytes).collect()
    assert len(actual) == len(pages) and {
        row[:5] for row in actual
    } == expected_records(pages, 1)
    assert all(
        row.html == (pages[row.page_id] or "")
        for row in actual
        if row.record_type == "response"
    )
    assert all(row.url.endswith("%20%C3%A9%0D%0APage-ID:%201") for row in actual)


def test_reads_nested_archive_as_single_record(spark, tmp_path):
    blocks = [b"first", record(b"inner", 6) * 30, b"last"]
    (tmp_path / "nested.warc.gz").write_bytes(
        b"".join(record(block, 0) for block in blocks)
    )
    (tmp_path / "empty.warc.gz").touch()
    archives_df = list_archives(spark, f"{tmp_path}/*.gz")
    actual = read_records(archives_df, split_bytes=400).orderBy("offset").collect()
    assert [row.payload for row in actual] == blocks


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: data.replace(b"<p>", b"<b>")]
)
def test_corrupt_archive_raises_error(spark, tmp_path, damage):
    write_pages(
        table(spark, [(1, None, "<p>")], PAGES_SCHEMA), str(tmp_path), gzip_level=None
    )
    (path,) = Path(tmp_path).glob("*.warc")
    path.write_bytes(record(b"intact") + damage(path.read_bytes()))
    with pytest.raises(Exception, match="no intact record at offset"):
        read_records(list_archives(spark, str(path)), split_bytes=200).collect()


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark, tmp_path):
    rows = [
        (None, None, "a"),
        (1, "", "a"),
        (2, None, "a"),
        (2, None, "a"),
        (None, None, "b"),
        (None, None, "b"),
    ]
    pages_df = with_clashing_columns(
        table(spark, rows, PAGES_SCHEMA), "payload digest original copies"
    )
    result_df = read_pages(write_pages(pages_df, str(tmp_path))).select(
        "page_id", "record_type", "refers_to", "url"
    )
    assert Counter(
        row[:3] for row in result_df.filter("url = 'about:blank'").collect()
    ) == {
        (None, "revisit", 2): 1,
        (1, "revisit", 2): 1,
        (2, "response", None): 2,
        (None, "response", None): 2,
    }


def test_handles_empty_input(spark, tmp_path):
    assert read_pages(
        write_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    ).isEmpty()
