"""Test that tokens read from a token store match the tokenizer's output for the full texts."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm.queries import TOKENIZER_FILE, token_files
from shelfrank.llm.token_store import read_tokens, write_tokens
from shelfrank.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_texts,
    generate_text,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoders(word_file):
    return Encoder(Path(word_file).read_text(), 1), Tokenizer.from_file(word_file)


def expected_rows(texts, tokenizer_file, eos_token_id=1):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    rows = []
    for doc_id in sorted(texts):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        rows.append((doc_id, offset, token_ids))
        offset += len(token_ids)
    return rows


def read_stored_tokens(spark, store_dir, doc_ids=None):
    rows = sorted(
        read_tokens(spark, store_dir, doc_ids).collect(), key=lambda row: row.start
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"aJsΣİé1.,!?'<| \n\x0b\x1c\xa0̸̌😀", "<|endoftext|>", "'ll"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, fragments):
    (encoder, tokenizer), text = encoders, "".join(fragments)
    assert encoder.by_word
    for token_ids in encoder.encode(pa.array([text, text])):
        assert list(np.frombuffer(token_ids, "<u2")) == [*tokenizer.encode(text).ids, 1]


def test_tokenizes_and_compresses_sample_data(spark, medium_shop, word_file):
    actual = token_files(spark, medium_shop).collect()
    expected = expected_rows(read_texts(medium_shop), word_file)
    digests = [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, offset, token_ids in expected
    ]
    assert sorted(row[:4] for row in actual) == digests

    bytes_without_dictionary = sum(
        len(zstandard.compress(np.array(token_ids, "<u2")))
        for _, _, token_ids in expected
        if len(token_ids) < 400
    )
    assert (
        sum(row.frame_bytes for row in actual if row.n_tokens < 400)
        < 0.9 * bytes_without_dictionary
    )


def test_round_trips_edge_case_texts_across_shards_with_point_lookups(
    spark, tmp_path, word_file, monkeypatch
):
    monkeypatch.setattr("shelfrank.llm.token_store.SHARD_TEXT_BYTES", 60_000)
    monkeypatch.setattr("shelfrank.llm.tokenizing.REMEMBERED_BYTES", 50)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 50_000),
                "y" * 5_000,
                *(generate_text(n, n) for n in range(60)),
            ],
            -9,
        )
    )
    store_dir = str(tmp_path / "a store")
    expected = expected_rows(texts, word_file)
    assert (
        write_tokens(table(spark, texts.items()), store_dir, word_file, 1).count() > 4
    )

    # Simulate a partial file left behind by a failed task.
    Path(store_dir, "000001-0123456789abcdef.ids").write_bytes(b"half a file")
    assert read_stored_tokens(spark, store_dir) == expected
    assert read_stored_tokens(spark, store_dir, [-9, 20, 22, 999]) == [
        row for row in expected if row[0] in (-9, 20, 22)
    ]
    with pytest.raises(FileExistsError):
        write_tokens(table(spark, []), store_dir, word_file, 1)


def test_supports_whitespace_preserving_tokenizer_and_32_bit_token_ids(spark, tmp_path):
    byte_bpe_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = dict(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200)]))
    write_tokens(table(spark, texts.items()), str(tmp_path), byte_bpe_file, 70_000)
    assert read_stored_tokens(spark, str(tmp_path)) == expected_rows(
        texts, byte_bpe_file, 70_000
    )


def test_handles_null_and_duplicate_ids_and_rejects_mismatched_dictionary(
    spark, tmp_path, word_file
):
    docs_df = with_clashing_columns(
        table(spark, [(2, "a"), (2, "a"), (None, "a"), (0, "a")]),
        "origin text_hash start",
    )
    write_tokens(docs_df, str(tmp_path), word_file, 1)
    assert [row[:2] for row in read_stored_tokens(spark, str(tmp_path))] == [
        (None, 0),
        (0, 2),
        (2, 4),
        (2, 6),
    ]
    assert [row[:2] for row in read_stored_tokens(spark, str(tmp_path), [0])] == [
        (0, 2)
    ]

    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(Exception, match="not written with this store's dictionary"):
        read_stored_tokens(spark, str(tmp_path))


def test_handles_empty_input(spark, tmp_path, word_file):
    assert write_tokens(table(spark, []), str(tmp_path), word_file, 1).isEmpty()
    assert read_stored_tokens(spark, str(tmp_path)) == []
