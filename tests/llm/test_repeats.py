"""Test that substring deduplication with sharded suffix arrays matches a brute-force reference."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.burrows_wheeler import compute_lcp_array, build_suffix_array
from shelfrank.llm.queries import repeated_passages
from shelfrank.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    read_texts,
    generate_text,
    table,
    with_clashing_columns,
)


def collect_by_id(result_df):
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    }


def make_repetitive_texts() -> dict[int, str | None]:
    passage = generate_text("passage", 70)
    other = generate_text("other", 70)
    texts = [
        *(
            f"{generate_text(n, n % 20)} {passage[n % 50 :]} {generate_text(-n, n % 7)}"
            for n in range(120)
        ),
        *(
            replace_random_words(generate_text("base", 200, "xc"), n, 3)
            for n in range(10)
        ),
        *(
            f"<{other[:length]}>" if length % 2 else f"[{other[:length]}]"
            for length in (98, 99, 100, 101)
        ),
        *[other[200:260], other[260:320], other[200:320]],
        *[
            "a" * 100,
            "a" * 101,
            "b" * 3_000,
            "ab" * 300,
            generate_text("period", 9) * 30,
            generate_text("wide", 40) * 3,
        ],
        *EDGE_CASE_TEXTS * 2,
        generate_text("long", 30_000) + passage + generate_text("long", 15_000),
    ]
    return dict(
        zip(random.Random(1).sample(range(-(10**15), 10**15), len(texts)), texts)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 1, 7, 255]), min_size=1, max_size=60),
    st.integers(1, 40),
)
def test_lcp_array_matches_naive_rotation_comparison(symbols, limit):
    text = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    rotations = [(symbols * 41)[start : start + limit] for start in suffix_array]
    assert rotations == sorted(rotations)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])),
    ]
    assert list(compute_lcp_array(text[suffix_array - 1], limit)) == expected


def test_repeated_passages_matches_brute_force_on_provided_dataset(spark, medium_shop):
    texts = read_texts(medium_shop)
    expected = {
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in brute_force.remove_repeated_substrings(
            texts
        ).items()
        for num_bytes in [len(texts[doc_id].encode())]
    }
    assert set(repeated_passages(spark, medium_shop).collect()) == expected


@pytest.mark.parametrize("length", [8, 37, 100])
def test_matches_brute_force_on_repetitive_texts(spark, length):
    texts = make_repetitive_texts()
    result_df = remove_repeats(table(spark, texts.items()), length)
    assert collect_by_id(result_df) == brute_force.remove_repeated_substrings(
        texts, length
    )


def test_small_shards_and_hot_anchors_do_not_change_results(spark, monkeypatch):
    limits = {
        "BUCKET_STRINGS": 30_000,
        "SHARD_BYTES": 500,
        "HOT_ANCHOR_BYTES": 1_000,
        "HOT_ANCHOR_SAMPLE": 0.5,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"shelfrank.llm.repeats.{name}", value)
    monkeypatch.setattr("shelfrank.llm.stretches.STRIDE", 777)
    monkeypatch.setattr("shelfrank.llm.stretches.SORTED_COPIES", 2)
    monkeypatch.setattr("shelfrank.llm.exchange.BUFFER_BYTES", 4_000)
    texts = make_repetitive_texts()
    assert collect_by_id(
        remove_repeats(table(spark, texts.items()))
    ) == brute_force.remove_repeated_substrings(texts)


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    text = generate_text(1, 40)
    rows = [(None, text), (3, text), (3, text), (3, ""), (4, text)]
    docs_df = with_clashing_columns(table(spark, rows), "spans start kept n_bytes")
    assert collect_by_id(remove_repeats(docs_df)) == {
        3: ([], text.encode()),
        4: ([(0, len(text))], b""),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short " * 12), (3, "short " * 12)]]
)
def test_handles_empty_input_and_texts_below_min_length(spark, rows):
    assert collect_by_id(
        remove_repeats(table(spark, rows))
    ) == brute_force.remove_repeated_substrings(dict(rows))
