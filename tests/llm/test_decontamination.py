"""Test the q-gram filter against brute-force alignment of every passage with every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shelfrank.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from shelfrank.llm.qgram_filter import MatchRule, QGramIndex
from shelfrank.llm.queries import benchmark_leaks
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_texts,
    generate_text,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def add_typos(text, num_edits, rng, alphabet="abcd"):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("seed", range(12))
def test_qgram_search_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr(
        "shelfrank.llm.qgram_filter.HITS_AT_ONCE", 50 if seed % 2 else 10**6
    )
    rng = random.Random(seed)
    rule = MatchRule(passage_chars=24, stride=7, error_rate=0.17, min_chars=12, q=4)

    def generate_letters(count):
        return "".join(rng.choices("abcd" if seed % 3 else "aaab", k=count))

    items = [generate_letters(length) for length in (5, 12, 19, 24, 25, 50)]
    quotes = (
        add_typos(
            rng.choice(items)[rng.randint(0, 2) :] + "a", rng.randint(0, 3) * 2, rng
        )
        for _ in range(25)
    )
    texts = [
        generate_letters(rng.choice([0, 9, 30]))
        + quote
        + generate_letters(rng.choice([0, 20]))
        for quote in quotes
        if quote
    ]
    passages = [
        item[start : start + 24]
        for item in items[1:]
        for start in [*range(0, len(item) - 24, 7), max(len(item) - 24, 0)]
    ]
    expected = [
        [text_idx, passage_idx, distance]
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (distance := min_substring_edit_distance(passage, text))
        <= int(0.17 * len(passage))
    ]
    assert (
        expected
        and QGramIndex(pa.array(items), rule).search(pa.array(texts)).T.tolist()
        == expected
    )


def test_flags_contaminated_documents_in_sample_data(spark, medium_shop):
    items = [
        normalize_text(text) for text in read_texts(medium_shop, "benchmark").values()
    ]
    texts = {
        doc_id: normalize_text(text) for doc_id, text in read_texts(medium_shop).items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_leaks(spark, medium_shop).collect()
    } == expected


def test_finds_fuzzy_and_partial_matches_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.decontamination.BLOCK_BYTES", 500)
    items = {
        item_id: generate_text(f"item {item_id}", 40, lang)
        for item_id, lang in enumerate(["xa", "xb", "xc", "xa"])
    }
    texts = {
        1: f"{generate_text(1, 90_000)} {items[0]} {generate_text(2, 50)} {items[3]}",
        2: items[1].upper().replace(" ", " -\n"),
        3: "".join(
            "#x"[pos % 2] if pos % 25 == 12 else char
            for pos, char in enumerate(items[2])
        ),
        4: f"{generate_text(4, 30)} {normalize_text(items[3])[50:125]}",
        5: f"{generate_text(5, 300)} {normalize_text(items[0])[:45]}",
        6: normalize_text(items[0])[45:90],
    }
    matches = find_benchmark_matches(
        table(spark, texts.items()), table(spark, items.items(), ITEMS_SCHEMA)
    ).collect()
    assert {
        (row.doc_id, row.item_id): (row.distance > 0, row.coverage == 1)
        for row in matches
    } == {
        (1, 0): (False, True),
        (1, 3): (False, True),
        (2, 1): (False, True),
        (3, 2): (True, True),
        (4, 3): (False, False),
    }


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_handles_edge_case_rows_in_documents_and_benchmark(
    spark, lower_limits, may_broadcast
):
    if not may_broadcast:
        lower_limits()
    item = generate_text("item", 30)
    benchmark_df = table(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "x")], ITEMS_SCHEMA
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (50, "clean"),
        (50, "clean"),
    ]
    docs_df = table(spark, [*clean_rows, (None, item), (50, item), (50, item)])
    docs_df = with_clashing_columns(docs_df, "row row_key item_id n_items text_hash")

    flags = flag_contaminated(docs_df, benchmark_df).collect()
    assert len(flags) == docs_df.count()
    contaminated_counts = Counter(
        (row.doc_id, row.n_items) for row in flags if row.contaminated
    )
    assert contaminated_counts == {(None, 1): 1, (50, 1): 2}
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and Counter(
        row[:2] for row in clean_df.collect()
    ) == Counter(clean_rows)


def test_handles_empty_inputs(spark):
    docs_df = table(spark, [(1, generate_text(1, 30))])
    benchmark_df = table(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA)
    assert flag_contaminated(table(spark, []), benchmark_df).isEmpty()
    for items in ([], [(1, "too short")]):
        assert (
            drop_contaminated(docs_df, table(spark, items, ITEMS_SCHEMA)).count() == 1
        )


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(error_rate=0.2)
