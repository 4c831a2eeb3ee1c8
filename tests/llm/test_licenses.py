"""Test the filtered join against brute-force comparison of every block with every license template."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from shelfrank.llm.license_templates import PHRASES, TEMPLATES, Template
from shelfrank.llm.licenses import LicenseScan
from shelfrank.llm.queries import license_labels
from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_texts,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.plain import get_physical_plan


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_phrase_matches(text):
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def expected_template_matches(texts, templates, threshold):
    stride = max(len(split_words(template.text)) - 1 for template in templates)
    bigram_sets = [set(pairwise(split_words(template.text))) for template in templates]
    return sorted(
        (doc_id, start, template_idx, templates[template_idx].label, containment)
        for doc_id, text in texts.items()
        for doc_bigrams in [list(pairwise(split_words(text)))]
        for start in range(0, len(doc_bigrams), stride)
        for template_idx, template_bigrams in enumerate(bigram_sets)
        if (
            containment := len(
                template_bigrams.intersection(doc_bigrams[start : start + 2 * stride])
            )
            / len(template_bigrams)
        )
        >= threshold
    )


def test_detects_licenses_in_sample_data(spark, medium_shop):
    actual = license_labels(spark, medium_shop).collect()
    texts = read_texts(medium_shop)
    assert {row.doc_id: row[1:6] for row in actual} == {
        doc_id: expected_phrase_matches(text) for doc_id, text in texts.items()
    }
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == (
            "general public license version 3"
            in " ".join(split_words(texts[row.doc_id]))
        )
        assert (row.score >= 0.8) == bool(row.labels) and 0 <= row.score <= 1


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def generate_words(count):
        return " ".join(
            rng.choices(["a", "b", "c", "d", "it's", "é"], range(6, 0, -1), k=count)
        )

    templates = [
        Template(f"t{length}", "made-up", generate_words(length))
        for length in (2, 3, 4, 6, 9, 14)
    ]
    texts = {doc_id: generate_words(doc_id) for doc_id in range(70)}
    blocks_df = LicenseScan.run(
        table(spark, texts.items()), templates, threshold=threshold
    ).blocks()
    assert (
        sorted(blocks_df.collect())
        == expected_template_matches(texts, templates, threshold)
        != []
    )


def test_line_wrapped_notices_are_not_confused_with_similar_licenses(spark):
    texts = {
        doc_id: "\n# ".join(
            [
                generate_text(doc_id, 3 * doc_id),
                *template.text.upper().split(" ", 3),
                generate_text(0, 9),
            ]
        )
        for doc_id, template in enumerate(TEMPLATES)
    }
    texts[100] = TEMPLATES[1].text.replace("any person", "anyone")
    rows_by_id = {
        row.doc_id: row
        for row in LicenseScan.run(table(spark, texts.items())).documents().collect()
    }
    for doc_id, template in enumerate(TEMPLATES):
        assert set(rows_by_id[doc_id].labels.split(",")) == {
            template.label,
            rows_by_id[doc_id].base_labels,
        } - {""}
    assert rows_by_id[100].labels == "mit" and 0.8 <= rows_by_id[100].score < 1


def test_handles_edge_case_rows(spark):
    phrase_variants = [
        "cc by nc cc-BY_nc",
        "under the mıt license",
        "UNDER THE MİT LICENSE",
        "écc by nc",
        "cc by",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *phrase_variants,
        f"Apache License Version 2 {generate_text(1, 100_000)} under the MIT license",
    ]
    rows = [
        *enumerate(texts),
        *[(None, phrase_variants[0]), (0, phrase_variants[0])] * 2,
    ]
    docs_df = with_clashing_columns(
        table(spark, rows), "words hits labels row_id score"
    )
    actual = [row[:6] for row in LicenseScan.run(docs_df).documents().collect()]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *expected_phrase_matches(text)) for doc_id, text in rows), key=str
    )
    assert LicenseScan.run(table(spark, [])).documents().isEmpty()


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, small_shop, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.licenses.stored", lambda df: df)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop",
        get_physical_plan(license_labels(spark, small_shop)),
    )
