"""Test that the grouped prefix join produces the same clusters as an all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from shelfrank.llm.components import connected_components
from shelfrank.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from shelfrank.llm.queries import near_duplicate_classes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    read_texts,
    generate_text,
    table,
    with_clashing_columns,
)


def collect_by_id(clusters_df):
    return {
        row.doc_id: (row.n_shingles, row.component_id) for row in clusters_df.collect()
    }


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build a corpus with borderline and transitive matches, a shared passage, exact duplicates and short texts."""
    base_text = generate_text("base", 120)
    passage = generate_text("passage", 60)
    chain_words = generate_text("chain", 400).split()
    numbered_words = [f"w{i}" for i in range(44)]
    texts = [
        *(replace_random_words(base_text, i, 1 + i % 6) for i in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 11)),
        *(f"{passage} {generate_text(i, 3 + i)}" for i in range(30)),
        *[generate_text("copy", 50)] * 40,
        *(" ".join(numbered_words[:length]) for length in (44, 34, 26)),
        *[
            "one two",
            "ONE\ttwo",
            "two one",
            "one two three four",
            "É a",
            "é a",
            "so " * 9,
            "so " * 90,
        ],
        *EDGE_CASE_TEXTS * 2,
        *[generate_text("long", 60_000), generate_text("long", 50_000)],
    ]
    return dict(
        zip(random.Random(1).sample(range(-(10**15), 10**15), len(texts)), texts)
    )


def test_clusters_match_brute_force_on_sample_data(spark, medium_shop):
    expected = brute_force.find_near_duplicate_components(read_texts(medium_shop))
    assert collect_by_id(near_duplicate_classes(spark, medium_shop)) == expected


def test_clusters_match_brute_force_with_many_buckets_and_hot_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfrank.llm.shingles.BUCKET_TEXT_BYTES", 40_000)
    monkeypatch.setattr("shelfrank.llm.shingles.HOT_SHINGLE_DOCUMENTS", 25)
    monkeypatch.setattr("shelfrank.llm.exchange.BUFFER_BYTES", 4_000)
    monkeypatch.setattr("shelfrank.operators.joins.HOT_KEY_SAMPLE", 1.0)
    texts = make_near_duplicate_texts()
    assert collect_by_id(
        cluster_near_duplicates(table(spark, texts.items()))
    ) == brute_force.find_near_duplicate_components(texts)


@pytest.mark.parametrize("hot_key_sample", [0.01, 1.0])
def test_clusters_dense_random_sets_with_custom_shingle_size_and_threshold(
    spark, monkeypatch, hot_key_sample
):
    monkeypatch.setattr("shelfrank.operators.joins.HOT_KEY_SAMPLE", hot_key_sample)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(22)]
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, range(1, 23), k=rng.randint(4, 11)))
        for doc_id in range(400)
    }
    expected = brute_force.find_near_duplicate_components(texts, 1, "7/10")
    assert 100 < len({component for _, component in expected.values()}) < 380
    assert (
        collect_by_id(cluster_near_duplicates(table(spark, texts.items()), 1, 0.7))
        == expected
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark):
    """Each pair of pages shares 80 of 120 shingles. Filtering all pairs would take ten billion steps."""
    template = " ".join(f"w{i}" for i in range(84))
    unique_words_expr = (
        "array_join(transform(sequence(1, 20), place -> concat(id, '-', place)), ' ')"
    )
    pages_df = spark.range(40_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', {unique_words_expr}) AS text"
    )
    singletons_df = cluster_near_duplicates(pages_df).filter(
        "component_id = doc_id AND n_shingles = 100"
    )
    assert singletons_df.count() == 40_000


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    text = generate_text(1, 30)
    rows = [
        (5, text),
        (5, text),
        (7, text),
        (9, "a"),
        (9, "b"),
        (10, "b"),
        (None, text),
        (11, None),
        (12, None),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows), "component_id n_shingles row rank count"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, text), (9, "b"), (None, text), (11, None), (12, None)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(table(spark, []), threshold=0)


def test_connected_components_merges_edges_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.components.LINKS_PER_TASK", 50)
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 700), 999], 500),
        301: 300,
    }
    components_df = connected_components(table(spark, edges, "a long, b long"))
    assert sorted(components_df.collect()) == sorted(expected.items())
