"""Test that source mixing meets its targets, follows the inclusion probabilities and is deterministic."""

from __future__ import annotations

import numpy as np
import pytest

from shelfrank.llm.mixing import MixturePlan, document_sizes, assign_cyclic_weights
from shelfrank.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_texts,
    table,
    with_clashing_columns,
    write_documents,
)
from tests.plain import assert_same_rows, to_pandas

SIZES_SCHEMA = "doc_id long, source string, size long"


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if size_per_weight * weights[source] > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(mix_pdf, texts):
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    source_groups = [group for _, group in mix_pdf.groupby("source", dropna=False)]
    targets = expected_targets(
        {group.source.iloc[0]: group["size"].sum() for group in source_groups}
    )
    for group in source_groups:
        target = targets[group.source.iloc[0]]
        size = group["size"].sum()
        assert list(group.target) == pytest.approx([target] * len(group)) and set(
            group.source_size
        ) == {size}
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2 + 1e-6
        assert (abs(group.copies - target / max(size, 1))[group["size"] > 0] < 1).all()
    assert (
        mix_pdf.taken == mix_pdf.copies * mix_pdf["size"]
    ).all() and mix_pdf.copies.between(0, 3).all()


def test_mix_meets_targets_on_sample_data(spark, medium_shop):
    assert_valid_mix(to_pandas(source_mix(spark, medium_shop)), read_texts(medium_shop))


def test_handles_skewed_tiny_empty_and_null_sources_with_and_without_broadcast(
    spark, tmp_path, lower_limits
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("word " * (1 + i % 37) for i in range(600)),
                "w " * 9_000,
            ]
        )
    )
    source_names = ["hot"] * 9 + ["", "Z", "￮", "😀", None, None]
    sources = (
        ["blank"] * 3
        + ["tiny"] * 5
        + [source_names[i % len(source_names)] for i in range(601)]
    )
    data_dir = write_documents(tmp_path, texts, source=sources)
    mix_df = source_mix(spark, data_dir)
    assert_valid_mix(to_pandas(mix_df), texts)
    assert (
        mix_df.where("target = 3 * source_size AND size > 0 AND copies = 3").count() > 0
    )

    lower_limits()
    assert_same_rows(source_mix(spark, data_dir), mix_df)


def test_samples_documents_in_proportion_to_importance(spark):
    sizes_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'only' AS source", "1L AS size"
    )
    weights_df = assign_cyclic_weights(sizes_df, [1])
    mix_pdf = to_pandas(
        MixturePlan.plan(
            sizes_df, weights_df, share=1.5, importance="1 + doc_id % 4"
        ).allocate(sizes_df)
    )
    assert mix_pdf.copies.sum() == 60_000
    np.testing.assert_allclose(
        mix_pdf.groupby(mix_pdf.doc_id % 4).copies.mean(),
        [1.2, 1.4, 1.6, 1.8],
        atol=0.02,
    )


def test_sampling_is_deterministic_per_seed_and_excludes_unweighted_sources(spark):
    sizes_df = table(
        spark,
        [(doc_id, "ab"[doc_id % 2], 1 + doc_id % 9) for doc_id in range(300)],
        SIZES_SCHEMA,
    )
    weights_df = table(
        spark, [("a", 1.0), ("elsewhere", 9.0)], "source string, weight double"
    )
    mix_df = MixturePlan.plan(sizes_df, weights_df, share=0.2).allocate(sizes_df)
    assert mix_df.where("source = 'b' AND (copies > 0 OR target > 0)").isEmpty()
    assert_same_rows(
        MixturePlan.plan(sizes_df.repartition(7), weights_df, share=0.2).allocate(
            sizes_df
        ),
        mix_df,
    )
    assert (
        not MixturePlan.plan(sizes_df, weights_df, share=0.2, seed=1)
        .allocate(sizes_df)
        .exceptAll(mix_df)
        .isEmpty()
    )


def test_take_upsamples_full_rows_with_null_and_duplicate_ids(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s"), (2, None, "s")]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    docs_df = with_clashing_columns(docs_df, "size copies rank row target source_key")
    sizes_df = document_sizes(docs_df)
    sampled_df = MixturePlan.plan(
        sizes_df, assign_cyclic_weights(sizes_df, [1]), share=2
    ).take(docs_df)
    non_null_df = docs_df.where("text IS NOT NULL")
    assert sampled_df.columns == docs_df.columns
    assert sorted(sampled_df.collect(), key=str) == sorted(
        non_null_df.collect() * 2, key=str
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}])
def test_handles_input_without_words(spark, tmp_path, texts):
    mix_df = source_mix(spark, write_documents(tmp_path, texts))
    assert sorted(row[:5] for row in mix_df.collect()) == [
        (doc_id, 0, 0, 0.0, 0) for doc_id in texts
    ]
