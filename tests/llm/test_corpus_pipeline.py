"""Test that each pipeline stage applies its filter and that clean documents pass through."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfrank.llm.corpus import stored
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    table,
    with_clashing_columns,
    write_documents,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = generate_text("benchmark", 30)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_removes_only_expected_rows(spark, data_dir):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang, "ab"[doc_id % 2])
        for doc_id, lang in enumerate(["xa", "xb", "xc"] * 20)
    ]
    clean_rows += [
        (None, generate_text("no id", 80), None, None),
        (70, generate_text("long", 3_000), None, "b"),
    ]
    bad_rows_by_stage = {
        "language_id": [
            (100, None, "xa", "a"),
            (101, "", None, None),
            (102, "1 2", "xa", "a"),
            (103, "中文", None, "a"),
        ],
        "near_duplicates": [
            clean_rows[0],
            (111, *clean_rows[1][1:]),
            (112, replace_random_words(clean_rows[2][1], 0, 1), "xc", "a"),
        ],
        "decontamination": [
            (120, f"{generate_text('host', 60)} {BENCHMARK_ITEM}", "xa", "a")
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    docs_df = with_clashing_columns(
        table(spark, rows, DOCUMENTS_SCHEMA),
        "score lang_pred component_id row size copies start",
    )
    columns = docs_df.columns
    remaining = Counter(rows)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs_df, remaining = stored(
            stage(spark, docs_df, str(data_dir))
        ), remaining - Counter(bad_rows_by_stage[name])
        assert (
            docs_df.columns == columns
            and Counter(row[:4] for row in docs_df.collect()) == remaining
        )

    mixed_df = stored(corpus_pipeline.mix_sources(spark, docs_df, str(data_dir)))
    copy_counts = Counter(row[:4] for row in mixed_df.collect())
    assert (
        mixed_df.columns == columns
        and copy_counts.keys() < set(clean_rows)
        and copy_counts[clean_rows[60]] == 3
    )
    words_per_source = Counter()
    for (_, text, _, source), count in copy_counts.items():
        words_per_source[source] += count * len(text.split())
    assert abs(words_per_source["a"] - (7_880 - 240) * 5 / 7) <= 40

    output_rows = (
        corpus_pipeline.write_token_files(spark, mixed_df, str(data_dir))
        .orderBy("start")
        .collect()
    )
    assert Counter(row.doc_id for row in output_rows) == {
        row[0]: count for row, count in copy_counts.items()
    }
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in zip(output_rows, output_rows[1:])
    )


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs_df = table(
        spark,
        [(1, "word", None, None), (2, "123", None, None), (3, None, "xa", None)],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "unused")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_runs_on_sample_data(spark, small_shop):
    output_rows = corpus_pipeline.run(spark, small_shop).collect()
    assert (
        100 < len(output_rows) < 300
        and max(Counter(row.doc_id for row in output_rows).values()) <= 3
    )


def test_handles_empty_input(spark, data_dir):
    assert corpus_pipeline.run(spark, write_documents(data_dir, {})).isEmpty()
