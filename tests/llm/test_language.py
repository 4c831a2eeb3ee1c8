"""Test language identification against a reference implementation and on held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfrank.llm.language import LanguageModel
from shelfrank.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    table,
    with_clashing_columns,
    write_documents,
)
from tests.plain import to_pandas

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 40, lang), lang) for lang in SYLLABLES for seed in range(6)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xa"), ("unlabelled words", None), ("123", "digits")]
    return LanguageModel.fit(
        table(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA),
        longest_ngram=3,
        min_share=1e-5,
    )


def extract_alphabetic_words(text):
    return [
        "".join(chars).lower()
        for is_word, chars in groupby(text, str.isalpha)
        if is_word
    ]


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def defined_scores(text):
    counts = {(lang, order): Counter() for lang in SYLLABLES for order in range(4)}
    for example, lang in TRAINING_ROWS:
        for order in range(4):
            counts[lang, order].update(
                feature
                for word in extract_alphabetic_words(example)
                for feature in features(word, order)
            )

    def compute_log_probs(feature, order):
        return [
            math.log(counts[lang, order][feature] / counts[lang, order].total() or 1e-6)
            for lang in SYLLABLES
        ]

    scores = []
    for word in extract_alphabetic_words(text):
        for order in (0, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, order)
                if any(counts[lang, order][feature] for lang in SYLLABLES)
            ]:
                scores.append(
                    np.mean(
                        [
                            compute_log_probs(feature, order)
                            for feature in known_features
                        ],
                        axis=0,
                    )
                )
                break
    return np.mean(scores, axis=0)


def test_scores_back_off_from_words_to_shorter_ngrams(model):
    texts = [
        "Ta, KO!",
        "takomirusennoshi",
        "qtaq",
        "qüq 中文",
        generate_text("new", 30, "xb") + generate_text("new", 9, "xc"),
    ]
    assert model.languages == list(SYLLABLES)
    np.testing.assert_allclose(
        model.mean_scores(pa.array(texts))[0],
        list(map(defined_scores, texts)),
        rtol=1e-5,
    )


def test_held_out_accuracy_on_sample_data(spark, medium_shop):
    predictions_pdf = to_pandas(document_languages(spark, medium_shop)).merge(
        pd.read_parquet(f"{medium_shop}/documents.parquet")
    )
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions_pdf.doc_id
    ]
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.98
    assert (
        predictions_pdf.score.between(0, 1).all()
        and predictions_pdf.score.median() > 0.95
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 20) for doc_id in range(30)}
    labels = [
        "secret" if zlib.crc32(b"%d" % doc_id) % 5 == 0 else "xa" for doc_id in texts
    ]
    predictions_df = document_languages(
        spark, write_documents(tmp_path, texts, lang=labels)
    )
    assert "secret" in labels and {
        row.lang_pred for row in predictions_df.collect()
    } == {"xa"}


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text("long", 150_000, "xc")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, "中文"),
        (21, "schung"),
        (21, "schung"),
    ]
    docs_df = with_clashing_columns(table(spark, rows), "score lang_pred")
    predictions = {
        row.text: (row.lang_pred, round(row.score, 1))
        for row in model.identify(docs_df).collect()
    }
    assert {text for text, (lang, _) in predictions.items() if lang == "und"} == {
        text for text in EDGE_CASE_TEXTS if not any(map(str.isalpha, text or ""))
    }
    assert [predictions[text] for text in (None, long_text, "中文")] == [
        ("und", 0),
        ("xc", 1),
        ("xa", 0),
    ]

    filtered_rows = model.keep_identified(
        docs_df, wanted=["xb", "xc"], min_score=0.9
    ).collect()
    assert Counter((row.doc_id, row.score) for row in filtered_rows) == {
        (None, "extra"): 1,
        (21, "extra"): 2,
    }


def test_model_size_respects_max_weights(spark):
    small_model = LanguageModel.fit(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_weights=300
    )
    assert 0 < sum(weights.size for weights in small_model.weights) <= 300


def test_handles_empty_inputs(spark, model):
    assert model.identify(table(spark, [])).isEmpty()
    untrained_model = LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
    assert untrained_model.identify(table(spark, [(1, "words")])).collect() == [
        (1, "words", "und", 0.0)
    ]
