"""Test quality signals against reference counts, and the label model on votes with known ground truth."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.quality import RULES, LabelModel, with_signals
from shelfrank.llm.quality_signals import compute_signals
from shelfrank.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_texts,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.plain import to_pandas

TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "A ", "b\n", "\n", "\r", "\t", "é#", "😀|", "\xa0", "a b a b a b "]
)


def expected_base_counts(text):
    words = brute_force.split_words(text)
    lines = [line for line in (text or "").split("\n") if brute_force.split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fit_and_label(docs_df):
    signals_df = with_signals(docs_df)
    return LabelModel.fit(signals_df).judge(signals_df).collect()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_signals_match_reference_counts(texts):
    for text, signals in zip(
        texts, compute_signals(pa.array(texts, pa.string())).to_pylist()
    ):
        words = brute_force.split_words(text)
        assert tuple(signals.values())[:5] == expected_base_counts(text)
        assert signals["n_top_word"] == max(Counter(words).values(), default=0)
        assert signals["n_stutters"] == sum(a == b for a, b in zip(words, words[1:]))


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    is_good = rng.random(200_000) < 0.7
    accuracies = np.array([[0.99, 0.95, 0.9, 0.8, 0.6], [0.6, 0.9, 0.7, 0.85, 0.5]])
    is_correct = rng.random((len(is_good), 5)) < accuracies[1 - is_good]
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.from_tally(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.02)
    assert abs(model.good_share - 0.7) < 0.02


def test_predictions_match_held_out_labels_on_sample_data(spark, medium_shop):
    predictions_pdf = to_pandas(quality_verdicts(spark, medium_shop))
    texts = read_texts(medium_shop)
    assert {row[0]: tuple(row[1:6]) for row in predictions_pdf.values} == {
        doc_id: expected_base_counts(texts[doc_id]) for doc_id in texts
    }
    assert predictions_pdf.base_failed.equals(
        (predictions_pdf.n_words < 10)
        | (5 * predictions_pdf.n_repeat_words > predictions_pdf.n_words)
    )
    assert not predictions_pdf.kept[predictions_pdf.base_failed].any()

    labelled_pdf = predictions_pdf[~predictions_pdf.base_failed].merge(
        pd.read_parquet(f"{medium_shop}/labels.parquet")
    )
    pass_rates = labelled_pdf.groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_rejection_requires_multiple_negative_votes(spark):
    texts = [generate_text(i, 120) for i in range(200)]
    texts += [
        " ".join(f"{word.upper()}#$!!" for word in text.split()) for text in texts[:30]
    ]
    texts += [
        "\nOk.\n".join(text.splitlines() + ["Yes.", "No."]) for text in texts[:10]
    ]
    rows = sorted(fit_and_label(table(spark, enumerate(texts))))
    assert [row.kept for row in rows] == [True] * 200 + [False] * 30 + [True] * 10
    assert any(row.kept and row.objections for row in rows)


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [generate_text(i, 15 + i, ["xa", "xb", "xc"][i % 3]) for i in range(300)]
    assert all(row.kept for row in fit_and_label(table(spark, enumerate(texts))))


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 120_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    predictions = fit_and_label(
        with_clashing_columns(table(spark, rows), "n_words kept p_good votes")
    )
    assert Counter((row.base_failed, row.kept) for row in predictions) == {
        (True, False): 8,
        (False, True): 2,
    }
    assert fit_and_label(table(spark, [])) == []
