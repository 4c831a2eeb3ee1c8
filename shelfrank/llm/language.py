"""Language identification by word frequencies, backing off to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its longest known character n-grams, and a text gets the mean score of its
words (Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification",
2016). Words are lowercased runs of letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    expand_counts,
    hash_ranges,
    hash_windows,
    find_true_ranges,
)
from shelfrank.llm.corpus import PortableBroadcast
from shelfrank.llm.texts import SPACE, code_points, normalize_texts, slice_batches
from shelfrank.session import checkpoint

UNDETERMINED = "und"

# Feature order 0 denotes whole words; order n denotes character n-grams.
_WORD_FEATURE_ORDER = 0

# Approximate number of count rows that a task buffers before aggregating and flushing them.
_MAX_PENDING_WORDS = 500_000

_MAX_LANGUAGES = 10_000
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Feature hashes and their log frequencies for each feature order, with one column per language."""

    languages: list[str]
    features: list[pd.Index]
    weights: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        longest_ngram: int = 5,
        min_share: float = 2e-6,
        max_weights: int = 2**21,
    ) -> LanguageModel:
        """Fit the model on word and n-gram counts from rows with non-null `text` and `lang`.

        Each language keeps the features whose relative frequency within their order is at least
        `min_share`; all others default to `min_share / 10`. `max_weights` bounds the broadcast size: if
        features times languages would exceed it, the rarest features are pruned and handled by backoff.
        """
        labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
            "lang", "text"
        )
        words = labelled.mapInArrow(_count_words, "lang string, text string, n long")
        words = words.groupBy("lang", "text").agg(F.sum("n").alias("n"))

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _preaggregate_counts(
                _count_features(batch, order)
                for batch in slice_batches(batches)
                for order in range(longest_ngram + 1)
            )

        counts = words.mapInArrow(
            count_features, "lang string, order int, feature long, n long"
        )
        counts = checkpoint(
            counts.groupBy("lang", "order", "feature").agg(F.sum("n").alias("n"))
        )
        totals = checkpoint(
            counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
        )
        n_languages = totals.where(f"order = {_WORD_FEATURE_ORDER}").count()
        if n_languages > _MAX_LANGUAGES:
            raise ValueError(
                f"lang has {n_languages} values, which cannot all be languages"
            )

        shares = counts.join(F.broadcast(totals), ["lang", "order"]).withColumn(
            "share", F.expr("n / total")
        )
        vocab = shares.where(F.col("share") >= min_share).orderBy(
            F.desc("share"), "order", "feature", "lang"
        )
        vocab = vocab.limit(max_weights // max(n_languages, 1)).select(
            "lang", "order", "feature", "share"
        )
        return cls._from_shares(
            vocab.toArrow().to_pandas(), longest_ngram, min_share / 10
        )

    @classmethod
    def _from_shares(
        cls, vocab: pd.DataFrame, longest_ngram: int, unseen_share: float
    ) -> LanguageModel:
        languages = sorted(vocab["lang"].unique())
        features = []
        weights = []
        for order in range(longest_ngram + 1):
            table = vocab[vocab["order"] == order].pivot(
                index="feature", columns="lang", values="share"
            )
            shares = table.reindex(columns=languages).fillna(unseen_share)
            features.append(table.index)
            weights.append(np.log(shares.to_numpy(np.float32), order="C"))
        return cls(languages, features, weights)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `lang_pred` and `score` columns. Only `text` is read.

        The score is the top language's normalized likelihood, computed from the mean word score, times
        the fraction of words that could be scored. It is near 1 for unambiguous text and 0 for an unknown
        script. Ties go to the first language in code point order. The result is `und` with score 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        prediction = self._prediction(docs)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.4, wanted: list[str] | None = None
    ) -> DataFrame:
        """Filter to rows identified as a `wanted` language with a score of at least `min_score`.

        `wanted` defaults to all of the model's languages. Matching rows are returned unchanged.
        """
        prediction = self._prediction(docs)
        is_wanted = prediction["lang_pred"].isin(
            self.languages if wanted is None else wanted
        )
        return docs.where(is_wanted & (prediction["score"] >= min_score))

    def mean_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean log frequency per language, scored word count and total word count."""
        codes, offsets = normalize_texts(texts, str.isalpha)
        codes = np.concatenate([code_points(" "), codes])
        starts, ends = find_true_ranges(codes != SPACE)
        word_ids, hashes = pd.factorize(
            _extract_features(codes, starts, ends, _WORD_FEATURE_ORDER)[1]
        )
        occurrence = np.empty(len(hashes), np.int64)
        occurrence[word_ids] = np.arange(len(word_ids))

        scores = np.zeros((len(hashes), len(self.languages)))
        unscored = np.arange(len(hashes))
        for order in (_WORD_FEATURE_ORDER, *range(len(self.features) - 1, 0, -1)):
            if len(unscored) == 0:
                break
            group_ids, features = _extract_features(
                codes, starts[occurrence[unscored]], ends[occurrence[unscored]], order
            )
            rows = self.features[order].get_indexer(features)
            scores[unscored], n_matched = _group_means(
                group_ids[rows >= 0],
                self.weights[order][rows[rows >= 0]],
                len(unscored),
            )
            unscored = unscored[n_matched == 0]

        n_words = np.diff(np.searchsorted(starts, offsets + 1))
        is_scored = ~np.isin(word_ids, unscored)
        group_ids = np.repeat(np.arange(len(texts)), n_words)[is_scored]
        return (
            *_group_means(group_ids, scores[word_ids[is_scored]], len(texts)),
            n_words,
        )

    def _prediction(self, docs: DataFrame) -> Column:
        broadcast_model = PortableBroadcast(docs.sparkSession, self)

        def predict(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch([texts], ["text"])])
            return pa.concat_arrays(
                [broadcast_model.value._predict(batch["text"]) for batch in batches]
            )

        return F.arrow_udf(predict, _PREDICTION_SCHEMA)("text")

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        lang_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            means, n_scored, n_words = self.mean_scores(texts)
            top_probabilities = 1 / np.exp(
                means - means.max(axis=1, keepdims=True)
            ).sum(axis=1)
            lang_indices = np.where(n_words > 0, means.argmax(axis=1), -1)
            scores = top_probabilities * n_scored / np.maximum(n_words, 1)
        labels = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[lang_indices], pa.string()
        )
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _extract_features(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract features from space-delimited words, returning each feature's word index and hash.

    An n-gram may include the space on either side of its word.
    """
    if order == _WORD_FEATURE_ORDER:
        return np.arange(len(starts)), hash_ranges(
            codes.view(np.uint8), 4 * starts, 4 * ends
        ).view(np.int64)
    padding = int(order > 1)
    word_indices, offsets = expand_counts(
        np.maximum(ends - starts + 2 * padding - order + 1, 0)
    )
    return word_indices, hash_windows(codes, order)[
        starts[word_indices] - padding + offsets
    ].view(np.int64)


def _group_means(
    group_ids: np.ndarray, rows: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean row and row count of each group. Empty groups have a mean of zero."""
    counts = np.bincount(group_ids, minlength=n_groups)
    sums = np.stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T], axis=1
    )
    return sums / np.maximum(counts, 1)[:, None], counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count(batch: pa.RecordBatch, lang: pa.Scalar) -> pa.Table:
        codes, _ = normalize_texts(
            batch["text"].filter(pc.equal(batch["lang"], lang)), str.isalpha
        )
        words = (
            pc.split_pattern(codes.tobytes().decode("utf-32-le"), " ")
            .values[:-1]
            .value_counts()
        )
        return pa.table(
            {
                "lang": pa.repeat(lang, len(words)),
                "text": words.field(0),
                "n": words.field(1),
            }
        )

    return _preaggregate_counts(
        count(batch, lang)
        for batch in slice_batches(batches, 2**20)
        for lang in batch["lang"].unique()
    )


def _count_features(words: pa.RecordBatch, order: int) -> pa.Table:
    codes = code_points(" ".join(["", *words["text"].to_pylist(), ""]))
    word_indices, features = _extract_features(
        codes, *find_true_ranges(codes != SPACE), order
    )
    columns = [
        words["lang"].take(word_indices),
        np.full(len(word_indices), order, np.int32),
        features,
        words["n"].take(word_indices),
    ]
    return _sum_counts([pa.table(columns, ["lang", "order", "feature", "n"])])


def _preaggregate_counts(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a stream of counts in bounded memory."""
    pending: list[pa.Table] = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending)) >= _MAX_PENDING_WORDS:
            yield from _sum_counts(pending).to_batches()
            pending = []
    if pending:
        yield from _sum_counts(pending).to_batches()


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    """Sum the last column, `n`, grouped by all other columns."""
    names = tables[0].column_names
    groups = pa.concat_tables(tables).group_by(names[:-1], use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns(names)
