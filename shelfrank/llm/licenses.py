"""License detection using an exact set-similarity join between text blocks and templates.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A token is a word
bigram. Blocks are twice as long as the longest template and overlap by half, so each notice is fully
contained in one block regardless of line wrapping. A block matches a template if it contains a given
fraction of the template's tokens.

Tokens are ordered by corpus frequency, and candidate pairs are pruned by the prefix, length and
positional filters before verification (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection", 2008). Everything runs in built-in Spark functions. Only the templates, which are
defined in code, are broadcast.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.llm.corpus import stored
from shelfrank.llm.license_templates import PHRASES, TEMPLATES, Template

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseScan:
    """License scan results for a corpus.

    Every row is scanned independently, even if its id is null or duplicated. Null text is treated as
    empty, and columns other than `doc_id` and `text` are ignored.
    """

    rows: DataFrame
    matches: DataFrame

    @classmethod
    def run(
        cls,
        docs: DataFrame,
        templates: Sequence[Template] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        threshold: float = 0.8,
    ) -> LicenseScan:
        """Find all exact phrase matches and all blocks with template containment of at least `threshold`."""
        token_lists = [_word_bigrams(template.text) for template in templates]
        if not (token_lists and all(token_lists) and phrases and 0 < threshold <= 1):
            raise ValueError(
                "a scan needs phrases, templates of two or more words, and a threshold in (0, 1]"
            )
        vocabulary = sorted({token for tokens in token_lists for token in tokens})
        rows = stored(_scan_texts(docs, vocabulary, phrases))

        hits = rows.selectExpr("row_id", "doc_id", "inline(hits)")
        token_counts = dict(hits.groupBy("token").count().collect())
        tokens_by_frequency = sorted(
            vocabulary, key=lambda token: token_counts.get(token, 0)
        )
        ranks = {token: rank for rank, token in enumerate(tokens_by_frequency)}
        token_sets = [
            sorted({ranks[token] for token in tokens}) for tokens in token_lists
        ]
        min_overlaps = [
            math.ceil(threshold * len(tokens) - 1e-9) for tokens in token_sets
        ]

        blocks = _build_blocks(hits, ranks, stride=max(map(len, token_lists)))
        index = _build_prefix_index(
            docs.sparkSession, templates, token_sets, min_overlaps
        )
        return cls(rows, _match_templates(blocks, index, min(min_overlaps)))

    def blocks(self) -> DataFrame:
        """Return each block match's `doc_id`, `first_word`, `template` index, `label` and `containment`."""
        return self.matches.select(
            "doc_id", "first_word", "template", "label", "containment"
        )

    def documents(self) -> DataFrame:
        """Summarize each input row: word count, exact phrase positions and labels, and all license labels.

        Within each license family, only the row's highest-containment matches contribute labels. `score`
        is 1 if an exact phrase matches, otherwise the highest containment, or 0 if nothing matches.
        """
        by_label = self.matches.groupBy("row_id", "family", "label").agg(
            *exprs("max(containment) AS share")
        )
        by_row = by_label.groupBy("row_id").agg(
            *exprs("collect_list(struct(family, label, share)) AS found")
        )
        has_better_match = "exists(found, other -> other.family = one.family AND other.share > one.share)"
        best_labels = (
            f"coalesce(filter(found, one -> NOT {has_better_match}).label, array())"
        )
        return (
            self.rows.drop("hits")
            .join(by_row, "row_id", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                "bigint(size(places)) AS n_base",
                "bigint(array_min(places.word)) AS first_word",
                "bigint(array_max(places.word)) AS last_word",
                "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
                f"array_join(array_sort(array_union(places.label, {best_labels})), ',') AS labels",
                "if(size(places) > 0, 1D, coalesce(array_max(found.share), 0D)) AS score",
            )
        )


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _word_bigrams(text: str) -> list[str]:
    return [" ".join(pair) for pair in pairwise(_split_words(text))]


def _sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _sql_literal_list(texts: Iterable[str]) -> str:
    return ", ".join(map(_sql_literal, texts))


def _scan_texts(
    docs: DataFrame, vocabulary: Sequence[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract phrase matches and token `hits` in a single pass over the texts.

    Only template tokens are kept, since no other token can contribute to an overlap.
    """
    lowercased = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    first_words = sorted({_split_words(text)[0] for text in [*vocabulary, *phrases]})
    start_positions = f"transform(words, (word, place) -> if(word IN ({_sql_literal_list(first_words)}), place, NULL))"
    token = "concat(words[place], ' ', get(words, place + 1))"
    tokens = f"transform(starts, place -> struct(place AS word, {token} AS token))"

    def build_phrase_match_expr(phrase: str, label: str) -> str:
        conditions = (
            f"get(words, place + {offset}) = {_sql_literal(word)}"
            for offset, word in enumerate(_split_words(phrase))
        )
        positions = f"filter(starts, place -> {' AND '.join(conditions)})"
        return f"transform({positions}, place -> struct(place AS word, {_sql_literal(label)} AS label))"

    return (
        docs.selectExpr(
            "doc_id",
            f"regexp_extract_all({lowercased}, r'{_WORD_PATTERN}', 0) AS words",
        )
        .selectExpr("*", f"array_compact({start_positions}) AS starts")
        .selectExpr(
            "monotonically_increasing_id() AS row_id",
            "doc_id",
            "bigint(size(words)) AS n_words",
            f"concat({', '.join(build_phrase_match_expr(*entry) for entry in phrases.items())}) AS places",
            f"filter({tokens}, hit -> hit.token IN ({_sql_literal_list(vocabulary)})) AS hits",
        )
    )


def _build_blocks(hits: DataFrame, ranks: Mapping[str, int], stride: int) -> DataFrame:
    """Group hits into overlapping blocks, with `tokens` stored as frequency ranks, rarest first.

    Each hit belongs to two blocks, except hits in the first stride, which belong only to the first.
    """
    rank = f"map_from_arrays(array({_sql_literal_list(ranks)}), sequence(0, {len(ranks) - 1}))[token]"
    block_ids = f"sequence(greatest(word div {stride} - 1, 0), word div {stride})"
    block_hits = hits.selectExpr(
        "row_id", "doc_id", f"{rank} AS rank", f"explode({block_ids}) AS block"
    )
    blocks = block_hits.groupBy("row_id", "doc_id", "block").agg(
        *exprs("array_sort(collect_set(rank)) AS tokens")
    )
    return blocks.selectExpr(
        "row_id", "doc_id", f"block * {stride} AS first_word", "tokens"
    )


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[Template],
    token_sets: Sequence[list[int]],
    min_overlaps: Sequence[int],
) -> DataFrame:
    """Build an inverted index with one row per template prefix token.

    The prefix holds every token that could be the rarest one shared with a matching block.
    """
    rows = ", ".join(
        f"({template_id}, {_sql_literal_list([template.label, template.family])}, {min_overlap}, "
        f"array({', '.join(map(str, tokens))}))"
        for template_id, (template, tokens, min_overlap) in enumerate(
            zip(templates, token_sets, min_overlaps)
        )
    )
    table = spark.sql(
        f"SELECT * FROM VALUES {rows} AS templates(template, label, family, needed, wanted)"
    )
    return table.selectExpr(
        "*", "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS rank"
    )


def _match_templates(
    blocks: DataFrame, index: DataFrame, min_overlap: int
) -> DataFrame:
    prefixes = blocks.filter(f"size(tokens) >= {min_overlap}").selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap - 1})) AS (place, rank)",
    )
    length_filter = "size(tokens) >= needed"
    positional_filter = "size(tokens) - place >= needed"
    candidates = prefixes.join(F.broadcast(index), "rank").filter(
        f"{length_filter} AND {positional_filter}"
    )
    # The join emits a pair once per shared prefix token; deduplicate by keeping the lowest-ranked one.
    overlaps = candidates.selectExpr("*", "array_intersect(tokens, wanted) AS shared")
    return overlaps.filter(
        "array_min(shared) = rank AND size(shared) >= needed"
    ).selectExpr(
        *("row_id", "doc_id", "first_word", "template", "label", "family"),
        "size(shared) / size(wanted) AS containment",
    )
