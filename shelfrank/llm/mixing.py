"""Mix sources to target weights using whole copies plus Pareto order sampling for the remainder.

A source with a repeat factor of 2.4 contributes two guaranteed copies of every document. The remaining
0.4 is a fixed-size sample with per-document inclusion probabilities. Documents are ranked by the odds of
a uniform draw divided by their inclusion odds, and the lowest ranks are selected (Rosén, "On sampling
with probability proportional to size", 1997).

There may be as many sources as documents, and source sizes may be heavily skewed, so no step collects
the sources to the driver or sorts a whole source in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfrank.functions import exprs
from shelfrank.functions.draws import DEFAULT_SEED, uniform
from shelfrank.operators.joins import Dimension
from shelfrank.operators.numbering import number_rows, with_exclusive_prefix_sum
from shelfrank.session import checkpoint

WORD_COUNT_EXPR = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"

# By default, a full document is somewhat more likely to be sampled than a fragment.
DEFAULT_IMPORTANCE = "ln(1 + size)"

# Null-safe join key for `source`. Null is treated as a regular source and sorts last.
_SOURCE_KEY = "named_struct('is_null', source IS NULL, 'name', source) AS source_key"


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` (its word count, or 0 for null text)."""
    return docs.selectExpr("doc_id", "source", f"{WORD_COUNT_EXPR} AS size")


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, in code point order with null last."""
    sources = number_rows(sizes.selectExpr(_SOURCE_KEY).distinct(), ["source_key"]).rows
    weights = ", ".join(f"{float(weight)}D" for weight in pattern)
    return sources.selectExpr(
        "source_key.name AS source",
        f"array({weights})[position % {len(pattern)}] AS weight",
    )


@dataclass(frozen=True)
class MixturePlan:
    """Per-source sampling plan: target size, whole-copy count and Pareto rank cutoff for an extra copy.

    Every row counts as a document, even if its id is null. Rows with the same id, source and size get
    the same rank and number of copies. Documents with no words are never sampled.
    """

    sources: Dimension
    importance: str
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        *,
        share: float = 1.0,
        max_repeats: float = 3,
        importance: str = DEFAULT_IMPORTANCE,
        seed: int = DEFAULT_SEED,
    ) -> MixturePlan:
        """Build a plan from `document_sizes` output, which is read several times and should be persisted.

        The budget, `share` of the total word count, is split according to `weights` (`source`, `weight`);
        sources without a positive weight get nothing. Each target is capped at `max_repeats` times the
        source size, and the excess is redistributed. Within a source, inclusion probabilities follow
        `importance`, a non-negative SQL expression over `doc_id`, `source` and `size`. The sample size
        is fixed in words: the cutoff is the rank that comes closest to the target, so the error is at
        most half a document.
        """
        docs = sizes.selectExpr(
            "doc_id", "size", _SOURCE_KEY, _decimal_importance(importance)
        )
        totals = docs.groupBy("source_key").agg(
            *exprs(
                "sum(size) AS source_size",
                "try_divide(double(sum(size * importance)), sum(size)) AS mean_importance",
                "double(max(importance)) AS max_importance",
            )
        )
        source_weights = (
            weights.selectExpr(_SOURCE_KEY, "weight")
            .groupBy("source_key")
            .sum("weight")
        )
        weighted = totals.join(source_weights, "source_key", "left")
        weighted = weighted.selectExpr(
            *totals.columns, "greatest(double(`sum(weight)`), 0D) AS weight"
        )
        sources = Dimension.build(
            _with_targets(checkpoint(weighted), share, max_repeats)
        )

        candidates = sources.attach(
            docs.filter("size > 0"), "source_key", "inner"
        ).filter("fraction > 0")
        ranked = candidates.selectExpr(
            "source_key", "size", "fraction * source_size AS quota", _pareto_rank(seed)
        )
        cutoffs = _compute_rank_cutoffs(ranked)
        return cls(
            Dimension.build(sources.rows.join(cutoffs, "source_key", "left")),
            importance,
            seed,
        )

    def allocate(self, sizes: DataFrame) -> DataFrame:
        """Add `source_size`, the source's `target`, and `copies` to the output of `document_sizes`."""
        with_copies = self._with_copies(sizes.select("doc_id", "source", "size"))
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Emit the planned number of copies of each row of `docs`, preserving all columns."""
        with_copies = self._with_copies(
            docs.selectExpr(
                "doc_id", "source", f"{WORD_COUNT_EXPR} AS size", "struct(*) AS row"
            )
        )
        return with_copies.selectExpr("inline(array_repeat(row, int(copies)))")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        keyed = df.selectExpr("*", _SOURCE_KEY, _decimal_importance(self.importance))
        ranked = self.sources.attach(keyed, "source_key").selectExpr(
            "*", _pareto_rank(self.seed)
        )
        copies = "coalesce(whole_copies, 0L) + if(rank <= last_rank, 1, 0)"
        return ranked.selectExpr("*", f"if(size > 0, {copies}, 0L) AS copies")


def _decimal_importance(expression: str) -> str:
    """Cast the importance expression to decimal so that sums are independent of row order."""
    return f"CAST(greatest({expression}, 0) AS decimal(16, 6)) AS importance"


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add per-source targets by water-filling.

    The number of words per unit weight increases until uncapped sources absorb the remaining budget.
    """
    cap = f"{float(max_repeats)}D * source_size"
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = f"weight > 0 AND {cap} <= {words_per_weight!r}D * weight"
        n_capped, remaining_budget, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"{float(share)}D * sum(source_size) - sum(if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
    repeats = "coalesce(try_divide(target, source_size), 0D)"
    return sources.selectExpr(
        "*", f"least({cap}, {words_per_weight!r}D * weight) AS target"
    ).selectExpr(
        "*",
        f"floor({repeats}) AS whole_copies",
        f"{repeats} - floor({repeats}) AS fraction",
    )


def _pareto_rank(seed: int) -> str:
    """Build the Pareto rank expression: the odds of a uniform draw divided by the inclusion odds.

    Probabilities are proportional to importance, and their word-weighted mean is the source's `fraction`.
    If the largest would exceed 1, all are shrunk towards `fraction` just enough, preserving that mean.
    """
    max_slope = "try_divide(1 - fraction, max_importance - mean_importance)"
    slope = f"least(try_divide(fraction, mean_importance), {max_slope})"
    probability = f"fraction + greatest({slope}, 0D) * (importance - mean_importance)"
    clamped = f"least(greatest({probability}, 1e-12), 1 - 1e-12)"
    draw = uniform(seed, "mix", "doc_id", "size")
    return f"({draw} / (1 - {draw})) / ({clamped} / (1 - {clamped})) AS rank"


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """For each source, find the rank at which the cumulative word count is closest to its `quota`."""
    rank_sizes = checkpoint(
        ranked.groupBy("source_key", "rank", "quota").agg(*exprs("sum(size) AS size"))
    )
    prefix_sums = with_exclusive_prefix_sum(
        rank_sizes, ["source_key", "rank"], "size", "before"
    )
    offsets = Dimension.build(
        prefix_sums.groupBy("source_key").agg(*exprs("min(before) AS source_start"))
    )
    selected = offsets.attach(prefix_sums, "source_key", "inner").filter(
        "before - source_start + size / 2 <= quota"
    )
    return selected.groupBy("source_key").agg(*exprs("max(rank) AS last_rank"))
