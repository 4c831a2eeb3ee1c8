"""Exact classification metrics for labelled rows or for all account-product pairs.

For all pairs, `MarginGrid` counts every pair as a negative, and purchased pairs are then reclassified.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from shelfrank.functions import exprs
from shelfrank.functions.logit import log_loss, sigmoid
from shelfrank.models.logistic.examples import LABEL
from shelfrank.models.logistic.margin_grid import MarginGrid
from shelfrank.models.logistic.prediction import MARGIN
from shelfrank.operators.pairs import PairSpace
from shelfrank.session import checkpoint, run_concurrently


def classification_metrics(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute one row of metrics from `margin` and the label. A probability above `threshold` predicts 1.

    ROC AUC is computed by counting the negatives ranked below each positive, first within each range
    partition of the margins and then across partitions, using one summary row per partition.
    """
    is_predicted_positive = _exceeds_threshold(threshold)
    negatives_below = (
        "sum(negatives) OVER (PARTITION BY part ORDER BY margin) - negatives / 2"
    )
    partition_stats = (
        df.groupBy("margin")
        .agg(*exprs(f"sum({LABEL}) AS positives", f"sum(1 - {LABEL}) AS negatives"))
        .repartitionByRange("margin")
        .selectExpr("*", "spark_partition_id() AS part")
        .selectExpr("*", f"positives * ({negatives_below}) AS wins")
        .groupBy("part")
        .agg(
            *exprs(
                "sum(positives) AS positives",
                "sum(negatives) AS negatives",
                f"sum(if({is_predicted_positive}, positives, 0)) AS tp",
                f"sum(if({is_predicted_positive}, negatives, 0)) AS fp",
                f"sum({log_loss('margin', 'positives', 'negatives')}) AS loss",
                "sum(wins) AS within",
            )
        )
    )
    preceding_negatives = "double(sum(negatives) OVER (ORDER BY part) - negatives)"
    return _finalize_metrics(
        partition_stats.selectExpr(
            "*", f"within + positives * {preceding_negatives} AS wins"
        )
    )


def evaluate_all_pairs(scored: PairSpace, threshold: float = 0.5) -> DataFrame:
    """Compute classification metrics over all pairs, treating purchased pairs as positives."""
    grid, positives = run_concurrently(
        scored.users.sparkSession,
        lambda: MarginGrid.of(scored),
        lambda: checkpoint(_positive_margins(scored)),
    )
    label_corrections = positives.selectExpr(
        "count(*) AS positives",
        "-count(*) AS negatives",
        f"count_if({_exceeds_threshold(threshold)}) AS tp",
        f"-count_if({_exceeds_threshold(threshold)}) AS fp",
        f"sum({log_loss('margin', '1', '(-1)')}) AS loss",
        "-pow(count(*), 2) / 2 AS wins",
    )
    return _finalize_metrics(
        _union_partial_sums(
            grid.as_negatives(_log_odds(threshold)),
            grid.wins_of(positives),
            label_corrections,
        )
    )


def threshold_curve(scored: PairSpace, percents: Sequence[int]) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each probability threshold, in percent."""
    percents = sorted({int(percent) for percent in percents})
    thresholds_exceeded = " + ".join(
        f"int({_exceeds_threshold(percent / 100)})" for percent in percents
    )
    points = ", ".join(
        f"""struct({percent} AS threshold_percent,
            coalesce(sum(if(passed > {index}, bought, 0)), 0) AS tp,
            coalesce(sum(if(passed > {index}, pairs, 0)), 0) AS predicted)"""
        for index, percent in enumerate(percents)
    )
    totals = _union_partial_sums(
        MarginGrid.of(scored).pairs_passing(
            [_log_odds(percent / 100) for percent in percents]
        ),
        _positive_margins(scored)
        .groupBy(*exprs(f"{thresholds_exceeded} AS passed"))
        .agg(*exprs("count(*) AS bought")),
    ).selectExpr(
        "coalesce(sum(bought), 0) AS positives",
        "coalesce(sum(pairs), 0) AS pairs",
        f"array({points}) AS points",
    )
    return totals.selectExpr("positives", "pairs", "inline(points)").selectExpr(
        "threshold_percent",
        "tp AS true_positives",
        "predicted - tp AS false_positives",
        "positives - tp AS false_negatives",
        "pairs - predicted - (positives - tp) AS true_negatives",
        "try_divide(tp, predicted) AS precision",
        "try_divide(tp, positives) AS recall",
    )


def calibration(scored: PairSpace, num_bins: int) -> DataFrame:
    """Compare mean predicted probability with the purchase rate in equal-width bins, numbered from 1."""
    bin_expr = f"int(least(floor({sigmoid('margin')} * {int(num_bins)}) + 1, {int(num_bins)})) AS band"
    return (
        _union_partial_sums(
            MarginGrid.of(scored).likelihood_bands(num_bins),
            _positive_margins(scored).selectExpr(bin_expr, "margin"),
        )
        .groupBy("band")
        .agg(
            *exprs(
                "sum(pairs) AS pair_count",
                "count(margin) AS bought_pairs",
                "sum(likelihoods) AS total",
            )
        )
        .filter("pair_count > 0")
        .selectExpr(
            "band",
            "pair_count",
            "bought_pairs",
            "total / pair_count AS mean_likelihood",
            "bought_pairs / pair_count AS purchase_rate",
        )
    )


def _finalize_metrics(partial_sums: DataFrame) -> DataFrame:
    totals = partial_sums.selectExpr(
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("positives", "negatives", "tp", "fp")
        ),
        "sum(loss) AS loss",
        "sum(wins) AS wins",
    )
    return totals.selectExpr(
        "positives + negatives AS pair_count",
        "positives AS positive_count",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, positives) AS recall",
        "try_divide(tp + negatives - fp, positives + negatives) AS accuracy",
        "try_divide(2 * tp, tp + fp + positives) AS f1_score",
        "try_divide(loss, positives + negatives) AS log_loss",
        "try_divide(wins, double(positives) * negatives) AS roc_auc",
    )


def _positive_margins(scored: PairSpace) -> DataFrame:
    return scored.bought_pairs().selectExpr(f"{MARGIN} AS margin")


def _union_partial_sums(*partial_sums: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_sums)


def _log_odds(probability: float) -> float:
    if 0 < probability < 1:
        return math.log(probability / (1 - probability))
    return math.inf if probability >= 1 else -math.inf


def _exceeds_threshold(probability: float) -> str:
    return f"margin > double('{_log_odds(probability)!r}')"
