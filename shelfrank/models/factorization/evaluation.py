"""Ranking evaluation and hyperparameter search for matrix factorization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfrank.functions import exprs
from shelfrank.models.factorization import als
from shelfrank.models.factorization.model import Factorization
from shelfrank.models.factorization.objective import Objective
from shelfrank.operators.ranking import average_precision_expr
from shelfrank.sales.interactions import TimeSplit
from shelfrank.session import run_concurrently

# A pair's percentile rank in its user's list, from 0 (first) to 1 (last). Random ranking averages 0.5.
_RELATIVE_RANK = "try_divide(list_position - 1, candidate_count - 1)"


def as_feedback(interactions: DataFrame) -> DataFrame:
    """Convert purchased quantities to the feedback schema used for training."""
    return interactions.selectExpr(
        "user_id", "product_id", "interaction_score AS value"
    )


def rank_purchases(model: Factorization, interactions: DataFrame) -> DataFrame:
    """Rank each user's purchases among all products, using the quantity as the weight."""
    targets = interactions.selectExpr(
        "user_id", "product_id", "interaction_score AS weight"
    )
    return model.list_positions(targets).selectExpr(
        "*", f"{_RELATIVE_RANK} AS relative_rank"
    )


def rank_held_out_purchases(model: Factorization, split: TimeSplit) -> DataFrame:
    """Rank each holdout pair among the products that its user had not bought before the split."""
    positions = model.list_positions(
        split.later.selectExpr("*", "1 AS weight"), split.earlier
    )
    return positions.selectExpr("*", f"coalesce({_RELATIVE_RANK}, 0D) AS relative_rank")


def ranking_metrics(positions: DataFrame, k: int) -> DataFrame:
    """Return one row with the user and pair counts, mean average precision at `k`, and average rank."""
    per_user = positions.groupBy("user_id").agg(
        *exprs(
            "count(*) AS pairs",
            f"sort_array(collect_list(list_position) FILTER (WHERE list_position <= {int(k)})) AS hits",
            "sum(weight * relative_rank) AS weighted_rank",
            "sum(weight) AS weight",
        )
    )
    return per_user.selectExpr(
        "count(*) AS user_count",
        "coalesce(sum(pairs), 0) AS pair_count",
        f"avg({average_precision_expr('hits', 'pairs', k)}) AS mean_average_precision",
        "try_divide(sum(weighted_rank), sum(weight)) AS average_rank",
    )


@dataclass(frozen=True)
class Trial:
    """One hyperparameter configuration, with its fitted model and holdout metrics."""

    objective: Objective
    model: Factorization
    holdout_pairs: int
    average_rank: float | None


def run_trials(
    split: TimeSplit, objectives: Sequence[Objective], iterations: int, seed: int
) -> list[Trial]:
    """Fit and evaluate all objectives concurrently, preparing the training split only once."""
    feedback = as_feedback(split.earlier)
    largest_objective = max(objectives, key=lambda objective: objective.num_factors)
    trainer = als.create_trainer(
        feedback, feedback.select("product_id").distinct(), largest_objective
    )

    def run_trial(objective: Objective) -> Trial:
        initial_factors = als.initialize_factors(trainer.catalogue, objective, seed)
        model = trainer.fit(objective, initial_factors, iterations).stored()
        metrics = rank_held_out_purchases(model, split).selectExpr(
            "count(*)", "avg(relative_rank)"
        )
        return Trial(objective, model, *metrics.first())

    return run_concurrently(
        feedback.sparkSession,
        *(partial(run_trial, objective) for objective in objectives),
    )
