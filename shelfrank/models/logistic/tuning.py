"""Hyperparameter tuning for the purchase model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from shelfrank.models.logistic.evaluation import classification_metrics
from shelfrank.models.logistic.examples import LABEL
from shelfrank.models.logistic.model import LogisticModel
from shelfrank.models.logistic.training import SolverConfig, Trainer
from shelfrank.session import run_concurrently


@dataclass(frozen=True)
class Trial:
    """A solver configuration, its fitted model, and its training and evaluation metrics."""

    solver: SolverConfig
    model: LogisticModel
    training: Row
    eval_rows: int
    roc_auc: float


def run_trials(
    split_df: DataFrame, features: Sequence[str], solvers: Sequence[SolverConfig]
) -> list[Trial]:
    """Fit all configurations concurrently on one prepared input. Return [] if the eval set lacks a class."""
    train_df = split_df.filter("NOT is_eval")
    eval_df = split_df.filter("is_eval")
    if eval_df.select(LABEL).distinct().count() < 2:
        return []
    trainer = Trainer.prepare(train_df, features)

    def run_trial(solver: SolverConfig) -> Trial:
        model, mean_positive_score, mean_negative_score = trainer.fit_and_score(solver)
        train_size = trainer.positives + trainer.negatives
        train_metrics = Row(
            size=train_size,
            mean_bought=mean_positive_score,
            mean_unbought=mean_negative_score,
        )
        eval_metrics = classification_metrics(model.with_margins(eval_df)).first()
        return Trial(
            solver, model, train_metrics, eval_metrics.pair_count, eval_metrics.roc_auc
        )

    return run_concurrently(
        split_df.sparkSession, *(partial(run_trial, solver) for solver in solvers)
    )


def summarize_trials(
    spark: SparkSession, trials: Sequence[Trial], best_trial: Trial | None
) -> DataFrame:
    """Return one row of hyperparameters and metrics per trial, flagging the best one."""
    rows = [
        (
            trial.solver.balanced,
            float(trial.solver.l2_reg),
            trial.training.size,
            trial.eval_rows,
            trial.roc_auc,
            trial.training.mean_bought,
            trial.training.mean_unbought,
            trial is best_trial,
        )
        for trial in trials
    ]
    schema = """balanced boolean, l2_reg double, training_rows bigint, eval_rows bigint, roc_auc double,
        mean_bought double, mean_unbought double, is_best boolean"""
    return spark.createDataFrame(rows, schema)
