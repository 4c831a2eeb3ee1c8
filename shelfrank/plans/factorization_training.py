"""Jobs that train, refresh and tune the matrix factorization model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.draws import DEFAULT_SEED
from shelfrank.models import lists
from shelfrank.models.factorization import als, evaluation
from shelfrank.models.factorization.evaluation import as_feedback
from shelfrank.models.factorization.model import (
    Factorization,
    load_factors,
    load_objective,
)
from shelfrank.models.factorization.objective import L2_REG, NUM_FACTORS, Objective
from shelfrank.plans import DEFAULT_TOP_K, steps
from shelfrank.sales.interactions import (
    IDS_NOT_NULL,
    TimeSplit,
    build_interaction_table,
    load_or_build_interactions,
    get_latest_ratings,
)
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse

# Purchases at or after this timestamp are held out for out-of-sample evaluation.
HOLDOUT_START = datetime(2025, 10, 1, tzinfo=timezone.utc)


def mf_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    num_factors: int = NUM_FACTORS,
    l2_reg: float = L2_REG,
    iterations: int = als.ITERATIONS,
    seed: int = DEFAULT_SEED,
    name: str = "mf",
) -> DataFrame:
    """Fit, save and return factors, using purchase quantities as implicit feedback."""
    shop = Shop(spark, data_dir)
    feedback = checkpoint(as_feedback(load_or_build_interactions(shop)))
    model = als.fit(feedback, Objective(num_factors, l2_reg), iterations, seed)
    return model.save(Warehouse(spark, output_dir).model(name)).to_rows()


def mf_train_explicit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    num_factors: int = NUM_FACTORS,
    l2_reg: float = L2_REG,
    iterations: int = als.ITERATIONS,
    seed: int = DEFAULT_SEED,
    name: str = "mf_explicit",
) -> DataFrame:
    """Fit and save a model on explicit star ratings, and return actual and predicted ratings."""
    warehouse = Warehouse(spark, output_dir)
    ratings = checkpoint(
        get_latest_ratings(Shop(spark, data_dir).table("product_ratings"))
    )
    feedback = ratings.withColumnRenamed("stars", "value")
    model = als.fit_ratings(feedback, num_factors, l2_reg, iterations, seed)
    scored = model.save(warehouse.model(name)).score(ratings)
    rmse = scored.selectExpr(
        "sqrt(avg(pow(stars - score, 2))) AS root_mean_squared_error"
    )
    steps.save_and_log_metrics(warehouse, name, rmse, model.training)
    return scored.selectExpr(
        "user_id", "product_id", "stars", "score AS predicted_stars"
    )


def mf_fold_in_users(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Compute factors for buyers missing from the saved model, without retraining it."""
    shop = Shop(spark, data_dir)
    factorization = Factorization.from_shop(shop, model)
    new_user_interactions = load_or_build_interactions(shop).join(
        factorization.users, "user_id", "left_anti"
    )
    return als.fold_in(
        as_feedback(new_user_interactions),
        factorization.products,
        factorization.objective,
    )


def mf_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = 3,
    model: str | None = None,
    name: str = "mf",
) -> DataFrame:
    """Retrain the model on current purchases, warm-starting from the saved product factors."""
    shop = Shop(spark, data_dir)
    feedback = as_feedback(load_or_build_interactions(shop))
    initial_factors = load_factors(shop, "product", model)
    objective = load_objective(shop, model)
    refreshed_model = als.warm_start(feedback, initial_factors, objective, iterations)
    return refreshed_model.save(Warehouse(spark, output_dir).model(name)).to_rows()


def mf_holdout_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: datetime = HOLDOUT_START,
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
    iterations: int = als.ITERATIONS,
) -> DataFrame:
    """Train on purchases before `holdout_start`, and return the ranks of the held-out purchases."""
    shop = Shop(spark, data_dir)
    split = TimeSplit.at(holdout_start, shop.lines, shop.invoices)
    model = als.fit(
        as_feedback(split.earlier), iterations=iterations, seed=seed
    ).stored()
    positions = checkpoint(evaluation.rank_held_out_purchases(model, split))
    steps.save_and_log_metrics(
        Warehouse(spark, output_dir),
        "mf_holdout",
        evaluation.ranking_metrics(positions, k),
        model.training,
    )
    return positions.selectExpr(
        "user_id", "product_id", "candidate_count", "list_position"
    )


def mf_tune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    num_factors: Sequence[int] = (10, 20, 40),
    l2_regs: Sequence[float] = (0.02, 0.2),
    holdout_start: datetime = HOLDOUT_START,
    seed: int = DEFAULT_SEED,
    iterations: int = als.ITERATIONS,
    name: str = "mf_tuned",
) -> DataFrame:
    """Grid-search factor count and L2 penalty on a time split, save the best model, and return the trials."""
    shop = Shop(spark, data_dir)
    split = TimeSplit.at(holdout_start, shop.lines, shop.invoices)
    objectives = [
        Objective(factor_count, l2_reg)
        for factor_count in num_factors
        for l2_reg in l2_regs
    ]
    trials = evaluation.run_trials(split, objectives, iterations, seed)
    best_trial = min(
        trials,
        key=lambda trial: (
            math.inf if trial.average_rank is None else trial.average_rank
        ),
    )
    best_trial.model.save(Warehouse(spark, output_dir).model(name))

    training_pair_count = split.earlier.count()
    results = {
        "trial": pa.array(range(1, len(trials) + 1), pa.int32()),
        "num_factors": pa.array(
            [trial.objective.num_factors for trial in trials], pa.int32()
        ),
        "l2_reg": pa.array([trial.objective.l2_reg for trial in trials], pa.float64()),
        "training_pairs": [training_pair_count] * len(trials),
        "holdout_pairs": [trial.holdout_pairs for trial in trials],
        "average_rank": pa.array(
            [trial.average_rank for trial in trials], pa.float64()
        ),
        "is_best": [trial is best_trial for trial in trials],
    }
    return spark.createDataFrame(pa.table(results))


def mf_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
    iterations: int = als.ITERATIONS,
) -> DataFrame:
    """Train and evaluate a model from invoices, and return enriched recommendations for each buyer."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    interactions = warehouse.table("interactions").replace(
        build_interaction_table(shop.lines, shop.invoices)
    )
    valid_interactions = interactions.filter(IDS_NOT_NULL)
    model = als.fit(
        as_feedback(valid_interactions), iterations=iterations, seed=seed
    ).save(warehouse.model("mf"))

    def evaluate() -> None:
        positions = evaluation.rank_purchases(model, valid_interactions)
        steps.save_and_log_metrics(
            warehouse, "mf", evaluation.ranking_metrics(positions, k), model.training
        )

    def recommend() -> DataFrame:
        saved_lists = steps.store_factorization_lists(
            warehouse, model.recommend(valid_interactions, k)
        )
        return lists.enrich_entries(
            steps.explode_lists(saved_lists), shop.accounts, shop.lines
        )

    return run_concurrently(spark, recommend, evaluate)[0]
