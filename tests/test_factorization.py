"""Test ALS training against dense least squares, and trained models against held-out purchases."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfrank.functions.matrices import to_lists
from shelfrank.models.factorization import als
from shelfrank.models.factorization.model import SCORE, Factorization
from shelfrank.models.factorization.objective import Objective
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.operators.sampling import mark_evaluation_rows
from shelfrank.plans import factorization, purchases
from shelfrank.plans import factorization_training as jobs
from shelfrank.sales.interactions import get_latest_ratings
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse
from tests import shops
from tests.plain import run_query, to_pandas, to_pair_set

TRAINING_PAIRS_SQL = "SELECT DISTINCT user_id, product_id FROM purchases WHERE date_created < '2025-10-01'"
HOLDOUT_PAIRS_SQL = "SELECT DISTINCT user_id, product_id FROM purchases WHERE date_created >= '2025-10-01'"


def to_factor_matrix(pdf: pd.DataFrame, id_column: str) -> pd.DataFrame:
    return pd.DataFrame(list(pdf.factors), index=pdf[id_column]).sort_index()


def get_factor_matrices(model_df) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = to_pandas(model_df)
    return to_factor_matrix(pdf[pdf.side == "user"], "id"), to_factor_matrix(
        pdf[pdf.side == "product"], "id"
    )


def build_interaction_matrix(shop: str, condition: str = "true") -> pd.DataFrame:
    interactions = run_query(shop, f"FROM bought WHERE {condition}")
    return interactions.pivot(
        index="user_id", columns="product_id", values="interaction_score"
    ).fillna(0)


def dense_solve(interactions: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
    """Solve the dense weighted least-squares problem for each row's factor vector."""
    solutions = []
    for row in interactions:
        sqrt_confidence = np.sqrt(1 + 40 * row)
        design = np.vstack(
            [fixed_factors * sqrt_confidence[:, None], np.sqrt(0.02) * np.eye(20)]
        )
        solutions.append(
            np.linalg.lstsq(
                design, np.append(sqrt_confidence * (row > 0), np.zeros(20))
            )[0]
        )
    return np.array(solutions)


@pytest.fixture(params=["small catalogue", "large catalogue"])
def session(request, spark, lower_limits, monkeypatch):
    """Return a session for each training strategy, with batches so small that one ID's feedback spans several."""
    monkeypatch.setattr("shelfrank.models.factorization.als._PAIRS_PER_STEP", 10)
    monkeypatch.setattr("shelfrank.models.factorization.als._LEAST_PAIRS_PER_SYSTEM", 1)
    if request.param == "large catalogue":
        lower_limits()
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return session


def test_fold_in_matches_dense_least_squares(session, odd_shop):
    products = to_factor_matrix(
        run_query(odd_shop, "FROM mf_product_factors"), "product_id"
    )
    interactions = build_interaction_matrix(
        odd_shop, "user_id NOT IN (SELECT user_id FROM mf_user_factors)"
    )
    interactions = interactions.reindex(columns=products.index, fill_value=0).loc[
        lambda pdf: pdf.any(axis=1)
    ]
    users = to_factor_matrix(
        to_pandas(jobs.mf_fold_in_users(session, odd_shop)), "user_id"
    )
    assert list(users.index) == list(interactions.index) != []
    np.testing.assert_allclose(
        users, dense_solve(interactions.values, products.values), atol=1e-8
    )


def test_warm_start_matches_dense_als(session, tmp_path):
    # Start from random factors: linearly dependent ones amplify rounding errors until solvers disagree.
    rng = np.random.default_rng(1)
    initial_factors = [
        {"product_id": name, "factors": list(rng.normal(size=20))}
        for name in shops.PRODUCTS[4:]
    ]
    shop = shops.write_shop(
        tmp_path,
        **{**shops.make_edge_case_tables(), "mf_product_factors": initial_factors},
    )
    interactions = build_interaction_matrix(
        shop, "product_id IN (SELECT product_id FROM mf_product_factors)"
    )
    expected_products = (
        to_factor_matrix(pd.DataFrame(initial_factors), "product_id")
        .loc[interactions.columns]
        .values
    )
    for _ in range(3):
        expected_users = dense_solve(interactions.values, expected_products)
        expected_products = dense_solve(interactions.values.T, expected_users)

    users, products = get_factor_matrices(jobs.mf_warm_start(session, shop))
    assert (list(users.index), list(products.index)) == (
        list(interactions.index),
        list(interactions.columns),
    )
    np.testing.assert_allclose(users, expected_users, atol=1e-7)
    np.testing.assert_allclose(products, expected_products, atol=1e-7)


def test_trained_model_outperforms_popularity_baseline(spark, medium_shop):
    interactions = build_interaction_matrix(medium_shop)
    users, products = get_factor_matrices(jobs.mf_train(spark, medium_shop))
    assert (list(users.index), list(products.index)) == (
        list(interactions.index),
        list(interactions.columns),
    )

    def compute_mean_rank(scores):
        return np.argsort(np.argsort(-scores, kind="stable"))[
            interactions.values > 0
        ].mean()

    popularity_scores = np.broadcast_to(
        (interactions.values > 0).sum(axis=0), interactions.shape
    )
    assert (
        compute_mean_rank(users.values @ products.values.T)
        < compute_mean_rank(popularity_scores) / 2
    )


def test_explicit_training_fits_latest_valid_ratings(spark, odd_shop, tmp_path):
    latest_ratings = run_query(
        odd_shop,
        """SELECT account_id AS user_id, item_id AS product_id,
                  first(stars ORDER BY rated_at DESC NULLS LAST, rating_id DESC) AS stars
           FROM product_ratings WHERE stars BETWEEN 1 AND 5 GROUP BY ALL""",
    ).dropna()
    predictions = to_pandas(jobs.mf_train_explicit(spark, odd_shop, tmp_path))
    assert (
        len(predictions)
        == len(latest_ratings)
        == len(predictions.merge(latest_ratings))
    )

    rmse = np.sqrt(np.mean((predictions.stars - predictions.predicted_stars) ** 2))
    assert rmse < predictions.stars.std(ddof=0) / 2
    assert Warehouse(spark, tmp_path).table("metrics/mf_explicit").read().first()[
        0
    ] == pytest.approx(rmse)


def test_holdout_rating_predictions_outperform_mean_baseline(spark, large_shop):
    ratings_df = get_latest_ratings(Shop(spark, large_shop).table("product_ratings"))
    split_df = mark_evaluation_rows(
        ratings_df.withColumnRenamed("stars", "value"), PAIR_KEYS, 0.1, seed=1
    )
    model = als.fit_ratings(
        split_df.where("NOT is_eval"), 20, 0.02, als.ITERATIONS, seed=1
    ).stored()
    holdout = to_pandas(model.score(split_df.where("is_eval")))
    assert np.sqrt(np.mean((holdout.value - holdout.score) ** 2)) < holdout.value.std(
        ddof=0
    )
    for factors in get_factor_matrices(model.to_rows()):
        assert factors.shape[1] == np.linalg.matrix_rank(factors - factors.mean()) == 20


def test_holdout_purchases_rank_well_above_chance(spark, medium_shop, tmp_path):
    result = to_pandas(jobs.mf_holdout_evaluate(spark, medium_shop, tmp_path))
    train = run_query(medium_shop, TRAINING_PAIRS_SQL)
    holdout = run_query(medium_shop, HOLDOUT_PAIRS_SQL)
    holdout = holdout[
        holdout.user_id.isin(train.user_id) & holdout.product_id.isin(train.product_id)
    ]
    assert to_pair_set(result) == to_pair_set(holdout) - to_pair_set(train)

    candidate_counts = train.product_id.nunique() - result.user_id.map(
        train.user_id.value_counts()
    )
    assert (result.candidate_count == candidate_counts).all()
    assert not result.duplicated(["user_id", "list_position"]).any()
    average_rank = ((result.list_position - 1) / (candidate_counts - 1)).mean()
    metrics = Warehouse(spark, tmp_path).table("metrics/mf_holdout").read().first()
    assert average_rank < 0.3 and metrics.average_rank == pytest.approx(average_rank)


def test_tuning_saves_model_with_lowest_average_rank(
    spark, odd_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfrank.operators.tiles.BLOCK_POINTS", 4)
    trials = to_pandas(jobs.mf_tune(spark, odd_shop, tmp_path, num_factors=(2, 6)))
    assert list(zip(trials.trial, trials.num_factors, trials.l2_reg)) == [
        (1, 2, 0.02),
        (2, 2, 0.2),
        (3, 6, 0.02),
        (4, 6, 0.2),
    ]
    (best_trial,) = trials[trials.is_best].itertuples()
    assert best_trial.average_rank == trials.average_rank.min()

    users, products = get_factor_matrices(
        Warehouse(spark, tmp_path).model("mf_tuned").read()
    )
    scores = users @ products.T
    train_pairs = to_pair_set(run_query(odd_shop, TRAINING_PAIRS_SQL))
    holdout_pairs = to_pair_set(run_query(odd_shop, HOLDOUT_PAIRS_SQL)) - train_pairs
    ranks = []
    for user, product in holdout_pairs:
        if user in users.index and product in products.index:
            candidate_scores = scores.loc[
                user, [p for p in products.index if (user, p) not in train_pairs]
            ]
            ranked_products = list(
                candidate_scores.sort_values(ascending=False, kind="stable").index
            )
            ranks.append(
                ranked_products.index(product) / max(len(ranked_products) - 1, 1)
            )
    assert (best_trial.training_pairs, best_trial.holdout_pairs) == (
        len(train_pairs),
        len(ranks),
    )
    assert best_trial.average_rank == pytest.approx(np.mean(ranks))


def test_end_to_end_recommends_top_products_from_saved_model(spark, odd_shop, tmp_path):
    recommendations = to_pandas(
        jobs.mf_end_to_end(spark, odd_shop, tmp_path)
    ).sort_values(["user_id", "rank"])
    warehouse = Warehouse(spark, tmp_path)
    interactions = build_interaction_matrix(odd_shop)
    users, products = get_factor_matrices(
        Factorization.load(warehouse.model("mf")).to_rows()
    )
    scores = users @ products.T
    for user in interactions.index:
        user_recs = recommendations[recommendations.user_id == user]
        assert list(user_recs["rank"]) == list(range(1, len(user_recs) + 1))
        candidate_scores = scores.loc[user, interactions.loc[user] == 0]
        np.testing.assert_allclose(
            user_recs[SCORE], candidate_scores.nlargest(5), atol=1e-9
        )
        np.testing.assert_allclose(
            user_recs[SCORE], scores.loc[user, user_recs.product_id], atol=1e-9
        )

    product_details = run_query(odd_shop, "FROM product_rows")
    assert len(recommendations.merge(product_details)) == len(recommendations)
    expected_tables = ("interactions", "metrics/mf", "mf_recommendations")
    assert all(warehouse.table(name).exists() for name in expected_tables)


def test_training_handles_empty_and_single_sale_datasets(spark, empty_shop, tmp_path):
    assert jobs.mf_end_to_end(spark, empty_shop).isEmpty()
    single_sale_shop = shops.write_shop(
        tmp_path, **shops.make_sales_tables([("u", "p", 10**12)])
    )
    assert np.isfinite(
        np.concatenate(to_pandas(jobs.mf_train(spark, single_sale_shop)).factors)
    ).all()
    trials = jobs.mf_tune(spark, single_sale_shop, num_factors=(2,)).collect()
    assert [(trial.average_rank, trial.is_best) for trial in trials] == [
        (None, True),
        (None, False),
    ]


def test_downstream_jobs_load_named_model_with_custom_factor_count(
    spark, odd_shop, tmp_path
):
    jobs.mf_tune(
        spark, odd_shop, tmp_path, num_factors=(10,), l2_regs=(0.5,), iterations=2
    )
    inputs = f"{tmp_path},{odd_shop}"
    model = Factorization.load(Warehouse(spark, tmp_path).model("mf_tuned"))
    users, products = get_factor_matrices(model.to_rows())
    assert (model.objective.l2_reg, model.training["iterations"]) == (0.5, 2)

    for user, user_recs in factorization.mf_recommend(
        spark, inputs, model="mf_tuned"
    ).collect():
        assert user_recs[0][SCORE] == pytest.approx(
            users.loc[user] @ products.loc[user_recs[0].product_id]
        )
    assert (
        get_factor_matrices(jobs.mf_warm_start(spark, inputs, model="mf_tuned"))[
            0
        ].shape[1]
        == 10
    )

    new_users = to_factor_matrix(
        to_pandas(jobs.mf_fold_in_users(spark, inputs, model="mf_tuned")), "user_id"
    )
    interactions = build_interaction_matrix(odd_shop).loc[
        new_users.index, products.index
    ]
    weighted_residuals = (1 + 40 * interactions) * (
        new_users @ products.T - (interactions > 0)
    )
    assert len(new_users) > 0
    np.testing.assert_allclose(
        weighted_residuals @ products + 0.5 * new_users, 0, atol=1e-6
    )
    with pytest.raises(FileNotFoundError, match="no model has been saved as missing"):
        factorization.mf_recommend(spark, inputs, model="missing")


def test_downstream_jobs_reuse_stored_interactions_and_recommendations(
    spark, odd_shop, tmp_path
):
    purchases.build_interactions(spark, odd_shop, tmp_path)
    # The only input is the warehouse, which contains neither line items nor invoices.
    jobs.mf_train(spark, str(tmp_path), tmp_path, iterations=1, name="own")
    recommendations_df = factorization.mf_recommend(
        spark, str(tmp_path), tmp_path, k=2, model="own"
    )
    enriched_df = factorization.mf_enrich_recommendations(
        spark, f"{tmp_path},{odd_shop}"
    )
    assert not recommendations_df.isEmpty()
    assert dict(
        enriched_df.select("user_id", "enriched_recommendations.product_id").collect()
    ) == dict(
        recommendations_df.select("user_id", "top_recommendations.product_id").collect()
    )


def test_training_strategies_converge_at_same_iteration(spark, odd_shop, lower_limits):
    feedback_df = (
        purchases.build_interactions(spark, odd_shop).dropna().toDF(*PAIR_KEYS, "value")
    )
    baseline = als.fit(feedback_df, Objective(2, 5.0), iterations=30)
    lower_limits()
    assert (
        als.fit(feedback_df, Objective(2, 5.0), iterations=30).training
        == baseline.training
    )
    assert baseline.training["converged"] and baseline.training["iterations"] < 30


@pytest.mark.parametrize("basket_size", [1, 30])
def test_solver_peak_memory_is_bounded_for_full_batch(basket_size):
    products = np.random.default_rng(0).normal(size=(100, 40))
    product_indices = (np.arange(10_000)[:, None] + np.arange(basket_size)) % 100
    batch = pa.record_batch(
        {
            "slots": to_lists(product_indices),
            "values": to_lists(np.ones(product_indices.shape)),
        }
    )
    tracemalloc.start()
    try:
        users = np.concatenate(
            [
                factors
                for _, factors in als._solve_baskets(batch, products, Objective(40))
            ]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 * 2**20
    np.testing.assert_allclose(users, np.tile(users[:100], (100, 1)), atol=1e-12)
