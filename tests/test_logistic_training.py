"""Tests for logistic regression convergence and the outputs saved by the training jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfrank.functions.draws import DEFAULT_SEED
from shelfrank.models.logistic import training
from shelfrank.models.logistic.training import SingleClassError, SolverConfig
from shelfrank.plans import logistic_training as jobs
from shelfrank.plans.steps import split_training_rows
from shelfrank.sales.attributes import ATTRIBUTE_FEATURES, FEATURES, SIGN_UP_FEATURES
from shelfrank.sources.warehouse import Warehouse
from tests import shops
from tests.plain import run_query, to_pandas, to_pair_set

PAIR_FEATURES_SQL = f"""
    SELECT user_id, product_id, is_bought,
           {", ".join(f"{source} AS {feature}" for feature, source in ATTRIBUTE_FEATURES.items())}
    FROM pairs JOIN account_rows USING (user_id) LEFT JOIN habits USING (user_id)
    JOIN product_rows USING (product_id)"""


def weights_by_feature(df: pd.DataFrame) -> dict[str, dict]:
    non_null = df.dropna(subset="feature_value")
    return {
        name: dict(zip(group.feature_value, group.weight))
        for name, group in non_null.groupby("feature")
    }


def weigh(weights: dict[str, dict], df: pd.DataFrame) -> pd.DataFrame:
    features = [feature for feature in FEATURES if feature in weights]
    return pd.DataFrame(
        {feature: df[feature].map(weights[feature]).fillna(0.0) for feature in features}
    )


def likelihoods(weights: dict[str, dict], df: pd.DataFrame) -> pd.Series:
    return 1 / (
        1 + np.exp(-weights["intercept"]["all"] - weigh(weights, df).sum(axis=1))
    )


def max_gradient_by_feature(
    weights: dict[str, dict], df: pd.DataFrame, labels: pd.Series, l2_reg: float
) -> dict:
    """Return the largest absolute partial derivative of the class-balanced loss for each feature."""
    errors = (likelihoods(weights, df) - labels) / (
        2 * labels.map(labels.value_counts())
    )
    gradients = {"intercept": abs(errors.sum())}
    for feature in weights.keys() - gradients.keys():
        errors_by_value = errors.groupby(df[feature]).sum()
        assert set(errors_by_value.index) == set(weights[feature])
        gradients[feature] = abs(
            errors_by_value + l2_reg * pd.Series(weights[feature])
        ).max()
    return gradients


def load_saved_weights(spark, output_dir, name: str) -> dict[str, dict]:
    return weights_by_feature(
        to_pandas(Warehouse(spark, output_dir).model(name).read())
    )


@pytest.fixture(scope="module")
def labelled(spark, odd_shop):
    return jobs.build_training_data(spark, odd_shop, fraction=0.7)


def test_joint_fit_minimizes_loss(labelled):
    model = training.fit(labelled, FEATURES, SolverConfig(l2_reg=0.05, tolerance=1e-9))
    examples = to_pandas(labelled)
    weights = weights_by_feature(to_pandas(model.to_rows()))
    assert (
        max(
            max_gradient_by_feature(
                weights, examples, examples.target_interaction, 0.05
            ).values()
        )
        < 1e-8
    )
    assert model.mean_weights == pytest.approx(
        weigh(weights, examples).mean().to_dict()
    )


def test_default_solver_converges_to_same_weights_regardless_of_partitioning(
    spark, medium_shop, monkeypatch
):
    training_df = jobs.build_training_data(spark, medium_shop, limit=10_000)
    model = training.fit(training_df, FEATURES)
    examples = to_pandas(training_df)
    weights = to_pandas(model.to_rows())
    gradients = max_gradient_by_feature(
        weights_by_feature(weights),
        examples,
        examples.target_interaction,
        model.settings["l2_reg"],
    )
    assert (
        gradients.keys() == {"intercept", *FEATURES} and max(gradients.values()) < 1e-6
    )
    assert model.settings["converged"] and model.settings["iterations"] < 25

    monkeypatch.setattr(training, "_MOST_ROWS_PER_TASK", 3_000)
    monkeypatch.setattr(training, "_ROWS_PER_BLOCK", 500)
    trainer = training.Trainer.prepare(training_df.repartition(5), FEATURES)
    assert trainer.tasks > 4 and "user_id" not in trainer.design.cells.get_level_values(
        0
    )
    merged = weights.merge(
        to_pandas(trainer.fit(SolverConfig()).to_rows()),
        on=["feature", "feature_value"],
        how="outer",
    )
    np.testing.assert_allclose(merged.weight_x, merged.weight_y, atol=1e-6)


def test_reports_non_convergence_at_iteration_limit(spark, odd_shop, tmp_path, caplog):
    jobs.logistic_train(spark, odd_shop, tmp_path, iterations=2, name="hasty")
    metrics = Warehouse(spark, tmp_path).table("metrics/hasty").read().first()
    assert (metrics.iterations, metrics.converged) == (
        2,
        False,
    ) and "not converged" in caplog.text
    with pytest.raises(ArithmeticError):
        jobs.logistic_fit_all_pairs(spark, odd_shop, iterations=2)


def test_tuning_saves_best_of_four_trials_under_given_name(
    spark, medium_shop, tmp_path
):
    trials = to_pandas(jobs.logistic_tune(spark, medium_shop, tmp_path, name="best"))
    num_positives = len(run_query(medium_shop, "FROM bought"))
    num_negatives = len(run_query(medium_shop, "FROM pairs WHERE NOT is_bought")) // 10
    assert set(trials.eval_rows) == {num_positives // 4 + num_negatives // 4}
    assert set(trials.training_rows + trials.eval_rows) == {
        num_positives + num_negatives
    }
    positive_rate = np.where(
        trials.balanced,
        0.5,
        (num_positives - num_positives // 4) / trials.training_rows,
    )
    np.testing.assert_allclose(
        positive_rate * trials.mean_bought + (1 - positive_rate) * trials.mean_unbought,
        positive_rate,
        atol=1e-4,
    )

    (best,), warehouse = trials[trials.is_best].itertuples(), Warehouse(spark, tmp_path)
    assert len(trials) == 4 and best.roc_auc == trials.roc_auc.max() > 0.7
    assert warehouse.table("metrics/best").read().first().roc_auc == pytest.approx(
        best.roc_auc
    )
    settings = warehouse.model("best").settings()
    assert (settings["balanced"], settings["l2_reg"]) == (best.balanced, best.l2_reg)


def test_rejects_single_class_training_data(spark, tmp_path):
    sales = shops.make_sales_tables([("u", "p", 1)])
    shop = shops.write_shop(tmp_path / "shop", accounts=[{"account_id": "u"}], **sales)
    with pytest.raises(SingleClassError):
        jobs.logistic_train(spark, shop, tmp_path)
    assert not Warehouse(spark, tmp_path).model("logistic").exists()
    assert jobs.logistic_fit_all_pairs(spark, shop).isEmpty()


@pytest.mark.parametrize("is_large", [False, True])
def test_all_pairs_fit_minimizes_loss(spark, odd_shop, lower_limits, is_large):
    if is_large:
        lower_limits()
    odds = to_pandas(jobs.logistic_fit_all_pairs(spark, odd_shop))
    feature_by_source = {
        source: feature for feature, source in ATTRIBUTE_FEATURES.items()
    }
    odds = odds.assign(
        feature=odds.feature.replace(feature_by_source), weight=np.log(odds.odds_ratio)
    )
    pairs = run_query(odd_shop, PAIR_FEATURES_SQL)
    weights = weights_by_feature(odds)
    assert weights.keys() == {"intercept", *ATTRIBUTE_FEATURES}
    assert (
        max(
            max_gradient_by_feature(
                weights, pairs, pairs.is_bought.astype(int), 0.01
            ).values()
        )
        < 1e-12
    )


def test_balanced_fit_separates_classes_on_holdout_set(spark, medium_shop, tmp_path):
    scored = to_pandas(jobs.logistic_train(spark, medium_shop, tmp_path))
    assert to_pair_set(scored[scored.target_interaction == 1]) == to_pair_set(
        run_query(medium_shop, "FROM bought")
    )
    assert (
        scored.target_interaction.mean() == 0.5
        and abs(scored.is_eval.mean() - 0.2) < 0.015
    )

    holdout_scores = (
        scored[scored.is_eval].set_index("target_interaction").predicted_likelihood
    )
    positive_scores = holdout_scores[1].values
    negative_scores = holdout_scores[0].values
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    metrics = Warehouse(spark, tmp_path).table("metrics/logistic").read().first()
    assert auc > 0.75 and metrics.roc_auc == pytest.approx(auc)
    assert metrics.recall == pytest.approx((positive_scores > 0.5).mean())


def test_predictions_match_saved_model_and_correlate_with_demand(
    spark, medium_shop, tmp_path
):
    predictions = to_pandas(jobs.logistic_end_to_end(spark, medium_shop, tmp_path))
    pairs = run_query(medium_shop, PAIR_FEATURES_SQL)
    weights = load_saved_weights(spark, tmp_path, "logistic")
    candidates = pairs[~pairs.is_bought].merge(predictions, how="outer", validate="1:1")
    assert len(candidates) == len(predictions) == (~pairs.is_bought).sum()
    np.testing.assert_allclose(
        candidates.predicted_likelihood, likelihoods(weights, candidates)
    )

    per_product = pairs.assign(likelihood=likelihoods(weights, pairs)).groupby(
        "product_id"
    )
    assert (
        per_product.likelihood.mean().rank().corr(per_product.is_bought.sum().rank())
        > 0.5
    )


def test_explanations_use_training_set_as_baseline(spark, odd_shop, tmp_path):
    explanations = to_pandas(
        jobs.explanations_end_to_end(spark, odd_shop, tmp_path, count=30)
    )
    warehouse = Warehouse(spark, tmp_path)
    weights = load_saved_weights(spark, tmp_path, "logistic")
    pairs = run_query(odd_shop, f"{PAIR_FEATURES_SQL} WHERE NOT is_bought")
    pairs["is_unlikely"] = likelihoods(weights, pairs) <= 0.5
    selected = (
        pairs.sort_values(["user_id", "is_unlikely", "product_id"])
        .head(30)
        .merge(explanations)
    )
    assert len(selected) == len(explanations) == 30

    split_df = split_training_rows(
        warehouse.table("training_data").read(), DEFAULT_SEED
    )
    attributions = (
        weigh(weights, selected)
        - weigh(weights, to_pandas(split_df.where("NOT is_eval"))).mean()
    )
    np.testing.assert_allclose(
        selected.baseline + attributions.sum(axis=1), selected.margin, atol=1e-9
    )
    for actual, (_, expected) in zip(selected.attributions, attributions.iterrows()):
        top_attributions = (
            expected.sort_index()
            .sort_values(key=abs, ascending=False, kind="stable")
            .head(10)
        )
        assert [entry["feature"] for entry in actual] == list(top_attributions.index)
        np.testing.assert_allclose(
            [entry["attribution"] for entry in actual], top_attributions, atol=1e-9
        )
    output_tables = (
        "popular_products",
        "metrics/logistic",
        "logistic_predictions",
        "logistic_explanations",
    )
    assert all(warehouse.table(name).exists() for name in output_tables)


def test_cold_start_recommends_popular_products_from_sign_up_features(
    spark, medium_shop, tmp_path
):
    recommendations = to_pandas(
        jobs.cold_start_feature_model(spark, medium_shop, tmp_path)
    )
    pairs = run_query(medium_shop, PAIR_FEATURES_SQL)
    weights = load_saved_weights(spark, tmp_path, "sign_up")
    assert weights.keys() == {"intercept", *SIGN_UP_FEATURES}

    cold_pairs = pairs[~pairs.groupby("user_id").is_bought.transform("any")]
    cold_pairs = cold_pairs.assign(
        unlikeliness=-likelihoods(weights, cold_pairs)
    ).sort_values(["unlikeliness", "product_id"])
    assert to_pair_set(recommendations) == to_pair_set(
        cold_pairs.groupby("user_id").head(5)
    )
    buyer_counts = pairs.groupby("product_id").is_bought.sum()
    assert buyer_counts[recommendations.product_id].mean() > 2 * buyer_counts.median()


def test_fit_handles_repeated_null_and_varying_users_across_batches(spark, monkeypatch):
    monkeypatch.setattr(training, "_ROWS_PER_BLOCK", 70)
    session = spark.newSession()
    features = ["user_id", "product_id", "user_occupation"]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    training_df = session.range(9_000).selectExpr(
        "CASE WHEN id < 8000 THEN 'hot' WHEN id < 8800 THEN string(id % 41) END AS user_id",
        "string(id % 5) AS product_id",
        "string(id % 2) AS user_occupation",
        "bigint(pmod(hash(id), 7) <= id % 5) AS target_interaction",
    )
    solver_config = SolverConfig(l2_reg=0.05, tolerance=1e-9)
    model, *means = training.Trainer.prepare(training_df, features).fit_and_score(
        solver_config
    )
    examples = to_pandas(training_df)
    weights = weights_by_feature(to_pandas(model.to_rows()))
    assert (
        max(
            max_gradient_by_feature(
                weights, examples, examples.target_interaction, 0.05
            ).values()
        )
        < 1e-8
    )
    mean_by_class = (
        likelihoods(weights, examples).groupby(examples.target_interaction).mean()
    )
    assert means == pytest.approx([mean_by_class[1], mean_by_class[0]], abs=1e-10)


def test_training_blocks_use_under_ten_bytes_per_row(spark):
    feature_exprs = (
        f"string(id {'%' if name.startswith('product') else 'div'} 40) AS {name}"
        for name in FEATURES
    )
    df = spark.range(8_000).selectExpr(
        *feature_exprs, "bigint(id % 3 = 0) AS target_interaction"
    )
    blocks = training.Trainer.prepare(df, FEATURES).blocks.toArrow()
    assert blocks.nbytes < 10 * 8_000
