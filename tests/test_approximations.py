"""Test approximate aggregates and nearest-neighbour search against exact results."""

from __future__ import annotations

import re

import numpy as np
import pytest

from shelfrank.plans import best_sellers, factorization, purchases
from tests import shops
from tests.plain import run_query, assert_same_rows, to_pandas, to_pair_set


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the size limits so a few thousand vectors use an index with many cells, some of them split."""
    monkeypatch.setattr("shelfrank.operators.neighbours.CELL_POINTS", 40)
    monkeypatch.setattr("shelfrank.operators.tiles.BLOCK_POINTS", 64)
    monkeypatch.setattr("shelfrank.operators.tiles.SHARD_QUERIES", 512)


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Generate loosely clustered vectors, of which a third are identical and one is the zero vector."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, 20))
    vectors = (
        np.round(
            64
            * (centroids[rng.integers(12, size=count)] + rng.normal(size=(count, 20)))
        )
        / 64
    )
    vectors[::3], vectors[1] = vectors[0], 0.0
    return vectors


def make_factor_rows(id_column: str, vectors: np.ndarray) -> list[dict]:
    return [
        {id_column: f"{index:05d}", "factors": list(vector)}
        for index, vector in enumerate(vectors)
    ]


def test_approx_buyer_counts_are_within_five_percent(spark, medium_shop):
    exact = run_query(
        medium_shop, "SELECT product_id, count(*) AS buyers FROM bought GROUP BY ALL"
    )
    joined = exact.merge(
        to_pandas(best_sellers.approx_product_buyers(spark, medium_shop)), how="outer"
    )
    assert (abs(joined.approx_buyers - joined.buyers) <= 0.05 * joined.buyers).all()


def test_approx_quantiles_are_within_rank_error_bound(spark, medium_shop, empty_shop):
    interactions = run_query(medium_shop, "FROM bought")
    measures = {
        "interaction_score": interactions.interaction_score,
        "products_per_user": interactions.user_id.value_counts(),
        "users_per_product": interactions.product_id.value_counts(),
    }
    estimates = purchases.approx_interaction_quantiles(spark, medium_shop).collect()
    assert len(estimates) == 15
    for measure, percentile, value, count in estimates:
        ranks = 1 + np.flatnonzero(np.sort(measures[measure]) == value)
        assert count == len(measures[measure])
        assert abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1
    assert purchases.approx_interaction_quantiles(spark, empty_shop).isEmpty()


def test_approx_similar_users_has_high_recall(spark, tmp_path, small_cells):
    vectors = make_clustered_vectors(3_000, seed=1)
    shop = shops.write_shop(
        tmp_path, mf_user_factors=make_factor_rows("user_id", vectors)
    )
    result = to_pandas(factorization.approx_similar_users(spark, shop)).sort_values(
        ["user_id", "rank"]
    )
    users = result.user_id.astype(int)
    neighbours = result.similar_user_id.astype(int)
    assert list(result["rank"]) == [1, 2, 3, 4, 5] * 2_999 and 1 not in {
        *users,
        *neighbours,
    }
    assert not result.duplicated(["user_id", "similar_user_id"]).any()

    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(3_000)
    np.testing.assert_allclose(
        result.similarity, similarities[users, neighbours], atol=1e-9
    )
    recall = (result.similarity >= np.sort(similarities)[users, -5] - 1e-9).mean()
    assert 0.85 < recall < 1


def test_approx_recommend_returns_full_lists_with_high_recall(
    spark, tmp_path, small_cells
):
    users = make_clustered_vectors(600, seed=2)
    products = make_clustered_vectors(1_500, seed=3)
    is_purchased = np.random.default_rng(4).random((600, 1_500)) < 0.01
    is_purchased[4, 7:], is_purchased[5, 3:], is_purchased[7] = True, True, True
    shop = shops.write_shop(
        tmp_path,
        mf_user_factors=make_factor_rows("user_id", users),
        mf_product_factors=make_factor_rows("product_id", products),
        **shops.make_sales_tables(
            (f"{user:05d}", f"{product:05d}", 1)
            for user, product in np.argwhere(is_purchased)
        ),
    )
    result = to_pandas(factorization.approx_mf_recommend(spark, shop))
    user_ids = result.user_id.astype(int)
    product_ids = result.product_id.astype(int)
    assert list(np.bincount(user_ids)) == list(
        np.minimum(5, (~is_purchased).sum(axis=1))
    )
    assert len(to_pair_set(result)) == len(result)

    scores = np.where(is_purchased, -np.inf, users @ products.T)
    assert (result.score == scores[user_ids, product_ids]).all()
    assert (result.score >= np.sort(scores)[user_ids, -5]).mean() > 0.92


@pytest.mark.parametrize("size", ["medium_shop", "large_shop"])
def test_approx_search_has_high_recall_on_provided_datasets(spark, request, size):
    shop = request.getfixturevalue(size)
    recommendations = to_pandas(factorization.approx_mf_recommend(spark, shop))
    expected = run_query(
        shop,
        "SELECT user_id, min(score) AS fifth, count(*) AS length FROM mf_ranked WHERE rank <= 5 GROUP BY ALL",
    )
    assert len(recommendations) == expected.length.sum()
    assert 0.92 < recommendations.merge(expected).eval("score >= fifth").mean() < 1

    users = run_query(
        shop, "FROM mf_user_factors WHERE list_dot_product(factors, factors) > 0"
    )
    unit_vectors = np.stack(users.factors) / np.linalg.norm(
        np.stack(users.factors), axis=1, keepdims=True
    )
    users["fifth"] = np.partition(unit_vectors @ unit_vectors.T, -6)[:, -6]
    neighbours = to_pandas(factorization.approx_similar_users(spark, shop)).merge(users)
    assert (
        len(neighbours) == 5 * len(users)
        and 0.9 < neighbours.eval("similarity >= fifth - 1e-9").mean() < 1
    )


def test_merge_partition_count_scales_with_candidate_count(
    spark, tmp_path, plans, monkeypatch
):
    shop = shops.write_shop(
        tmp_path,
        mf_user_factors=make_factor_rows(
            "user_id", make_clustered_vectors(600, seed=1)
        ),
    )
    baseline = factorization.approx_similar_users(spark, shop).toArrow()
    monkeypatch.setattr(
        "shelfrank.operators.tiles._MOST_CANDIDATES_PER_TASK", 25_000, raising=False
    )
    plans.clear()
    assert_same_rows(factorization.approx_similar_users(spark, shop), baseline)
    merge_plan = [plan for plan in plans if "FlatMapCoGroups" in plan][-1].partition(
        "FlatMapCoGroups"
    )[0]
    assert int(re.search(r"hashpartitioning\(user_id#\d+, (\d+)\)", merge_plan)[1]) > 10
