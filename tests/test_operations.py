"""Tests comparing the nightly refresh and model release jobs with dense reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shelfrank.plans.factorization import similar_products
from shelfrank.plans.operations import nightly_refresh, release_model
from shelfrank.sources.warehouse import Warehouse
from tests.plain import run_query, assert_same_rows, to_pandas, to_pair_set
from tests.test_factorization import (
    TRAINING_PAIRS_SQL,
    HOLDOUT_PAIRS_SQL,
    get_factor_matrices,
    dense_solve,
    build_interaction_matrix,
    to_factor_matrix,
)

FIRST_RUN_FILTER = (
    "coalesce(greatest(line_loaded, invoice_loaded) < '2025-12-01', true)"
)


def expected_ranks(
    users: pd.DataFrame, products: pd.DataFrame, purchased_pairs: set, k: int | None = 5
) -> dict:
    """Map (user, product) to its rank for each user's top `k` unpurchased products."""
    ranks = {}
    for user, scores in (users @ products.T).round(9).iterrows():
        ranked_products = scores.sort_values(ascending=False, kind="stable").index
        candidates = [
            product
            for product in ranked_products
            if (user, product) not in purchased_pairs
        ]
        ranks.update(
            {(user, product): rank for rank, product in enumerate(candidates[:k], 1)}
        )
    return ranks


def expected_changes(shop: str) -> set:
    users, products = (
        to_factor_matrix(run_query(shop, f"FROM mf_{entity}_factors"), f"{entity}_id")
        for entity in ("user", "product")
    )
    base_query = "SELECT DISTINCT user_id, product_id FROM purchases WHERE"
    old_ranks = expected_ranks(
        users,
        products,
        to_pair_set(run_query(shop, f"{base_query} {FIRST_RUN_FILTER}")),
    )
    new_pairs = run_query(shop, f"{base_query} NOT {FIRST_RUN_FILTER}")
    changed = build_interaction_matrix(shop).loc[
        new_pairs.user_id[new_pairs.product_id.isin(products.index)].unique()
    ]
    updated_factors = dense_solve(
        changed.reindex(columns=products.index, fill_value=0).values, products.values
    )
    users = pd.DataFrame(updated_factors, changed.index).combine_first(users)
    new_ranks = expected_ranks(
        users, products, to_pair_set(run_query(shop, "FROM bought"))
    )
    return {
        (*pair, old_ranks.get(pair), new_ranks.get(pair))
        for pair in old_ranks | new_ranks
        if old_ranks.get(pair) != new_ranks.get(pair)
    }


def test_refresh_publishes_changes_exactly_once_despite_interruptions(
    spark, odd_shop, tmp_path, stop_before_commit
):
    initial_changes = nightly_refresh(spark, odd_shop, tmp_path, last_run=1).collect()
    expected = expected_changes(odd_shop)
    assert {row.old_rank for row in initial_changes} == {None} and expected
    for table in ("models/mf_nightly", "nightly/mf_recommendations"):
        stop_before_commit(table, version=2)
        with pytest.raises(InterruptedError):
            nightly_refresh(spark, odd_shop, tmp_path)
    for _ in range(2):
        assert set(nightly_refresh(spark, odd_shop, tmp_path).collect()) == expected
    interactions_df = Warehouse(spark, tmp_path).table("nightly/interactions").read()
    assert set(interactions_df.collect()) == set(
        run_query(odd_shop, "FROM bought").itertuples(index=False, name=None)
    )


def test_refresh_with_default_arguments_returns_expected_changes(spark, small_shop):
    assert set(nightly_refresh(spark, small_shop).collect()) == expected_changes(
        small_shop
    )


def test_better_candidate_model_is_released_and_served(spark, medium_shop, tmp_path):
    result = to_pandas(release_model(spark, medium_shop, tmp_path))
    warehouse = Warehouse(spark, tmp_path)
    models = {
        name: get_factor_matrices(warehouse.model(name).read())
        for name in ("current", "candidate")
    }
    train_pairs, holdout_pairs = (
        to_pair_set(run_query(medium_shop, query))
        for query in (TRAINING_PAIRS_SQL, HOLDOUT_PAIRS_SQL)
    )
    shared_users, shared_products = (
        a.index.intersection(b.index) for a, b in zip(*models.values())
    )
    for name, (users, products) in models.items():
        model_rows = result[result.model_name == name]
        actual_ranks = dict(
            zip(zip(model_rows.user_id, model_rows.product_id), model_rows["rank"])
        )
        assert actual_ranks == expected_ranks(
            users, products, train_pairs | holdout_pairs
        )
        ranks = pd.Series(
            expected_ranks(
                users.loc[shared_users],
                products.loc[shared_products],
                train_pairs,
                k=None,
            )
        )
        pct_ranks = (ranks - 1) / (ranks.groupby(level=0).transform("size") - 1).clip(
            lower=1
        )
        np.testing.assert_allclose(
            model_rows.average_rank,
            pct_ranks[pct_ranks.index.isin(holdout_pairs)].mean(),
            rtol=1e-6,
        )
        assert set(model_rows.is_released) == {name == "candidate"}
    assert result.average_rank.min() < 0.35

    input_dir = str(tmp_path)
    assert_same_rows(
        similar_products(spark, input_dir),
        similar_products(spark, input_dir, model="candidate"),
    )
    assert_same_rows(
        similar_products(spark, input_dir, model="current"),
        similar_products(spark, medium_shop),
    )


def test_empty_sales_produce_no_changes_and_keep_current_model(spark, empty_shop):
    assert nightly_refresh(spark, empty_shop).isEmpty()
    result_df = release_model(spark, empty_shop).select(
        "model_name", "average_rank", "is_released"
    )
    assert result_df.distinct().collect() == [("current", None, True)]
