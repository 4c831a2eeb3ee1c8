"""Tests for the full rebuild job and the recommender comparison."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.models.factorization.model import Factorization
from shelfrank.models.hybrid import FACTORIZATION, LOGISTIC, POPULARITY
from shelfrank.models.logistic import training
from shelfrank.models.logistic.model import LogisticModel
from shelfrank.plain_sql import get_job_sql
from shelfrank.plans.hybrid import hybrid_route
from shelfrank.plans.rebuild import compare_recommenders, rebuild_all_recommenders
from shelfrank.sources.schemas import SchemaMismatchError
from shelfrank.sources.warehouse import Warehouse
from tests import shops
from tests.plain import run_query, assert_same_rows, to_pandas, to_pair_set, run_sql


def with_saved_models(tables, warehouse):
    """Return the shop's tables with the input models replaced by those saved in the warehouse."""
    factors = Factorization.load(warehouse.model("mf"))
    logistic = LogisticModel.load(warehouse.model("logistic"))
    model_tables = {
        "mf_user_factors": factors.users,
        "mf_product_factors": factors.products,
        "logistic_weights": logistic.weights,
        "logistic_user_weights": logistic.user_weights,
    }
    return {
        **tables,
        **{name: df.toArrow().to_pylist() for name, df in model_tables.items()},
    }


def test_interrupted_rebuild_resumes_and_routes_with_rebuilt_models(
    spark, tmp_path, stop_before_commit
):
    tables = shops.make_edge_case_tables()
    tables["invoice_items"] += [
        {"item_id": "only returned", "invoice_id": "i1", "quantity": -1}
    ]
    shop = shops.write_shop(tmp_path / "shop", **tables)
    warehouse = Warehouse(spark, tmp_path / "out")

    stop_before_commit("logistic_recommendations", version=1)
    with pytest.raises(InterruptedError):
        rebuild_all_recommenders(spark, shop, warehouse.root)
    assert not warehouse.table("recommendations").exists()
    committed_tables = ["interactions", "popular_products", "training_data"]
    committed_tables += ["models/mf", "models/logistic", "metrics/mf"]
    folders = [warehouse.table(name).folders() for name in committed_tables]

    result_df = rebuild_all_recommenders(spark, shop, warehouse.root)
    assert (
        all(folders)
        and [warehouse.table(name).folders() for name in committed_tables] == folders
    )
    assert set(to_pandas(result_df).recommendation_source) == {
        FACTORIZATION,
        LOGISTIC,
        POPULARITY,
    }
    rebuilt_shop = shops.write_shop(
        tmp_path / "rebuilt", **with_saved_models(tables, warehouse)
    )
    assert_same_rows(result_df, run_sql(rebuilt_shop, get_job_sql(hybrid_route)))


def test_changed_input_triggers_rebuild_even_without_sales(spark, tmp_path):
    for product in ("first", "second"):
        lines = [{"item_id": product, "quantity": 1}]
        shop = shops.write_shop(
            tmp_path / "shop", accounts=[{"account_id": "u"}], invoice_items=lines
        )
        result_df = rebuild_all_recommenders(spark, shop, tmp_path / "out")
        assert result_df.collect() == [("u", 1, product, POPULARITY)]
    metrics = (
        Warehouse(spark, tmp_path / "out").table("metrics/logistic").read().first()
    )
    assert (metrics.iterations, metrics.converged) == (0, False)


def test_schema_mismatch_fails_before_writing_output(spark, tmp_path):
    shop = shops.write_shop(tmp_path / "shop")
    pq.write_table(pa.table({"account_id": [1]}), f"{shop}/accounts.parquet")
    with pytest.raises(SchemaMismatchError):
        rebuild_all_recommenders(spark, shop, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_cold_start_users_can_be_routed_to_logistic_model(spark, odd_shop):
    recommendations = to_pandas(hybrid_route(spark, odd_shop, newcomer_source=LOGISTIC))
    expected = run_query(
        odd_shop,
        "FROM logistic_ranked ANTI JOIN bought USING (user_id) WHERE rank <= 5",
    )
    actual = recommendations[recommendations.user_id.isin(expected.user_id)]
    assert to_pair_set(actual) == to_pair_set(expected) and set(
        actual.recommendation_source
    ) == {LOGISTIC}


def test_recommenders_are_evaluated_on_same_holdout_set(spark, medium_shop):
    metrics = to_pandas(compare_recommenders(spark, medium_shop)).set_index(
        ["recommendation_source", "cohort"]
    )
    expected = run_query(
        medium_shop,
        """WITH earlier AS (FROM purchases WHERE date_created < '2025-10-01'),
           best AS (SELECT product_id FROM earlier GROUP BY ALL
                    ORDER BY sum(quantity) DESC, product_id LIMIT 5),
           later AS (SELECT DISTINCT user_id, product_id FROM purchases WHERE date_created >= '2025-10-01')
           SELECT if(user_id IN (SELECT user_id FROM earlier), 'known', 'new') AS cohort,
                  count(DISTINCT user_id) AS user_count, count(*) AS later_pairs,
                  count(*) FILTER (product_id IN (FROM best)) AS hits
           FROM later ANTI JOIN earlier USING (user_id, product_id) SEMI JOIN account_rows USING (user_id)
           GROUP BY cohort""",
    ).set_index("cohort")
    assert len(metrics) == 8
    assert (
        metrics.loc[POPULARITY].loc[expected.index, expected.columns].equals(expected)
    )
    assert metrics.users_served[FACTORIZATION, "new"] == 0
    assert metrics.hits["Hybrid", "new"] == metrics.hits[POPULARITY, "new"]
    assert metrics.hits["Hybrid", "known"] >= metrics.hits[FACTORIZATION, "known"]

    # A random baseline (5 of about 780 products) would have under 1% recall on the holdout set.
    recall = metrics.xs("known", level="cohort").recall
    assert (recall.drop(POPULARITY) > max(0.03, recall[POPULARITY])).all()


def test_holdout_lines_do_not_leak_into_product_features(spark, tmp_path, monkeypatch):
    train_tables = shops.make_sales_tables([("a", "p", 1), ("b", "q", 1)])
    holdout_tables = shops.make_sales_tables([("b", "p", 1)], shops.utc(2025, 11, 1))
    holdout_tables["invoice_items"][0]["category"] = "known only later"
    accounts = [{"account_id": user} for user in "ab"]
    shop = shops.write_shop(
        tmp_path,
        accounts=accounts,
        **{name: train_tables[name] + holdout_tables[name] for name in train_tables},
    )
    categories, original_fit = set(), training.fit

    def fit_spy(df, *args):
        categories.update(row.product_category for row in df.collect())
        return original_fit(df, *args)

    monkeypatch.setattr(training, "fit", fit_spy)
    compare_recommenders(spark, shop, mf_iterations=1)
    assert categories == {None}
