"""Combine and compare the recommenders.

Recommendation lists here are flat: `user_id`, a 1-based `rank` and `product_id`. Scores of different
recommenders are on different scales, and are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.models.factorization.model import Factorization
from shelfrank.models.logistic import prediction
from shelfrank.models.logistic.model import LogisticModel
from shelfrank.operators.ranking import (
    average_precision_expr,
    collect_ranked_lists,
    top_k_per_group,
)
from shelfrank.sales.market import Market
from shelfrank.sales.popularity import build_cold_start_lists
from shelfrank.session import run_concurrently

FACTORIZATION = "Matrix Factorization"
LOGISTIC = "Feature-Based (Logistic Regression)"
POPULARITY = "Popularity-Based"

SOURCE = "recommendation_source"


def recommend_by_source(
    market: Market,
    mf_model: Factorization,
    logistic_model: LogisticModel,
    popular_products: DataFrame,
    k: int,
    *,
    scored: bool = False,
) -> dict[str, DataFrame]:
    """Return each recommender's lists by source. Only `scored` lists, with a `score`, need user features."""

    def recommend_logistic() -> DataFrame:
        if not scored:
            return prediction.build_ranked_space(logistic_model, market).first_unbought(
                k
            )
        ranked = prediction.recommend(
            prediction.build_scored_space(logistic_model, market), k
        )
        return ranked.withColumnRenamed("predicted_likelihood", "score")

    mf_lists, logistic_lists = run_concurrently(
        market.bought.sparkSession,
        lambda: mf_model.recommend(market.bought, k),
        recommend_logistic,
    )
    return {
        FACTORIZATION: mf_lists,
        LOGISTIC: logistic_lists,
        POPULARITY: build_cold_start_lists(
            market.accounts, market.bought, popular_products
        ),
    }


def stack_lists(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per user and source, with an array of the recommended products and their `score`."""
    entries = _union_with_source(lists, "score")
    return collect_ranked_lists(
        entries, ["user_id", SOURCE], ["product_id", "score"], "top_recommendations"
    )


def route_recommendations(
    market: Market,
    lists: Mapping[str, DataFrame],
    k: int,
    cold_start_source: str = POPULARITY,
) -> DataFrame:
    """Build each account's final list, with the source of every entry.

    Accounts with purchases get their factorization list, padded from their logistic list if it is
    short. Cold-start accounts get the list from `cold_start_source`.
    """
    if cold_start_source not in (POPULARITY, LOGISTIC):
        raise ValueError(
            f"newcomers get {POPULARITY!r} or {LOGISTIC!r}, not {cold_start_source!r}"
        )
    source_priority = (
        f"array({', '.join(map(repr, (FACTORIZATION, LOGISTIC, POPULARITY)))})"
    )
    candidates = (
        _union_with_source(lists)
        .repartition("user_id")
        .join(_flag_known_accounts(market), "user_id")
        .filter(
            f"if(is_known, {SOURCE} != '{POPULARITY}', {SOURCE} = '{cold_start_source}')"
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.expr(
                f"min(array_position({source_priority}, {SOURCE}) * {int(k)} + rank - 1) AS place"
            )
        )
    )
    top_k = top_k_per_group(candidates, ["user_id"], ["place"], k)
    source_expr = f"element_at({source_priority}, int(place div {int(k)})) AS {SOURCE}"
    return top_k.selectExpr("user_id", "rank", "product_id", source_expr)


def rerank(candidates: DataFrame, scorer: prediction.PairScorer, k: int) -> DataFrame:
    """Return each user's top `k` candidates by predicted purchase probability.

    Only the product term varies within a user's list, so the user term is added after top-k selection.
    """
    with_product_terms = scorer.product_terms.attach(candidates, "product_id")
    sort_keys = [F.expr("-coalesce(product_term, 0D)"), "product_id"]
    top_k = top_k_per_group(with_product_terms, ["user_id"], sort_keys, k).drop(
        "product_term"
    )
    return scorer.score(top_k).selectExpr(
        "user_id", "rank", "product_id", "score AS mf_score", "predicted_likelihood"
    )


def compare_sources(
    market: Market, lists: Mapping[str, DataFrame], holdout: DataFrame, k: int
) -> DataFrame:
    """Evaluate each source's lists against the `holdout` pairs, separately for new and known accounts.

    Every account with a holdout purchase is evaluated for every source, so a source scores zero on
    accounts it has no list for.
    """
    cohorts = _flag_known_accounts(market).selectExpr(
        "user_id", "if(is_known, 'known', 'new') AS cohort"
    )
    holdout_counts = (
        holdout.groupBy("user_id")
        .agg(F.expr("count(*) AS wanted"))
        .join(cohorts, "user_id")
    )
    sources_expr = f"explode(array({', '.join(map(repr, lists))})) AS {SOURCE}"
    hit_ranks = (
        _union_with_source(lists)
        .join(
            holdout.selectExpr("*", "true AS is_hit"), ["user_id", "product_id"], "left"
        )
        .groupBy("user_id", SOURCE)
        .agg(
            F.expr("sort_array(collect_list(rank) FILTER (WHERE is_hit)) AS hit_ranks")
        )
    )
    average_precision = average_precision_expr(
        "coalesce(hit_ranks, array())", "wanted", k
    )
    return (
        holdout_counts.selectExpr("*", sources_expr)
        .join(hit_ranks, ["user_id", SOURCE], "left")
        .selectExpr("*", "coalesce(array_size(hit_ranks), 0) AS hits")
        .groupBy(SOURCE, "cohort")
        .agg(
            *exprs(
                "count(*) AS user_count",
                "count(hit_ranks) AS users_served",
                "sum(wanted) AS later_pairs",
                "sum(hits) AS hits",
                "avg(int(hits > 0)) AS hit_rate",
                f"avg(hits / {int(k)}) AS precision",
                "avg(hits / wanted) AS recall",
                f"avg({average_precision}) AS mean_average_precision",
            )
        )
    )


def measure_staleness(
    interactions: DataFrame, mf_model: Factorization, logistic_model: LogisticModel
) -> DataFrame:
    """For each model and side, count active ids missing from the model and model ids with no interactions."""
    known_ids = {
        ("mf", "user_id"): mf_model.users,
        ("mf", "product_id"): mf_model.products,
        ("logistic", "user_id"): logistic_model.weights_of("user_id"),
        ("logistic", "product_id"): logistic_model.weights_of("product_id"),
    }

    def summarise(model_name: str, key: str, ids: DataFrame) -> DataFrame:
        units_by_id = interactions.groupBy(key).agg(
            F.expr("sum(interaction_score) AS units")
        )
        return units_by_id.join(
            ids.selectExpr(key, "true AS is_known"), key, "full"
        ).selectExpr(
            f"'{model_name}' AS model",
            f"'{key.removesuffix('_id')}' AS side",
            "count(units) AS active_ids",
            "count_if(is_known IS NULL) AS missing_ids",
            "count_if(units IS NULL) AS idle_ids",
            "sum(if(is_known, 0, units)) / sum(units) AS missing_unit_share",
        )

    return reduce(
        DataFrame.union,
        (summarise(*model_and_key, ids) for model_and_key, ids in known_ids.items()),
    )


def _flag_known_accounts(market: Market) -> DataFrame:
    """Return each account with an `is_known` flag that is true if it has any purchase."""
    buyers = market.bought.selectExpr("user_id", "true AS has_bought").distinct()
    accounts = market.accounts.join(buyers, "user_id", "left")
    return accounts.selectExpr("user_id", "has_bought IS NOT NULL AS is_known")


def _union_with_source(
    lists: Mapping[str, DataFrame], *extra_columns: str
) -> DataFrame:
    tagged_lists = [
        entries.selectExpr(
            "user_id", "rank", "product_id", f"'{source}' AS {SOURCE}", *extra_columns
        )
        for source, entries in lists.items()
    ]
    return reduce(DataFrame.union, tagged_lists)
