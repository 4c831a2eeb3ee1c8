"""Jobs that use a saved matrix factorization model, either the one named by `model` or the default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.draws import DEFAULT_SEED
from shelfrank.models import lists
from shelfrank.models.factorization import evaluation
from shelfrank.models.factorization.model import SCORE, Factorization, load_factors
from shelfrank.operators.neighbours import find_nearest_neighbours
from shelfrank.plans import DEFAULT_TOP_K, steps
from shelfrank.sales.interactions import bought_pairs, load_or_build_interactions
from shelfrank.session import checkpoint
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse


def mf_score_pairs(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Score every user-product pair in the model, including purchased pairs."""
    scores = Factorization.from_shop(Shop(spark, data_dir), model).score_all()
    return scores.withColumnRenamed("score", SCORE)


def mf_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    model: str | None = None,
) -> DataFrame:
    """Save each user's top-k unpurchased products as one ranked list."""
    ranked = _recommend(Shop(spark, data_dir), model, k)
    return steps.store_factorization_lists(Warehouse(spark, output_dir), ranked)


def approx_mf_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    recall: float = 0.96,
    seed: int = DEFAULT_SEED,
    model: str | None = None,
) -> DataFrame:
    """Return approximate top-k unpurchased products per user, for catalogues too large to score in full."""
    shop = Shop(spark, data_dir)
    purchased_pairs = bought_pairs(shop)
    return Factorization.from_shop(shop, model).recommend_nearly(
        purchased_pairs, k, recall, seed
    )


def mf_enrich_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    model: str | None = None,
) -> DataFrame:
    """Enrich recommendations with customer and product details, without join fan-out.

    If no model is named, reuse the saved recommendations from an input warehouse when available.
    """
    shop = Shop(spark, data_dir)
    if model is None and (recommendations_table := shop.stored("mf_recommendations")):
        ranked = steps.explode_lists(recommendations_table.read()).filter(
            f"rank <= {int(k)}"
        )
    else:
        ranked = _recommend(shop, model, k)
    return lists.build_enriched_lists(ranked, shop.accounts, shop.lines)


def mf_lookup_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    model: str | None = None,
) -> DataFrame:
    """Save the recommendation lists and join the application's requests to them."""
    saved_lists = mf_recommend(spark, data_dir, output_dir, k=k, model=model)
    requests = Shop(spark, data_dir).table("list_requests")
    return steps.explode_lists(lists.join_requests_to_lists(requests, saved_lists))


def mf_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    model: str | None = None,
) -> DataFrame:
    """Compute the model's ranking metrics on observed purchases."""
    shop = Shop(spark, data_dir)
    positions = evaluation.rank_purchases(
        Factorization.from_shop(shop, model), load_or_build_interactions(shop)
    )
    return evaluation.ranking_metrics(positions, k)


def recommendation_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    model: str | None = None,
) -> DataFrame:
    """Compare recommendation and buyer counts per product, to find products that are never recommended."""
    shop = Shop(spark, data_dir)
    factorization = Factorization.from_shop(shop, model)
    purchased_pairs = checkpoint(bought_pairs(shop))
    return lists.coverage(
        factorization.products,
        factorization.recommend(purchased_pairs, k),
        purchased_pairs,
    )


def product_audiences(
    spark: SparkSession, data_dir: str, *, size: int = 100, model: str | None = None
) -> DataFrame:
    """For each product, find the highest-scoring users who have not purchased it."""
    shop = Shop(spark, data_dir)
    return Factorization.from_shop(shop, model).audiences(bought_pairs(shop), size)


def similar_products(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    model: str | None = None,
) -> DataFrame:
    """Find each product's k nearest neighbours, for 'more like this' recommendations."""
    return find_nearest_neighbours(
        load_factors(Shop(spark, data_dir), "product", model), "similar_product_id", k
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    recall: float = 0.94,
    seed: int = DEFAULT_SEED,
    model: str | None = None,
) -> DataFrame:
    """Find each user's approximate nearest neighbours, avoiding an all-pairs comparison."""
    user_factors = load_factors(Shop(spark, data_dir), "user", model)
    return find_nearest_neighbours(user_factors, "similar_user_id", k, recall, seed)


def _recommend(shop: Shop, model: str | None, k: int) -> DataFrame:
    return Factorization.from_shop(shop, model).recommend(bought_pairs(shop), k)
