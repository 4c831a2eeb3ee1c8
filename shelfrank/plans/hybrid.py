"""Jobs that combine the saved matrix factorization and logistic models."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models import hybrid
from shelfrank.models.factorization.model import Factorization, load_factors
from shelfrank.models.logistic import prediction
from shelfrank.models.logistic.model import LogisticModel
from shelfrank.plans import DEFAULT_TOP_K
from shelfrank.sales import popularity
from shelfrank.sales.attributes import build_product_features
from shelfrank.sales.interactions import bought_pairs, load_or_build_interactions
from shelfrank.sales.market import Market
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse


def hybrid_union(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    mf_model: str | None = None,
    logistic_model: str | None = None,
) -> DataFrame:
    """Union each user's factorization, logistic and best-seller recommendations, labelled by source."""
    shop = Shop(spark, data_dir)
    _, lists_by_source = _build_lists_by_source(
        shop, Market.of(shop), k, mf_model, logistic_model, scored=True
    )
    return hybrid.stack_lists(lists_by_source)


def hybrid_route(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    newcomer_source: str = hybrid.POPULARITY,
    mf_model: str | None = None,
    logistic_model: str | None = None,
) -> DataFrame:
    """Select the final recommendations for each account.

    Cold-start customers get best sellers or logistic recommendations, depending on `newcomer_source`.
    All others get factorization recommendations, with the logistic model filling any remaining slots.
    """
    shop = Shop(spark, data_dir)
    market = replace(Market.of_ids(shop), products=build_product_features(shop.lines))
    market, lists_by_source = _build_lists_by_source(
        shop, market, k, mf_model, logistic_model, scored=False
    )
    return hybrid.route_recommendations(market, lists_by_source, k, newcomer_source)


def hybrid_rerank(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    shortlist: int = 50,
    mf_model: str | None = None,
    logistic_model: str | None = None,
) -> DataFrame:
    """Retrieve unpurchased candidates with the factorization model and rerank them with the logistic model."""
    shop = Shop(spark, data_dir)
    purchased_pairs, scorer = run_concurrently(
        spark,
        lambda: checkpoint(bought_pairs(shop)),
        lambda: prediction.PairScorer.build(
            LogisticModel.from_shop(shop, logistic_model), shop
        ),
    )
    return hybrid.rerank(
        Factorization.from_shop(shop, mf_model).recommend(purchased_pairs, shortlist),
        scorer,
        k,
    )


def cold_product_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    mf_model: str | None = None,
    logistic_model: str | None = None,
) -> DataFrame:
    """Recommend the top-k cold-start products (those without factors) per account, by purchase probability."""
    shop = Shop(spark, data_dir)
    market = Market.of(shop)
    cold_products = market.products.join(
        load_factors(shop, "product", mf_model), "product_id", "left_anti"
    )
    model = LogisticModel.from_shop(shop, logistic_model)
    return prediction.recommend(
        prediction.build_scored_space(model, replace(market, products=cold_products)), k
    )


def model_staleness(
    spark: SparkSession,
    data_dir: str,
    *,
    mf_model: str | None = None,
    logistic_model: str | None = None,
) -> DataFrame:
    """Measure how much current purchase activity the saved models do not cover, to decide when to retrain."""
    shop = Shop(spark, data_dir)
    interactions = checkpoint(load_or_build_interactions(shop))
    return hybrid.measure_staleness(
        interactions,
        Factorization.from_shop(shop, mf_model),
        LogisticModel.from_shop(shop, logistic_model),
    )


def publish_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    mf_model: str | None = None,
    logistic_model: str | None = None,
) -> DataFrame:
    """Save both input models to the warehouse by name, then reload them and return all their parameters."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    factorization, logistic = run_concurrently(
        spark,
        lambda: Factorization.from_shop(shop, mf_model).save(warehouse.model("mf")),
        lambda: LogisticModel.from_shop(shop, logistic_model).save(
            warehouse.model("logistic")
        ),
    )

    def select_params(
        model_name: str, component: str, df: DataFrame, *exprs: str
    ) -> DataFrame:
        return df.selectExpr(f"'{model_name}'", f"'{model_name}_{component}'", *exprs)

    param_dfs = [
        select_params(
            "mf", "user_factors", factorization.users, "'user_id'", "user_id", "factors"
        ),
        select_params(
            "mf",
            "product_factors",
            factorization.products,
            "'product_id'",
            "product_id",
            "factors",
        ),
        select_params(
            "logistic",
            "weights",
            logistic.weights,
            "feature",
            "feature_value",
            "array(weight)",
        ),
        select_params(
            "logistic",
            "user_weights",
            logistic.user_weights,
            "'user_id'",
            "user_id",
            "array(weight)",
        ),
        select_params(
            "logistic", "means", logistic.means, "feature", "''", "array(mean_weight)"
        ),
    ]
    return reduce(DataFrame.union, param_dfs).toDF(
        "model", "component", "feature", "id", "numbers"
    )


def _build_lists_by_source(
    shop: Shop,
    market: Market,
    k: int,
    mf_model: str | None,
    logistic_model: str | None,
    *,
    scored: bool,
) -> tuple[Market, dict[str, DataFrame]]:
    market, best_sellers = run_concurrently(
        shop.spark,
        market.stored,
        lambda: checkpoint(
            popularity.rank_popular_products(
                popularity.aggregate_sales_by_listing(shop.lines), k
            )
        ),
    )
    models = Factorization.from_shop(shop, mf_model), LogisticModel.from_shop(
        shop, logistic_model
    )
    return market, hybrid.recommend_by_source(
        market, *models, best_sellers, k, scored=scored
    )
