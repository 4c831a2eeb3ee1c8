"""Point-in-time jobs that use only the data available at each historical timestamp."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.factorization.model import Factorization
from shelfrank.models.replay import replay_requests
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.plans import DEFAULT_TOP_K
from shelfrank.sales.attributes import (
    ACCOUNT_FEATURES,
    INVOICE_FEATURES,
    LINE_FEATURES,
    feature_alias_exprs,
)
from shelfrank.sales.interactions import build_dated_purchases, get_first_purchases
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchased user-product pair to the features loaded before its first purchase."""
    shop = Shop(spark, data_dir)
    pairs = checkpoint(
        get_first_purchases(build_dated_purchases(shop.lines, shop.invoices))
    )

    def join_features_as_of(
        source: DataFrame, source_key: str, join_key: str, features: dict[str, str]
    ) -> DataFrame:
        versions = source.selectExpr(
            f"{source_key} AS {join_key}",
            "effective_load_time",
            *feature_alias_exprs(features),
        )
        joined = as_of_join(pairs, versions, join_key, "first_purchase", "known")
        return joined.select(
            *pairs.columns, *(f"known.{feature}" for feature in features)
        )

    feature_dfs = run_concurrently(
        spark,
        partial(
            join_features_as_of,
            shop.accounts,
            "account_id",
            "user_id",
            ACCOUNT_FEATURES,
        ),
        partial(
            join_features_as_of,
            shop.invoices,
            "account_id",
            "user_id",
            INVOICE_FEATURES,
        ),
        partial(
            join_features_as_of, shop.lines, "item_id", "product_id", LINE_FEATURES
        ),
    )
    return reduce(lambda left, right: left.join(right, pairs.columns), feature_dfs)


def replay_list_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_TOP_K,
    hours: int = 168,
    model: str | None = None,
) -> DataFrame:
    """Rebuild the recommendations as of each request, and count those purchased within `hours`."""
    shop = Shop(spark, data_dir)
    requests = shop.table("list_requests").selectExpr(
        "request_id", "account_id AS user_id", "requested_at"
    )
    purchases = checkpoint(
        build_dated_purchases(shop.lines, shop.invoices).select(
            *PAIR_KEYS, "date_created", "quantity"
        )
    )
    return replay_requests(
        requests.dropna(), purchases, Factorization.from_shop(shop, model), k, hours
    )
