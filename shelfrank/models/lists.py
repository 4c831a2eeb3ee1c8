"""Enrich, serve and audit recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.models.factorization.model import SCORE
from shelfrank.operators.joins import Dimension
from shelfrank.operators.ranking import collect_ranked_lists
from shelfrank.sales.attributes import (
    ACCOUNT_DETAILS,
    PRODUCT_DETAILS,
    get_account_attributes,
    get_product_attributes,
)

_ENTRY_COLUMNS = ("product_id", f"score AS {SCORE}", *PRODUCT_DETAILS)


def enrich_entries(
    ranked: DataFrame, accounts: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Join account and product details to every ranked entry."""
    entries = _with_account_details(_with_product_details(ranked, line_items), accounts)
    return entries.selectExpr("user_id", "rank", *ACCOUNT_DETAILS, *_ENTRY_COLUMNS)


def build_enriched_lists(
    ranked: DataFrame, accounts: DataFrame, line_items: DataFrame
) -> DataFrame:
    """Return one row per user, with account details and an array of enriched entries in rank order."""
    list_col = "enriched_recommendations"
    nested = collect_ranked_lists(
        _with_product_details(ranked, line_items), ["user_id"], _ENTRY_COLUMNS, list_col
    )
    return _with_account_details(nested, accounts).selectExpr(
        "user_id", *ACCOUNT_DETAILS, list_col
    )


def join_requests_to_lists(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Join each distinct request to its user's list, dropping requests from users without one."""
    valid_requests = requests.filter("account_id IS NOT NULL").selectExpr(
        "request_id", "account_id AS user_id"
    )
    responses = Dimension.measure(lists).attach(
        valid_requests.distinct(), "user_id", "inner"
    )
    return responses.selectExpr("request_id", *lists.columns)


def coverage(products: DataFrame, ranked: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each product's recommendation count, rank-1 count, mean rank and buyer count."""
    recommendation_stats = ranked.groupBy("product_id").agg(
        *exprs(
            "count(*) AS listed",
            "count_if(rank = 1) AS first",
            "avg(rank) AS mean_rank",
        )
    )
    buyer_counts = purchases.groupBy("product_id").agg(F.expr("count(*) AS buyers"))
    return (
        products.join(recommendation_stats, "product_id", "left")
        .join(buyer_counts, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(listed, 0) AS times_listed",
            "coalesce(first, 0) AS times_first",
            "mean_rank",
            "coalesce(buyers, 0) AS buyer_count",
        )
    )


def _with_product_details(ranked: DataFrame, line_items: DataFrame) -> DataFrame:
    return Dimension.build(get_product_attributes(line_items, *PRODUCT_DETAILS)).attach(
        ranked, "product_id"
    )


def _with_account_details(df: DataFrame, accounts: DataFrame) -> DataFrame:
    return df.join(
        get_account_attributes(accounts, *ACCOUNT_DETAILS), "user_id", "left"
    )
