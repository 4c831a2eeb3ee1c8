"""Popularity jobs. Best sellers are the fallback for customers with no purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans import DEFAULT_TOP_K, steps
from shelfrank.sales import baskets, popularity
from shelfrank.sales.attributes import get_account_ids
from shelfrank.sales.interactions import buyers, load_or_build_interactions
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse


def popular_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = popularity.BEST_SELLER_COUNT,
) -> DataFrame:
    """Rebuild the best-sellers table."""
    return steps.store_best_sellers(
        Shop(spark, data_dir), Warehouse(spark, output_dir), count
    )


def cold_start_popular(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the top-k best sellers to every account with no purchases."""
    shop = Shop(spark, data_dir)
    return popularity.build_cold_start_lists(
        get_account_ids(shop.accounts),
        buyers(shop.lines, shop.invoices),
        popularity.rank_popular_products(
            popularity.aggregate_sales_by_listing(shop.lines), k
        ),
    )


def segment_best_sellers(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank best sellers per occupation, loyalty tier and account type, as a more targeted fallback."""
    shop = Shop(spark, data_dir)
    interactions = load_or_build_interactions(shop)
    return popularity.rank_best_sellers_by_segment(interactions, shop.accounts, k)


def bought_together(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each product, find the top-k products that co-occur on invoices more often than by chance."""
    return baskets.find_co_purchased_products(Shop(spark, data_dir).lines, k)


def popularity_backtest(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Backtest the popularity fallback by month, measuring its hit rate for first-time buyers."""
    shop = Shop(spark, data_dir)
    return popularity.run_monthly_backtest(shop.lines, shop.invoices, k)


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, a popularity measure unaffected by bulk orders."""
    shop = Shop(spark, data_dir)
    return popularity.estimate_distinct_buyers(shop.lines, shop.invoices)


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the products that make up at least a given share of all units sold.

    Approximate totals would be acceptable, but these are exact: partial aggregation before the
    shuffle costs no more than a frequent-items sketch.
    """
    heavy_hitters = popularity.find_heavy_hitters(Shop(spark, data_dir).lines, share)
    return heavy_hitters.withColumnRenamed("quantity", "approx_quantity")
