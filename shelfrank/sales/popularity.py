"""Popularity-based recommendations, which need no purchase history for the target user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs, utc
from shelfrank.functions.records import unpivot_columns
from shelfrank.operators.joins import Dimension
from shelfrank.operators.ranking import ranked_list_expr, top_k, top_k_per_group
from shelfrank.sales.attributes import ACCOUNT_FEATURES, get_account_attributes
from shelfrank.sales.interactions import (
    IDS_NOT_NULL,
    build_purchases,
    filter_sold_lines,
)
from shelfrank.session import checkpoint

BEST_SELLER_COUNT = 50

# An HLL sketch with 2**14 buckets estimates distinct counts with a standard error below 1%.
BUYER_SKETCH_BITS = 14


def aggregate_sales_by_listing(lines: DataFrame) -> DataFrame:
    """Sum quantity, net of returns, by product, name and category. Supports streaming input."""
    listing_keys = exprs(
        "item_id AS product_id", "product_name", "category AS product_category"
    )
    return lines.groupBy(*listing_keys).agg(
        F.expr("sum(quantity) AS total_quantity_sold")
    )


def rank_best_sellers(listings: DataFrame, count: int = BEST_SELLER_COUNT) -> DataFrame:
    """Return the top `count` listings, ranked by quantity sold."""
    tie_breakers = map(
        F.asc_nulls_last, ["product_id", "product_name", "product_category"]
    )
    return top_k(
        listings, [F.desc_nulls_last("total_quantity_sold"), *tie_breakers], count
    )


def rank_popular_products(listings: DataFrame, k: int) -> DataFrame:
    """Rank the top `k` distinct products. `score` is the quantity of the product's best-selling listing."""
    products = (
        listings.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.expr("max(coalesce(total_quantity_sold, 0)) AS quantity"))
    )
    ranked = top_k(products, [F.desc("quantity"), "product_id"], k)
    return ranked.selectExpr("rank", "product_id", "double(quantity) AS score")


def build_cold_start_lists(
    users: DataFrame, bought: DataFrame, popular: DataFrame
) -> DataFrame:
    """Recommend the same short `popular` list to every user with no purchases."""
    entries = popular.selectExpr(
        ranked_list_expr(["rank", "product_id", "score"])
    ).scalar()
    buyers = bought.select("user_id").distinct()
    cold_start_users = users.select("user_id").join(buyers, "user_id", "left_anti")
    return cold_start_users.withColumn("entries", entries).selectExpr(
        "user_id", "inline(entries)"
    )


def rank_best_sellers_by_segment(
    interactions: DataFrame, accounts: DataFrame, k: int
) -> DataFrame:
    """Rank the top `k` products for each occupation, loyalty tier and account type."""
    columns = ACCOUNT_FEATURES.values()
    segment_keys = ["attribute", "attribute_value"]
    totals = (
        interactions.join(get_account_attributes(accounts, *columns), "user_id")
        .selectExpr(
            unpivot_columns(columns, *segment_keys), "product_id", "interaction_score"
        )
        .filter("attribute_value IS NOT NULL")
        .groupBy(*segment_keys, "product_id")
        .agg(
            *exprs(
                "sum(interaction_score) AS total_quantity", "count(*) AS buyer_count"
            )
        )
    )
    ranked = top_k_per_group(
        totals, segment_keys, [F.desc("total_quantity"), "product_id"], k
    )
    return ranked.select(
        *segment_keys, "rank", "product_id", "total_quantity", "buyer_count"
    )


def aggregate_sales_by_week(lines: DataFrame) -> DataFrame:
    """Aggregate net quantity and line count by calendar week and product. Supports streaming input."""
    return (
        lines.filter(
            "item_id IS NOT NULL AND quantity IS NOT NULL AND entry_date IS NOT NULL"
        )
        .groupBy(
            *exprs(
                "entry_date - weekday(entry_date) AS week_start",
                "item_id AS product_id",
            )
        )
        .agg(*exprs("sum(quantity) AS total_quantity_sold", "count(*) AS line_count"))
    )


def find_heavy_hitters(lines: DataFrame, min_share: float) -> DataFrame:
    """Return `quantity` and `all_quantity` for products with at least `min_share` of all units sold."""
    totals = checkpoint(
        filter_sold_lines(lines)
        .filter("item_id IS NOT NULL")
        .groupBy(F.expr("item_id AS product_id"))
        .agg(F.expr("sum(quantity) AS quantity"))
    )
    with_total = totals.withColumn(
        "all_quantity", totals.selectExpr("sum(quantity)").scalar()
    )
    return with_total.filter(f"quantity >= {float(min_share)}BD * all_quantity")


def estimate_distinct_buyers(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product, using HLL sketches to avoid shuffling all pairs."""
    sketch = f"hll_sketch_agg(xxhash64(user_id), {BUYER_SKETCH_BITS})"
    return (
        build_purchases(lines, invoices)
        .filter(IDS_NOT_NULL)
        .groupBy("product_id")
        .agg(F.expr(f"hll_sketch_estimate({sketch}) AS approx_buyers"))
    )


def run_monthly_backtest(lines: DataFrame, invoices: DataFrame, k: int) -> DataFrame:
    """Compute the monthly hit rate, among first-time buyers, of the top `k` products from prior months."""
    month_expr = f"trunc({utc.to_utc_date('date_created')}, 'month') AS month_start"
    monthly_purchases = checkpoint(
        build_purchases(
            lines,
            invoices.filter("date_created IS NOT NULL"),
            invoice_columns=[month_expr],
        )
        .filter(IDS_NOT_NULL)
        .groupBy("user_id", "product_id", "month_start")
        .agg(F.expr("sum(quantity) AS quantity"))
    )
    first_month_hits = (
        Dimension.build(_top_k_before_each_month(monthly_purchases, k))
        .attach(monthly_purchases, "month_start")
        .groupBy("user_id", "month_start")
        .agg(F.expr("count_if(array_contains(listed, product_id)) AS hits"))
        .groupBy("user_id")
        .agg(
            *exprs(
                "min(month_start) AS month_start", "min_by(hits, month_start) AS hits"
            )
        )
    )
    return (
        first_month_hits.groupBy("month_start")
        .agg(
            *exprs(
                "count(*) AS new_users",
                "sum(hits) AS hits",
                "count_if(hits > 0) AS users_hit",
            )
        )
        .selectExpr("*", "users_hit / new_users AS hit_rate")
    )


def _top_k_before_each_month(monthly_purchases: DataFrame, k: int) -> DataFrame:
    """For each month, collect the top `k` products by total sales in prior months into `listed`.

    A product's running total applies from the month after a sale through the month of its next sale.
    """
    totals = monthly_purchases.groupBy("product_id", "month_start").agg(
        F.expr("sum(quantity) AS quantity")
    )
    product_window = "OVER (PARTITION BY product_id ORDER BY month_start)"
    running_totals = (
        totals.withColumn(
            "last_month", monthly_purchases.selectExpr("max(month_start)").scalar()
        )
        .selectExpr(
            "product_id",
            f"sum(quantity) {product_window} AS sold",
            "add_months(month_start, 1) AS since",
            f"coalesce(lead(month_start) {product_window}, last_month) AS until",
        )
        .filter("since <= until")
        .selectExpr(
            "product_id",
            "sold",
            "explode(sequence(since, until, INTERVAL 1 MONTH)) AS month_start",
        )
    )
    top_products = top_k_per_group(
        running_totals, ["month_start"], [F.desc("sold"), "product_id"], k
    )
    return top_products.groupBy("month_start").agg(
        F.expr("collect_list(product_id) AS listed")
    )
