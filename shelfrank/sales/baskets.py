"""Market basket analysis: products that co-occur on invoices more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.sales.interactions import filter_sold_lines
from shelfrank.session import checkpoint, run_concurrently, task_count

# Baskets are split into chunks by product index ranges of this width. Each row explodes at most one pair
# of chunks, and the chunk pairs of a very large basket are spread across tasks.
PIECE_WIDTH = 1024


def find_co_purchased_products(lines: DataFrame, k: int) -> DataFrame:
    """Rank each product's `k` most frequently co-purchased products among those with lift above 1."""
    basket_items = (
        filter_sold_lines(lines)
        .selectExpr("invoice_id", "item_id AS product_id")
        .dropna()
    )
    basket_items = checkpoint(basket_items.distinct())
    products, total_baskets = run_concurrently(
        lines.sparkSession,
        lambda: number_rows(
            basket_items.groupBy("product_id").agg(*exprs("count(*) AS baskets")),
            ["product_id"],
        ),
        basket_items.select("invoice_id").distinct().count,
    )
    pair_counts = _count_co_occurrences(
        products.select("product_id", "position").attach(
            basket_items, "product_id", "inner"
        )
    )
    partners = products.select(
        "position AS partner", "product_id AS partner_id", "baskets AS partner_baskets"
    )
    pair_stats = partners.attach(
        products.attach(pair_counts, "position", skewed=False), "partner", skewed=False
    )

    observed = f"CAST(basket_count AS decimal(19)) * {total_baskets}L"
    expected = "CAST(baskets AS decimal(19)) * partner_baskets"
    top_pairs = top_k_per_group(
        pair_stats.filter(f"{observed} > {expected}"),
        ["product_id"],
        [F.desc("basket_count"), "partner_id"],
        k,
    )
    return top_pairs.selectExpr(
        "product_id",
        "rank",
        "partner_id",
        "basket_count",
        "basket_count / baskets AS confidence",
        f"double({observed}) / double({expected}) AS lift",
    )


def _count_co_occurrences(basket_items: DataFrame) -> DataFrame:
    """Count the baskets containing both `position` and `partner`. Pairs are pre-aggregated map-side."""
    chunks = basket_items.groupBy(
        "invoice_id", F.expr(f"position div {PIECE_WIDTH} AS piece")
    )
    chunks = chunks.agg(*exprs("sort_array(collect_list(position)) AS firsts"))
    chunk_pairs = (
        chunks.join(chunks.selectExpr("invoice_id", "firsts AS seconds"), "invoice_id")
        .filter("array_min(firsts) < array_max(seconds)")
        .groupBy("firsts", "seconds")
        .count()
        .repartition(task_count(basket_items.sparkSession), "firsts", "seconds")
    )
    return (
        chunk_pairs.selectExpr("explode(firsts) AS first", "seconds", "count")
        .selectExpr("first", "explode(seconds) AS second", "count")
        .filter("first < second")
        .groupBy("first", "second")
        .agg(*exprs("sum(count) AS basket_count"))
        .selectExpr(
            "stack(2, first, second, second, first) AS (position, partner)",
            "basket_count",
        )
    )
