"""Streaming inference jobs that use the stored models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.factorization.model import Factorization
from shelfrank.models.logistic.model import LogisticModel
from shelfrank.models.logistic.prediction import PairScorer
from shelfrank.operators.increments import BatchKeys, deduplicate_new_rows
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.plans import DEFAULT_TOP_K, steps
from shelfrank.sales.interactions import build_interactions, prefilter_by_batch_invoices
from shelfrank.session import checkpoint
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming.runner import FILES_PER_BATCH, run_stream


def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Refresh stored recommendations as purchases arrive, replacing products the user has bought.

    Only users with a purchase in the micro-batch are rescored, and only their buckets of the history
    and recommendation tables are read. Empty recommendation lists are deleted. Invoices are reloaded
    for each micro-batch, so a line can join to any invoice delivered before it.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    factors = Factorization.from_shop(shop, model)
    history = warehouse.by_user("live/bought_pairs")
    recs = warehouse.by_user("live/mf_recommendations")
    if not recs.exists():
        recs.replace(steps.collect_factorization_lists(factors.recommend(None, k)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not history.has_batch(batch_id):
            interactions = build_interactions(
                batch_df, prefilter_by_batch_invoices(batch_df, shop.table("invoices"))
            )
            history.append(
                interactions.selectExpr(*PAIR_KEYS, f"{batch_id}L AS batch"), batch_id
            )
        if not recs.has_batch(batch_id):
            buyers = BatchKeys.by(
                history.read().filter(f"batch = {batch_id}").select("user_id")
            )
            user_factors = checkpoint(
                buyers.keys.attach(factors.users, "user_id", "left_semi", skewed=False)
            )
            buyer_history = buyers.thin(
                history.read_partitions(history.partitions_of(user_factors))
            )
            ranked_df = replace(factors, users=user_factors).recommend(
                buyer_history.select(*PAIR_KEYS).distinct(), k
            )
            steps.overwrite_user_rows(
                recs,
                buyers.keys,
                steps.collect_factorization_lists(ranked_df),
                batch_id,
            )

    lines = shop.stream("invoice_items", files_per_batch).selectExpr(
        "invoice_id", "item_id", "quantity"
    )
    run_stream(lines, process_batch, warehouse, "mf_recommendations", interval)
    return steps.explode_lists(recs.read())


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score product views with the purchase model, deduplicating by `request_id`."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    scorer = PairScorer.build(LogisticModel.from_shop(shop, model), shop)
    table = warehouse.table("live/scored_requests")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            existing_df = table.read() if table.exists() else None
            scored_df = scorer.score(
                deduplicate_new_rows(
                    batch_df, existing_df, ["request_id"], "request_id"
                )
            )
            table.append(
                scored_df.selectExpr(*batch_df.columns, "predicted_likelihood"),
                batch_id,
            )

    product_views = (
        shop.stream("list_requests", files_per_batch)
        .filter("item_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "account_id AS user_id",
            "item_id AS product_id",
            "requested_at",
        )
    )
    run_stream(product_views, process_batch, warehouse, "scored_requests", interval)
    return table.read()
