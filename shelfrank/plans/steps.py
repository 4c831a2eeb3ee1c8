"""Pipeline steps shared by several jobs. The `store_*` steps write a table and return it as read back."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models.factorization.model import SCORE
from shelfrank.models.logistic import evaluation, examples
from shelfrank.operators.joins import Dimension
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.operators.ranking import flatten, collect_ranked_lists
from shelfrank.operators.sampling import mark_evaluation_rows, sample_negative_pairs
from shelfrank.sales import popularity
from shelfrank.sales.market import Market
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import PartitionedTable, CommitTag, Warehouse

log = logging.getLogger(__name__)

RECOMMENDATIONS_TABLE = "top_recommendations"


def with_training_stats(
    metrics: DataFrame, training_stats: Mapping[str, object]
) -> DataFrame:
    """Add the `iterations` and `converged` training statistics to a model's metrics."""
    return metrics.withColumns(
        {name: F.lit(training_stats[name]) for name in ("iterations", "converged")}
    )


def save_and_log_metrics(
    warehouse: Warehouse,
    name: str,
    metrics: DataFrame,
    training_stats: Mapping[str, object],
) -> None:
    """Write a model's single row of metrics to the warehouse and log it."""
    saved_metrics = warehouse.table(f"metrics/{name}").replace(
        with_training_stats(metrics, training_stats)
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, saved_metrics.first().asDict())


def store_best_sellers(
    shop: Shop, warehouse: Warehouse, limit: int = popularity.BEST_SELLER_COUNT
) -> DataFrame:
    """Overwrite the best-seller table."""
    best_sellers = popularity.rank_best_sellers(
        popularity.aggregate_sales_by_listing(shop.lines), limit
    )
    return warehouse.table("popular_products").replace(best_sellers)


def collect_factorization_lists(ranked: DataFrame) -> DataFrame:
    """Collect ranked factorization recommendations into the storage format: one ordered array per user."""
    return collect_ranked_lists(
        ranked, ["user_id"], ["product_id", f"score AS {SCORE}"], RECOMMENDATIONS_TABLE
    )


def collect_logistic_lists(ranked: DataFrame) -> DataFrame:
    """Collect ranked logistic model recommendations into the storage format: one ordered array per user."""
    return collect_ranked_lists(
        ranked,
        ["user_id"],
        ["product_id", "predicted_likelihood"],
        RECOMMENDATIONS_TABLE,
    )


def explode_lists(recs: DataFrame) -> DataFrame:
    """Explode stored recommendation arrays into one ranked row per recommendation."""
    return flatten(recs, RECOMMENDATIONS_TABLE).withColumnRenamed(SCORE, "score")


def store_factorization_lists(warehouse: Warehouse, ranked: DataFrame) -> DataFrame:
    """Overwrite the factorization recommendations table."""
    return warehouse.table("mf_recommendations").replace(
        collect_factorization_lists(ranked)
    )


def sample_training_rows(
    market: Market, limit: int | None, fraction: float, seed: int
) -> DataFrame:
    """Return all positive pairs plus sampled negatives. `limit` defaults to the number of positives."""
    pair_space = market.pair_space()
    limit = market.bought.count() if limit is None else limit
    return examples.training_rows(
        pair_space,
        market.users,
        sample_negative_pairs(pair_space, limit, seed, fraction),
    )


def split_training_rows(
    df: DataFrame, seed: int, fraction: float = examples.EVAL_FRACTION
) -> DataFrame:
    """Flag the rows that are held out for evaluation."""
    return mark_evaluation_rows(df, PAIR_KEYS, fraction, seed)


def compute_holdout_metrics(scored: DataFrame) -> DataFrame:
    """Compute the logistic model's classification metrics on the scored holdout rows."""
    return evaluation.classification_metrics(scored.filter("is_eval"))


def overwrite_user_rows(
    table: PartitionedTable,
    users: Dimension,
    new_rows: DataFrame,
    commit_tag: CommitTag,
) -> None:
    """Replace all rows for the materialized `users` with `new_rows`, rewriting only their partitions."""
    partitions = table.partitions_of(users.rows)
    unchanged_rows = users.attach(
        table.read_partitions(partitions), "user_id", "left_anti", skewed=False
    )
    table.replace_partitions(
        partitions, unchanged_rows.unionByName(new_rows), commit_tag
    )
