"""Jobs that build, update, export and profile the interaction table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.draws import DEFAULT_SEED
from shelfrank.models.logistic.examples import EVAL_FRACTION
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.operators.sampling import mark_evaluation_rows
from shelfrank.plans import DEFAULT_TOP_K
from shelfrank.sales import quality
from shelfrank.sales.interactions import (
    compute_interaction_deltas,
    build_interaction_table,
    load_or_build_interactions,
    get_top_purchases,
)
from shelfrank.sales.market import Market
from shelfrank.session import checkpoint, task_count
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse

# Load timestamps at which the second and third batches start.
LOAD_CUTOFFS = (
    datetime(2025, 7, 1, tzinfo=timezone.utc),
    datetime(2025, 12, 1, tzinfo=timezone.utc),
)

# Spark pads part-file numbers to five digits, so file names only sort correctly up to this many files.
MAX_SORTED_FILES = 100_000


def build_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of quantities purchased per user and product."""
    shop = Shop(spark, data_dir)
    table = Warehouse(spark, output_dir).table("interactions")
    return table.replace(build_interaction_table(shop.lines, shop.invoices))


def merge_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    last_load: int | None = None,
) -> DataFrame:
    """Incrementally upsert interactions, one batch at a time.

    `cutoffs` splits the rows into batches by load time, and `last_load` is the last complete
    batch. Each batch's changes are committed atomically with its batch id, so a rerun skips
    exactly the batches that have already been applied.
    """
    shop = Shop(spark, data_dir)
    table = Warehouse(spark, output_dir).table("merged_interactions")
    merge_aggs = {"interaction_score": "sum", "first_load": "min", "last_load": "max"}
    batch_ranges = list(pairwise([None, *sorted(cutoffs), None]))
    for batch_id, (since, until) in enumerate(batch_ranges[:last_load], start=1):
        if not table.has_batch(batch_id):
            deltas = compute_interaction_deltas(shop.lines, shop.invoices, since, until)
            changes = deltas.selectExpr(
                "*", f"{batch_id} AS first_load", f"{batch_id} AS last_load"
            )
            table.upsert(changes, PAIR_KEYS, batch_id, merge_aggs)
    return table.read()


def export_sorted_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export interactions with row numbers to Parquet, sorted by user and descending score."""
    shop = Shop(spark, data_dir)
    sort_keys = ["user_id", F.desc("interaction_score"), "product_id"]
    sorted_df = number_rows(load_or_build_interactions(shop), sort_keys).rows
    if task_count(spark) > MAX_SORTED_FILES:
        sorted_df = sorted_df.repartitionByRange(
            MAX_SORTED_FILES, "position"
        ).sortWithinPartitions("position")
    sorted_df = sorted_df.selectExpr(
        "position + 1 AS row_position", *PAIR_KEYS, "interaction_score"
    )
    export_path = Warehouse(spark, output_dir).export(
        "sorted_interactions", sorted_df.write.parquet
    )
    return spark.read.schema(sorted_df.schema).parquet(export_path)


def top_purchases_per_user(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """List each user's most purchased products for 'buy again' recommendations."""
    shop = Shop(spark, data_dir)
    return get_top_purchases(checkpoint(load_or_build_interactions(shop)), k)


def train_eval_split(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = EVAL_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag a random fraction of interactions for evaluation. Assignments are stable as data grows."""
    shop = Shop(spark, data_dir)
    return mark_evaluation_rows(
        load_or_build_interactions(shop), PAIR_KEYS, fraction, seed
    )


def interaction_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the account-product matrix before training: density, cold-start ids and skew."""
    return quality.profile_matrix(Market.of_ids(Shop(spark, data_dir)).pair_space())


def approx_interaction_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of interaction score and history length to detect bulk buyers."""
    shop = Shop(spark, data_dir)
    return quality.estimate_interaction_quantiles(
        checkpoint(load_or_build_interactions(shop)), percentiles
    )
