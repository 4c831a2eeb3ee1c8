"""Top-k ranking, globally or per group, with results as rows or arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with a leading one-based `rank`. The window runs after the limit."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows per group with a one-based `rank`.

    Spark applies the limit in each task before the shuffle, so even a hot key shuffles at most
    `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {int(k)}")


def ranked_list_expr(fields: Sequence[str]) -> str:
    """Build a SQL aggregate that collects `fields` in rank order. Expects rows already limited to the top k."""
    return f"sort_array(collect_list(struct(rank, struct({', '.join(fields)}) AS entry))).entry"


def collect_ranked_lists(
    ranked: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per group, collecting `fields` into the array `output_col` in rank order."""
    return ranked.groupBy(*keys).agg(
        F.expr(f"{ranked_list_expr(fields)} AS {output_col}")
    )


def flatten(df: DataFrame, array_col: str) -> DataFrame:
    """Explode `collect_ranked_lists` output into rows with a one-based `rank`. Empty arrays yield no rows."""
    keys = [column for column in df.columns if column != array_col]
    entries = df.selectExpr(*keys, f"posexplode({array_col}) AS (place, entry)")
    return entries.selectExpr(*keys, "place + 1 AS rank", "entry.*")


def average_precision_expr(hit_ranks: str, relevant_count: str, k: int) -> str:
    """Build a SQL expression for average precision at `k` from sorted hit ranks and the relevant item count."""
    precisions = f"transform({hit_ranks}, (hit_rank, earlier_hits) -> (earlier_hits + 1) / hit_rank)"
    return f"(aggregate({precisions}, 0D, (sum, term) -> sum + term) / least({int(k)}, {relevant_count}))"
