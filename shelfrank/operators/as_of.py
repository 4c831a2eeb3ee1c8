"""Point-in-time (as-of) join that handles heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.functions import exprs
from shelfrank.session import checkpoint


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    join_key: str,
    time_expr: str,
    output_column: str,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Add a struct `output_column` with the latest version of each row's `join_key` before `time_expr`.

    The struct is null if the key is null or has no such version. The columns of `versions_df` must be the key,
    a time, then any values. Ties on time go to the greatest values. With `inclusive`, equal times also match.

    Both inputs are range-partitioned together, which splits a hot key's history across partitions. Each
    partition is forward-filled independently, starting from the latest version in the preceding partitions.
    """
    _, time_column, *value_columns = versions_df.columns
    left_df = df.selectExpr(
        f"{join_key} AS key",
        f"{time_expr} AS time",
        f"{inclusive} AS is_later",
        "struct(*) AS row",
    )
    right_df = versions_df.dropna(subset=[join_key, time_column]).distinct()
    right_df = right_df.selectExpr(
        f"{join_key} AS key",
        f"{time_column} AS time",
        f"{not inclusive} AS is_later",
        f"struct({', '.join([time_column, *value_columns])}) AS version",
    )
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True).selectExpr(
        "*", "hash(row, version) AS spread"
    )
    partitioned_df = checkpoint(
        combined_df.repartitionByRange("key", "time", "is_later", "spread").selectExpr(
            "*", "spark_partition_id() AS piece"
        )
    )

    preceding_window = "PARTITION BY key ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_latest_df = partitioned_df.groupBy("key", "piece").agg(
        *exprs("max(version) AS version")
    )
    start_versions_df = partition_latest_df.selectExpr(
        "key", "piece", f"max(version) OVER ({preceding_window}) AS at_start"
    )
    running_window = (
        "PARTITION BY key, piece ORDER BY time, is_later ROWS UNBOUNDED PRECEDING"
    )
    filled_df = partitioned_df.selectExpr(
        "key", "piece", "row", f"max(version) OVER ({running_window}) AS within"
    )
    joined_df = filled_df.filter("row IS NOT NULL").join(
        start_versions_df, ["key", "piece"]
    )
    return joined_df.selectExpr(
        "row.*", f"coalesce(within, at_start) AS {output_column}"
    )
