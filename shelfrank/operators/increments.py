"""Match a small incremental batch against a large history table without a full scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.operators import joins
from shelfrank.operators.joins import Dimension
from shelfrank.session import checkpoint, run_concurrently, compute_task_count

# Bounds on how much of a batch one task compares in memory.
_MIN_BYTES_PER_TASK = 4 * 2**20
_MOST_TASK_BYTES = 96 * 2**20

# A task buffers all duplicates of a row while sorting. A row is hot if they exceed this fraction of a task's rows.
_HOT_ROW_SHARE = 0.1

# Duplicate rows in a batch match on these columns. Sorting by `_part` first avoids a second sort on write.
_PARTITIONING_COLUMNS = ("_part", "row_hash", "_task")


def build_range_filter(batch_df: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a predicate that `column` is within the batch's min/max range, widened by `margin`.

    Nulls match if the batch contains a null. The filter is pushed down to the scan to skip out-of-range files.
    """
    lower_bound, upper_bound, has_nulls = batch_df.selectExpr(
        f"min({column})", f"max({column})", f"count_if({column} IS NULL) > 0"
    ).first()
    if margin and lower_bound is not None:
        lower_bound = lower_bound - margin
        upper_bound = upper_bound + margin
    in_range = F.col(column).between(lower_bound, upper_bound)
    return in_range | F.isnull(column) if has_nulls else in_range


@dataclass(frozen=True)
class BatchKeys:
    """The distinct values of one key column in an incoming batch."""

    keys: Dimension
    in_range: Column

    @classmethod
    def by(cls, batch_df: DataFrame) -> BatchKeys:
        """Build from the distinct non-null values of the single-column `batch_df`."""
        keys_df = checkpoint(batch_df.dropna().distinct())
        actions = (
            lambda: Dimension.measure(keys_df),
            lambda: build_range_filter(keys_df, keys_df.columns[0]),
        )
        return cls(*run_concurrently(keys_df.sparkSession, *actions))

    def thin(self, history_df: DataFrame) -> DataFrame:
        """Filter out rows whose key is not in the batch, as far as possible without a shuffle.

        If there are too many keys to broadcast, only the range filter applies, so the caller must still join.
        """
        in_range_df = history_df.filter(self.in_range)
        if not self.keys.is_small:
            return in_range_df
        return self.keys.attach(in_range_df, self.keys.rows.columns[0], "left_semi")


def deduplicate_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame | None,
    join_keys: Sequence[str],
    clustering_column: str,
) -> DataFrame:
    """Return the distinct batch rows whose `join_keys` are not in `existing_df`, using null-safe equality.

    `clustering_column` is a key that roughly follows ingestion order. It only limits how much of
    the existing table is scanned: duplicates are detected however late they arrive.
    """
    if existing_df is None:
        return batch_df.distinct()
    return null_safe_anti_join(
        batch_df.distinct(),
        existing_df.filter(build_range_filter(batch_df, clustering_column)),
        join_keys,
    )


@dataclass(frozen=True)
class PartitionedBatch:
    """A batch of any size, with the number of `tasks` needed to process it.

    Each row has a `row_hash` and its output partition in `_part`. `spans` has one row per output
    partition, with its size in bytes and its cumulative start offset.
    """

    rows: DataFrame
    count: int
    size_bytes: int
    tasks: int
    has_hot_row: bool
    spans: DataFrame

    @classmethod
    def measure(cls, df: DataFrame) -> PartitionedBatch:
        """Estimate partition sizes and detect heavily duplicated rows in a single pass."""
        spark = df.sparkSession
        size_expr = joins.row_size_expr(df.schema)
        sampled_hash_expr = (
            f"if(rand(0) < {joins.HOT_KEY_SAMPLE}D, row_hash, NULL) AS sampled"
        )
        max_duplicates_expr = "max(if(sampled IS NULL, 0, copies - 1)) AS repeats"
        partition_stats = (
            df.selectExpr("_part", sampled_hash_expr, f"{size_expr} AS size")
            .groupBy("_part", "sampled")
            .agg(*exprs("count(*) AS copies", "sum(size) AS size"))
            .groupBy("_part")
            .agg(
                *exprs("sum(copies) AS count", "sum(size) AS size", max_duplicates_expr)
            )
            .toArrow()
            .sort_by("_part")
        )
        sizes = partition_stats["size"].to_numpy()
        spans = pa.table(
            {
                "_part": partition_stats["_part"],
                "_start": sizes.cumsum() - sizes,
                "_size": sizes,
            }
        )
        row_count = sum(partition_stats["count"].to_pylist())
        size_bytes = int(sizes.sum())
        num_tasks = compute_task_count(
            spark, size_bytes, _MIN_BYTES_PER_TASK, _MOST_TASK_BYTES
        )
        max_duplicates = (
            max(partition_stats["repeats"].to_pylist(), default=0)
            / joins.HOT_KEY_SAMPLE
        )
        has_hot_row = max_duplicates > _HOT_ROW_SHARE * row_count / num_tasks
        return cls(
            df,
            row_count,
            size_bytes,
            num_tasks,
            has_hot_row,
            spark.createDataFrame(spans),
        )

    def share_out(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by `_task`, keeping only rows in this batch's output partitions."""
        return self._with_task(df).repartitionById(self.tasks, "_task")

    def distinct(self) -> DataFrame:
        """Return the deduplicated rows, repartitioned by task and sorted by `_part`.

        A plain `distinct` holds a whole input split in memory, and then a fixed fraction of all rows, so this
        repartitions first. With a hot row, a salted pass reduces its duplicates before they reach a single task.
        """
        df = self._with_task(self.rows)
        if self.has_hot_row:
            salted_df = df.withColumn("_split", F.spark_partition_id())
            df = (
                salted_df.repartition(self.tasks, "row_hash", "_split")
                .distinct()
                .drop("_split")
            )
        # Duplicates share a rank, which equals the row number of the first occurrence.
        dedup_window = Window.partitionBy(*_PARTITIONING_COLUMNS).orderBy(
            *(name for name in df.columns if name not in _PARTITIONING_COLUMNS)
        )
        is_first = F.row_number().over(dedup_window) == F.rank().over(dedup_window)
        repartitioned_df = df.repartitionById(self.tasks, "_task")
        return (
            repartitioned_df.withColumn("_first", is_first)
            .filter("_first")
            .drop("_first", "_task")
        )

    def _with_task(self, df: DataFrame) -> DataFrame:
        """Add a `_task` id that divides `spans` into equal byte ranges, splitting partitions by `row_hash` as needed.

        Large partitions thus get many tasks, while the output file count stays below partitions plus tasks.
        """
        task_id = F.expr(
            f"int((_start + pmod(row_hash, _size)) div {self.size_bytes // self.tasks + 1})"
        )
        return (
            df.join(F.broadcast(self.spans), "_part")
            .withColumn("_task", task_id)
            .drop("_start", "_size")
        )


def null_safe_anti_join(
    batch_df: DataFrame,
    existing_df: DataFrame,
    join_keys: Sequence[str],
    partitioned_batch: PartitionedBatch | None = None,
) -> DataFrame:
    """Return the batch rows with no match in `existing_df` on `join_keys`, using null-safe equality.

    With `partitioned_batch`, the join uses and preserves its task partitioning. The join keys must then
    include `_part` and `row_hash`.
    """
    existing_df = existing_df.select(*join_keys)
    null_safe_conditions = {
        key: f"arrival.{key} <=> earlier.{key}" for key in join_keys
    }
    if partitioned_batch is None:
        return batch_df.alias("arrival").join(
            existing_df.alias("earlier"),
            exprs(*null_safe_conditions.values()),
            "left_anti",
        )
    join_conditions = [
        f"arrival.{key} = earlier.{key}" for key in _PARTITIONING_COLUMNS
    ]
    join_conditions += [
        null_safe_conditions[key]
        for key in join_keys
        if key not in _PARTITIONING_COLUMNS
    ]
    left_df = partitioned_batch.share_out(batch_df).alias("arrival")
    right_df = partitioned_batch.share_out(existing_df).alias("earlier")
    # Use a left join and filter: Spark would push an anti join below the repartition, adding a shuffle.
    unmatched_df = left_df.join(right_df, exprs(*join_conditions), "left").filter(
        "earlier._task IS NULL"
    )
    return unmatched_df.select("arrival.*").drop("_task")
