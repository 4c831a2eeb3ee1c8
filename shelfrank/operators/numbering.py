"""Distributed row numbering and row expansion without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions import exprs
from shelfrank.operators.joins import Dimension, row_size_expr
from shelfrank.session import checkpoint, task_count, compute_task_count

# Long sequences are generated in chunks of this size to bound the array held in a single row.
SERIES_RUN = 16_384

_FEISTEL_ROUNDS = 8
_MIN_DRAWS_PER_TASK = 100_000
_MAX_DRAWS_PER_TASK = 10_000_000


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> Dimension:
    """Assign consecutive zero-based row numbers in the given sort order.

    Rows are sorted into range partitions and numbered within each partition. Only one summary row
    per partition is collected to compute the partition offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = sorted_df.groupBy("_part").agg(
        *exprs("min(_serial)", "count(*)", f"sum({row_size_expr(df.schema)})")
    )
    offsets, row_count, total_size = {}, 0, 0
    for partition_id, first_row_id, partition_rows, partition_size in sorted(
        partition_stats.collect()
    ):
        offsets[partition_id] = row_count - first_row_id
        row_count += partition_rows
        total_size += partition_size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    numbered = sorted_df.selectExpr(
        f"_serial + array({offsets_sql})[_part] AS {output_col}", *df.columns
    )
    return Dimension(numbered, row_count, total_size)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the non-null integer column `value_col` over all preceding rows in sort order.

    Sums are computed within range partitions, so no key has to fit in a single task. Only one total
    per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumn("_part", F.spark_partition_id())

    def add_local_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            values = batch[value_col].to_numpy().astype(np.int64)
            yield batch.append_column(
                output_col, pa.array(running_total + np.cumsum(values) - values)
            )
            running_total += values.sum()

    local_sums = checkpoint(
        sorted_df.mapInArrow(
            add_local_prefix_sums,
            StructType([*sorted_df.schema]).add(output_col, "long"),
        )
    )
    totals = dict(local_sums.groupBy("_part").sum(value_col).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return local_sums.withColumn(
        output_col, F.expr(f"{output_col} + array({offsets_sql})[_part]")
    ).drop("_part")


def sample_distinct_ids(
    spark: SparkSession, population_size: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` integers from [0, `population_size`) without replacement, as column `id`.

    Each id is computed from its row index alone, using a Feistel network over the next power of four
    with cycle walking to bring the result into range (Black and Rogaway, "Ciphers with Arbitrary Finite
    Domains", 2002).
    """
    half_bits = np.uint64(max(1, ((population_size - 1).bit_length() + 1) // 2))
    round_keys = np.random.default_rng(abs(seed)).integers(
        2**64, size=(_FEISTEL_ROUNDS, 3), dtype=np.uint64
    )

    def permute(ids: np.ndarray) -> np.ndarray:
        high = ids >> half_bits
        low = ids & (1 << half_bits) - 1
        for offset, multiplier1, multiplier2 in round_keys:
            mixed = (low + offset) * (multiplier1 | 1)
            high, low = low, high ^ ((mixed ^ mixed >> 32) * (multiplier2 | 1)) >> (
                64 - half_bits
            )
        return high << half_bits | low

    def generate_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = permute(batch["id"].to_numpy().astype(np.uint64))
            while (out_of_range := ids >= population_size).any():
                ids[out_of_range] = permute(ids[out_of_range])
            yield pa.record_batch({"id": ids.astype(np.int64)})

    num_tasks = compute_task_count(
        spark, sample_size, _MIN_DRAWS_PER_TASK, _MAX_DRAWS_PER_TASK
    )
    return spark.range(sample_size, numPartitions=num_tasks).mapInArrow(
        generate_ids, "id long"
    )


def expand_rows(df: DataFrame, count_expr: str, output_col: str) -> DataFrame:
    """Repeat each row `count_expr` times, numbering the copies from 1. Counts below 1 drop the row.

    Rows with small counts are exploded without a shuffle. Large counts are split into chunks and
    repartitioned across all tasks, so a count may exceed the capacity of a single array or task.
    """
    small_expansions = df.filter(f"{count_expr} BETWEEN 1 AND {SERIES_RUN}").selectExpr(
        "*", f"explode(sequence(1L, {count_expr})) AS {output_col}"
    )
    chunk_end = f"least({count_expr}, _run_start + {SERIES_RUN - 1})"
    large_expansions = (
        df.filter(f"{count_expr} > {SERIES_RUN}")
        .selectExpr("*", "spark_partition_id() AS _part")
        .selectExpr(
            "*",
            f"explode(sequence(1L, greatest({count_expr}, 1L), {SERIES_RUN}L)) AS _run_start",
        )
        .repartition(task_count(df.sparkSession), "_part", "_run_start")
        .selectExpr(
            *df.columns, f"explode(sequence(_run_start, {chunk_end})) AS {output_col}"
        )
    )
    return small_expansions.unionByName(large_expansions)


def cross_join_numbered(df: DataFrame, numbered: Dimension) -> DataFrame:
    """Cross join `df` with a `number_rows` result. Intended for aggregated inputs on both sides."""
    expanded = expand_rows(df, f"{numbered.count}L", "position")
    positions = expanded.selectExpr(*df.columns, "position - 1 AS position")
    return numbered.attach(positions, "position", "inner", skewed=False)
