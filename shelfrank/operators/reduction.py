"""Tree aggregation of fixed-size arrays of statistics across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors merge partial sums in groups of FAN_IN until the remainder fits in COLLECTED_BYTES.
FAN_IN = 32
COLLECTED_BYTES = 32 * 2**20

Accumulator = Callable[[np.ndarray, pa.RecordBatch], None]


def sum_arrays(
    df: DataFrame, num_partitions: int, shape: tuple[int, ...], accumulate: Accumulator
) -> np.ndarray:
    """Aggregate `df` into a zero-initialised array by calling `accumulate(total, batch)` on each batch.

    Each of the `num_partitions` tasks produces one partial sum. These are merged by tree reduction,
    so the amount of data collected to the driver does not grow with the table.
    """

    def compute_partial_sums(source: DataFrame, add_batch: Accumulator) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                add_batch(total, batch)
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch({"part": partition_id, "total": [total.tobytes()]})

        return source.mapInArrow(sum_partition, "part int, total binary")

    def merge_partial_sums(total: np.ndarray, batch: pa.RecordBatch | pa.Table) -> None:
        for partial in batch["total"]:
            total += np.frombuffer(partial.as_buffer()).reshape(shape)

    max_collect_partitions = max(1, COLLECTED_BYTES // (8 * math.prod(shape)))
    sums = compute_partial_sums(df, accumulate)
    while num_partitions > max_collect_partitions:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        sums = compute_partial_sums(
            sums.repartitionById(num_partitions, F.col("part")), merge_partial_sums
        )
    result = np.zeros(shape)
    merge_partial_sums(result, sums.toArrow())
    return result
