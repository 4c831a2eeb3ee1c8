"""Helpers for running streaming queries with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfrank.sources.files import Folder
from shelfrank.sources.warehouse import Table, Warehouse

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

BatchHandler = Callable[[DataFrame, int], object]


def run_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    mode: str = "append",
) -> None:
    """Run `handler` on each micro-batch of `stream_df`, checkpointing to the warehouse under `name`.

    Without `interval`, process the available files and return. With a trigger interval such as
    '5 minutes', keep polling for new files. On restart, Spark replays the unfinished batch with the
    same batch ID, so `handler` must be idempotent and skip writes already committed for that ID.
    If no file has ever arrived, call `handler` with an empty batch (ID -1) to create its tables.
    """
    checkpoint_path = warehouse.path(f"_streams/{name}")
    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(handler)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Folder(warehouse.spark, checkpoint_path).find("offsets/[0-9]*"):
        null_cols = (
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in stream_df.dtypes
        )
        handler(warehouse.spark.range(0).selectExpr(*null_cols), -1)


def upsert_once(
    table: Table, keys: Sequence[str], changes: DataFrame, number: int
) -> None:
    """Upsert the output of a stateful micro-batch unless batch `number` is already committed."""
    if table.has_batch(number):
        # A replayed batch must still be executed so that the state store advances.
        changes.write.format("noop").mode("append").save()
    else:
        table.upsert(changes, keys, number)
