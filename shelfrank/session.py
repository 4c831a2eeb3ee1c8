"""Spark session setup and helpers for checkpointing, partitioning and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These settings improve performance, cleanup and readability. They do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfrank")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors for checkpoints and unnamed outputs.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return sc.getCheckpointDir()


def new_shared_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/shelfrank-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which reads much faster than `checkpoint` for many narrow rows."""
    path = new_shared_folder(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def compute_task_count(
    spark: SparkSession, total_work: int, least: int, most: int
) -> int:
    """Return a task count that targets between `least` and `most` units of `total_work` per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, total_work // least)
    return max(1, parallelism, -(-total_work // most))


def resize_partitions(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Resize a materialized DataFrame to `num_partitions`, shuffling only to add partitions."""
    return (
        rows.coalesce(num_partitions)
        if rows.rdd.getNumPartitions() >= num_partitions
        else rows.repartition(num_partitions)
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions before expensive per-row work. Large scans are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
