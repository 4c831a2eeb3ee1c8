"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import new_shared_folder

# Distinguishes rows even when ids are null or duplicated. It is never null, so it is a safe join key.
ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"

# Spark's default batch sizes assume narrow rows. With full documents, batches reach tens of megabytes, and
# the JVM and each Python worker hold several copies. These settings do not affect results.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


class PortableBroadcast:
    """Broadcast variable that pickles this package's classes by value, so executors need not import them."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Any:
        """The broadcast value, unpickled once per task."""
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value

    def destroy(self) -> None:
        """Release the broadcast on the driver and executors. Call only when no task can need it again."""
        self._pickled.destroy()


def use_small_batches(spark: SparkSession) -> None:
    """Apply `SMALL_BATCH_CONF` to the session without overriding values that are already set."""
    for name, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `name.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quote_columns(columns: Sequence[str]) -> list[str]:
    """Backtick-quote column names so that any name is safe in a SQL expression."""
    return ["`{}`".format(name.replace("`", "``")) for name in columns]


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared folder and read it back.

    Unlike a checkpoint, this gives columnar compression and lets downstream steps prune columns.
    """
    path = new_shared_folder(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_rows_and_bytes(df: DataFrame, column: str = "text") -> tuple[int, int]:
    """Return the row count and the total size of `column` in UTF-8 bytes."""
    row_count, total_bytes = df.selectExpr(
        "count(*)", f"sum(octet_length({column}))"
    ).first()
    return row_count, total_bytes or 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. Rows with a null id are dropped.

    The ids are checked first, so the texts are shuffled only if there are duplicates.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs_with_id
    ranked = docs_with_id.selectExpr(
        "doc_id", "struct(*) AS row", "struct(text, md5(to_json(struct(*)))) AS rank"
    )
    return (
        ranked.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
