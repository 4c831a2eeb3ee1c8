"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from shelfrank.session import checkpoint, run_concurrently, task_count

# Maximum measured size at which a join side is broadcast.
BROADCAST_BYTES = 64 * 2**20

# Fraction of rows sampled to detect hot keys.
HOT_KEY_SAMPLE = 0.01

# Salt buckets are sized so that this many make up an average task, subject to a minimum sampled row count.
_SALTS_PER_TASK = 4
_MIN_SAMPLE_OCCURRENCES = 4
_FIELD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Dimension:
    """A lookup table with size statistics, used to choose a safe join strategy."""

    rows: DataFrame
    count: int
    size_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> Dimension:
        """Count the rows and estimate the size of `df`, which should be cheap to rescan, such as a stored table."""
        row_count, size_bytes = df.selectExpr(
            "count(*)", f"sum({row_size_expr(df.schema)})"
        ).first()
        return cls(df, row_count, size_bytes or 0)

    @classmethod
    def build(cls, df: DataFrame) -> Dimension:
        """Checkpoint a derived DataFrame to avoid recomputation, then measure it."""
        return cls.measure(checkpoint(df))

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def select(self, *columns: str) -> Dimension:
        """Select or rename columns. The measured size remains an upper bound."""
        return replace(self, rows=self.rows.selectExpr(*columns))

    def attach(
        self,
        facts_df: DataFrame,
        join_key: str,
        how: str = "left",
        *,
        skewed: bool = True,
    ) -> DataFrame:
        """Join this table to `facts_df`, using a broadcast join if it is small and a salted join otherwise.

        Pass `skewed=False` to skip hot key detection and salting when `facts_df` cannot have hot keys.
        """
        if self.is_small:
            return facts_df.join(F.broadcast(self.rows), join_key, how)
        if skewed:
            return salted_join(facts_df, self.rows, join_key, how)
        return facts_df.join(self.rows, join_key, how)


def find_hot_keys(df: DataFrame, join_key: str) -> DataFrame | None:
    """Return the `join_key` values that need multiple salts, with their `_salts` counts, or None if none do.

    Each hot key has more rows than one salt bucket holds, so there are fewer than four per task and
    they are safe to collect and broadcast.
    """
    num_buckets = _SALTS_PER_TASK * task_count(df.sparkSession)
    sample_df = (
        df.select(join_key)
        .filter(f"{join_key} IS NOT NULL")
        .sample(HOT_KEY_SAMPLE, seed=0)
    )
    # The rollup's grand total sorts first. Its key is null, so its `keys` array is empty.
    top_keys = (
        sample_df.rollup(join_key)
        .count()
        .orderBy(F.desc("count"), join_key)
        .limit(num_buckets)
    )
    top_keys = top_keys.selectExpr(
        f"array_compact(array({join_key})) AS keys", "count"
    ).toArrow()
    counts = top_keys["count"].to_numpy()
    salt_counts = np.ceil(
        counts[1:] / max(counts.max(initial=0) / num_buckets, _MIN_SAMPLE_OCCURRENCES)
    ).astype(np.int32)
    hot_keys = pa.table(
        {join_key: pc.list_flatten(top_keys["keys"]), "_salts": salt_counts}
    ).filter(salt_counts > 1)
    return (
        F.broadcast(df.sparkSession.createDataFrame(hot_keys))
        if len(hot_keys)
        else None
    )


def salted_join(
    facts_df: DataFrame, other_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on `join_key`, salting the null and hot keys of `facts_df` to spread them across partitions.

    `how` must not keep unmatched rows of `other_df`.
    """
    return join_with_salts(
        facts_df, other_df, join_key, find_hot_keys(facts_df, join_key), how
    )


def join_with_salts(
    facts_df: DataFrame,
    other_df: DataFrame,
    join_key: str,
    hot_keys_df: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Like `salted_join`, but with hot keys precomputed by `find_hot_keys`."""
    facts_df, other_df = _add_salt(facts_df, other_df, join_key, hot_keys_df, "_salt")
    return facts_df.join(other_df.hint("merge"), [join_key, "_salt"], how).drop("_salt")


def grid_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join with both sides salted, for keys that may be hot on either or both sides."""
    left_hot_keys_df, right_hot_keys_df = run_concurrently(
        left_df.sparkSession,
        lambda: find_hot_keys(left_df, join_key),
        lambda: find_hot_keys(right_df, join_key),
    )
    left_df, right_df = _add_salt(left_df, right_df, join_key, left_hot_keys_df, "_row")
    right_df, left_df = _add_salt(
        right_df, left_df, join_key, right_hot_keys_df, "_column"
    )
    return left_df.join(right_df.hint("merge"), [join_key, "_row", "_column"]).drop(
        "_row", "_column"
    )


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    join_key: str,
    hot_keys_df: DataFrame | None,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each `skewed_df` row one of its key's salts, and replicate each `replicated_df` row once per salt.

    The salt hashes the row and its input partition id, so identical rows from different partitions spread out too.
    """

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_salts", F.lit(1))
            if hot_keys_df is None
            else df.join(hot_keys_df, join_key, "left")
        )

    hashable_columns = (
        f"`{column}`" for column, dtype in skewed_df.dtypes if "map<" not in dtype
    )
    salt_count_expr = f"if({join_key} IS NULL, {task_count(skewed_df.sparkSession) * _SALTS_PER_TASK}, coalesce(_salts, 1))"
    row_salt = F.expr(
        f"pmod(hash(spark_partition_id(), {', '.join(hashable_columns)}), {salt_count_expr})"
    )
    exploded_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    return (
        with_salt_counts(skewed_df).withColumn(salt_column, row_salt).drop("_salts"),
        with_salt_counts(replicated_df)
        .withColumn(salt_column, exploded_salts)
        .drop("_salts"),
    )


def row_size_expr(schema: StructType) -> str:
    """Return a SQL expression that estimates a row's size in a hash table, in bytes."""
    overhead_expr = f"{_FIELD_OVERHEAD_BYTES * (len(schema) + 1)}L"
    return " + ".join(
        [
            overhead_expr,
            *(f"coalesce({_payload_size_expr(field)}, 0)" for field in schema),
        ]
    )


def _payload_size_expr(field: StructField) -> str:
    column, dtype = f"`{field.name}`", field.dataType
    if isinstance(dtype, StringType | BinaryType):
        return f"octet_length({column})"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"8 * array_size({column})"
    if isinstance(dtype, ArrayType | MapType | StructType):
        return f"octet_length(to_json({column}))"
    return "0"
