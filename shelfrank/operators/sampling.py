"""Seeded random samples and splits that are reproducible regardless of input order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import draws, exprs
from shelfrank.functions.records import with_null_flags
from shelfrank.operators.joins import find_hot_keys
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.pairs import PairSpace
from shelfrank.session import checkpoint

# Number of leading bits of a row's random value that determine its histogram bucket.
_BAND_BITS = 12


def sample_rows(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each key independently with probability `fraction`."""
    return df.where(f"{draws.uniform(seed, 'sample', *keys)} < {float(fraction)}D")


def mark_evaluation_rows(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Add `is_eval`, true with probability `fraction`. A key's split does not depend on other rows."""
    random_expr = draws.uniform(seed, "split", *keys)
    return df.selectExpr("*", f"{random_expr} < {float(fraction)}D AS is_eval")


def sample_one_per_group(
    df: DataFrame, key: str, seed: int, count_name: str
) -> DataFrame:
    """Uniformly sample one row per group and include the group's row count.

    Each distinct row gets an exponentially distributed priority with its duplicate count as the rate,
    and the minimum is selected. Both steps are aggregations, so hot keys are partially aggregated
    before each shuffle. If there are no hot keys, both steps share a single shuffle.
    """
    if find_hot_keys(df, key) is None:
        df = df.repartition(key)
    fields = [column for column in df.columns if column != key]
    priority_expr = f"-ln({draws.uniform(seed, 'one per group', key, with_null_flags(fields))}) / count"
    sampled_row_expr = (
        f"min(struct({priority_expr} AS _wait, {', '.join(fields)})) AS winner"
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(*exprs(f"sum(count) AS {count_name}", sampled_row_expr))
        .selectExpr(key, count_name, *(f"winner.{field}" for field in fields))
    )


def sample_negative_pairs(
    space: PairSpace, limit: int, seed: int, fraction: float = 1.0
) -> DataFrame:
    """Sample each unbought pair with probability `fraction`, then downsample to at most `limit` pairs.

    This is equivalent to drawing the sample size first and taking a uniform sample of exactly that size.
    """
    rng = np.random.default_rng(abs(seed))
    return space.draw_exactly(
        lambda unbought_count: min(limit, int(rng.binomial(unbought_count, fraction))),
        seed,
    )


def mark_stratified_evaluation_rows(
    df: DataFrame, keys: Sequence[str], label_col: str, fraction: float, seed: int
) -> DataFrame:
    """Add `is_eval`, true for an exact random `fraction` (rounded down) of each class, labelled 0 or 1.

    Selects the rows with the lowest random values in each class. A histogram locates the bucket that
    contains the cutoff, and only that bucket is sorted. `keys` must uniquely identify each row. The
    input is scanned three times.
    """
    random_expr = draws.random_bits(seed, "split", *keys)
    bucket_expr = f"shiftright({random_expr}, {64 - _BAND_BITS})"
    sort_key = f"struct({random_expr} AS _draw, {', '.join(keys)})"
    histogram = (
        df.groupBy(*exprs(label_col, f"{bucket_expr} AS band"))
        .count()
        .toArrow()
        .to_pandas()
    )

    bucket_filters = []
    cutoff_positions = []
    offset = 0
    for label, buckets in histogram.sort_values("band").groupby(label_col):
        sizes = buckets["count"].to_numpy()
        if eval_count := min(
            int(sizes.sum()), max(0, floor_fraction(int(sizes.sum()), fraction))
        ):
            cutoff_index = np.searchsorted(np.cumsum(sizes), eval_count)
            bucket_filters.append(
                f"{label_col} = {label} AND {bucket_expr} = {buckets['band'].iloc[cutoff_index]}"
            )
            cutoff_positions.append(
                int(offset + eval_count - sizes[:cutoff_index].sum() - 1)
            )
            offset += sizes[cutoff_index]
    if not cutoff_positions:
        return df.selectExpr("*", "false AS is_eval")

    boundary_rows = df.where(" OR ".join(bucket_filters)).selectExpr(
        label_col, f"{sort_key} AS _last"
    )
    cutoffs = number_rows(checkpoint(boundary_rows), [label_col, "_last"]).rows.where(
        F.col("position").isin(cutoff_positions)
    )
    return df.join(F.broadcast(cutoffs.drop("position")), label_col, "left").selectExpr(
        *df.columns, f"coalesce({sort_key} <= _last, false) AS is_eval"
    )


def floor_fraction(count: int, fraction: float) -> int:
    """Return `floor(count * fraction)`, treating `fraction` as an exact decimal."""
    return math.floor(count * Fraction(str(fraction)))
