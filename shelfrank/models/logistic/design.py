"""The sparse design matrix that maps weights shared across users to margins.

Features are split into groups. A level is one combination of a group's values, and its term is the sum of
their weights. A row has one level per group, so tasks only need the terms, and sum their gradients by level.
User ids are excluded, so the matrix grows only with the catalogue size and attribute cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions import exprs
from shelfrank.functions.records import with_null_flags
from shelfrank.models.logistic.model import INTERCEPT
from shelfrank.operators.joins import Dimension
from shelfrank.sales.attributes import PRODUCT_FEATURES

# Levels are held in memory. If they exceed this size, the fit fails instead of dropping any of them.
MAX_LEVEL_BYTES = 2**30


class TooManyLevelsError(ValueError):
    """The features other than the user id have too many distinct values to fit in memory."""


def group_features(features: Sequence[str]) -> list[list[str]]:
    """Return one group with all product features, followed by one group per user attribute."""
    product_group = [feature for feature in features if feature in PRODUCT_FEATURES]
    return [
        product_group,
        *(
            [feature]
            for feature in features
            if feature not in (*product_group, "user_id")
        ),
    ]


def level_key(group: Sequence[str]) -> str:
    """Return a SQL expression for the hash key that identifies a row's level in a group."""
    return f"xxhash64('{group[0]}', {with_null_flags(group)})" if group else "0L"


def aggregate_levels(
    df: DataFrame, groups: Sequence[Sequence[str]], count_expr: str = "1L"
) -> DataFrame:
    """Return the distinct levels of each group, with `count_expr` summed over their rows as `copies`."""
    level_structs = ", ".join(
        f"""struct('{",".join(group)}' AS features, {level_key(group)} AS key,
            CAST(array({", ".join(group)}) AS array<string>) AS values)"""
        for group in groups
    )
    exploded = df.selectExpr(
        f"inline(array({level_structs}))", f"{count_expr} AS copies"
    )
    return exploded.groupBy("features", "key", "values").agg(
        *exprs("sum(copies) AS copies")
    )


@dataclass(frozen=True)
class DesignMatrix:
    """A sparse level-by-weight indicator matrix in coordinate (COO) format.

    Weight 0 is the intercept. Null feature values have no weight.
    """

    keys: pd.Index
    level_group: np.ndarray
    level_copies: np.ndarray
    cells: pd.MultiIndex
    entry_level: np.ndarray
    entry_weight: np.ndarray

    @classmethod
    def collect(cls, levels: DataFrame) -> DesignMatrix:
        """Collect the output of `aggregate_levels` to the driver after a size check. It must not be empty."""
        dimension = Dimension.build(levels)
        if dimension.size_bytes > MAX_LEVEL_BYTES:
            raise TooManyLevelsError(
                f"{dimension.count} levels; leave product_id out of the features"
            )
        table = dimension.rows.toArrow().sort_by("key").to_pandas()
        level_group = pd.factorize(table["features"], sort=True)[0]
        entries = table[table["features"] != ""].assign(
            features=lambda df: df["features"].str.split(",")
        )
        entries = entries.explode(["features", "values"]).dropna()
        by_feature_value = entries.groupby(["features", "values"])
        intercept_levels = np.flatnonzero(level_group == 0)
        return cls(
            pd.Index(table["key"]),
            level_group,
            table["copies"].to_numpy(),
            by_feature_value.size().index.insert(0, INTERCEPT),
            np.concatenate([intercept_levels, entries.index]),
            np.concatenate(
                [np.zeros_like(intercept_levels), by_feature_value.ngroup() + 1]
            ),
        )

    def terms(self, weights: np.ndarray) -> np.ndarray:
        """Compute each level's term as the sum of its weights."""
        return np.bincount(self.entry_level, weights[self.entry_weight], len(self.keys))

    def by_weight(self, level_values: np.ndarray) -> np.ndarray:
        """For each weight, sum `level_values` over the levels that include it."""
        return np.bincount(
            self.entry_weight, level_values[self.entry_level], len(self.cells)
        )

    def weight_rows(self, spark: SparkSession, weights: np.ndarray) -> DataFrame:
        """Return a DataFrame of `feature`, `feature_value`, `weight` and `copies` (the value's row count)."""
        columns = {
            "feature": self.cells.get_level_values(0),
            "feature_value": self.cells.get_level_values(1),
            "weight": weights,
            "copies": self.by_weight(self.level_copies),
        }
        return spark.createDataFrame(pa.table(columns))
