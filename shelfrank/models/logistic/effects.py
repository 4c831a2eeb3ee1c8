"""The exact effect of each attribute value on purchasing, fitted to all pairs without sampling.

Without id features, users with the same attributes (a "profile") are interchangeable, and likewise for
products. All pairs therefore aggregate to one weighted cell per user profile and product profile,
regardless of the user count. Cells are only materialised inside tasks, in small chunks of user profiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.functions.matrices import flatten_lists, parent_indices
from shelfrank.models.logistic import training
from shelfrank.models.logistic.design import (
    DesignMatrix,
    group_features,
    level_key,
    aggregate_levels,
)
from shelfrank.models.logistic.solver import MAX_ITERATIONS, LossExpansion, minimise
from shelfrank.operators.pairs import PairSpace
from shelfrank.operators.reduction import sum_arrays
from shelfrank.sales.attributes import ATTRIBUTE_FEATURES
from shelfrank.session import checkpoint, run_concurrently, compute_task_count

_TOLERANCE = 1e-11
_CELLS_PER_BATCH = 250_000
_MAX_CELLS_PER_TASK = 200_000_000


def fit_effects(
    space: PairSpace, l2_reg: float, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit the weights (feature, feature_value, weight) that minimise the class-balanced loss.

    The result is empty unless both classes are present. Raises `ArithmeticError` if the fit does not converge.
    """
    spark, (product_group, *user_groups) = space.users.sparkSession, group_features(
        list(ATTRIBUTE_FEATURES)
    )
    profile_expr = f"array({', '.join(map(level_key, user_groups))}) AS levels"
    purchases = (
        space.bought_pairs()
        .groupBy(*exprs(profile_expr, f"{level_key(product_group)} AS product"))
        .count()
        .groupBy("levels")
        .agg(
            *exprs(
                "collect_list(struct(product, count)) AS bought",
                "sum(count) AS positives",
            )
        )
    )
    profiles = checkpoint(
        space.users.groupBy(F.expr(profile_expr))
        .count()
        .join(purchases, "levels", "left")
    )
    n_profiles, n_users, positives = profiles.selectExpr(
        "count(*)", "sum(count)", "sum(positives)"
    ).first()
    if not positives or positives == n_users * space.products.count:
        return training.build_constant_model(spark).weights.limit(0)

    num_tasks = compute_task_count(
        spark, n_profiles * space.products.count, _CELLS_PER_BATCH, _MAX_CELLS_PER_TASK
    )
    columns = [
        "levels",
        "count AS members",
        "nvl(bought.product, array()) AS products",
        "nvl(bought.count, array()) AS pairs",
    ]
    design, partitioned_profiles = run_concurrently(
        spark,
        lambda: DesignMatrix.collect(
            aggregate_levels(space.products.rows, [product_group]).union(
                aggregate_levels(space.users, user_groups, "0L")
            )
        ),
        lambda: checkpoint(
            profiles.repartition(num_tasks, "levels").selectExpr(*columns)
        ),
    )
    negatives = n_users * space.products.count - positives
    loss = _Loss(design.keys, design.level_copies, positives, negatives)

    def evaluate_loss(terms: np.ndarray) -> LossExpansion:
        sums = sum_arrays(
            partitioned_profiles,
            num_tasks,
            LossExpansion.shape(design),
            lambda acc, batch: loss.add(acc, batch, terms),
        )
        return LossExpansion.from_sums(sums)

    result = minimise(design, evaluate_loss, l2_reg, _TOLERANCE, max_iterations)
    if not result.converged:
        raise ArithmeticError(f"the fit did not converge in {max_iterations} passes")
    return design.weight_rows(spark, result.weights).drop("copies")


@dataclass(frozen=True)
class _Loss:
    """The log loss of user profiles against all product profiles (levels with a nonzero `products` count)."""

    keys: pd.Index
    products: np.ndarray
    positives: int
    negatives: int

    def add(self, sums: np.ndarray, batch: pa.RecordBatch, terms: np.ndarray) -> None:
        """Accumulate a batch of user profiles into the sums of a `LossExpansion`."""
        product_levels = np.flatnonzero(self.products)
        chunk_size = max(1, _CELLS_PER_BATCH // len(product_levels))
        for profiles in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            user_levels = self.keys.get_indexer(
                flatten_lists(profiles["levels"])
            ).reshape(len(profiles), -1)
            pos_weights, cell_weights = self._class_shares(profiles, product_levels)
            margins = terms[user_levels].sum(axis=1)[:, None] + terms[product_levels]
            softplus = np.logaddexp(0.0, margins)
            probs = np.exp(margins - softplus)

            gradients = cell_weights * probs - pos_weights
            hessians = cell_weights * probs * (1.0 - probs)
            for level_sums, cell_values in zip(sums, (gradients, hessians)):
                level_sums[product_levels] += cell_values.sum(axis=0)
                np.add.at(
                    level_sums, user_levels, cell_values.sum(axis=1, keepdims=True)
                )
            sums[:, -1] += (
                np.sum(cell_weights * softplus - pos_weights * margins),
                hessians.sum(),
            )

    def _class_shares(
        self, profiles: pa.RecordBatch, product_levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's class-balanced sample weight, for its positive pairs and for all of its pairs."""
        pair_counts = np.outer(
            np.asarray(profiles["members"]), self.products[product_levels]
        )
        pos_counts = np.zeros_like(pair_counts)
        product_keys = profiles["products"]
        column_indices = np.searchsorted(
            product_levels, self.keys.get_indexer(flatten_lists(product_keys))
        )
        pos_counts[parent_indices(product_keys), column_indices] = flatten_lists(
            profiles["pairs"]
        )
        pos_weights = pos_counts / (2 * self.positives)
        return pos_weights, pos_weights + (pair_counts - pos_counts) / (
            2 * self.negatives
        )
