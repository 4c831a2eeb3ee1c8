"""Train the logistic regression purchase model on labelled rows.

The loss is the weighted mean log loss plus `l2_reg / 2` times the sum of the squared weights. The rows are
partitioned by user once. In every pass, each task solves for its users' optimal weights given the current
shared weights, and returns per-level sums. The shared weights are thus optimised with the user weights
profiled out of the loss, which converges to the joint minimum without collecting user ids to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions import exprs
from shelfrank.functions.matrices import flatten_lists, parent_indices
from shelfrank.models.logistic.design import (
    DesignMatrix,
    group_features,
    level_key,
    aggregate_levels,
)
from shelfrank.models.logistic.examples import LABEL
from shelfrank.models.logistic.model import INTERCEPT, LogisticModel
from shelfrank.models.logistic.solver import MAX_ITERATIONS, LossExpansion, minimise
from shelfrank.operators.reduction import sum_arrays
from shelfrank.session import checkpoint, run_concurrently, compute_task_count

log = logging.getLogger(__name__)

# Saved weights are rounded to multiples of this step, which is far below any tolerance. Their sums are
# then exact regardless of summation order, so all jobs rank pairs identically.
WEIGHT_STEP = 2.0**-40

_MIN_ROWS_PER_TASK = 30_000
_MOST_ROWS_PER_TASK = 5_000_000
_ROWS_PER_BLOCK = 30_000
_USER_TOLERANCE = 1e-8
_CLASS_LABELS = {"positives": 1, "negatives": 0}

# User attributes are run-length encoded. Only the product and the two class counts are stored per row.
_BLOCK_FIELDS = {
    "has_weight": np.bool_,
    "run_owners": np.int32,
    "run_lengths": np.int32,
    "run_levels": np.int32,
    "products": np.int32,
}


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class SolverConfig:
    """Loss settings and stopping criteria for the solver.

    With `balanced`, both classes have equal total weight; otherwise all rows do. If `l2_reg` is unset,
    every model weight gets a standard normal prior. The `tolerance` is in log-odds.
    """

    l2_reg: float | None = None
    balanced: bool = True
    max_iterations: int = MAX_ITERATIONS
    tolerance: float = 1e-4


def fit(
    rows: DataFrame, features: Sequence[str], solver: SolverConfig = SolverConfig()
) -> LogisticModel:
    """Fit a model to rows containing the label and the `features`. The input is scanned four times."""
    return Trainer.prepare(rows, features).fit(solver)


def build_constant_model(spark: SparkSession) -> LogisticModel:
    """Build a fallback model that scores all pairs equally, for when there is no usable training data."""
    feature, value = INTERCEPT
    intercept_df = spark.range(1).selectExpr(
        f"'{feature}' AS feature", f"'{value}' AS feature_value", "0D AS weight"
    )
    return LogisticModel.from_rows(intercept_df, {"iterations": 0, "converged": False})


@dataclass(frozen=True)
class Trainer:
    """Fits models on training data packed into reusable `blocks`. No user is split across blocks."""

    features: Sequence[str]
    design: DesignMatrix
    blocks: DataFrame
    tasks: int
    positives: int
    negatives: int

    @classmethod
    def prepare(cls, rows: DataFrame, features: Sequence[str]) -> Trainer:
        """Pack rows into blocks. Duplicates become counts, so the catalogue size bounds each user's data."""
        spark = rows.sparkSession
        feature_groups = group_features(features)

        def count_classes() -> tuple[int, int]:
            positives, negatives = rows.selectExpr(
                f"count_if({LABEL} = 1)", f"count_if({LABEL} = 0)"
            ).first()
            if not positives or not negatives:
                raise SingleClassError(
                    f"got {positives} positive and {negatives} negative rows"
                )
            return positives, negatives

        def count_levels(groups: Sequence[Sequence[str]]) -> DataFrame:
            return aggregate_levels(
                rows.groupBy(*chain(*groups)).count(), groups, "count"
            )

        levels_df = reduce(
            DataFrame.union,
            (
                count_levels(groups)
                for groups in (feature_groups[:1], feature_groups[1:])
                if groups
            ),
        )
        class_counts, design = run_concurrently(
            spark, count_classes, lambda: DesignMatrix.collect(levels_df)
        )
        num_tasks = compute_task_count(
            spark, sum(class_counts), _MIN_ROWS_PER_TASK, _MOST_ROWS_PER_TASK
        )
        broadcast_keys = spark.sparkContext.broadcast(design.keys)

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for user_rows in _rebatch_by_user(batches):
                yield _pack_block(user_rows, broadcast_keys.value)

        binary_fields = (f"{name} binary" for name in (*_BLOCK_FIELDS, "counts"))
        schema = ", ".join(["user_ids array<string>", *binary_fields])
        blocks_df = checkpoint(
            _sort_by_user(rows, features, num_tasks).mapInArrow(encode_blocks, schema)
        )
        return cls(features, design, blocks_df, num_tasks, *class_counts)

    def fit(self, solver: SolverConfig) -> LogisticModel:
        """Fit a model. Its settings record the `solver`, the `iterations` used and whether it `converged`."""
        return self._fit(solver)[0]

    def fit_and_score(self, solver: SolverConfig) -> tuple[LogisticModel, float, float]:
        """Fit a model and return it with its mean predicted probabilities for positive and negative rows."""
        model, unpack_block = self._fit(solver)

        def accumulate_probabilities(sums: np.ndarray, batch: pa.RecordBatch) -> None:
            for block in map(unpack_block, _iter_blocks(batch)):
                sums += block.likelihoods() @ block.counts

        positive_sum, negative_sum = sum_arrays(
            self.blocks.drop("user_ids"), self.tasks, (2,), accumulate_probabilities
        ).tolist()
        return model, positive_sum / self.positives, negative_sum / self.negatives

    def _fit(
        self, solver: SolverConfig
    ) -> tuple[LogisticModel, Callable[[dict], _Block]]:
        """Return the fitted model and a function that tasks use to unpack a block with the fitted weights."""
        spark = self.blocks.sparkSession
        class_counts = np.array([self.positives, self.negatives])
        class_weights = (
            1 / (2 * class_counts)
            if solver.balanced
            else np.full(2, 1 / class_counts.sum())
        )
        l2_reg = (
            float(class_counts @ class_weights**2)
            if solver.l2_reg is None
            else solver.l2_reg
        )
        if l2_reg <= 0:
            raise ValueError(
                "l2_reg must be positive: the ids determine all other features"
            )

        def compute_loss_expansion(terms: np.ndarray) -> LossExpansion:
            broadcast_terms = spark.sparkContext.broadcast(terms)

            def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
                for packed in _iter_blocks(batch):
                    _Block(packed, broadcast_terms.value, class_weights, l2_reg).add_to(
                        sums
                    )

            sums = sum_arrays(
                self.blocks.drop("user_ids"),
                self.tasks,
                LossExpansion.shape(self.design),
                accumulate,
            )
            broadcast_terms.unpersist()
            return LossExpansion.from_sums(sums)

        solution = minimise(
            self.design,
            compute_loss_expansion,
            l2_reg,
            solver.tolerance,
            solver.max_iterations,
        )
        if not solution.converged:
            log.warning(
                "the purchase model has not converged after %d passes",
                solution.iterations,
            )
        broadcast_final_terms = spark.sparkContext.broadcast(
            self.design.terms(solution.weights)
        )

        def unpack_block(packed: dict) -> _Block:
            return _Block(packed, broadcast_final_terms.value, class_weights, l2_reg)

        def compute_user_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed in (row for batch in batches for row in _iter_blocks(batch)):
                yield unpack_block(packed).weight_rows(packed["user_ids"])

        user_weights_df = self.blocks.mapInArrow(
            compute_user_weights, "user_id string, weight double, copies double"
        )
        weights_df = self.design.weight_rows(spark, solution.weights).union(
            user_weights_df.selectExpr("'user_id'", "*")
        )
        settings = asdict(replace(solver, l2_reg=l2_reg)) | {
            "features": list(self.features)
        }
        convergence_info = {
            "iterations": solution.iterations,
            "converged": solution.converged,
        }
        return self._as_model(weights_df, settings | convergence_info), unpack_block

    def _as_model(self, weights: DataFrame, settings: dict) -> LogisticModel:
        rounded_weight_expr = (
            f"rint(weight / {WEIGHT_STEP}D) * {WEIGHT_STEP}D AS weight"
        )
        weights = checkpoint(
            weights.selectExpr(
                "feature", "feature_value", rounded_weight_expr, "copies"
            )
        )
        # An all-null feature has no weights, but still needs a mean.
        zero_totals_df = weights.sparkSession.range(1).selectExpr(
            f"explode(array({', '.join(map(repr, self.features))}))", "0D"
        )
        mean_weights_df = (
            weights.where(f"feature != '{INTERCEPT[0]}'")
            .selectExpr("feature", "weight * copies AS total")
            .union(zero_totals_df)
            .groupBy("feature")
            .agg(
                *exprs(
                    "string(NULL)", f"sum(total) / {self.positives + self.negatives}L"
                )
            )
        )
        return LogisticModel.from_rows(
            weights.drop("copies").union(mean_weights_df), settings
        )


def _sort_by_user(
    rows: DataFrame, features: Sequence[str], num_tasks: int
) -> DataFrame:
    """Select the user id, attribute and product level keys and class counts, then partition and sort by user."""
    product_group, *user_groups = group_features(features)
    key_exprs = {
        f"key_{index}": level_key(group)
        for index, group in enumerate([*user_groups, product_group])
    }
    keyed_df = rows.selectExpr(
        "user_id" if "user_id" in features else "string(NULL) AS user_id",
        *(f"{key_expr} AS {name}" for name, key_expr in key_exprs.items()),
        *(
            f"bigint({LABEL} <=> {label}) AS {name}"
            for name, label in _CLASS_LABELS.items()
        ),
    )
    if "user_id" not in features:
        keyed_df = keyed_df.groupBy("user_id", *key_exprs).agg(
            *exprs(*(f"sum({name}) AS {name}" for name in _CLASS_LABELS))
        )
    null_salt_expr = f"if(user_id IS NULL, xxhash64({', '.join(key_exprs)}), 0)"
    return keyed_df.repartition(
        num_tasks, *exprs("user_id", null_salt_expr)
    ).sortWithinPartitions("user_id")


def _rebatch_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split sorted rows at user boundaries, aggregating duplicates for a user carried into the next batch."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.Table.from_batches([batch])])
        if len(table) >= _ROWS_PER_BLOCK:
            last_user_id = table["user_id"][-1]
            split_index = (
                pc.index(table["user_id"], last_user_id).as_py()
                if last_user_id.is_valid
                else len(table)
            )
            if split_index:
                yield table.slice(0, split_index)
            grouped = table.slice(split_index).group_by(
                table.column_names[: -len(_CLASS_LABELS)], use_threads=False
            )
            table = pa.table(
                grouped.aggregate([(name, "sum") for name in _CLASS_LABELS]).columns,
                schema=table.schema,
            )
        pending = [table] if len(table) else []
    yield from pending


def _pack_block(rows: pa.Table, level_index: pd.Index) -> pa.RecordBatch:
    """Pack a group of users' rows into one block, storing counts in the smallest dtype that fits."""
    user_ids, *level_keys, positives, negatives = rows.columns
    encoded_users = user_ids.combine_chunks().dictionary_encode(null_encoding="encode")
    levels = np.stack(
        [
            encoded_users.indices,
            *(level_index.get_indexer(np.asarray(column)) for column in level_keys),
        ]
    )
    sort_order = np.lexsort(levels[::-1])
    group_starts = _find_run_starts(levels[:, sort_order])
    distinct_levels = levels[:, sort_order[group_starts]]
    counts = np.add.reduceat(
        np.column_stack([positives, negatives])[sort_order], group_starts
    )
    run_starts = _find_run_starts(distinct_levels[:-1])
    arrays = {
        "has_weight": encoded_users.dictionary.is_valid(),
        "run_owners": distinct_levels[0, run_starts],
        "run_lengths": np.diff(run_starts, append=len(group_starts)),
        "run_levels": distinct_levels[1:-1, run_starts].T,
        "products": distinct_levels[-1],
    }
    packed = {
        name: [np.asarray(arrays[name], dtype).tobytes()]
        for name, dtype in _BLOCK_FIELDS.items()
    }
    packed["counts"] = [counts.astype(np.min_scalar_type(counts.max())).tobytes()]
    distinct_user_ids = pa.ListArray.from_arrays(
        [0, len(encoded_users.dictionary)], encoded_users.dictionary
    )
    return pa.record_batch({"user_ids": distinct_user_ids, **packed})


def _find_run_starts(matrix: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical columns, beginning with 0."""
    return np.flatnonzero(
        np.append(True, (matrix[:, 1:] != matrix[:, :-1]).any(axis=0))
    )


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield blocks as dicts, copying one at a time because a batch may hold all of a task's blocks."""
    for index in range(len(batch)):
        yield from batch.slice(index, 1).to_pylist()


class _Block:
    """An unpacked block of rows within a task, with each user's optimal weight for the given terms."""

    def __init__(
        self, packed: dict, terms: np.ndarray, class_weights: np.ndarray, l2_reg: float
    ):
        self.has_weight, self.run_owners, run_lengths, run_levels, products = (
            np.frombuffer(packed[name], dtype) for name, dtype in _BLOCK_FIELDS.items()
        )
        counts = np.frombuffer(
            packed["counts"], f"u{len(packed['counts']) // (2 * len(products))}"
        )
        self.products = products.astype(np.intp)
        self.counts = counts.reshape(-1, 2).astype(np.float64)
        self.run_levels = run_levels.reshape(
            len(run_lengths), len(run_levels) // len(run_lengths)
        ).T
        self.run_starts = np.cumsum(run_lengths) - run_lengths
        self.lengths = np.bincount(self.run_owners, run_lengths).astype(np.intp)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.share, self.bought = (
            self.counts @ class_weights,
            self.counts[:, 0] * class_weights[0],
        )
        self.l2_reg, self.weights = l2_reg, np.zeros(len(self.has_weight))

        self.shared = terms[self.products] + np.repeat(
            terms[self.run_levels].sum(axis=0), run_lengths
        )
        newton_steps = np.ones(1)
        while np.abs(newton_steps).max() > _USER_TOLERANCE:
            self.margins = self.shared + np.repeat(self.weights, self.lengths)
            probabilities = _sigmoid(self.margins)
            expected_positives = self.share * probabilities
            self.slopes = expected_positives - self.bought
            self.curvatures = expected_positives * (1 - probabilities)
            self.stiffness = np.add.reduceat(self.curvatures, self.starts) + l2_reg
            user_gradients = (
                np.add.reduceat(self.slopes, self.starts) + l2_reg * self.weights
            )
            newton_steps = self.has_weight * user_gradients / self.stiffness
            # With log1p damping, a Newton step on a logistic loss never overshoots.
            self.weights -= np.sign(newton_steps) * np.log1p(np.abs(newton_steps))

    def likelihoods(self) -> np.ndarray:
        """Return the predicted purchase probability of each row."""
        return _sigmoid(self.shared + np.repeat(self.weights, self.lengths))

    def add_to(self, sums: np.ndarray) -> None:
        """Add this block's loss, gradients and curvatures to the sums of a `LossExpansion`, in place."""
        # A user's optimal weight partly offsets a change in a term, which reduces the curvature: slightly for
        # a product term, which affects one of their rows, and strongly for an attribute term, which affects all.
        inverse_hessians = self.has_weight / self.stiffness
        product_curvatures = self.curvatures * (
            1 - np.repeat(inverse_hessians, self.lengths) * self.curvatures
        )
        np.add.at(sums[0], self.products, self.slopes)
        np.add.at(sums[1], self.products, product_curvatures)

        run_gradients = np.add.reduceat(self.slopes, self.run_starts)
        attribute_curvatures = np.add.reduceat(self.curvatures, self.run_starts)
        attribute_curvatures *= np.where(
            inverse_hessians > 0, inverse_hessians * self.l2_reg, 1
        )[self.run_owners]
        for levels in self.run_levels:
            np.add.at(sums[0], levels, run_gradients)
            np.add.at(sums[1], levels, attribute_curvatures)
        softplus = np.maximum(self.margins, 0) + np.log1p(np.exp(-np.abs(self.margins)))
        losses = self.share * softplus - self.bought * self.margins
        sums[:, -1] += (
            losses.sum() + self.l2_reg * np.sum(self.weights**2) / 2,
            attribute_curvatures.sum(),
        )

    def weight_rows(self, user_ids: list[str | None]) -> pa.RecordBatch:
        """Return the weight and training row count of each non-null user."""
        row_counts = np.add.reduceat(self.counts.sum(axis=1), self.starts)
        columns = {
            "user_id": pa.array(user_ids, pa.string()),
            "weight": self.weights,
            "copies": row_counts,
        }
        return pa.record_batch(columns).filter(self.has_weight)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
