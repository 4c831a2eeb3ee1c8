"""Matrix factorization training with alternating least squares (ALS).

MLlib's ALS is not used because it has no warm start, requires 32-bit ids, and collects all buyers of a
product in one task, which a best seller would overload. Here a product's normal equations are
aggregated map-side, so no task ever holds more than one batch of its buyers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import draws
from shelfrank.functions.matrices import (
    flatten_lists,
    find_indices,
    parent_indices,
    to_lists,
    to_matrix,
)
from shelfrank.models.factorization.model import Factorization
from shelfrank.models.factorization.objective import Objective
from shelfrank.operators.joins import Dimension
from shelfrank.operators.reduction import sum_arrays
from shelfrank.session import checkpoint, run_concurrently, compute_task_count

# Training stops once the relative change in the product factors (by norm) is within TOLERANCE,
# or after at most ITERATIONS iterations by default.
TOLERANCE = 0.05
ITERATIONS = 10

# If the linear systems of all products fit within this limit, every task holds all of them in memory.
CATALOGUE_SYSTEM_BYTES = 128 * 2**20

_INIT_NOISE_SCALE = 0.01
_LEAST_PAIRS_PER_SYSTEM = 20
_MIN_VECTORS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 10_000_000

# Limits for each chunk of baskets: the number of pairs, and the total size of its users' systems.
_PAIRS_PER_STEP = 25_000
_SYSTEM_BYTES_PER_BATCH = 8 * 2**20


def fit(
    feedback: DataFrame,
    objective: Objective = Objective(),
    iterations: int = ITERATIONS,
    seed: int = draws.DEFAULT_SEED,
) -> Factorization:
    """Fit a new model. `feedback` holds one `value` per user and product, and is read repeatedly."""
    trainer = create_trainer(
        feedback, feedback.select("product_id").distinct(), objective
    )
    return trainer.fit(
        objective, initialize_factors(trainer.catalogue, objective, seed), iterations
    )


def fit_ratings(
    ratings: DataFrame, num_factors: int, l2_reg: float, iterations: int, seed: int
) -> Factorization:
    """Fit a new model to explicit feedback.

    The mean rating is the model's bias. The factors are fitted to the mean-centred ratings, so that
    predictions for pairs with little data shrink towards the mean rather than zero.
    """
    (mean,) = ratings.selectExpr("coalesce(avg(value), 0D)").first()
    deviations = ratings.selectExpr(
        "user_id", "product_id", f"value - ({mean!r}D) AS value"
    )
    return replace(
        fit(
            deviations, Objective(num_factors, l2_reg, implicit=False), iterations, seed
        ),
        bias=mean,
    )


def warm_start(
    feedback: DataFrame, products: DataFrame, objective: Objective, iterations: int
) -> Factorization:
    """Refit from the given product factors. Only products with both factors and feedback are included."""
    known_products = Dimension.measure(products.select("product_id"))
    feedback = checkpoint(known_products.attach(feedback, "product_id", "left_semi"))
    trainer = create_trainer(
        feedback, feedback.select("product_id").distinct(), objective
    )
    initial_factors = products.join(trainer.catalogue, "product_id", "left_semi")
    return trainer.fit(objective, initial_factors, iterations, tolerance=0.0)


def fold_in(
    feedback: DataFrame, products: DataFrame, objective: Objective
) -> DataFrame:
    """Solve for the factors of each user in `feedback`, holding the product factors fixed."""
    trainer = create_trainer(
        checkpoint(feedback), products.select("product_id"), objective
    )
    return trainer.best_users(objective, products)


def initialize_factors(
    catalogue: DataFrame, objective: Objective, seed: int
) -> DataFrame:
    """Return initial product factors: the first is 1, to capture popularity, and the rest are noise."""
    noise = f"{_INIT_NOISE_SCALE}D * ({draws.uniform(seed, 'start', 'product_id', 'i')} - 0.5D)"
    factors = (
        f"transform(sequence(1, {objective.num_factors}), i -> if(i = 1, 1D, {noise}))"
    )
    return catalogue.selectExpr("product_id", f"{factors} AS factors")


def create_trainer(
    feedback: DataFrame, catalogue: DataFrame, largest_objective: Objective
) -> BasketTrainer | ShuffleTrainer:
    """Create a trainer for the `catalogue`'s products, reusable for fits up to `largest_objective` in size."""
    products, pair_count = run_concurrently(
        feedback.sparkSession, lambda: Dimension.build(catalogue), feedback.count
    )
    system_bytes = 8 * math.prod(largest_objective.system_shape) * products.count
    if products.is_small and system_bytes <= CATALOGUE_SYSTEM_BYTES:
        return BasketTrainer.prepare(feedback, products.rows, pair_count)
    return ShuffleTrainer.prepare(feedback, products.rows)


@dataclass(frozen=True)
class BasketTrainer:
    """Shuffle-free ALS trainer for a catalogue small enough to broadcast.

    The feedback is grouped once into one basket per user. An iteration is then a single pass: each
    task solves for its users and adds them to the products' systems, which are summed and solved.
    """

    catalogue: DataFrame
    product_ids: pa.ChunkedArray
    baskets: DataFrame
    tasks: int

    @classmethod
    def prepare(
        cls, feedback: DataFrame, catalogue: DataFrame, pair_count: int
    ) -> BasketTrainer:
        """Index the products and group the feedback into baskets, each bounded by the catalogue size."""
        spark = feedback.sparkSession
        ids = catalogue.toArrow().sort_by("product_id")
        product_index = ids.append_column(
            "slot", pa.array(np.arange(len(ids), dtype=np.int32))
        )
        # Every task returns one system per product, so it needs enough pairs to amortise that cost.
        min_pairs_per_task = _LEAST_PAIRS_PER_SYSTEM * (len(ids) + 1)
        num_tasks = compute_task_count(
            spark, pair_count, min_pairs_per_task, _MOST_ROWS_PER_TASK
        )
        baskets = (
            feedback.join(
                F.broadcast(spark.createDataFrame(product_index)), "product_id"
            )
            .repartition(num_tasks, "user_id")
            .groupBy("user_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(slot, double(value) AS value))) AS basket"
                )
            )
            .selectExpr("user_id", "basket.slot AS slots", "basket.value AS values")
        )
        return cls(catalogue, ids["product_id"], checkpoint(baskets), num_tasks)

    def fit(
        self,
        objective: Objective,
        initial_factors: DataFrame,
        iterations: int,
        tolerance: float = TOLERANCE,
    ) -> Factorization:
        """Run ALS from the initial product factors, solving for users and then products in each iteration."""
        products = self._collect(initial_factors, objective)
        for iteration in range(1, max(iterations, 1) + 1):
            previous = products
            products = self._next_products(objective, products)
            if converged := bool(
                np.linalg.norm(products - previous)
                <= tolerance * np.linalg.norm(products)
            ):
                break
        product_factors = initial_factors.sparkSession.createDataFrame(
            pa.table({"product_id": self.product_ids, "factors": to_lists(products)})
        )
        summary = {"iterations": iteration, "converged": converged}
        return Factorization(
            self._users(objective, previous),
            product_factors,
            objective,
            training=summary,
        )

    def best_users(self, objective: Objective, products: DataFrame) -> DataFrame:
        """Solve for every user's factors, holding the given product factors fixed."""
        return self._users(objective, self._collect(products, objective))

    def _collect(self, products: DataFrame, objective: Objective) -> np.ndarray:
        table = products.toArrow()
        factors = table["factors"].take(
            find_indices(self.product_ids, table["product_id"])
        )
        return flatten_lists(factors).reshape(len(factors), objective.num_factors)

    def _users(self, objective: Objective, products: np.ndarray) -> DataFrame:
        broadcast_products = self.baskets.sparkSession.sparkContext.broadcast(products)

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for baskets, users in _solve_baskets(
                    batch, broadcast_products.value, objective
                ):
                    yield pa.record_batch(
                        {"user_id": baskets["user_id"], "factors": to_lists(users)}
                    )

        return self.baskets.mapInArrow(solve, "user_id string, factors array<double>")

    def _next_products(self, objective: Objective, products: np.ndarray) -> np.ndarray:
        broadcast_products = self.baskets.sparkSession.sparkContext.broadcast(products)

        # One extra system at the end accumulates the Gram matrix of all user factors.
        def accumulate_systems(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for baskets, users in _solve_baskets(
                batch, broadcast_products.value, objective
            ):
                slots = baskets["slots"]
                values = flatten_lists(baskets["values"])
                objective.add_feedback(
                    total, flatten_lists(slots), parent_indices(slots), values, users
                )
                total[-1, :, :-1] += users.T @ users

        shape = (len(products) + 1, *objective.system_shape)
        total = sum_arrays(self.baskets, self.tasks, shape, accumulate_systems)
        broadcast_products.unpersist()
        return objective.solve(total[:-1], total[-1, :, :-1])


@dataclass(frozen=True)
class ShuffleTrainer:
    """ALS trainer that keeps user and product factors distributed, for a catalogue of any size.

    The feedback is sorted once by user and once by product. Range partitioning co-locates a typical
    id's feedback, and splits a hot key's feedback across partitions.
    """

    catalogue: DataFrame
    feedback_by: dict[str, DataFrame]

    @classmethod
    def prepare(cls, feedback: DataFrame, catalogue: DataFrame) -> ShuffleTrainer:
        """Sort the feedback by user and by product, recording each row's partition id."""

        def sort(key: str, other_key: str) -> DataFrame:
            return checkpoint(
                feedback.orderBy(key, other_key).selectExpr(
                    "*", "spark_partition_id() AS part"
                )
            )

        by_user, by_product = run_concurrently(
            feedback.sparkSession,
            lambda: sort("user_id", "product_id"),
            lambda: sort("product_id", "user_id"),
        )
        return cls(catalogue, {"user_id": by_user, "product_id": by_product})

    def fit(
        self,
        objective: Objective,
        initial_factors: DataFrame,
        iterations: int,
        tolerance: float = TOLERANCE,
    ) -> Factorization:
        """Run ALS from the initial product factors, solving for users and then products in each iteration."""
        products = checkpoint(initial_factors)
        for iteration in range(1, max(iterations, 1) + 1):
            users = checkpoint(self.best_users(objective, products))
            previous = products
            products = checkpoint(self._best_against(objective, users, "product_id"))
            if converged := _has_converged(previous, products, tolerance):
                break
        return Factorization(
            users,
            products,
            objective,
            training={"iterations": iteration, "converged": converged},
        )

    def best_users(self, objective: Objective, products: DataFrame) -> DataFrame:
        """Solve for every user's factors, holding the given product factors fixed."""
        return self._best_against(objective, products, "user_id")

    def _best_against(
        self, objective: Objective, fixed_factors: DataFrame, key: str
    ) -> DataFrame:
        """Solve for the `key` side. Batches are pre-aggregated into partial systems before the shuffle by id."""
        fixed_key = fixed_factors.columns[0]
        fixed_dimension = Dimension.measure(fixed_factors)
        gram = _gram_matrix(fixed_dimension, objective.num_factors)

        def build_partial_systems(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch[key].dictionary_encode()
                systems = np.zeros((len(ids.dictionary), *objective.system_shape))
                values = np.asarray(batch["value"])
                vectors = to_matrix(batch["factors"])
                row_indices = np.arange(len(batch))
                objective.add_feedback(
                    systems, np.asarray(ids.indices), row_indices, values, vectors
                )
                flat_systems = to_lists(systems.reshape(len(systems), -1))
                yield pa.record_batch({"id": ids.dictionary, "system": flat_systems})

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, sums in _sum_systems_by_id(batches):
                vectors = objective.solve(
                    sums.reshape(len(ids), *objective.system_shape), gram
                )
                yield pa.record_batch({key: ids, "factors": to_lists(vectors)})

        feedback = fixed_dimension.attach(self.feedback_by[key], fixed_key, "inner")
        if not fixed_dimension.is_small:
            feedback = feedback.repartition("part").sortWithinPartitions(key)
        return (
            feedback.select(key, "value", "factors")
            .mapInArrow(build_partial_systems, "id string, system array<double>")
            .repartition("id")
            .sortWithinPartitions("id")
            .mapInArrow(solve, f"{key} string, factors array<double>")
        )


def _solve_baskets(
    batch: pa.RecordBatch, products: np.ndarray, objective: Objective
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split a batch of baskets into chunks, and yield each chunk with its solved user factors."""
    gram = products.T @ products
    max_users = max(
        1, _SYSTEM_BYTES_PER_BATCH // (8 * math.prod(objective.system_shape))
    )
    pair_bounds = [
        *np.unique(parent_indices(batch["slots"])[::_PAIRS_PER_STEP]),
        len(batch),
    ]
    offsets = [
        offset
        for start, end in pairwise(pair_bounds)
        for offset in range(start, end, max_users)
    ]
    for start, end in pairwise([*offsets, len(batch)]):
        baskets = batch.slice(start, end - start)
        slots = baskets["slots"]
        values = flatten_lists(baskets["values"])
        systems = np.zeros((len(baskets), *objective.system_shape))
        objective.add_feedback(
            systems, parent_indices(slots), flatten_lists(slots), values, products
        )
        yield baskets, objective.solve(systems, gram)


def _has_converged(previous: DataFrame, current: DataFrame, tolerance: float) -> bool:
    excess = f"zip_with(factors, earlier, (now, before) -> pow(now - before, 2) - pow({tolerance}D * now, 2))"
    joined = current.join(
        previous.withColumnRenamed("factors", "earlier"), "product_id"
    )
    return joined.selectExpr(
        f"coalesce(sum(aggregate({excess}, 0D, (sum, x) -> sum + x)), 0) <= 0"
    ).first()[0]


def _gram_matrix(vectors: Dimension, num_factors: int) -> np.ndarray:
    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = to_matrix(batch["factors"])
        total += matrix.T @ matrix

    spark = vectors.rows.sparkSession
    num_tasks = compute_task_count(
        spark, vectors.count, _MIN_VECTORS_PER_TASK, _MOST_ROWS_PER_TASK
    )
    return sum_arrays(
        vectors.rows.select("factors").coalesce(num_tasks),
        num_tasks,
        (num_factors, num_factors),
        add,
    )


def _sum_systems_by_id(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum the partial systems by id. Rows with the same id must be adjacent, but may span batches."""
    pending_ids, pending_sums = [], []
    for batch in batches:
        ids = pa.concat_arrays([*pending_ids, batch["id"]]).dictionary_encode()
        offsets = np.flatnonzero(np.diff(np.asarray(ids.indices), prepend=-1))
        sums = np.add.reduceat(
            np.concatenate([*pending_sums, to_matrix(batch["system"])]), offsets
        )
        yield ids.dictionary[:-1], sums[:-1]
        pending_ids = [ids.dictionary[-1:]]
        pending_sums = [sums[-1:]]
    yield from zip(pending_ids, pending_sums)
