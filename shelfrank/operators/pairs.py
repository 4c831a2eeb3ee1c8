"""Generate and sample unbought user-product pairs.

To avoid cross joining users and products, products are indexed and each user's purchases are
stored as a short sorted array of indices. The required pairs are computed within each user's row,
and only those pairs are joined to the products. The cost scales with the size of the output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import draws
from shelfrank.operators.joins import Dimension
from shelfrank.operators.numbering import sample_distinct_ids, with_exclusive_prefix_sum
from shelfrank.session import task_count, compute_task_count

PAIR_KEYS = ["user_id", "product_id"]

# The catalogue is split into contiguous buckets ("shelves") of this many products. This bounds the
# size of every array and group in this module, even for a user who bought every product.
SHELF_WIDTH = 32_768

# Maps the sampled index `pick` to a slot, with a bucket's free slots numbered from `free_before`.
_SAMPLED_SLOT_EXPR = (
    "aggregate(taken, int(pick - free_before), (at, t) -> at + int(t <= at)) AS slot"
)
_FREE_SLOTS_EXPR = "array_except(sequence(0, width - 1), taken)"

# At or above this sampling fraction, listing a bucket's free slots is faster than a search per sample.
_DENSE_SHARE = 0.05

_MIN_SAMPLES_PER_TASK = 30_000
_MAX_SAMPLES_PER_TASK = 2_000_000

# Target users per packed block and pairs per unpacked batch. A batch covers at least one user.
USERS_PER_BLOCK = 256
PAIRS_PER_STEP = 4_096

MIN_PAIRS_PER_TASK = 100_000
MAX_PAIRS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class PairSpace:
    """The set of user-product pairs, defined by users, indexed products and purchases.

    `users` is unique on `user_id`, `products` on `product_id` and `position`, and `bought` on the
    pair of ids. Purchases with an unknown user or product are ignored. Results include all user
    and product columns.
    """

    users: DataFrame
    products: Dimension
    bought: DataFrame

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Join user and product columns onto the distinct `pairs`, dropping unmatched pairs."""
        with_products = self.products.attach(
            pairs.selectExpr(*PAIR_KEYS), "product_id", "inner"
        )
        return with_products.join(self.users, "user_id")

    def bought_pairs(self) -> DataFrame:
        """Return all bought pairs."""
        return self.describe(self.bought)

    def unbought_pairs(self) -> DataFrame:
        """Return all unbought pairs."""
        return self._with_products(self._free_slots(), skewed=False)

    def unbought_blocks(self) -> DataFrame:
        """Pack all unbought pairs for `unpack_blocks`, with a block of `users` and a bucket of `products` per row.

        Each task handles one product bucket and one user shard, so the task count scales with the pair count.
        """
        user_count = self.users.count()
        product_count = self.products.count
        pairs_per_bucket = user_count * min(product_count, SHELF_WIDTH)
        num_shards = compute_task_count(
            self.users.sparkSession,
            pairs_per_bucket,
            MIN_PAIRS_PER_TASK,
            MAX_PAIRS_PER_TASK,
        )
        num_blocks = num_shards * max(
            1, -(-user_count // (num_shards * USERS_PER_BLOCK))
        )
        num_tasks = num_shards * max(1, -(-product_count // SHELF_WIDTH))
        user_blocks = (
            self._shelves()
            .selectExpr("*", f"pmod(xxhash64(user_id), {num_blocks}) AS block")
            .selectExpr(
                "*",
                f"int(start div {SHELF_WIDTH} * {num_shards} + block % {num_shards}) AS task",
            )
            .repartitionById(num_tasks, "task")
            .groupBy("task", "block")
            .agg(F.collect_list(F.struct(*self.users.columns, "taken")).alias("users"))
        )
        product_struct = F.struct(
            "position", *self.products.rows.drop("position").columns
        )
        product_buckets = (
            self.products.rows.groupBy(
                F.expr(f"int(position div {SHELF_WIDTH} * {num_shards}) AS first")
            )
            .agg(F.sort_array(F.collect_list(product_struct)).alias("products"))
            .selectExpr(
                f"explode(sequence(first, first + {num_shards - 1})) AS task",
                "products",
            )
            .repartitionById(num_tasks, "task")
        )
        return user_blocks.join(product_buckets.hint("merge"), "task").select(
            "users", "products"
        )

    def draw_share(self, fraction: float, seed: int) -> DataFrame:
        """Sample each unbought pair independently with probability `fraction`."""
        random_expr = draws.uniform(seed, "share", "user_id", "start + slot")
        return self._with_products(
            self._free_slots().filter(f"{random_expr} < {float(fraction)}D"),
            skewed=False,
        )

    def first_unbought(self, k: int) -> DataFrame:
        """Return each user's first `k` unbought products in catalogue order, with a one-based `rank`."""
        scan_limit = f"least(width, size(taken) + {int(k)})"
        slots = (
            self._counted_shelves()
            .filter(f"free_before < {int(k)}")
            .selectExpr(
                "*",
                f"posexplode(array_except(sequence(0, {scan_limit} - 1), taken)) AS (n, slot)",
            )
            .selectExpr("*", "int(free_before + n + 1) AS rank")
            .filter(f"rank <= {int(k)}")
        )
        return self._with_products(slots, "rank", skewed=True)

    def draw_per_user(self, sample_size: int, seed: int) -> DataFrame:
        """Uniformly sample `sample_size` unbought products per user, with a one-based `draw_number`."""
        sample_expr = draws.sample_distinct_ints(
            "free_total", sample_size, seed, "per user", "user_id"
        )
        slots = (
            self._counted_shelves()
            .selectExpr("*", f"posexplode({sample_expr}) AS (n, pick)")
            .filter("pick >= free_before AND pick < free_before + free")
            .selectExpr("*", "n + 1 AS draw_number", _SAMPLED_SLOT_EXPR)
        )
        return self._with_products(slots, "draw_number", skewed=False)

    def draw_exactly(
        self, sample_size_fn: Callable[[int], int], seed: int
    ) -> DataFrame:
        """Uniformly sample exactly `sample_size_fn(unbought_count)` unbought pairs.

        Pairs are implicitly indexed in bucket order. The sample is a prefix of a random permutation
        of those indices, and each index is matched to its bucket with a binned range join.
        """
        id_space = replace(self, users=self.users.select("user_id"))
        buckets = with_exclusive_prefix_sum(
            id_space._shelves(), ["user_id", "start"], "free", "free_before"
        )
        (unbought_count,) = buckets.selectExpr("coalesce(sum(free), 0)").first()
        bin_size = max(1, min(SHELF_WIDTH, self.products.count))
        sample_size = sample_size_fn(unbought_count)
        num_tasks = compute_task_count(
            self.users.sparkSession,
            sample_size,
            _MIN_SAMPLES_PER_TASK,
            _MAX_SAMPLES_PER_TASK,
        )
        slot_lookup_expr = "free_slots[int(pick - free_before)] AS slot"
        sampled_indices = (
            sample_distinct_ids(
                self.users.sparkSession, unbought_count, sample_size, seed
            )
            .selectExpr("id", f"id div {bin_size} AS run")
            .repartition(num_tasks, "run")
            .groupBy("run")
            .agg(F.expr("collect_list(id) AS picks"))
        )
        slots = (
            buckets.selectExpr(
                "*",
                f"explode(sequence(free_before div {bin_size}, (free_before + free - 1) div {bin_size})) AS run",
            )
            .join(sampled_indices, "run")
            .selectExpr("*", f"{_FREE_SLOTS_EXPR} AS free_slots")
            .selectExpr("*", "explode(picks) AS pick")
            .filter("pick >= free_before AND pick < free_before + free")
            .selectExpr(
                "*",
                (
                    slot_lookup_expr
                    if sample_size >= _DENSE_SHARE * unbought_count
                    else _SAMPLED_SLOT_EXPR
                ),
            )
        )
        return id_space._with_products(slots, skewed=False).select(*PAIR_KEYS)

    def _shelves(self) -> DataFrame:
        """Return one row per user and product bucket with at least one unbought product.

        A bucket is identified by its `start` position and has `width` zero-based slots. `taken` lists
        the slots of bought products, and `free` counts the remaining slots.
        """
        keys = ["user_id", "start"]
        num_tasks = task_count(self.users.sparkSession)
        bought_slots = (
            self.products.select("product_id", "position")
            .attach(self.bought, "product_id", "inner")
            .selectExpr(
                "user_id",
                f"int(position % {SHELF_WIDTH}) AS slot",
                "position - slot AS start",
            )
            .repartition(num_tasks, *keys)
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(slot)) AS slots"))
        )
        bucket_starts = (
            f"sequence(0L, {max(self.products.count - 1, 0)}L, {SHELF_WIDTH}L)"
        )
        return (
            self.users.selectExpr("*", f"explode({bucket_starts}) AS start")
            .repartition(num_tasks, *keys)
            .join(bought_slots.hint("merge"), keys, "left")
            .selectExpr(
                *self.users.columns,
                "start",
                f"int(least({SHELF_WIDTH}, {self.products.count}L - start)) AS width",
                "coalesce(slots, array()) AS taken",
                "width - size(taken) AS free",
            )
            .filter("free > 0")
        )

    def _counted_shelves(self) -> DataFrame:
        """Return the buckets with each user's free slot counts over preceding buckets and in total."""
        preceding_expr, total_expr = "0L", "bigint(free)"
        if self.products.count > SHELF_WIDTH:
            preceding_expr = (
                "sum(free) OVER (PARTITION BY user_id ORDER BY start) - free"
            )
            total_expr = "sum(free) OVER (PARTITION BY user_id)"
        return self._shelves().selectExpr(
            "*", f"{preceding_expr} AS free_before", f"{total_expr} AS free_total"
        )

    def _free_slots(self) -> DataFrame:
        return self._shelves().selectExpr("*", f"explode({_FREE_SLOTS_EXPR}) AS slot")

    def _with_products(
        self, slots: DataFrame, *extra_cols: str, skewed: bool
    ) -> DataFrame:
        positions = slots.selectExpr(
            *self.users.columns, *extra_cols, "start + slot AS position"
        )
        return self.products.attach(positions, "position", "inner", skewed=skewed).drop(
            "position"
        )


def unpack_blocks(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Expand a batch of `unbought_blocks` into batches of `PairSpace.unbought_pairs` rows."""
    for user_block, product_bucket in zip(blocks["users"], blocks["products"]):
        products = pa.RecordBatch.from_struct_array(product_bucket.values).drop_columns(
            "position"
        )
        users_per_batch = max(1, PAIRS_PER_STEP // len(products))
        for start in range(0, len(user_block), users_per_batch):
            users = pa.RecordBatch.from_struct_array(
                user_block.values.slice(start, users_per_batch)
            )
            bought_slots = users["taken"]
            users = users.drop_columns("taken")
            unbought_mask = np.ones((len(users), len(products)), dtype=bool)
            unbought_mask[
                np.asarray(bought_slots.value_parent_indices()),
                np.asarray(bought_slots.flatten()),
            ] = False
            user_indices, product_indices = np.nonzero(unbought_mask)
            columns = (
                users.take(user_indices).columns
                + products.take(product_indices).columns
            )
            yield pa.record_batch(
                columns, names=users.schema.names + products.schema.names
            )
