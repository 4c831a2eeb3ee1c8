"""Production jobs for the matrix factorization model: nightly refresh and model release."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.draws import DEFAULT_SEED
from shelfrank.models.factorization import als
from shelfrank.models.factorization.evaluation import (
    as_feedback,
    rank_held_out_purchases,
    ranking_metrics,
)
from shelfrank.models.factorization.model import Factorization
from shelfrank.models.factorization.objective import L2_REG, NUM_FACTORS, Objective
from shelfrank.operators.joins import Dimension
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.plans import DEFAULT_TOP_K, steps
from shelfrank.plans.factorization_training import HOLDOUT_START
from shelfrank.sales.interactions import TimeSplit, compute_interaction_deltas
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse

# Load-time boundaries between consecutive nightly runs.
RUN_CUTOFFS = (datetime(2025, 12, 1, tzinfo=timezone.utc),)

# Compare scores at this many decimal places, so that floating-point noise is not published as a change.
_DECIMALS = 9

_ADDED = "nightly/added_interactions"
_INTERACTIONS = "nightly/interactions"
_LISTS = "nightly/mf_recommendations"
_CHANGES = "nightly/list_changes"


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
    last_run: int | None = None,
    k: int = DEFAULT_TOP_K,
    model: str | None = None,
    name: str = "mf_nightly",
) -> DataFrame:
    """Incrementally update interactions, user factors and recommendations, and return the last run's rank changes.

    `cutoffs` splits the rows into runs by load time, and `last_run` is the last run to process.
    Runs share only persisted state. Each table is written in one commit with the run number as its
    batch ID, so reruns are idempotent and skip only the completed steps.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_intervals = list(pairwise([None, *sorted(cutoffs), None]))
    for run_number, (since, until) in enumerate(run_intervals[:last_run], start=1):
        run = _NightlyRun(warehouse, name, run_number, k)
        if not run.is_done():
            run.add_interactions(shop, since, until)
            if run_number == 1:
                run.start_from(Factorization.from_shop(shop, model))
            else:
                run.refresh()
    return warehouse.table(_CHANGES).read()


def release_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    num_factors: int = NUM_FACTORS,
    l2_reg: float = L2_REG,
    iterations: int = als.ITERATIONS,
    holdout_start: datetime = HOLDOUT_START,
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
    model: str | None = None,
    current_name: str = "current",
    candidate_name: str = "candidate",
) -> DataFrame:
    """Train a candidate model and release it only if it ranks held-out purchases better than the current one.

    Evaluate both models on their shared users and products, and return the recommendations of both.
    The released model becomes the default for jobs that read this warehouse.
    """
    if current_name == candidate_name:
        raise ValueError("the two models need different names")
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    split = TimeSplit.at(holdout_start, shop.lines, shop.invoices)
    split = replace(
        split, earlier=warehouse.table("earlier_interactions").replace(split.earlier)
    )

    def set_released_model(name: str) -> None:
        warehouse.table("releases/mf").replace(
            spark.range(1).select(F.lit(name).alias("model_name"))
        )

    # The production model may be a previous candidate, so save it as `current_name` before reusing `candidate_name`.
    current = Factorization.from_shop(shop, model).save(warehouse.model(current_name))
    set_released_model(current_name)
    candidate = als.fit(
        as_feedback(split.earlier), Objective(num_factors, l2_reg), iterations, seed
    )
    candidate = candidate.save(warehouse.model(candidate_name))

    def evaluate_average_rank(
        name: str, factorization: Factorization, other_model: Factorization
    ) -> float | None:
        restricted_model = Factorization(
            factorization.users.join(other_model.users, "user_id", "left_semi"),
            factorization.products.join(
                other_model.products, "product_id", "left_semi"
            ),
        )
        metrics = ranking_metrics(
            rank_held_out_purchases(restricted_model.stored(), split), k
        )
        return warehouse.table(f"metrics/{name}").replace(metrics).first().average_rank

    def save_recommendations(name: str, factorization: Factorization) -> DataFrame:
        ranked = factorization.recommend(
            split.earlier.select(*PAIR_KEYS).union(split.later), k
        )
        return steps.explode_lists(
            warehouse.table(f"lists/{name}").replace(
                steps.collect_factorization_lists(ranked)
            )
        )

    current_rank, candidate_rank, current_lists, candidate_lists = run_concurrently(
        spark,
        partial(evaluate_average_rank, current_name, current, candidate),
        partial(evaluate_average_rank, candidate_name, candidate, current),
        partial(save_recommendations, current_name, current),
        partial(save_recommendations, candidate_name, candidate),
    )
    if is_better := candidate_rank is not None and candidate_rank < current_rank:
        set_released_model(candidate_name)

    def add_release_columns(
        name: str, df: DataFrame, average_rank: float | None, is_released: bool
    ) -> DataFrame:
        release_columns = F.lit(average_rank).cast("double").alias(
            "average_rank"
        ), F.lit(is_released).alias("is_released")
        return df.select(F.lit(name).alias("model_name"), "*", *release_columns)

    current_results = add_release_columns(
        current_name, current_lists, current_rank, not is_better
    )
    return current_results.union(
        add_release_columns(candidate_name, candidate_lists, candidate_rank, is_better)
    )


@dataclass(frozen=True)
class _NightlyRun:
    warehouse: Warehouse
    model_name: str
    number: int
    k: int

    def is_done(self) -> bool:
        return self.warehouse.table(_LISTS).has_batch(self.number)

    def add_interactions(
        self, shop: Shop, since: datetime | None, until: datetime | None
    ) -> None:
        deltas = self.warehouse.table(_ADDED)
        interactions = self.warehouse.table(_INTERACTIONS)
        if not deltas.has_batch(self.number):
            deltas.replace(
                compute_interaction_deltas(shop.lines, shop.invoices, since, until),
                self.number,
            )
        if not interactions.has_batch(self.number):
            interactions.upsert(
                deltas.read(), PAIR_KEYS, self.number, {"interaction_score": "sum"}
            )

    def start_from(self, model: Factorization) -> None:
        saved_model = model.save(self.warehouse.model(self.model_name), self.number)
        ranked = checkpoint(
            saved_model.recommend(
                self.warehouse.table(_INTERACTIONS).read(), self.k, _DECIMALS
            )
        )
        self._publish_changes(ranked.limit(0), ranked)
        self.warehouse.by_user(_LISTS).replace(
            steps.collect_factorization_lists(ranked), self.number
        )

    def refresh(self) -> None:
        """Recompute factors and recommendations only for users with new purchases of products in the model."""
        model_store = self.warehouse.model(self.model_name)
        lists_table = self.warehouse.by_user(_LISTS)
        model = Factorization.load(model_store)
        products = Dimension.measure(model.products.select("product_id"))
        deltas = products.attach(
            self.warehouse.table(_ADDED).read(), "product_id", "left_semi"
        )
        affected_users = Dimension.build(deltas.select("user_id").distinct())
        interactions = checkpoint(
            affected_users.attach(
                self.warehouse.table(_INTERACTIONS).read(), "user_id", "left_semi"
            )
        )

        updated_factors = checkpoint(
            als.fold_in(as_feedback(interactions), model.products, model.objective)
        )
        if not model_store.has_batch(self.number):
            unchanged_factors = affected_users.attach(
                model.users, "user_id", "left_anti", skewed=False
            )
            replace(model, users=unchanged_factors.unionByName(updated_factors)).save(
                model_store, self.number
            )
        ranked = checkpoint(
            replace(model, users=updated_factors).recommend(
                interactions, self.k, _DECIMALS
            )
        )
        old_lists = affected_users.attach(
            lists_table.read_partitions(lists_table.partitions_of(affected_users.rows)),
            "user_id",
            "left_semi",
            skewed=False,
        )
        self._publish_changes(steps.explode_lists(old_lists), ranked)
        steps.overwrite_user_rows(
            lists_table,
            affected_users,
            steps.collect_factorization_lists(ranked),
            self.number,
        )

    def _publish_changes(self, old_ranks: DataFrame, new_ranks: DataFrame) -> None:
        joined = old_ranks.selectExpr(*PAIR_KEYS, "rank AS old_rank").join(
            new_ranks.selectExpr(*PAIR_KEYS, "rank AS new_rank"), PAIR_KEYS, "full"
        )
        self.warehouse.table(_CHANGES).replace(
            joined.filter("NOT old_rank <=> new_rank"), self.number
        )
