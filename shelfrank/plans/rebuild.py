"""The nightly full rebuild job and the backtest that compares its recommenders."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import utc
from shelfrank.functions.draws import DEFAULT_SEED
from shelfrank.models import hybrid
from shelfrank.models.factorization import als
from shelfrank.models.factorization.evaluation import (
    as_feedback,
    rank_purchases,
    ranking_metrics,
)
from shelfrank.models.factorization.model import Factorization
from shelfrank.models.logistic import prediction, training
from shelfrank.models.logistic.model import LogisticModel
from shelfrank.models.logistic.solver import MAX_ITERATIONS
from shelfrank.operators.joins import salted_join
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.plans import DEFAULT_TOP_K, steps
from shelfrank.plans.factorization_training import HOLDOUT_START
from shelfrank.sales import attributes, popularity
from shelfrank.sales.interactions import (
    IDS_NOT_NULL,
    TimeSplit,
    build_interaction_table,
)
from shelfrank.sales.market import Market
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.schemas import SOURCE_TABLES
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def rebuild_all_recommenders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
    mf_iterations: int = als.ITERATIONS,
    logistic_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Rebuild all derived tables and both models, and publish each account's final recommendations.

    Each stage writes one table, tagged with a fingerprint of the input files and the settings. A
    rerun skips stages that already have that commit tag, so it resumes after an interruption and
    starts over if the input has changed.
    """
    shop = Shop(spark, data_dir)
    shop.check(*SOURCE_TABLES)
    settings = (k, seed, mf_iterations, logistic_iterations)
    commit_tag = f"{shop.fingerprint(*SOURCE_TABLES)} {settings}"
    return _Rebuild(shop, Warehouse(spark, output_dir), commit_tag, *settings).run()


def compare_recommenders(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: datetime = HOLDOUT_START,
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
    mf_iterations: int = als.ITERATIONS,
    logistic_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train each recommender on purchases before `holdout_start` and evaluate it on the holdout.

    Returns one row per recommender for accounts that were `known` at the cutoff, and one for
    `new` accounts. Training uses only invoices before the cutoff and the products sold on them.
    """
    shop = Shop(spark, data_dir)
    split = TimeSplit.at(holdout_start, shop.lines, shop.invoices)
    train_invoices = shop.invoices.filter(
        f"date_created < {utc.timestamp_literal(holdout_start)}"
    )
    sales = split.earlier.groupBy("product_id").agg(
        F.expr("sum(interaction_score) AS total_quantity_sold")
    )

    def train_logistic() -> tuple[Market, LogisticModel]:
        users = attributes.build_user_features(shop.accounts, train_invoices)
        invoice_ids = train_invoices.select("invoice_id").distinct()
        lines = shop.lines.select(
            "invoice_id", "item_id", *attributes.LINE_FEATURES.values()
        )
        train_lines = salted_join(lines, invoice_ids, "invoice_id", "left_semi")
        products = attributes.build_product_features(train_lines).join(
            sales, "product_id", "left_semi"
        )
        market = Market(users, products, split.earlier.select(*PAIR_KEYS)).stored()
        rows = checkpoint(steps.sample_training_rows(market, None, 1.0, seed))
        return market, _fit_or_constant_model(rows, logistic_iterations)

    def train_factorization() -> Factorization:
        return als.fit(
            as_feedback(split.earlier), iterations=mf_iterations, seed=seed
        ).stored()

    (market, logistic_model), mf_model = run_concurrently(
        spark, train_logistic, train_factorization
    )
    popular = checkpoint(popularity.rank_popular_products(sales, k))
    recs_by_source = hybrid.recommend_by_source(
        market, mf_model, logistic_model, popular, k
    )
    checkpointed = run_concurrently(
        spark, *(partial(checkpoint, recs) for recs in recs_by_source.values())
    )
    recs_by_source = dict(zip(recs_by_source, checkpointed))
    recs_to_compare = {
        **recs_by_source,
        "Hybrid": hybrid.route_recommendations(market, recs_by_source, k),
        hybrid.POPULARITY: popularity.build_cold_start_lists(
            market.accounts, market.bought.limit(0), popular
        ),
    }
    return hybrid.compare_sources(market, recs_to_compare, split.later, k)


@dataclass(frozen=True)
class _Rebuild:
    shop: Shop
    warehouse: Warehouse
    stamp: str
    k: int
    seed: int
    mf_iterations: int
    logistic_iterations: int

    def run(self) -> DataFrame:
        spark = self.shop.spark
        accounts = self.shop.accounts
        invoices = self.shop.invoices
        lines = self.shop.lines
        interactions, users, products, popular = run_concurrently(
            spark,
            partial(
                self.stage,
                "interactions",
                lambda: build_interaction_table(lines, invoices),
            ),
            partial(
                self.stage,
                "user_features",
                lambda: attributes.build_user_features(accounts, invoices),
            ),
            partial(
                self.stage,
                "product_features",
                lambda: attributes.build_product_features(lines),
            ),
            self.popular_list,
        )
        interactions = interactions.filter(IDS_NOT_NULL)
        market = Market(
            users, products, interactions.select(*PAIR_KEYS), is_stored=True
        )
        mf_recs, logistic_recs = run_concurrently(
            spark,
            partial(self.factorization_lists, interactions),
            partial(self.logistic_lists, market),
        )
        recs_by_source = {
            hybrid.FACTORIZATION: steps.explode_lists(mf_recs),
            hybrid.LOGISTIC: steps.explode_lists(logistic_recs),
            hybrid.POPULARITY: popularity.build_cold_start_lists(
                market.accounts, market.bought, popular
            ),
        }
        return self.stage(
            "recommendations",
            lambda: hybrid.route_recommendations(market, recs_by_source, self.k),
        )

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return table `name`, building and writing it first unless it is up to date."""
        table = self.warehouse.table(name)
        if table.stamp() == self.stamp:
            log.info("%s is up to date", name)
            return table.read()
        return table.replace(build(), self.stamp)

    def saved(
        self, name: str, train: Callable[[], Factorization | LogisticModel]
    ) -> Table:
        """Return the table for model `name`, training and saving the model unless it is up to date."""
        table = self.warehouse.model(name)
        if table.stamp() != self.stamp:
            train().save(table, self.stamp)
        return table

    def popular_list(self) -> DataFrame:
        sales = self.stage(
            "listing_sales",
            lambda: popularity.aggregate_sales_by_listing(self.shop.lines),
        )
        self.stage("popular_products", lambda: popularity.rank_best_sellers(sales))
        return self.stage(
            "popular_recommendations",
            lambda: popularity.rank_popular_products(sales, self.k),
        )

    def factorization_lists(self, interactions: DataFrame) -> DataFrame:
        def train() -> Factorization:
            return als.fit(
                as_feedback(interactions), iterations=self.mf_iterations, seed=self.seed
            )

        def evaluate() -> DataFrame:
            metrics = ranking_metrics(rank_purchases(model, interactions), self.k)
            return steps.with_training_stats(metrics, model.training)

        def recommend() -> DataFrame:
            return steps.collect_factorization_lists(
                model.recommend(interactions, self.k)
            )

        model = Factorization.load(self.saved("mf", train))
        return self.evaluate_and_recommend("mf", evaluate, recommend)

    def logistic_lists(self, market: Market) -> DataFrame:
        def train() -> LogisticModel:
            return _fit_or_constant_model(
                split.filter("NOT is_eval"), self.logistic_iterations
            )

        def evaluate() -> DataFrame:
            return steps.with_training_stats(
                steps.compute_holdout_metrics(model.with_margins(split)), model.settings
            )

        def recommend() -> DataFrame:
            scored_space = prediction.build_scored_space(model, market)
            return steps.collect_logistic_lists(
                prediction.recommend(scored_space, self.k)
            )

        rows = self.stage(
            "training_data",
            lambda: steps.sample_training_rows(market, None, 1.0, self.seed),
        )
        split = steps.split_training_rows(rows, self.seed)
        model = LogisticModel.load(self.saved("logistic", train))
        return self.evaluate_and_recommend("logistic", evaluate, recommend)

    def evaluate_and_recommend(
        self,
        model: str,
        evaluate: Callable[[], DataFrame],
        recommend: Callable[[], DataFrame],
    ) -> DataFrame:
        _, recs = run_concurrently(
            self.shop.spark,
            partial(self.stage, f"metrics/{model}", evaluate),
            partial(self.stage, f"{model}_recommendations", recommend),
        )
        return recs


def _fit_or_constant_model(rows: DataFrame, iterations: int) -> LogisticModel:
    """Fit the logistic model, falling back to a constant model unless both classes are present.

    The fallback lets the other recommenders still run. Its metrics report 0 iterations and no convergence.
    """
    try:
        return training.fit(
            rows, attributes.FEATURES, training.SolverConfig(max_iterations=iterations)
        )
    except training.SingleClassError as error:
        log.warning("the purchase model stays neutral: %s", error)
        return training.build_constant_model(rows.sparkSession)
