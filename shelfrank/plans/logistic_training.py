"""Jobs that prepare training data and fit the logistic purchase model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.draws import DEFAULT_SEED
from shelfrank.functions.logit import sigmoid
from shelfrank.models.logistic import (
    effects,
    examples,
    explanation,
    prediction,
    training,
    tuning,
)
from shelfrank.models.logistic.examples import (
    EVAL_FRACTION,
    LABEL,
    NEGATIVE_FRACTION,
    NEGATIVE_LIMIT,
)
from shelfrank.models.logistic.model import LogisticModel
from shelfrank.models.logistic.solver import MAX_ITERATIONS
from shelfrank.models.logistic.training import SolverConfig
from shelfrank.operators.pairs import PAIR_KEYS, PairSpace
from shelfrank.operators.sampling import floor_fraction
from shelfrank.plans import DEFAULT_TOP_K, steps
from shelfrank.sales.attributes import ATTRIBUTE_FEATURES, FEATURES, SIGN_UP_FEATURES
from shelfrank.sales.market import Market
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse


def sample_unseen_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = NEGATIVE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of all unpurchased pairs, with no row limit."""
    return Market.of_ids(Shop(spark, data_dir)).pair_space().draw_share(fraction, seed)


def negative_pairs_per_user(
    spark: SparkSession, data_dir: str, *, count: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample unpurchased products per account, so that negatives scale with the number of customers."""
    negatives = (
        Market.of_ids(Shop(spark, data_dir)).pair_space().draw_per_user(count, seed)
    )
    return negatives.selectExpr(
        "user_id", "draw_number", "product_id", f"0L AS {LABEL}"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance between purchased and unpurchased pairs, and the balancing weights."""
    return examples.class_balance(Market.of_ids(Shop(spark, data_dir)).pair_space())


def encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign contiguous indices to all feature values, including IDs, and save the mapping."""
    market = Market.of(Shop(spark, data_dir))
    feature_index = examples.index_feature_values(market.accounts, market.products)
    return Warehouse(spark, output_dir).table("feature_slots").replace(feature_index)


def build_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = NEGATIVE_FRACTION,
    limit: int = NEGATIVE_LIMIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rebuild the training table from purchased pairs, sampled negatives and their features."""
    dataset = steps.sample_training_rows(
        Market.of(Shop(spark, data_dir)).stored(), limit, fraction, seed
    )
    return Warehouse(spark, output_dir).table("training_data").replace(dataset)


def logistic_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features: Sequence[str] = FEATURES,
    seed: int = DEFAULT_SEED,
    eval_fraction: float = EVAL_FRACTION,
    l2_reg: float | None = None,
    balanced: bool = True,
    iterations: int = MAX_ITERATIONS,
    name: str = "logistic",
) -> DataFrame:
    """Fit and save the model using 1:1 negative sampling, and return the scored examples.

    If an input warehouse already has a training table, use it as is instead of sampling.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if training_table := shop.stored("training_data"):
        dataset = training_table.read()
    else:
        sampled = steps.sample_training_rows(Market.of(shop).stored(), None, 1.0, seed)
        dataset = warehouse.table("training_data").replace(sampled)
    split = steps.split_training_rows(dataset, seed, eval_fraction)
    model = training.fit(
        split.filter("NOT is_eval"),
        features,
        SolverConfig(l2_reg, balanced, iterations),
    )
    scored = model.save(warehouse.model(name)).with_margins(split)
    steps.save_and_log_metrics(
        warehouse, name, steps.compute_holdout_metrics(scored), model.settings
    )
    return scored.selectExpr(
        *PAIR_KEYS, LABEL, "is_eval", f"{sigmoid('margin')} AS predicted_likelihood"
    )


def logistic_tune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    balancing: Sequence[bool] = (True, False),
    l2_regs: Sequence[float] = (0.0001, 0.01),
    fraction: float = NEGATIVE_FRACTION,
    eval_fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
    iterations: int = MAX_ITERATIONS,
    name: str = "logistic_tuned",
) -> DataFrame:
    """Grid-search class weighting and L2 penalty, save the best model, and return the trials.

    All trials share one persisted split. No trials run unless the holdout set contains both classes.
    """
    warehouse = Warehouse(spark, output_dir)
    market = Market.of(Shop(spark, data_dir)).stored()
    pair_space = market.pair_space()
    negatives = pair_space.draw_exactly(
        lambda unpurchased_count: floor_fraction(unpurchased_count, fraction), seed
    )
    dataset = examples.stratified_split(
        pair_space, market.users, negatives, eval_fraction, seed
    )
    split = warehouse.table("tuning_data").replace(dataset)

    solver_configs = [
        SolverConfig(l2_reg, balanced, iterations)
        for balanced in balancing
        for l2_reg in l2_regs
    ]
    trials = tuning.run_trials(split, FEATURES, solver_configs)
    best_trial = max(trials, key=lambda trial: trial.roc_auc, default=None)
    if best_trial is not None:
        best_trial.model.save(warehouse.model(name))
        saved_model = LogisticModel.load(warehouse.model(name))
        steps.save_and_log_metrics(
            warehouse,
            name,
            steps.compute_holdout_metrics(saved_model.with_margins(split)),
            saved_model.settings,
        )
    return tuning.summarize_trials(spark, trials, best_trial)


def logistic_fit_all_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    l2_reg: float = 0.01,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit attribute effects on purchasing over all user-product pairs, and return them as odds ratios."""
    weights = effects.fit_effects(
        Market.of(Shop(spark, data_dir)).pair_space(), l2_reg, iterations
    )
    weights_by_source_column = weights.replace(ATTRIBUTE_FEATURES, subset="feature")
    return weights_by_source_column.selectExpr(
        "feature", "feature_value", "exp(weight) AS odds_ratio"
    )


def cold_start_feature_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    seed: int = DEFAULT_SEED,
    l2_reg: float | None = None,
    balanced: bool = True,
    iterations: int = MAX_ITERATIONS,
    name: str = "sign_up",
) -> DataFrame:
    """Fit and save a model on sign-up features, and recommend the top-k products to cold-start accounts."""
    market = Market.of(Shop(spark, data_dir)).stored()
    dataset = steps.sample_training_rows(market.without_strangers(), None, 1.0, seed)
    dataset = checkpoint(dataset.select(LABEL, *SIGN_UP_FEATURES))
    model = training.fit(
        dataset, SIGN_UP_FEATURES, SolverConfig(l2_reg, balanced, iterations)
    )
    saved_model = model.save(Warehouse(spark, output_dir).model(name))
    return prediction.recommend(
        prediction.build_scored_space(saved_model, market.of_newcomers()), k
    )


def logistic_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = NEGATIVE_FRACTION,
    limit: int = NEGATIVE_LIMIT,
    seed: int = DEFAULT_SEED,
    eval_fraction: float = EVAL_FRACTION,
    l2_reg: float | None = None,
    balanced: bool = True,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train and evaluate a model from invoices, and predict purchase probability for every unpurchased pair."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    solver_config = SolverConfig(l2_reg, balanced, iterations)
    _, _, predictions = _train_and_predict(
        shop, warehouse, fraction, limit, seed, eval_fraction, solver_config
    )
    return predictions


def explanations_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 10,
    fraction: float = NEGATIVE_FRACTION,
    limit: int = NEGATIVE_LIMIT,
    seed: int = DEFAULT_SEED,
    eval_fraction: float = EVAL_FRACTION,
    l2_reg: float | None = None,
    balanced: bool = True,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train, evaluate and predict, then save and return explanations for the first `count` predictions."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    solver_config = SolverConfig(l2_reg, balanced, iterations)
    model, scored_space, predictions = _train_and_predict(
        shop, warehouse, fraction, limit, seed, eval_fraction, solver_config
    )
    positives_first_order = [
        "user_id",
        F.expr("predicted_likelihood <= 0.5"),
        "product_id",
    ]
    to_explain = predictions.orderBy(*positives_first_order).limit(count)
    return warehouse.table("logistic_explanations").replace_batched(
        explanation.explain(model, scored_space, to_explain)
    )


def _train_and_predict(
    shop: Shop,
    warehouse: Warehouse,
    fraction: float,
    limit: int,
    seed: int,
    eval_fraction: float,
    solver_config: SolverConfig,
) -> tuple[LogisticModel, PairSpace, DataFrame]:
    market, _ = run_concurrently(
        shop.spark,
        Market.of(shop).stored,
        lambda: steps.store_best_sellers(shop, warehouse),
    )
    dataset = steps.sample_training_rows(market, limit, fraction, seed)
    split = steps.split_training_rows(
        warehouse.table("training_data").replace(dataset), seed, eval_fraction
    )
    model = training.fit(split.filter("NOT is_eval"), FEATURES, solver_config).save(
        warehouse.model("logistic")
    )

    def evaluate() -> None:
        steps.save_and_log_metrics(
            warehouse,
            "logistic",
            steps.compute_holdout_metrics(model.with_margins(split)),
            model.settings,
        )

    def predict() -> tuple[PairSpace, DataFrame]:
        scored_space = prediction.build_scored_space(model, market)
        table = warehouse.table("logistic_predictions")
        return scored_space, table.replace(prediction.predict_unpurchased(scored_space))

    (scored_space, predictions), _ = run_concurrently(shop.spark, predict, evaluate)
    return model, scored_space, predictions
