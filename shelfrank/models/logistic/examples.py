"""Labelled training examples, class weights and feature encoding for the purchase model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.records import unpivot_columns
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.pairs import PAIR_KEYS, PairSpace
from shelfrank.operators.sampling import mark_stratified_evaluation_rows
from shelfrank.sales.attributes import FEATURES, PRODUCT_FEATURES, USER_FEATURES
from shelfrank.session import checkpoint_as_parquet, compute_task_count

LABEL = "target_interaction"

# Negative sampling defaults: the fraction of unpurchased pairs to sample, and the maximum sample size.
NEGATIVE_FRACTION = 0.1
NEGATIVE_LIMIT = 2000

EVAL_FRACTION = 0.2

_MIN_PAIRS_PER_TASK = 30_000
_MAX_PAIRS_PER_TASK = 2_000_000


def labelled_pairs(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Union the purchased pairs, labelled 1, with `negatives`, labelled 0."""
    return positives.selectExpr(*PAIR_KEYS, f"1L AS {LABEL}").union(
        negatives.selectExpr(*PAIR_KEYS, "0L")
    )


def training_rows(
    space: PairSpace, users: DataFrame, negatives: DataFrame
) -> DataFrame:
    """Return labelled pairs with their attributes. `users` also includes buyers without an account."""
    return _with_attributes(space, users, labelled_pairs(space.bought, negatives))


def stratified_split(
    space: PairSpace, users: DataFrame, negatives: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Return `training_rows` with `is_eval` set for exactly `fraction` of each class, rounded down.

    The split is computed on the ids alone. Training and evaluation rows are each contiguous within a
    partition, so that once they are stored, a scan of one split can skip the other's pages.
    """
    pairs = checkpoint_as_parquet(labelled_pairs(space.bought, negatives))
    split_pairs = mark_stratified_evaluation_rows(
        pairs, PAIR_KEYS, LABEL, fraction, seed
    )
    join_keys = ["is_eval", "user_id"]
    num_partitions = compute_task_count(
        pairs.sparkSession, pairs.count(), _MIN_PAIRS_PER_TASK, _MAX_PAIRS_PER_TASK
    )
    # The sort-merge join orders the rows by split while they are still narrow.
    users_per_split = users.selectExpr(
        "*", "explode(array(false, true)) AS is_eval"
    ).hint("merge")
    return _with_attributes(
        space,
        users_per_split,
        split_pairs.repartition(num_partitions, *join_keys),
        "is_eval",
    )


def class_balance(space: PairSpace) -> DataFrame:
    """Return the pair count and balanced class weight for each label."""
    total_pairs = f"{space.users.count() * space.products.count}L"
    return (
        space.bought_pairs()
        .selectExpr("count(*) AS bought", f"{total_pairs} - count(*) AS unbought")
        .selectExpr(
            f"stack(2, 0L, unbought, 1L, bought) AS ({LABEL}, pair_count)",
            "sign(bought) + sign(unbought) AS labels",
        )
        .filter("pair_count > 0")
        .selectExpr(
            LABEL,
            "pair_count",
            f"{total_pairs} / (labels * pair_count) AS class_weight",
        )
    )


def index_feature_values(users: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each feature value a global index (`slot`) and a per-feature index (`value_index`)."""
    key_columns = ("feature", "feature_value")
    value_counts = (
        users.selectExpr(unpivot_columns(USER_FEATURES, *key_columns))
        .union(products.selectExpr(unpivot_columns(PRODUCT_FEATURES, *key_columns)))
        .groupBy(*key_columns)
        .agg(F.expr("count(*) AS holder_count"))
    )
    feature_order = F.expr(
        f"array_position(array({', '.join(map(repr, FEATURES))}), feature)"
    )
    slots = number_rows(
        value_counts, [feature_order, F.asc_nulls_last("feature_value")], "slot"
    ).rows
    feature_offsets = slots.groupBy("feature").agg(F.expr("min(slot) AS first_slot"))
    return slots.join(F.broadcast(feature_offsets), "feature").selectExpr(
        "slot", *key_columns, "slot - first_slot AS value_index", "holder_count"
    )


def _with_attributes(
    space: PairSpace, users: DataFrame, pairs: DataFrame, *extra_keys: str
) -> DataFrame:
    """Add product and user attributes to labelled `pairs`, joining `users` on `extra_keys` and `user_id`."""
    enriched = space.products.attach(pairs, "product_id").join(
        users, [*extra_keys, "user_id"], "left"
    )
    return enriched.selectExpr(
        *PAIR_KEYS, LABEL, *FEATURES[len(PAIR_KEYS) :], *extra_keys
    )
