"""Replay requests to get their point-in-time recommendations and evaluate them against later purchases.

A user's recommendations change only when they buy a product for the first time or, for best sellers, at
midnight. They are therefore computed once per user state, however many requests share that state.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs, utc
from shelfrank.models.factorization.model import Factorization
from shelfrank.models.hybrid import FACTORIZATION, POPULARITY
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.joins import Dimension, salted_join
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.operators.ranking import collect_ranked_lists, top_k_per_group
from shelfrank.sales.interactions import get_first_purchases
from shelfrank.session import checkpoint, run_concurrently

# `owned` is the number of distinct products the user has bought so far. `day` indexes the dates with
# requests, and is -1 when the recommendations do not depend on the date.
_STATE_EXPR = "struct(user_id, owned, day) AS state"


def replay_requests(
    requests_df: DataFrame,
    purchases_df: DataFrame,
    model: Factorization,
    k: int,
    window_hours: int,
) -> DataFrame:
    """Return each distinct request with its recommendations and hits among first purchases within `window_hours`.

    `purchases_df` is the output of `build_dated_purchases`, and is scanned multiple times.
    """
    spark = requests_df.sparkSession
    ordinal_expr = (
        "count(*) OVER (PARTITION BY user_id ORDER BY first_purchase) AS ordinal"
    )
    first_purchases_df, requests_df = run_concurrently(
        spark,
        lambda: checkpoint(
            get_first_purchases(purchases_df).selectExpr("*", ordinal_expr)
        ),
        lambda: checkpoint(
            requests_df.distinct().selectExpr(
                "*", f"{utc.to_utc_date('requested_at')} AS date"
            )
        ),
    )
    days_dim, requests_df = run_concurrently(
        spark,
        lambda: number_rows(requests_df.select("date").distinct(), ["date"], "day"),
        lambda: checkpoint(
            _with_owned_product_counts(requests_df, first_purchases_df, window_hours)
        ),
    )
    model_users_dim = Dimension.measure(
        model.users.selectExpr("user_id", "true AS has_factors")
    )
    requests_df = model_users_dim.attach(
        days_dim.attach(requests_df, "date"), "user_id"
    )
    requests_df = checkpoint(
        requests_df.withColumn("day", F.expr("if(has_factors AND owned > 0, -1L, day)"))
    )

    states_df = checkpoint(requests_df.select("user_id", "owned", "day").distinct())
    scored_df, popular_df = run_concurrently(
        spark,
        lambda: _get_scored_candidates(
            states_df.filter("day < 0"), first_purchases_df, model, k
        ),
        lambda: _get_popular_candidates(
            states_df.filter("day >= 0"),
            first_purchases_df,
            _build_daily_rankings(purchases_df, days_dim),
            k,
        ),
    )
    unpurchased_df = scored_df.unionByName(popular_df).filter(
        "ordinal IS NULL OR ordinal > owned"
    )
    ranked_df = top_k_per_group(
        unpurchased_df.selectExpr("*", _STATE_EXPR),
        ["state"],
        [F.desc("score"), "product_id"],
        k,
    )
    recommendations_df = collect_ranked_lists(
        ranked_df, ["state"], ["product_id", "ordinal"], "entries"
    )

    hit_flags_expr = "transform(entries, entry -> entry.ordinal <= owned_later)"
    return salted_join(
        requests_df.selectExpr("*", _STATE_EXPR), recommendations_df, "state", "left"
    ).selectExpr(
        "request_id",
        "user_id",
        "requested_at",
        f"if(day < 0, '{FACTORIZATION}', '{POPULARITY}') AS recommendation_source",
        "coalesce(entries.product_id, array()) AS listed_products",
        "owned_later - owned AS new_products",
        f"bigint(coalesce(array_size(filter({hit_flags_expr}, hit -> hit)), 0)) AS hits",
        f"int(nullif(array_position({hit_flags_expr}, true), 0)) AS first_hit_rank",
    )


def _with_owned_product_counts(
    requests_df: DataFrame, first_purchases_df: DataFrame, window_hours: int
) -> DataFrame:
    counts_df = first_purchases_df.select("user_id", "first_purchase", "ordinal")
    window_end_expr = f"timestamp_micros(unix_micros(requested_at) + {int(window_hours) * utc.MICROS_PER_HOUR})"
    at_request_df = as_of_join(
        requests_df, counts_df, "user_id", "requested_at", "earlier", inclusive=True
    )
    joined_df = as_of_join(
        checkpoint(at_request_df),
        counts_df,
        "user_id",
        window_end_expr,
        "later",
        inclusive=True,
    )
    return joined_df.selectExpr(
        *requests_df.columns,
        "nvl(earlier.ordinal, 0) AS owned",
        "nvl(later.ordinal, 0) AS owned_later",
    )


def _get_scored_candidates(
    states_df: DataFrame, first_purchases_df: DataFrame, model: Factorization, k: int
) -> DataFrame:
    """Return each state's only possible candidates: the user's top `k` unpurchased products and later purchases."""
    users_df = checkpoint(
        states_df.groupBy("user_id")
        .agg(*exprs("min(owned) AS fewest"))
        .join(model.users, "user_id")
    )
    subset_model = replace(model, users=users_df.drop("fewest"))
    later_purchases_df = (
        first_purchases_df.join(users_df, "user_id")
        .filter("ordinal > fewest")
        .select(*PAIR_KEYS, "ordinal")
    )
    never_purchased_df = subset_model.recommend(first_purchases_df, k).drop("rank")
    return salted_join(
        states_df,
        subset_model.score(later_purchases_df).unionByName(
            never_purchased_df, allowMissingColumns=True
        ),
        "user_id",
    )


def _get_popular_candidates(
    states_df: DataFrame, first_purchases_df: DataFrame, rankings_dim: Dimension, k: int
) -> DataFrame:
    """Return the day's top `k + owned` best sellers per state, as at most `owned` are excluded as purchased."""
    ranks_df = states_df.selectExpr(
        "*", f"explode(sequence(1L, {int(k)} + owned)) AS place"
    )
    candidates_df = rankings_dim.attach(
        ranks_df.selectExpr("*", "struct(day, place) AS entry"), "entry", "inner"
    )
    return candidates_df.join(first_purchases_df, PAIR_KEYS, "left").selectExpr(
        *states_df.columns, "product_id", "ordinal", "double(-place) AS score"
    )


def _build_daily_rankings(purchases_df: DataFrame, days_dim: Dimension) -> Dimension:
    """Rank products by the total quantity sold before each day, keyed by an `entry` struct of (day, place)."""
    daily_sales = purchases_df.groupBy(
        "product_id", F.expr(f"{utc.to_utc_date('date_created')} AS date")
    )
    daily_sales = daily_sales.agg(*exprs("sum(quantity) AS quantity", "0 AS calendar"))
    calendar_df = days_dim.rows.selectExpr("0 AS calendar", "date", "day")
    daily_sales = as_of_join(
        daily_sales, calendar_df, "calendar", "date", "last", inclusive=True
    )
    period_sales_df = daily_sales.groupBy(
        "product_id", F.expr("nvl(last.day + 1, 0) AS since")
    ).agg(*exprs("sum(quantity) AS quantity"))

    product_window = "OVER (PARTITION BY product_id ORDER BY since)"
    cumulative_sales_df = (
        period_sales_df.filter(f"since < {days_dim.count}")
        .selectExpr(
            "*",
            f"sum(quantity) {product_window} AS sold",
            f"lead(since, 1, {days_dim.count}) {product_window} AS until",
        )
        .selectExpr("product_id", "sold", "explode(sequence(since, until - 1)) AS day")
    )
    rank_expr = (
        "bigint(row_number() OVER (PARTITION BY day ORDER BY sold DESC, product_id))"
    )
    return Dimension.build(
        cumulative_sales_df.selectExpr(
            f"struct(day, {rank_expr} AS place) AS entry", "product_id"
        )
    )
