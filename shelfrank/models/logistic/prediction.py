"""Purchase probability predictions for all unpurchased pairs, the top-k pairs, or given pairs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.logit import sigmoid
from shelfrank.models.logistic.model import LogisticModel, total_weight
from shelfrank.operators.joins import Dimension
from shelfrank.operators.pairs import PairSpace
from shelfrank.operators.ranking import top_k
from shelfrank.sales.attributes import (
    ACCOUNT_FEATURES,
    INVOICE_FEATURES,
    LINE_FEATURES,
    build_product_features,
    feature_alias_exprs,
    build_user_features,
)
from shelfrank.sales.market import Market, Transform
from shelfrank.session import run_concurrently
from shelfrank.sources.shop import Shop

MARGIN = "user_term + product_term"
LIKELIHOOD = f"{sigmoid(MARGIN)} AS predicted_likelihood"


def build_ranked_space(model: LogisticModel, market: Market) -> PairSpace:
    """Build a pair space with products in descending score order, which is the same for every user."""
    return market.pair_space(
        describe_products=model.weigh_products, order=_likelihood_sort_order()
    )


def build_scored_space(model: LogisticModel, market: Market) -> PairSpace:
    """Build the ranked pair space with weight and term columns on both accounts and products."""
    return market.pair_space(
        model.weigh_users, model.weigh_products, _likelihood_sort_order()
    )


def _likelihood_sort_order() -> list[Column | str]:
    return [F.desc("product_term"), "product_id"]


def predict_unpurchased(scored: PairSpace) -> DataFrame:
    """Return the `predicted_likelihood` of every unpurchased pair."""
    return scored.unbought_pairs().selectExpr("user_id", "product_id", LIKELIHOOD)


def recommend(scored: PairSpace, k: int) -> DataFrame:
    """Return each account's top `k` unpurchased products, ranked by predicted probability."""
    return scored.first_unbought(k).selectExpr(
        "user_id", "rank", "product_id", LIKELIHOOD
    )


def predict_top_pairs(scored: PairSpace, k: int) -> DataFrame:
    """Return the global top `k` unpurchased pairs. At most `k` candidates per user are needed."""
    candidates = scored.first_unbought(k).selectExpr(
        "user_id", "product_id", LIKELIHOOD, f"{MARGIN} AS margin"
    )
    return top_k(candidates, [F.desc("margin"), "user_id", "product_id"], k).drop(
        "margin"
    )


def build_best_version_space(model: LogisticModel, shop: Shop) -> PairSpace:
    """Build a pair space using the highest-scoring recorded version of each account and product.

    The terms are additive, so maximising each side independently also maximises the pair's margin.
    """

    def get_max_version_weight(versions: DataFrame) -> DataFrame:
        key, *features = versions.columns
        weighted_df = model.weigh(versions.filter(f"{key} IS NOT NULL"), features)
        return weighted_df.groupBy(key).agg(
            F.expr(f"max({total_weight(features)}) AS best")
        )

    def compute_user_terms(users: DataFrame) -> DataFrame:
        versions = shop.accounts.selectExpr(
            "account_id AS user_id", *feature_alias_exprs(ACCOUNT_FEATURES)
        )
        unversioned_features = ["user_id", *INVOICE_FEATURES]
        term_expr = f"{model.intercept!r}D + best + {total_weight(unversioned_features)} AS user_term"
        users = model.weigh(users, unversioned_features, unique=True).join(
            get_max_version_weight(versions), "user_id"
        )
        return users.selectExpr("user_id", term_expr)

    def compute_product_terms(products: DataFrame) -> DataFrame:
        term_expr = f"best + {total_weight(['product_id'])} AS product_term"
        return model.weigh(products, ["product_id"], unique=True).selectExpr(
            "product_id", term_expr
        )

    versions = shop.lines.selectExpr(
        "item_id AS product_id", *feature_alias_exprs(LINE_FEATURES)
    )
    market = replace(Market.of(shop), products=get_max_version_weight(versions))
    return market.pair_space(compute_user_terms, compute_product_terms)


@dataclass(frozen=True)
class PairScorer:
    """Scores arbitrary id pairs, including ids found only in the model and entirely unknown ids."""

    user_terms: Dimension
    product_terms: Dimension
    intercept: float

    @classmethod
    def build(cls, model: LogisticModel, shop: Shop) -> PairScorer:
        """Precompute the term of every id that has features or a weight."""

        def build_term_lookup(
            entities: DataFrame, key: str, add_weights: Transform, term_column: str
        ) -> Dimension:
            known_entities = entities.join(
                model.weights_of(key).select(key), key, "full"
            )
            return Dimension.build(add_weights(known_entities).select(key, term_column))

        users = build_user_features(shop.accounts, shop.invoices)
        products = build_product_features(shop.lines)
        user_terms, product_terms = run_concurrently(
            shop.spark,
            lambda: build_term_lookup(users, "user_id", model.weigh_users, "user_term"),
            lambda: build_term_lookup(
                products, "product_id", model.weigh_products, "product_term"
            ),
        )
        return cls(user_terms, product_terms, model.intercept)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `margin` and `predicted_likelihood` to every row."""
        pairs_with_terms = self.product_terms.attach(
            self.user_terms.attach(pairs, "user_id"), "product_id"
        )
        margin_expr = (
            f"coalesce(user_term, {self.intercept!r}D) + coalesce(product_term, 0D)"
        )
        return pairs_with_terms.selectExpr(
            *pairs.columns,
            f"{margin_expr} AS margin",
            f"{sigmoid(margin_expr)} AS predicted_likelihood",
        )
