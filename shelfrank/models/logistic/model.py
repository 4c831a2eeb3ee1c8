"""Weight tables and weight lookups for a fitted purchase model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.records import map_lookup
from shelfrank.operators.joins import Dimension
from shelfrank.sales.attributes import (
    ATTRIBUTE_FEATURES,
    FEATURES,
    PRODUCT_FEATURES,
    USER_FEATURES,
)
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import CommitTag, Table

INTERCEPT = ("intercept", "all")

# Maximum number of attribute weights to inline in the query plan as literals. Above this, use joins.
INLINE_WEIGHTS = 512


def weight_of(feature: str) -> str:
    """Return the name of the weight column that `LogisticModel.weigh` adds for `feature`."""
    return f"{feature}_weight"


def total_weight(features: Sequence[str]) -> str:
    """Return a SQL expression that sums the weights of `features`."""
    return " + ".join(map(weight_of, features))


class LogisticModel:
    """The weights of a purchase model, in log-odds. Null and unseen values have weight 0.

    The model consists of three tables, loaded lazily by name through `load_table`. For a fitted model,
    `settings` records the training configuration.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], settings: dict | None = None
    ):
        self._open_part = load_table
        self.settings = settings or {}

    @cached_property
    def weights(self) -> DataFrame:
        """Intercept, product and attribute weights: `feature`, `feature_value` and `weight`."""
        return self._open_part("weights")

    @cached_property
    def user_weights(self) -> DataFrame:
        """Per-user weights: `user_id` and `weight`. This table grows with the number of customers."""
        return self._open_part("user_weights")

    @cached_property
    def means(self) -> DataFrame:
        """Baseline weights for explanations: `feature` and `mean_weight`."""
        return self._open_part("means")

    @classmethod
    def from_shop(cls, shop: Shop, name: str | None = None) -> LogisticModel:
        """Load the shop's `saved_model`, falling back to the model supplied as input tables."""
        if saved_table := shop.saved_model("logistic", name):
            return cls.load(saved_table)
        return cls(lambda table_name: shop.table(f"logistic_{table_name}"))

    @classmethod
    def from_rows(cls, df: DataFrame, settings: dict | None = None) -> LogisticModel:
        """Deserialise a model from the output of `to_rows`."""
        weights = df.filter("feature_value IS NOT NULL")
        user_weights = weights.filter("feature = 'user_id'")
        tables = {
            "weights": weights.filter("feature != 'user_id'"),
            "user_weights": user_weights.selectExpr(
                "feature_value AS user_id", "weight"
            ),
            "means": df.filter("feature_value IS NULL").selectExpr(
                "feature", "weight AS mean_weight"
            ),
        }
        return cls(tables.get, settings)

    @classmethod
    def load(cls, table: Table) -> LogisticModel:
        """Load the latest model saved in `table`."""
        return cls.from_rows(table.read(), table.settings())

    def to_rows(self) -> DataFrame:
        """Serialise the model to one DataFrame. Rows with a null `feature_value` hold the mean weights."""
        return (
            self.weights.selectExpr("feature", "feature_value", "weight")
            .union(self.user_weights.selectExpr("'user_id'", "user_id", "weight"))
            .union(self.means.selectExpr("feature", "string(NULL)", "mean_weight"))
        )

    def save(self, table: Table, commit_tag: CommitTag = None) -> LogisticModel:
        """Overwrite the model in `table` in a single commit and return the reloaded model."""
        return self.from_rows(
            table.replace(self.to_rows(), commit_tag, self.settings), self.settings
        )

    @cached_property
    def intercept(self) -> float:
        """The log-odds of a pair whose feature weights are all 0."""
        feature, value = INTERCEPT
        if self._inline_weights is not None:
            return self._inline_weights[feature][value]
        return self.weights.filter(f"feature = '{feature}'").first()["weight"]

    @cached_property
    def mean_weights(self) -> dict[str, float]:
        """The mean weight of each feature."""
        return dict(self.means.filter(_feature_filter(FEATURES)).take(len(FEATURES)))

    def weights_of(self, feature: str) -> DataFrame:
        """Return a feature's known values, in a column named after it, with their `weight`."""
        if feature == "user_id":
            return self.user_weights
        feature_weights = self.weights.filter(f"feature = '{feature}'")
        return feature_weights.selectExpr(f"feature_value AS {feature}", "weight")

    def weigh(
        self, df: DataFrame, features: Sequence[str], *, unique: bool = False
    ) -> DataFrame:
        """Add a weight column for each of `features`. Set `unique` if `df` has no duplicate ids."""
        weight_columns = {}
        for feature in features:
            column_name = weight_of(feature)
            is_attribute = feature in ATTRIBUTE_FEATURES
            if is_attribute and self._inline_weights is not None:
                weight_expr = map_lookup(self._inline_weights[feature], feature)
            else:
                lookup = Dimension.measure(
                    self.weights_of(feature).withColumnRenamed("weight", column_name)
                )
                df = lookup.attach(df, feature, skewed=is_attribute or not unique)
                weight_expr = column_name
            weight_columns[column_name] = F.expr(f"coalesce({weight_expr}, 0D)")
        return df.withColumns(weight_columns)

    def weigh_users(self, users: DataFrame) -> DataFrame:
        """Return each user's id, feature weights, and their sum plus the intercept as `user_term`."""
        term_expr = f"{self.intercept!r}D + {total_weight(USER_FEATURES)} AS user_term"
        weighted_df = self.weigh(users, USER_FEATURES, unique=True)
        return weighted_df.selectExpr(
            "user_id", *map(weight_of, USER_FEATURES), term_expr
        )

    def weigh_products(self, products: DataFrame) -> DataFrame:
        """Return each product's id, feature weights, and their sum as `product_term`."""
        term_expr = f"{total_weight(PRODUCT_FEATURES)} AS product_term"
        weighted_df = self.weigh(products, PRODUCT_FEATURES, unique=True)
        return weighted_df.selectExpr(
            "product_id", *map(weight_of, PRODUCT_FEATURES), term_expr
        )

    def with_margins(self, df: DataFrame) -> DataFrame:
        """Add the log-odds as `margin`, using whichever feature columns are present in `df`."""
        features = [feature for feature in FEATURES if feature in df.columns]
        margin_expr = f"{self.intercept!r}D + {total_weight(features)} AS margin"
        # Join user weights last, so that any shuffle it needs moves numeric weights instead of strings.
        weighted_df = self.weigh(
            df, [feature for feature in features if feature != "user_id"]
        )
        if "user_id" in features:
            weighted_df = self.weigh(weighted_df, ["user_id"])
        return weighted_df.selectExpr(*df.columns, margin_expr)

    @cached_property
    def _inline_weights(self) -> dict[str, dict[str, float]] | None:
        """Intercept and attribute weights by feature and value, or None if there are too many to inline."""
        inline_weights = {
            feature: {} for feature in (INTERCEPT[0], *ATTRIBUTE_FEATURES)
        }
        rows = self.weights.filter(_feature_filter(list(inline_weights))).take(
            INLINE_WEIGHTS + 1
        )
        if len(rows) > INLINE_WEIGHTS:
            return None
        for row in rows:
            inline_weights[row["feature"]][row["feature_value"]] = row["weight"]
        return inline_weights


def _feature_filter(features: Sequence[str]) -> str:
    return f"feature IN ({', '.join(map(repr, features))})"
