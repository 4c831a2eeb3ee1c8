"""The fitted matrix factorization model: persistence, scoring and recommendation."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from shelfrank.models.factorization.objective import Objective
from shelfrank.operators import tiles
from shelfrank.operators.joins import Dimension
from shelfrank.operators.neighbours import approx_top_k_points
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import CommitTag, Table

# Name of the score column in published tables. The score is a dot product, not a probability.
SCORE = "predicted_interaction_score_confidence"


@dataclass(frozen=True)
class Factorization:
    """Two latent factor tables: `users` (user_id, factors) and `products` (product_id, factors).

    A score is a dot product plus the `bias`. `training` holds the iteration count and convergence status.
    """

    users: DataFrame
    products: DataFrame
    objective: Objective = Objective()
    bias: float = 0.0
    training: dict = field(default_factory=dict)

    @classmethod
    def from_shop(cls, shop: Shop, name: str | None = None) -> Factorization:
        """Load the shop's `saved_model`, falling back to the input factor tables."""
        if model_table := shop.saved_model("mf", name):
            return cls.load(model_table)
        return cls(shop.table("mf_user_factors"), shop.table("mf_product_factors"))

    @classmethod
    def load(cls, table: Table) -> Factorization:
        """Load the latest model saved in `table`."""
        rows, settings = table.read(), table.settings()
        objective = Objective(**settings.pop("objective", {}))
        return cls(
            _select_side_factors(rows, "user"),
            _select_side_factors(rows, "product"),
            objective,
            **settings,
        )

    def to_rows(self) -> DataFrame:
        """Union the user and product factors into one DataFrame: `side`, `id` and `factors`."""
        users = self.users.selectExpr("'user' AS side", "user_id AS id", "factors")
        return users.union(
            self.products.selectExpr("'product'", "product_id", "factors")
        )

    def save(self, table: Table, commit_tag: CommitTag = None) -> Factorization:
        """Overwrite the model in `table` in one commit, and return the reloaded model."""
        settings = {
            "objective": asdict(self.objective),
            "bias": self.bias,
            "training": self.training,
        }
        table.replace(self.to_rows(), commit_tag, settings)
        return self.load(table)

    def stored(self) -> Factorization:
        """Checkpoint both factor tables, so the model can be reused without saving it under a name."""
        checkpoint_jobs = (
            partial(checkpoint, factors) for factors in (self.users, self.products)
        )
        users, products = run_concurrently(self.users.sparkSession, *checkpoint_jobs)
        return replace(self, users=users, products=products)

    def score_all(self) -> DataFrame:
        """Compute the `score` of every user-product pair."""
        return self._biased(tiles.all_scores(self.users, self.products))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `score` to the given pairs, dropping those whose user or product is not in the model."""
        users, products = run_concurrently(
            pairs.sparkSession,
            lambda: Dimension.measure(self.users.selectExpr("user_id", "factors AS x")),
            lambda: Dimension.measure(
                self.products.selectExpr("product_id", "factors AS y")
            ),
        )
        joined = users.attach(
            products.attach(pairs, "product_id", "inner"), "user_id", "inner"
        )
        dot_product = (
            "aggregate(zip_with(x, y, (a, b) -> a * b), 0D, (sum, term) -> sum + term)"
        )
        return self._biased(
            joined.selectExpr(*pairs.columns, f"{dot_product} AS score")
        )

    def recommend(
        self, purchases: DataFrame | None, k: int, decimals: int | None = None
    ) -> DataFrame:
        """Return each user's top `k` unpurchased products: `user_id`, `rank`, `product_id` and `score`."""
        return self._biased(
            tiles.top_k_points(self.users, self.products, k, purchases, decimals)
        )

    def recommend_nearly(
        self, purchases: DataFrame, k: int, recall: float, seed: int
    ) -> DataFrame:
        """Like `recommend`, but search the catalogue with an approximate nearest neighbour index."""
        return self._biased(
            approx_top_k_points(self.users, self.products, k, recall, seed, purchases)
        )

    def audiences(self, purchases: DataFrame, k: int) -> DataFrame:
        """Return each product's top `k` users among those who have not bought it."""
        return self._biased(tiles.top_k_points(self.products, self.users, k, purchases))

    def list_positions(
        self, targets: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Rank each weighted target pair among its user's candidate products, omitting `excluded` pairs."""
        return tiles.list_positions(self.users, self.products, targets, excluded)

    def _biased(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn("score", scored["score"] + self.bias)


def load_factors(shop: Shop, side: str, name: str | None = None) -> DataFrame:
    """Load only the 'user' or 'product' factors of `Factorization.from_shop`. The others need not exist."""
    if model_table := shop.saved_model("mf", name):
        return _select_side_factors(model_table.read(), side)
    return shop.table(f"mf_{side}_factors")


def load_objective(shop: Shop, name: str | None = None) -> Objective:
    """Load only the objective of `Factorization.from_shop`."""
    model_table = shop.saved_model("mf", name)
    return Factorization.load(model_table).objective if model_table else Objective()


def _select_side_factors(rows: DataFrame, side: str) -> DataFrame:
    return rows.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id", "factors")
