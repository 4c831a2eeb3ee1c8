"""The three base tables shared by all recommenders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame

from shelfrank.operators.numbering import number_rows
from shelfrank.operators.pairs import PairSpace
from shelfrank.sales import attributes
from shelfrank.sales.interactions import bought_pairs
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Market:
    """User and product features (one row per ID) and the distinct purchased user-product pairs.

    `users` includes buyers without an account, distinguished by `has_account`. `is_stored`
    indicates that the tables are materialized and cheap to read again.
    """

    users: DataFrame
    products: DataFrame
    bought: DataFrame
    is_stored: bool = False

    @classmethod
    def of(cls, shop: Shop) -> Market:
        """Build the tables lazily from the shop's source tables."""
        return cls(
            attributes.build_user_features(shop.accounts, shop.invoices),
            attributes.build_product_features(shop.lines),
            bought_pairs(shop),
        )

    @classmethod
    def of_ids(cls, shop: Shop) -> Market:
        """Build the tables without features, limiting `users` to account holders."""
        return cls(
            attributes.get_account_ids(shop.accounts).selectExpr(
                "user_id", "true AS has_account"
            ),
            attributes.product_ids(shop.lines),
            bought_pairs(shop),
        )

    @property
    def accounts(self) -> DataFrame:
        """Users with an account. Only these users receive recommendations."""
        return attributes.filter_account_holders(self.users)

    def without_strangers(self) -> Market:
        """Return a copy that excludes purchases by buyers without an account."""
        return replace(
            self, bought=self.bought.join(self.accounts, "user_id", "left_semi")
        )

    def of_newcomers(self) -> Market:
        """Return a copy limited to cold-start users, who have no purchases."""
        cold_start_users = self.users.join(
            self.bought.select("user_id").distinct(), "user_id", "left_anti"
        )
        return replace(self, users=cold_start_users, bought=self.bought.limit(0))

    def stored(self) -> Market:
        """Checkpoint the three tables concurrently, for jobs that reuse them."""
        actions = (
            partial(checkpoint, df) for df in (self.users, self.products, self.bought)
        )
        return Market(
            *run_concurrently(self.bought.sparkSession, *actions), is_stored=True
        )

    def pair_space(
        self,
        describe_users: Transform = lambda users: users,
        describe_products: Transform = lambda products: products,
        order: Sequence[Column | str] = ("product_id",),
    ) -> PairSpace:
        """Build the account-product pair space, transforming each side and numbering products by `order`."""
        materialize = (lambda df: df) if self.is_stored else checkpoint
        tables = run_concurrently(
            self.bought.sparkSession,
            lambda: materialize(describe_users(self.accounts)),
            lambda: number_rows(describe_products(self.products), order),
            lambda: materialize(self.bought),
        )
        return PairSpace(*tables)
