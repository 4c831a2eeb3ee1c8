"""User-product interactions (quantities purchased), the input to every recommender."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs, utc
from shelfrank.operators.increments import BatchKeys
from shelfrank.operators.joins import find_hot_keys, join_with_salts, salted_join
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.operators.ranking import collect_ranked_lists, top_k_per_group
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop

IDS_NOT_NULL = "user_id IS NOT NULL AND product_id IS NOT NULL"


def filter_sold_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity, dropping returns and zero or null quantities."""
    return lines.filter("quantity > 0")


def build_purchases(
    lines: DataFrame,
    invoices: DataFrame,
    invoice_columns: Sequence[str] = (),
    invoice_measures: Sequence[str] = (),
) -> DataFrame:
    """Join sold lines to invoices, returning `user_id`, `product_id` and `quantity` for further aggregation.

    A line counts once per matching invoice row. `invoice_columns` adds invoice expressions to the
    output, and `invoice_measures` adds aggregates over the invoice's rows.

    Neither table has a unique key, so each invoice is deduplicated to one row per buyer and quantities
    are multiplied by its row count. The lines, the largest table, are shuffled only once unless sampling
    finds a hot invoice id. In that case they are pre-aggregated per product and the hot key is salted.
    """
    sold_lines = filter_sold_lines(lines)
    invoice_buyers = invoices.groupBy(
        *exprs("invoice_id", "account_id AS user_id", *invoice_columns)
    )
    invoice_buyers = invoice_buyers.agg(*exprs("count(*) AS copies", *invoice_measures))
    line_keys = ["invoice_id", "item_id AS product_id"]

    hot_keys = find_hot_keys(
        sold_lines.select("invoice_id").union(invoices.select("invoice_id")),
        "invoice_id",
    )
    if hot_keys is not None:
        line_totals = sold_lines.groupBy(*exprs(*line_keys)).agg(
            F.expr("sum(quantity) AS units")
        )
        joined = join_with_salts(invoice_buyers, line_totals, "invoice_id", hot_keys)
    else:
        # Force a sort-merge join: Spark underestimates both sides from their compressed size and would broadcast one.
        joined = sold_lines.selectExpr(*line_keys, "quantity AS units").join(
            invoice_buyers.hint("merge"), "invoice_id"
        )
    return joined.selectExpr("*", "units * copies AS quantity")


def prefilter_by_batch_invoices(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Prefilter `history` to the `invoice_id` values in `batch`. Some non-matching rows may remain."""
    return BatchKeys.by(batch.select("invoice_id")).thin(history)


def build_interaction_table(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sum the quantity purchased per user and product as `interaction_score`. Null ids are kept."""
    return (
        build_purchases(lines, invoices)
        .groupBy(*PAIR_KEYS)
        .agg(F.expr("sum(quantity) AS interaction_score"))
    )


def build_interactions(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build the interactions used by the models, dropping rows with a null user or product id."""
    return build_interaction_table(lines, invoices).filter(IDS_NOT_NULL)


def load_or_build_interactions(shop: Shop) -> DataFrame:
    """Read the `interactions` table from an input warehouse if present, or build it from the sources."""
    if table := shop.stored("interactions"):
        return table.read().filter(IDS_NOT_NULL)
    return build_interactions(shop.lines, shop.invoices)


def bought_pairs(shop: Shop) -> DataFrame:
    """Return the distinct user-product pairs with a purchase."""
    return load_or_build_interactions(shop).selectExpr(*PAIR_KEYS)


def build_dated_purchases(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build purchases with non-null `user_id`, `product_id` and `date_created`."""
    dated_invoices = invoices.filter("date_created IS NOT NULL")
    return build_purchases(
        lines, dated_invoices, invoice_columns=["date_created"]
    ).filter(IDS_NOT_NULL)


def get_first_purchases(dated_purchases: DataFrame) -> DataFrame:
    """Return the `first_purchase` timestamp of each pair in the output of `build_dated_purchases`."""
    return dated_purchases.groupBy(*PAIR_KEYS).agg(
        F.expr("min(date_created) AS first_purchase")
    )


def buyers(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the `user_id` of every user who purchased a product. May contain duplicates."""
    sold_invoice_ids = (
        filter_sold_lines(lines)
        .filter("item_id IS NOT NULL")
        .select("invoice_id")
        .distinct()
    )
    invoice_buyers = invoices.selectExpr("invoice_id", "account_id AS user_id")
    return salted_join(invoice_buyers, sold_invoice_ids, "invoice_id").select("user_id")


def compute_interaction_deltas(
    lines: DataFrame,
    invoices: DataFrame,
    since: datetime | None,
    until: datetime | None,
) -> DataFrame:
    """Compute the interaction score increments from rows loaded in [`since`, `until`).

    Rows with a null load time belong to the first batch, where `since` is None. A line and its invoice
    row are counted when the later of the two arrives. The time filters are pushed down to the scans,
    and historical rows are prefiltered to the invoices affected by this batch.
    """

    def loaded_before(cutoff: datetime | None) -> str:
        if cutoff is None:
            return "true"
        return f"effective_load_time IS NULL OR effective_load_time < {utc.timestamp_literal(cutoff)}"

    lines, invoices = filter_sold_lines(lines).filter(
        loaded_before(until)
    ), invoices.filter(loaded_before(until))
    if since is None:
        return build_interactions(lines, invoices)
    is_new = f"effective_load_time >= {utc.timestamp_literal(since)}"
    new_lines = lines.filter(is_new)
    new_invoices = invoices.filter(is_new)
    new_line_purchases, old_line_purchases = run_concurrently(
        lines.sparkSession,
        lambda: build_purchases(
            new_lines, prefilter_by_batch_invoices(new_lines, invoices)
        ),
        lambda: build_purchases(
            prefilter_by_batch_invoices(
                new_invoices, lines.filter(loaded_before(since))
            ),
            new_invoices,
        ),
    )
    new_purchases = new_line_purchases.unionByName(old_line_purchases).filter(
        IDS_NOT_NULL
    )
    return new_purchases.groupBy(*PAIR_KEYS).agg(
        F.expr("sum(quantity) AS interaction_score")
    )


def get_top_purchases(interactions: DataFrame, k: int) -> DataFrame:
    """Return each user's `k` most purchased products as an array, with the user's total product count."""
    ranked = top_k_per_group(
        interactions, ["user_id"], [F.desc("interaction_score"), "product_id"], k
    )
    top_purchases = collect_ranked_lists(
        ranked, ["user_id"], ["product_id", "interaction_score"], "top_purchases"
    )
    product_counts = interactions.groupBy("user_id").agg(
        F.expr("count(*) AS product_count")
    )
    return top_purchases.join(product_counts, "user_id")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating (`stars`) per user and product."""
    return (
        ratings.filter("stars BETWEEN 1 AND 5")
        .groupBy(*exprs("account_id AS user_id", "item_id AS product_id"))
        .agg(F.expr("max(struct(rated_at, rating_id, stars)).stars AS stars"))
        .filter(IDS_NOT_NULL)
    )


@dataclass(frozen=True)
class TimeSplit:
    """A time-based train/holdout split of purchases for backtesting.

    `earlier` holds the interactions before the cutoff, and `later` holds the pairs first purchased
    at or after it. Purchases with a null date are excluded.
    """

    earlier: DataFrame
    later: DataFrame

    @classmethod
    def at(cls, cutoff: datetime, lines: DataFrame, invoices: DataFrame) -> TimeSplit:
        """Split purchases at `cutoff` by invoice creation time."""
        dated_invoices = invoices.filter("date_created IS NOT NULL")
        is_earlier = f"date_created < {utc.timestamp_literal(cutoff)} AS is_earlier"
        pairs = checkpoint(
            build_purchases(lines, dated_invoices, invoice_columns=[is_earlier])
            .filter(IDS_NOT_NULL)
            .groupBy(*PAIR_KEYS)
            .agg(F.expr("sum(quantity) FILTER (WHERE is_earlier) AS interaction_score"))
        )
        return cls(
            earlier=pairs.filter("interaction_score IS NOT NULL"),
            later=pairs.filter("interaction_score IS NULL").select(*PAIR_KEYS),
        )
