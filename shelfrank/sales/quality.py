"""Data quality checks and profiling for recommender inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.functions.records import unpivot_columns
from shelfrank.operators.joins import Dimension
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.pairs import PairSpace

STABLE_ATTRIBUTES = ("product_name", "category", "item_type", "finish", "print_size")

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Failed-row count expressions for key-level checks, based on each table's row count per key.
_CHECKS_BY_ACCOUNT_ID = {
    ("accounts", "null_account_id"): "if(key IS NULL, accounts, 0)",
    (
        "accounts",
        "repeated_account_id",
    ): "if(key IS NOT NULL AND accounts > 1, accounts, 0)",
    ("invoices", "null_account_id"): "if(key IS NULL, invoices, 0)",
    (
        "invoices",
        "unknown_account_id",
    ): "if(key IS NOT NULL AND accounts = 0, invoices, 0)",
}
_CHECKS_BY_INVOICE_ID = {
    ("invoices", "null_invoice_id"): "if(key IS NULL, invoices, 0)",
    (
        "invoices",
        "repeated_invoice_id",
    ): "if(key IS NOT NULL AND invoices > 1, invoices, 0)",
    ("invoices", "no_lines"): "if(key IS NOT NULL AND invoice_items = 0, invoices, 0)",
    ("invoice_items", "null_invoice_id"): "if(key IS NULL, invoice_items, 0)",
    (
        "invoice_items",
        "unknown_invoice_id",
    ): "if(key IS NOT NULL AND invoices = 0, invoice_items, 0)",
}
# Failed-row count expressions for row-level checks on invoice lines.
_CHECKS_BY_LINE = {
    ("invoice_items", "null_item_id"): "int(item_id IS NULL)",
    ("invoice_items", "null_quantity"): "int(quantity IS NULL)",
    ("invoice_items", "nonpositive_quantity"): "int(quantity <= 0)",
}


def run_source_checks(
    accounts: DataFrame, invoices: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return failed and total row counts for each key, referential integrity and quantity check.

    Referential integrity is checked by counting rows per key in both tables, which avoids join skew.
    """
    account_key_counts = _count_rows_per_key(
        "account_id", {"accounts": accounts, "invoices": invoices}
    )
    invoice_key_counts = _count_rows_per_key(
        "invoice_id", {"invoices": invoices, "invoice_items": lines}
    )
    return (
        _aggregate_checks(account_key_counts, _CHECKS_BY_ACCOUNT_ID)
        .union(_aggregate_checks(invoice_key_counts, _CHECKS_BY_INVOICE_ID))
        .union(
            _aggregate_checks(
                lines.selectExpr("*", "1 AS invoice_items"), _CHECKS_BY_LINE
            )
        )
    )


def _count_rows_per_key(key: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    first_keys, second_keys = (
        df.selectExpr(f"{key} AS key", f"'{name}' AS source")
        for name, df in tables.items()
    )
    count_exprs = [f"count_if(source = '{name}') AS {name}" for name in tables]
    return first_keys.union(second_keys).groupBy("key").agg(*exprs(*count_exprs))


def _aggregate_checks(
    df: DataFrame, checks: Mapping[tuple[str, str], str]
) -> DataFrame:
    result_structs = ", ".join(
        f"""struct('{table}' AS table_name, '{check}' AS check_name,
            coalesce(sum({failed_rows_expr}), 0) AS failed_rows, coalesce(sum({table}), 0) AS total_rows)"""
        for (table, check), failed_rows_expr in checks.items()
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )


def find_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Return one row per conflicting value of each product attribute, ranked by line count.

    Ranks are derived from global row numbers because a hot product can have arbitrarily many values.
    """
    group_keys = ["product_id", "attribute"]
    value_stats = (
        lines.filter("item_id IS NOT NULL")
        .groupBy("item_id", *STABLE_ATTRIBUTES)
        .agg(
            *exprs(
                "count(*) AS lines",
                "min(entry_date) AS first",
                "max(entry_date) AS last",
            )
        )
        .selectExpr(
            "*", unpivot_columns(STABLE_ATTRIBUTES, "attribute", "attribute_value")
        )
        .groupBy(*exprs("item_id AS product_id", "attribute", "attribute_value"))
        .agg(
            *exprs(
                "sum(lines) AS line_count",
                "min(first) AS first_entry_date",
                "max(last) AS last_entry_date",
            )
        )
    )
    order = [*group_keys, F.desc("line_count"), F.asc_nulls_last("attribute_value")]
    numbered = number_rows(value_stats, order).rows
    numbered = numbered.selectExpr(
        "*", "concat(attribute, ' of ', product_id) AS subject"
    )
    conflicts = Dimension.build(
        numbered.groupBy("subject")
        .agg(*exprs("min(position) AS first_position", "count(*) AS value_count"))
        .filter("value_count > 1")
    )
    return conflicts.attach(numbered, "subject", "inner").selectExpr(
        *group_keys,
        "int(position - first_position + 1) AS rank",
        "attribute_value",
        "line_count",
        "first_entry_date",
        "last_entry_date",
    )


def profile_matrix(space: PairSpace) -> DataFrame:
    """Return a one-row summary of the user-product matrix: size, density, cold-start counts and skew."""
    degrees = (
        space.bought_pairs()
        .selectExpr(unpivot_columns(["user_id", "product_id"], "side", "id"))
        .groupBy("side", "id")
        .count()
    )
    user_filter = "FILTER (WHERE side = 'user_id')"
    product_filter = "FILTER (WHERE side = 'product_id')"
    summary = degrees.selectExpr(
        f"{space.users.count()}L AS user_count",
        f"{space.products.count}L AS product_count",
        f"coalesce(sum(count) {user_filter}, 0) AS bought_pairs",
        f"count(*) {user_filter} AS warm_users",
        f"count(*) {product_filter} AS warm_products",
        f"coalesce(max(count) {user_filter}, 0) AS max_products_per_user",
        f"coalesce(max(count) {product_filter}, 0) AS max_users_per_product",
    )
    return summary.selectExpr(
        "user_count",
        "product_count",
        "bought_pairs",
        "user_count * product_count - bought_pairs AS unseen_pairs",
        "try_divide(bought_pairs, user_count * product_count) AS density",
        "user_count - warm_users AS cold_users",
        "product_count - warm_products AS cold_products",
        "max_products_per_user",
        "max_users_per_product",
    )


def estimate_interaction_quantiles(
    interactions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of interaction scores and of interaction counts per user and per product."""

    def count_interactions(key: str, measure: str) -> DataFrame:
        return interactions.groupBy(key).count().selectExpr(f"'{measure}'", "count")

    values = (
        interactions.selectExpr(
            "'interaction_score' AS measure", "interaction_score AS value"
        )
        .union(count_interactions("user_id", "products_per_user"))
        .union(count_interactions("product_id", "users_per_product"))
    )
    percentile_literals = ", ".join(str(int(percentile)) for percentile in percentiles)
    quantile_literals = ", ".join(
        f"{int(percentile) / 100}D" for percentile in percentiles
    )
    estimates_expr = f"percentile_approx(value, array({quantile_literals}), {QUANTILE_ACCURACY}) AS estimates"
    return (
        values.groupBy("measure")
        .agg(*exprs(estimates_expr, "count(*) AS value_count"))
        .selectExpr(
            "measure", "posexplode(estimates) AS (n, approx_value)", "value_count"
        )
        .selectExpr(
            "measure",
            f"array({percentile_literals})[n] AS percentile",
            "approx_value",
            "value_count",
        )
    )
