"""User and product attributes, deduplicated to one row per id.

Accounts are versioned and product attributes repeat on every invoice line, so joining to the raw
tables would fan out. These functions aggregate them to one row per id first. Where a representative
value is needed, they use the minimum non-null value so that results are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.functions.records import unpivot_columns, with_null_flags

# Categorical features of the logistic model, mapped to their source columns.
ACCOUNT_FEATURES = {
    "user_occupation": "occupation",
    "user_loyalty_tier": "loyalty_tier_id",
    "user_account_type": "account_type",
}
INVOICE_FEATURES = {
    "user_sales_channel": "sales_channel",
    "user_ua_device": "ua_device",
}
LINE_FEATURES = {
    "product_category": "category",
    "product_type": "item_type",
    "product_finish": "finish",
    "product_print_size": "print_size",
}
ATTRIBUTE_FEATURES = {**ACCOUNT_FEATURES, **INVOICE_FEATURES, **LINE_FEATURES}

USER_FEATURES = ("user_id", *ACCOUNT_FEATURES, *INVOICE_FEATURES)
PRODUCT_FEATURES = ("product_id", *LINE_FEATURES)
FEATURES = ("user_id", "product_id", *ATTRIBUTE_FEATURES)
SIGN_UP_FEATURES = (*ACCOUNT_FEATURES, *LINE_FEATURES)

# Display columns for recommendations, and the full set of product attributes on an invoice line.
ACCOUNT_DETAILS = ("loyalty_tier_id", "occupation")
PRODUCT_DETAILS = ("product_name", "category", "item_type", "description")
PRODUCT_ATTRIBUTES = (
    "product_name",
    "category",
    "item_type",
    "finish",
    "print_size",
    "description",
)


def feature_alias_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build SQL expressions that alias source columns to their feature names."""
    return [f"{source} AS {name}" for name, source in columns.items()]


def min_values_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null `key`, with the minimum non-null value of every other column."""
    min_exprs = [f"min({column}) AS {column}" for column in df.columns if column != key]
    return df.filter(f"{key} IS NOT NULL").groupBy(key).agg(*exprs(*min_exprs))


def get_account_ids(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null account ids as `user_id`."""
    return (
        accounts.filter("account_id IS NOT NULL")
        .selectExpr("account_id AS user_id")
        .distinct()
    )


def product_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct non-null item ids on invoice lines as `product_id`."""
    return (
        lines.filter("item_id IS NOT NULL")
        .selectExpr("item_id AS product_id")
        .distinct()
    )


def get_account_attributes(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per account with the given columns."""
    return min_values_per_key(
        accounts.selectExpr("account_id AS user_id", *columns), "user_id"
    )


def get_product_attributes(lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per product with the given columns."""
    # min() on strings forces a sort aggregate, so shrink the input with a hash-based distinct first.
    variants = lines.selectExpr("item_id AS product_id", *columns).distinct()
    return min_values_per_key(variants, "product_id")


def build_product_features(lines: DataFrame) -> DataFrame:
    """Build one row of model features per product."""
    return get_product_attributes(lines, *feature_alias_exprs(LINE_FEATURES))


def build_user_features(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build one row of model features per id in either table. `has_account` is false for invoice-only ids."""
    account_features = accounts.selectExpr(
        "account_id AS user_id", "0 AS absent", *feature_alias_exprs(ACCOUNT_FEATURES)
    )
    invoice_features = invoices.selectExpr(
        "account_id AS user_id", "1 AS absent", *feature_alias_exprs(INVOICE_FEATURES)
    )
    combined = account_features.unionByName(invoice_features, allowMissingColumns=True)
    return min_values_per_key(combined, "user_id").selectExpr(
        *USER_FEATURES, "absent = 0 AS has_account"
    )


def filter_account_holders(users: DataFrame) -> DataFrame:
    """Filter the output of `build_user_features` to users that have an account."""
    return users.filter("has_account").drop("has_account")


def get_any_channel_and_device(invoices: DataFrame) -> DataFrame:
    """Return a representative sales channel and device per account, with its invoice row count."""
    min_exprs = [
        f"min({source}) AS {name}" for name, source in INVOICE_FEATURES.items()
    ]
    return invoices.groupBy("account_id").agg(
        *exprs(*min_exprs, "count(*) AS invoice_rows")
    )


def get_most_frequent_channel_and_device(invoices: DataFrame) -> DataFrame:
    """Return each account's most frequent sales channel and device, with the row count of each."""
    mode_exprs = [
        f"min(struct(-count AS lead, value)) FILTER (WHERE source = '{source}' AND value IS NOT NULL)"
        f" AS {source}"
        for source in INVOICE_FEATURES.values()
    ]
    return (
        invoices.selectExpr(
            "account_id", unpivot_columns(INVOICE_FEATURES.values(), "source", "value")
        )
        .groupBy("account_id", "source", "value")
        .count()
        .groupBy("account_id")
        .agg(*exprs(*mode_exprs))
        .selectExpr(
            "account_id",
            "sales_channel.value AS user_sales_channel",
            "ua_device.value AS user_ua_device",
            "coalesce(-sales_channel.lead, 0L) AS channel_rows",
            "coalesce(-ua_device.lead, 0L) AS device_rows",
        )
    )


def get_latest_channel_and_device(invoices: DataFrame) -> DataFrame:
    """Return the channel and device from each account's latest invoice. Also supports streaming input."""
    latest_expr = "max(struct(date_created, invoice_id, effective_load_time, sales_channel, ua_device))"
    return (
        invoices.groupBy("account_id")
        .agg(*exprs(f"{latest_expr} AS newest", "count(*) AS invoice_rows"))
        .selectExpr(
            "account_id",
            "newest.sales_channel AS user_sales_channel",
            "newest.ua_device AS user_ua_device",
            "newest.invoice_id",
            "newest.date_created",
            "invoice_rows",
        )
    )


def get_most_frequent_product_attributes(lines: DataFrame) -> DataFrame:
    """Return each product's most frequent attribute combination, with its line and variant counts."""
    mode_expr = f"min(struct(-count, {with_null_flags(PRODUCT_ATTRIBUTES)})) AS usual"
    return (
        lines.filter("item_id IS NOT NULL")
        .groupBy("item_id", *PRODUCT_ATTRIBUTES)
        .count()
        .groupBy(F.expr("item_id AS product_id"))
        .agg(*exprs(mode_expr, "sum(count) AS line_count", "count(*) AS variant_count"))
        .selectExpr(
            "product_id",
            *(f"usual.{attribute}" for attribute in PRODUCT_ATTRIBUTES),
            "line_count",
            "variant_count",
        )
    )
