"""The declared schemas of all input tables. Every column is nullable and no key is enforced."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from shelfrank.functions import utc

Schema = Mapping[str, str]

MONEY = "decimal(38,9)"

ACCOUNTS: Schema = {
    "account_id": "string",
    "created_date": "timestamp",
    "membership_id": "string",
    "occupation": "string",
    "membership_start_date": "timestamp",
    "membership_downgrade_date": "timestamp",
    "expired_date": "timestamp",
    "trial_pro_level_used": "boolean",
    "account_type": "string",
    "load_id": "bigint",
    "inserted_date_time": "timestamp_ntz",
    "subscription_type": "bigint",
    "effective_load_time": "timestamp",
    "active_flag": "bigint",
    "active_date": "date",
    "loyalty_tier_id": "string",
}

INVOICES: Schema = {
    "invoice_id": "string",
    "invoice_number": "string",
    "invoice_type": "string",
    "invoice_status": "string",
    "date_created": "timestamp",
    "date_approved": "timestamp",
    "description": "string",
    "total_amount": MONEY,
    "discount_amount": MONEY,
    "tax_amount": MONEY,
    "tax_pix_credits": MONEY,
    "tax_rate": "double",
    "tax_jurisdiction": "string",
    "total_revenue": MONEY,
    "total_pix_credits": MONEY,
    "account_id": "string",
    "order_history_id": "string",
    "credit_card_transaction_id": "string",
    "paypal_transaction_id": "string",
    "balance_id": "string",
    "payment_comm": "bigint",
    "wl_order_history": "string",
    "wepay_transaction_id": "string",
    "sqsp_order_history_id": "bigint",
    "sqsp_transaction_id": "string",
    "ua_device": "string",
    "ua_is_mobile_device": "string",
    "new_customer_flag": "bigint",
    "membership_id": "string",
    "occupation": "string",
    "email": "string",
    "full_name": "string",
    "effective_load_time": "timestamp",
    "load_id": "bigint",
    "inserted_date_time": "timestamp_ntz",
    "pro_user_flag": "bigint",
    "sales_channel": "string",
    "created_by": "string",
    "accepted_by": "string",
    "rejected_by": "string",
    "credit_type": "string",
    "admin_email": "string",
    "credits_created_by": "string",
    "active_flag": "bigint",
    "inactive_date": "date",
}

# One row per invoice line. `item_id` identifies the product, whose attributes are denormalized onto each line.
INVOICE_ITEMS: Schema = {
    "item_id": "string",
    "invoice_id": "string",
    "category": "string",
    "item_type": "string",
    "finish": "string",
    "print_size": "string",
    "product_name": "string",
    "line_number": "string",
    "description": "string",
    "amount": MONEY,
    "quantity": "bigint",
    "paid_quantity": "bigint",
    "unit_price": MONEY,
    "cost_amount": MONEY,
    "total_amount": MONEY,
    "tax_credits": MONEY,
    "revenue": MONEY,
    "tax_credits_item": MONEY,
    "discount": MONEY,
    "in_discount": MONEY,
    "inserted_date_time": "timestamp_ntz",
    "effective_load_time": "timestamp",
    "entry_type": "string",
    "flag": "bigint",
    "entry_date": "date",
    "is_item": "boolean",
    "shipping_revenue": MONEY,
    "other_revenue": MONEY,
    "shipping": MONEY,
    "shipping_discount": MONEY,
    "total_discount": MONEY,
}

ACCOUNT_FEED: Schema = {
    "record_id": "bigint",
    "account_id": "string",
    "created_date": "string",
    "membership_id": "string",
    "occupation": "string",
    "membership_start_date": "string",
    "membership_downgrade_date": "string",
    "trial_pro_level_used": "string",
    "account_type": "string",
    "subscription_type": "string",
    "loyalty_tier_id": "string",
}

SCHEMAS: Mapping[str, Schema] = {
    "accounts": ACCOUNTS,
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
    "account_feed": ACCOUNT_FEED,
    "product_ratings": {
        "rating_id": "bigint",
        "account_id": "string",
        "item_id": "string",
        "stars": "bigint",
        "rated_at": "timestamp",
    },
    "list_requests": {
        "request_id": "bigint",
        "account_id": "string",
        "item_id": "string",
        "requested_at": "timestamp",
    },
    "mf_user_factors": {"user_id": "string", "factors": "array<double>"},
    "mf_product_factors": {"product_id": "string", "factors": "array<double>"},
    "logistic_weights": {
        "feature": "string",
        "feature_value": "string",
        "weight": "double",
    },
    "logistic_user_weights": {"user_id": "string", "weight": "double"},
    "logistic_means": {"feature": "string", "mean_weight": "double"},
}

SOURCE_TABLES = ("accounts", "invoices", "invoice_items")


class SchemaMismatchError(ValueError):
    """Raised when a table does not match its declared schema."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())


def load_timestamp_exprs(load_time: datetime) -> dict[str, str]:
    """Return SQL expressions for the two load timestamp columns present in every source table."""
    timestamp_expr = utc.timestamp_literal(load_time)
    return {
        "effective_load_time": timestamp_expr,
        "inserted_date_time": utc.to_utc_ntz(timestamp_expr),
    }


def check_schema(df: DataFrame, table: str) -> None:
    """Validate `df` against the table's declared schema, ignoring column order.

    Raises `SchemaMismatchError` listing every difference.
    """
    expected, actual = SCHEMAS[table], dict(df.dtypes)
    mismatches = [
        f"{column} is not declared" for column in actual if column not in expected
    ]
    for column, data_type in expected.items():
        if column not in actual:
            mismatches.append(f"{column} is missing")
        elif actual[column] != data_type:
            mismatches.append(f"{column} is {actual[column]}, not {data_type}")
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
