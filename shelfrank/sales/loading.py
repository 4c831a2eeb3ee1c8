"""Parse and enrich incoming records for loading into the typed source tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import exprs, parsing, utc
from shelfrank.operators.joins import Dimension
from shelfrank.sales.attributes import ACCOUNT_FEATURES
from shelfrank.sources import schemas

MEMBERSHIP_MONTHS = 24

FEED_PARSERS = {
    "created_date": parsing.parse_time,
    "membership_start_date": parsing.parse_time,
    "membership_downgrade_date": parsing.parse_time,
    "trial_pro_level_used": parsing.parse_flag,
    "subscription_type": parsing.parse_integer,
}

_MODEL_ATTRIBUTES = tuple(ACCOUNT_FEATURES.values())


@dataclass(frozen=True)
class LoadResult:
    """Accepted rows to append, and quarantined input rows with their rejection reasons."""

    accepted: DataFrame
    quarantined: DataFrame


def convert_account_feed(feed: DataFrame, load_time: datetime) -> LoadResult:
    """Parse the text feed into typed columns. Records with an unparseable field are quarantined unchanged."""
    trimmed = {
        field: parsing.trim_to_null(field)
        for field in schemas.ACCOUNT_FEED
        if field != "record_id"
    }
    parsed = {field: parse(trimmed[field]) for field, parse in FEED_PARSERS.items()}
    failure_exprs = ", ".join(
        f"CASE WHEN {trimmed[field]} IS NOT NULL AND ({parsed_expr}) IS NULL THEN '{field}' END"
        for field, parsed_expr in parsed.items()
    )
    validated = feed.selectExpr(
        "*", f"concat_ws(',', {failure_exprs}) AS failing_fields"
    )

    expiry_date = (
        f"add_months({utc.to_utc_date(parsed['created_date'])}, {MEMBERSHIP_MONTHS})"
    )
    column_exprs = {
        **trimmed,
        **parsed,
        **schemas.load_timestamp_exprs(load_time),
        "expired_date": utc.start_of_day(expiry_date),
        "load_id": "record_id",
        "active_flag": "1L",
        "active_date": utc.to_utc_date(utc.timestamp_literal(load_time)),
    }
    return LoadResult(
        accepted=_project_to_schema(
            validated.filter("failing_fields = ''"), schemas.ACCOUNTS, column_exprs
        ),
        quarantined=validated.filter("failing_fields != ''"),
    )


def enrich_invoices(
    invoices: DataFrame, accounts: DataFrame, load_time: datetime
) -> LoadResult:
    """Look up each buyer's membership and occupation, quarantining invoices whose account rows conflict."""
    profile = "struct(membership_id, occupation)"
    profiles = Dimension.build(
        accounts.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            *exprs(
                f"min({profile}) AS buyer",
                f"NOT min({profile}) <=> max({profile}) AS ambiguous",
            )
        )
    )
    column_exprs = {
        **schemas.load_timestamp_exprs(load_time),
        "membership_id": "buyer.membership_id",
        "occupation": "buyer.occupation",
    }
    joined = profiles.attach(invoices, "account_id")
    quarantined = joined.filter("ambiguous")
    if not profiles.is_small:
        # Avoid shuffling all invoices once per output: the quarantine only needs the ambiguous ids.
        ambiguous_ids = Dimension.measure(
            profiles.rows.filter("ambiguous").select("account_id")
        )
        if ambiguous_ids.is_small:
            quarantined = ambiguous_ids.attach(invoices, "account_id", "left_semi")
    return LoadResult(
        accepted=_project_to_schema(
            joined.filter("ambiguous IS NOT TRUE"), schemas.INVOICES, column_exprs
        ),
        quarantined=quarantined.selectExpr(
            *schemas.INVOICES, "'ambiguous account' AS reason"
        ),
    )


def enrich_lines(
    lines: DataFrame, invoices: DataFrame, load_time: datetime
) -> DataFrame:
    """Add load timestamps to the lines and null out invoice ids with no matching invoice.

    Orphan ids are computed from the two id columns alone. They are usually few enough to
    broadcast, which avoids shuffling the wide line rows.
    """
    orphan_ids = Dimension.build(
        lines.selectExpr("invoice_id", "true AS is_unknown")
        .union(invoices.selectExpr("invoice_id", "false"))
        .groupBy("invoice_id")
        .agg(F.expr("every(is_unknown) AS is_unknown"))
        .filter("is_unknown")
    )
    column_exprs = {
        **schemas.load_timestamp_exprs(load_time),
        "invoice_id": "CASE WHEN is_unknown IS NULL THEN invoice_id END",
        "entry_date": utc.to_utc_date(utc.timestamp_literal(load_time)),
    }
    return _project_to_schema(
        orphan_ids.attach(lines, "invoice_id"), schemas.INVOICE_ITEMS, column_exprs
    )


def current_accounts(accounts: DataFrame) -> DataFrame:
    """Return the model attributes from each account's most recently loaded version."""
    latest_expr = f"max(struct(effective_load_time, load_id, {', '.join(_MODEL_ATTRIBUTES)})) AS newest"
    return (
        accounts.filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(F.expr(latest_expr))
        .selectExpr(
            "account_id",
            *(f"newest.{attribute}" for attribute in _MODEL_ATTRIBUTES),
            "'kept' AS merge_action",
            "bigint(NULL) AS record_id",
        )
    )


def merge_account_feed(current_accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each account's latest feed record, recording the `merge_action` and source `record_id`."""
    field_exprs = ", ".join(
        f"{parsing.trim_to_null(name)} AS {name}" for name in _MODEL_ATTRIBUTES
    )
    changes = (
        feed.groupBy(F.expr(f"{parsing.trim_to_null('account_id')} AS account_id"))
        .agg(F.expr(f"max(struct(record_id, {field_exprs})) AS change"))
        .filter("account_id IS NOT NULL")
    )
    existing = current_accounts.selectExpr(
        "account_id", *_MODEL_ATTRIBUTES, "true AS is_stored"
    )
    return existing.join(changes, "account_id", "full").selectExpr(
        "account_id",
        *(
            f"if(change IS NULL, {name}, change.{name}) AS {name}"
            for name in _MODEL_ATTRIBUTES
        ),
        "CASE WHEN change IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END"
        " AS merge_action",
        "change.record_id",
    )


def _project_to_schema(
    df: DataFrame, schema: schemas.Schema, column_exprs: dict[str, str]
) -> DataFrame:
    """Select the columns of `schema`, using `column_exprs` where given and passing the rest through."""
    return df.selectExpr(
        *(f"{column_exprs.get(column, column)} AS {column}" for column in schema)
    )
