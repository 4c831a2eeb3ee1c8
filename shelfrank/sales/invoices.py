"""Derived invoice columns: formatted identifiers, deadlines and exact decimal amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.functions import exprs, utc
from shelfrank.operators.joins import salted_join

APPROVAL_MINUTES = 5
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def derive_invoice_columns(invoices: DataFrame) -> DataFrame:
    """Derive the order reference, label, approval deadline, weekday and payment method per invoice row."""
    # Guard against nulls, which format_string would render as the string 'null'.
    serial_expr = (
        "CASE WHEN load_id IS NOT NULL THEN format_string('%05d', load_id) END"
    )
    weekday_literals = ", ".join(f"'{name}'" for name in WEEKDAYS)
    prepared = invoices.selectExpr(
        "*",
        f"{serial_expr} AS serial",
        f"{utc.to_utc_date('date_created')} AS created_day",
        f"date_created + INTERVAL {APPROVAL_MINUTES} MINUTES AS approval_due",
    )
    return prepared.selectExpr(
        "invoice_id",
        "load_id",
        "concat('OH-', serial) AS order_reference",
        "concat('INV-', lpad(year(created_day), 4, '0'), '-', serial) AS invoice_label",
        "approval_due",
        "date_approved > approval_due AS approved_late",
        f"elt(weekday(created_day) + 1, {weekday_literals}) AS created_weekday",
        """CASE WHEN credit_card_transaction_id IS NOT NULL THEN 'card'
                WHEN paypal_transaction_id IS NOT NULL THEN 'wallet' END AS payment_method""",
    )


def reconcile_amounts(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each invoice row's line total, expected tax and difference from the billed amount."""
    line_totals = (
        lines.filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(*exprs("count(*) AS line_count", "sum(total_amount) AS lines_total"))
    )
    invoice_amounts = invoices.selectExpr(
        "invoice_id",
        "load_id",
        "round(total_amount, 2) AS billed",
        "CASE WHEN tax_rate BETWEEN 0 AND 1 THEN CAST(tax_rate AS decimal(5, 4)) END AS rate",
    )
    totals = salted_join(invoice_amounts, line_totals, "invoice_id", "left").selectExpr(
        "invoice_id",
        "load_id",
        "billed",
        "coalesce(line_count, 0) AS line_count",
        "round(coalesce(lines_total, 0), 2) AS net",
        "round(net * rate, 2) AS tax",
    )
    return totals.selectExpr(
        "invoice_id",
        "load_id",
        "line_count",
        "CAST(net AS decimal(38, 2)) AS lines_total",
        "CAST(tax AS decimal(38, 2)) AS expected_tax",
        "CAST(billed - net - tax AS decimal(38, 2)) AS difference",
    )
