"""Jobs that create, load and export the source tables."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sales import loading
from shelfrank.session import run_concurrently
from shelfrank.sources.csv_files import read_csv, write_verified
from shelfrank.sources.schemas import SCHEMAS, SOURCE_TABLES
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse

# The default load timestamp is fixed so that reruns produce identical rows.
LOAD_TIME = datetime(2026, 3, 1, tzinfo=timezone.utc)


def create_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the three empty source tables from their schemas, and return their column metadata.

    Existing tables are overwritten. The input is validated against the schemas first.
    """
    Shop(spark, data_dir).check(*SOURCE_TABLES)
    warehouse = Warehouse(spark, output_dir)
    warehouse.create()

    def create_table(name: str) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {column}"
            for column, data_type in SCHEMAS[name].items()
        )
        table = warehouse.table(name).replace(spark.range(0).selectExpr(*null_exprs))
        column_structs = ", ".join(
            f"struct({position} AS column_position, '{column}' AS column_name, '{data_type}' AS data_type)"
            for position, (column, data_type) in enumerate(table.dtypes, start=1)
        )
        return table.selectExpr("count(*) AS row_count").selectExpr(
            f"'{name}' AS table_name", f"inline(array({column_structs}))", "row_count"
        )

    metadata_dfs = run_concurrently(
        spark, *(partial(create_table, name) for name in SOURCE_TABLES)
    )
    return reduce(DataFrame.union, metadata_dfs)


def load_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Cast the raw text feed and append it to the accounts table, quarantining rows that fail to cast."""
    shop = Shop(spark, data_dir)
    shop.check("account_feed")
    load_result = loading.convert_account_feed(shop.table("account_feed"), load_time)
    return _append(Warehouse(spark, output_dir), "accounts", load_result)


def load_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append invoices enriched with the buyer's membership and occupation, and return the main columns.

    Invoices whose account has conflicting versions are quarantined because the match is ambiguous.
    """
    shop = Shop(spark, data_dir)
    shop.check("invoices", "accounts")
    load_result = loading.enrich_invoices(shop.invoices, shop.accounts, load_time)
    return _append(Warehouse(spark, output_dir), "invoices", load_result).selectExpr(
        "invoice_id",
        "account_id",
        "date_created",
        "total_amount",
        "membership_id",
        "occupation",
        "sales_channel",
        "ua_device",
        "load_id",
        "effective_load_time",
        "inserted_date_time",
    )


def load_invoice_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Append invoice lines, setting unmatched invoice IDs to null, and return the main columns."""
    shop = Shop(spark, data_dir)
    shop.check("invoice_items", "invoices")
    lines = loading.enrich_lines(shop.lines, shop.invoices, load_time)
    saved_lines = Warehouse(spark, output_dir).table("invoice_items").append(lines)
    return saved_lines.selectExpr(
        "item_id",
        "invoice_id",
        "line_number",
        "product_name",
        "category",
        "quantity",
        "total_amount",
        "effective_load_time",
        "inserted_date_time",
        "entry_date",
    )


def upsert_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the account feed into the `current_accounts` table, which has one row per account.

    The first run initializes the table with the latest version of each loaded account.
    """
    shop = Shop(spark, data_dir)
    table = Warehouse(spark, output_dir).table("current_accounts")
    if not table.exists():
        table.replace(loading.current_accounts(shop.accounts))
    return table.replace(
        loading.merge_account_feed(table.read(), shop.table("account_feed"))
    )


def transfer_invoice_item_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the invoice lines as CSV files, verify them, and read them back."""
    lines = Shop(spark, data_dir).lines
    export_dir = Warehouse(spark, output_dir).export(
        "invoice_items", partial(write_verified, lines)
    )
    return read_csv(spark, export_dir, lines.schema)


def _append(
    warehouse: Warehouse, name: str, load_result: loading.LoadResult
) -> DataFrame:
    table, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(name).append(load_result.accepted),
        lambda: warehouse.table(f"quarantine/{name}").append(load_result.quarantined),
    )
    return table
