"""Jobs on the source tables: validation, account features, and product and invoice transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.draws import DEFAULT_SEED
from shelfrank.operators.numbering import expand_rows
from shelfrank.operators.sampling import sample_one_per_group
from shelfrank.sales import attributes, invoices, quality
from shelfrank.sources.schemas import SOURCE_TABLES
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse

_LINE_SUMMARY_COLUMNS = ("invoice_id", "line_number", "item_id", "quantity")


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas, then count rows that fail key, referential integrity and quantity checks."""
    shop = Shop(spark, data_dir)
    shop.check(*SOURCE_TABLES)
    return quality.run_source_checks(shop.accounts, shop.invoices, shop.lines)


def user_features_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices to one representative sales channel and device per account."""
    return attributes.get_any_channel_and_device(Shop(spark, data_dir).invoices)


def user_features_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's most frequent sales channel and device."""
    return attributes.get_most_frequent_channel_and_device(
        Shop(spark, data_dir).invoices
    )


def user_features_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales channel and device from each account's latest invoice."""
    return attributes.get_latest_channel_and_device(
        Shop(spark, data_dir).invoices
    ).drop("invoice_rows")


def product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the product table, which the sources lack, from each product's most frequent attributes."""
    products = attributes.get_most_frequent_product_attributes(
        Shop(spark, data_dir).lines
    )
    return Warehouse(spark, output_dir).table("products").replace(products)


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attribute values that conflict across a product's invoice lines."""
    return quality.find_attribute_conflicts(Shop(spark, data_dir).lines)


def invoice_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each invoice's formatted identifiers, approval deadline, weekday and payment method."""
    return invoices.derive_invoice_columns(Shop(spark, data_dir).invoices)


def reconcile_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each invoice's total from its lines to detect missing or duplicate lines."""
    shop = Shop(spark, data_dir)
    return invoices.reconcile_amounts(shop.invoices, shop.lines)


def expand_line_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each invoice line into one numbered row per unit sold."""
    lines = Shop(spark, data_dir).lines.selectExpr(*_LINE_SUMMARY_COLUMNS)
    return expand_rows(lines, "quantity", "unit_number")


def sample_line_per_invoice(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one random line per invoice so that large baskets do not dominate the sample."""
    lines = (
        Shop(spark, data_dir)
        .lines.filter("invoice_id IS NOT NULL")
        .selectExpr(*_LINE_SUMMARY_COLUMNS)
    )
    return sample_one_per_group(lines, "invoice_id", seed, "line_count")
