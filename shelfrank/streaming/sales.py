"""Streaming jobs that incrementally update the invoice line table and derived sales tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions import exprs
from shelfrank.functions.records import with_null_flags
from shelfrank.functions.utc import MICROS_PER_HOUR
from shelfrank.operators.increments import (
    PartitionedBatch,
    null_safe_anti_join,
    build_range_filter,
)
from shelfrank.operators.joins import Dimension, grid_join
from shelfrank.operators.pairs import PAIR_KEYS
from shelfrank.operators.ranking import flatten, collect_ranked_lists, top_k_per_group
from shelfrank.plans import DEFAULT_TOP_K
from shelfrank.sales import popularity
from shelfrank.sales.attributes import get_latest_channel_and_device
from shelfrank.sales.interactions import (
    IDS_NOT_NULL,
    prefilter_by_batch_invoices,
    build_purchases,
    filter_sold_lines,
)
from shelfrank.session import checkpoint, run_concurrently
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming.runner import FILES_PER_BATCH, run_stream, upsert_once


def stream_load_invoice_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days_per_partition: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest invoice lines as they arrive, deduplicating redelivered rows.

    The table is partitioned by `entry_date` and stores a `row_hash`. Each micro-batch scans the hashes in
    the affected partitions, then reads full rows only from partitions with a hash match. Rows are
    compared and written in the same tasks.
    """
    warehouse = Warehouse(spark, output_dir)
    days_since_epoch_monday = "datediff(entry_date, DATE '1970-01-05')"
    partition_start = f"unix_date(entry_date) - pmod({days_since_epoch_monday}, {int(days_per_partition)})"
    table = warehouse.partitioned(
        "live/invoice_items", f"coalesce({partition_start}, 0)"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        hashed_df = batch_df.selectExpr(
            "*", f"xxhash64({with_null_flags(batch_df.columns)}) AS row_hash"
        )
        batch = PartitionedBatch.measure(table.with_partition(hashed_df))
        new_df = batch.distinct()
        if table.exists():
            new_df = checkpoint(new_df)
            hashes = Dimension.measure(new_df.select("row_hash"))

            def read_hash_matches(df: DataFrame) -> DataFrame:
                existing_df = table.read_partitions(table.partitions_of(df))
                if not hashes.is_small:
                    num_partitions = (
                        batch.tasks
                        * max(existing_df.count(), batch.count)
                        // batch.count
                    )
                    existing_df = existing_df.repartition(num_partitions, "row_hash")
                return hashes.attach(existing_df, "row_hash", "left_semi", skewed=False)

            candidates_df = table.with_partition(
                read_hash_matches(read_hash_matches(new_df))
            )
            new_df = null_safe_anti_join(new_df, candidates_df, new_df.columns, batch)
        table.append(new_df, batch_id)

    lines = Shop(spark, data_dir).stream("invoice_items", files_per_batch)
    run_stream(lines, process_batch, warehouse, "invoice_items", interval)
    return table.read().drop("row_hash")


def stream_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_hours_apart: int = 720,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Join the invoice line and invoice streams to add each line's buyer, regardless of arrival order.

    A line joins to its invoice if their load times differ by at most `max_hours_apart`, however late
    either side arrives. The result is emitted in the micro-batch that contains the later arrival.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    arrivals = warehouse.table("live/purchase_arrivals")
    table = warehouse.table("live/purchases")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not arrivals.has_batch(batch_id):
            arrivals.append(batch_df.selectExpr("*", f"{batch_id}L AS batch"), batch_id)
        if not table.has_batch(batch_id):
            table.append(
                _join_incremental_batch(
                    arrivals.read(), batch_id, max_hours_apart * MICROS_PER_HOUR
                ),
                batch_id,
            )

    common_cols = ["invoice_id", "unix_micros(effective_load_time) AS loaded"]
    lines = filter_sold_lines(shop.stream("invoice_items", files_per_batch)).selectExpr(
        *common_cols,
        "true AS is_line",
        "line_number",
        "item_id AS product_id",
        "quantity",
    )
    invoices = shop.stream("invoices", files_per_batch).selectExpr(
        *common_cols, "false AS is_line", "account_id AS user_id", "date_created"
    )
    combined_df = lines.unionByName(invoices, allowMissingColumns=True)
    run_stream(
        combined_df.dropna(subset=["invoice_id", "loaded"]),
        process_batch,
        warehouse,
        "purchases",
        interval,
    )
    return table.read()


def stream_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert interaction scores and last purchase times as invoice lines arrive.

    Invoices are reloaded for each micro-batch, so a line can join to any invoice delivered before it.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    merge_aggs = {"interaction_score": "sum", "last_purchase": "max"}
    table = warehouse.table("live/interactions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            invoices = prefilter_by_batch_invoices(batch_df, shop.table("invoices"))
            purchases = build_purchases(
                batch_df, invoices, invoice_measures=["max(date_created) AS created"]
            )
            agg_exprs = exprs(
                "sum(quantity) AS interaction_score", "max(created) AS last_purchase"
            )
            table.upsert(
                purchases.filter(IDS_NOT_NULL).groupBy(*PAIR_KEYS).agg(*agg_exprs),
                PAIR_KEYS,
                batch_id,
                merge_aggs,
            )

    lines = shop.stream("invoice_items", files_per_batch).selectExpr(
        "invoice_id", "item_id", "quantity"
    )
    run_stream(lines, process_batch, warehouse, "interactions", interval)
    return table.read()


def stream_popular_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = popularity.BEST_SELLER_COUNT,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update the best sellers table as invoice lines arrive."""
    warehouse = Warehouse(spark, output_dir)
    totals = warehouse.table("live/listing_sales")
    table = warehouse.table("live/popular_products")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not totals.has_batch(batch_id):
            sales = popularity.aggregate_sales_by_listing(batch_df)
            totals.replace(
                _merge_totals(sales, totals.read(), 3) if totals.exists() else sales,
                batch_id,
            )
        if not table.has_batch(batch_id):
            table.replace(popularity.rank_best_sellers(totals.read(), count), batch_id)

    lines = Shop(spark, data_dir).stream("invoice_items", files_per_batch)
    listing_lines = lines.select("item_id", "product_name", "category", "quantity")
    run_stream(listing_lines, process_batch, warehouse, "popular_products", interval)
    return table.read()


def stream_weekly_best_sellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = DEFAULT_TOP_K,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update weekly best sellers as invoice lines arrive, reading and reranking only the affected weeks."""
    warehouse = Warehouse(spark, output_dir)
    totals = warehouse.partitioned("live/weekly_sales", "unix_date(week_start)")
    rankings = warehouse.table("live/weekly_best_sellers")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if rankings.has_batch(batch_id):
            return
        sales = checkpoint(popularity.aggregate_sales_by_week(batch_df))
        weeks = totals.partitions_of(sales)
        if not totals.has_batch(batch_id):
            merged_df = (
                _merge_totals(sales, totals.read_partitions(weeks), 2)
                if totals.exists()
                else sales
            )
            totals.replace_partitions(weeks, merged_df, batch_id)
        order_by = [F.desc("total_quantity_sold"), "product_id"]
        top_k_df = top_k_per_group(
            totals.read_partitions(weeks), ["week_start"], order_by, k
        )
        entry_cols = ["product_id", "total_quantity_sold", "line_count"]
        rankings.upsert(
            collect_ranked_lists(top_k_df, ["week_start"], entry_cols, "best_sellers"),
            ["week_start"],
            batch_id,
        )

    lines = Shop(spark, data_dir).stream("invoice_items", files_per_batch)
    run_stream(
        lines.select("item_id", "quantity", "entry_date"),
        process_batch,
        warehouse,
        "weekly_sales",
        interval,
    )
    return flatten(rankings.read(), "best_sellers")


def stream_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each account's latest sales channel and device, handling out-of-order invoices."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("live/user_features")
    invoices = Shop(spark, data_dir).stream("invoices", files_per_batch)
    latest_df = get_latest_channel_and_device(invoices.filter("account_id IS NOT NULL"))
    process_batch = partial(upsert_once, table, ["account_id"])
    run_stream(
        latest_df, process_batch, warehouse, "user_features", interval, mode="update"
    )
    return table.read()


def _merge_totals(
    new_df: DataFrame, existing_df: DataFrame, key_count: int
) -> DataFrame:
    """Sum new and existing totals, grouping by the first `key_count` columns."""
    keys = new_df.columns[:key_count]
    measures = new_df.columns[key_count:]
    return (
        new_df.unionByName(existing_df)
        .groupBy(*keys)
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in measures)))
    )


def _join_incremental_batch(
    arrivals: DataFrame, batch_id: int, max_micros_apart: int
) -> DataFrame:
    """Join this batch's lines to all invoices received so far, and earlier lines to this batch's invoices."""
    lines = arrivals.filter("is_line").drop("user_id", "date_created")
    invoices = arrivals.filter("NOT is_line")

    def find_candidates(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
        return prefilter_by_batch_invoices(
            new_df,
            history_df.filter(build_range_filter(new_df, "loaded", max_micros_apart)),
        )

    def interval_join(lines_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
        headers_df = invoices_df.selectExpr(
            "invoice_id", "user_id", "date_created", "loaded AS billed"
        )
        joined_df = grid_join(lines_df, headers_df, "invoice_id").filter(
            f"abs(loaded - billed) <= {max_micros_apart}"
        )
        columns = (
            "invoice_id",
            "line_number",
            "product_id",
            "quantity",
            "user_id",
            "date_created",
        )
        return joined_df.selectExpr(
            *columns, "timestamp_micros(greatest(loaded, billed)) AS matched_at"
        )

    if batch_id <= 0:
        return interval_join(lines, invoices)
    new_lines = lines.filter(f"batch = {batch_id}")
    new_invoices = invoices.filter(f"batch = {batch_id}")
    new_line_matches, old_line_matches = run_concurrently(
        arrivals.sparkSession,
        lambda: interval_join(new_lines, find_candidates(new_lines, invoices)),
        lambda: interval_join(
            find_candidates(new_invoices, lines.filter(f"batch < {batch_id}")),
            new_invoices,
        ),
    )
    return new_line_matches.union(old_line_matches)
