"""Tests that streaming results are independent of batching, input order and interruptions."""

from __future__ import annotations

import re
import time
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.jobs import JOBS
from shelfrank.plain_sql import get_job_sql
from shelfrank.session import task_count
from shelfrank.sources.warehouse import Warehouse
from tests import shops
from tests.plain import assert_same_rows, get_physical_plan, run_sql
from tests.shops import stage_stream_files

# (job name, streaming source tables, last table committed in each micro-batch)
STREAMS = [
    ("stream_load_invoice_items", ["invoice_items"], "live/invoice_items"),
    ("stream_purchases", ["invoice_items", "invoices"], "live/purchases"),
    ("stream_interactions", ["invoice_items"], "live/interactions"),
    ("stream_popular_products", ["invoice_items"], "live/popular_products"),
    ("stream_weekly_best_sellers", ["invoice_items"], "live/weekly_best_sellers"),
    ("stream_user_features", ["invoices"], "live/user_features"),
    ("stream_refresh_recommendations", ["invoice_items"], "live/mf_recommendations"),
    ("stream_score_requests", ["list_requests"], "live/scored_requests"),
]


def remove_last_commit(warehouse_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(warehouse_dir.glob("_streams/*/commits/[0-9]"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def test_empty_recommendation_list_is_deleted_from_table(spark, odd_shop, tmp_path):
    JOBS["stream_refresh_recommendations"](spark, odd_shop, tmp_path)
    recommendations = dict(
        Warehouse(spark, tmp_path).table("live/mf_recommendations").read().collect()
    )
    assert (
        "most" in recommendations
        and "all" not in recommendations
        and all(recommendations.values())
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_load_invoice_items", "invoice_items"),
        ("stream_weekly_best_sellers", "weekly_sales"),
    ],
)
def test_batch_with_late_row_scans_only_affected_partitions(
    spark, tmp_path, plans, name, table
):
    mondays = [date(1970, 1, day) for day in (5, 12, 19)]
    source_dir = tmp_path / "invoice_items.parquet"
    source_dir.mkdir()
    for batch_id, dates in enumerate([mondays, mondays[::2]]):
        lines = [{"item_id": "p", "quantity": 1, "entry_date": day} for day in dates]
        pq.write_table(
            shops.to_arrow_table("invoice_items", lines),
            source_dir / f"{batch_id}.parquet",
        )
        plans.clear()
        JOBS[name](spark, str(tmp_path), tmp_path / "out")
    scans = "".join(
        line for plan in plans for line in plan.splitlines() if f"live/{table}/" in line
    )
    assert "part=4" in scans and "part=18" in scans and "part=11" not in scans
    assert scans.count(f"live/{table}/") == scans.count("/part=")


def test_deduplication_parallelism_scales_with_batch_size(
    spark, tmp_path, plans, monkeypatch, lower_limits
):
    lower_limits()
    monkeypatch.setattr(
        "shelfrank.operators.increments._MOST_TASK_BYTES", 20_000, raising=False
    )
    job = JOBS["stream_load_invoice_items"]
    source_dir = tmp_path / "invoice_items.parquet"
    source_dir.mkdir()
    for start in (0, 150):
        lines = [{"quantity": quantity} for quantity in range(start, start + 300)] + [
            {}
        ] * 150
        pq.write_table(
            shops.to_arrow_table("invoice_items", lines),
            source_dir / f"{start}.parquet",
        )
        result_df = job(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(result_df, run_sql(str(tmp_path), get_job_sql(job)))
    partition_counts = re.findall(
        r"Exchange \w+\((?!part#).*, (\d+)\), [A-Z_]+,", "\n".join(plans)
    )
    assert partition_counts and min(map(int, partition_counts)) > task_count(spark)


def deliver_and_load_lines(spark, input_dir, lines):
    """Write and ingest a new file of invoice lines, check the table against the reference SQL, and return it."""
    job = JOBS["stream_load_invoice_items"]
    source_dir = input_dir / "invoice_items.parquet"
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        shops.to_arrow_table("invoice_items", lines),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
    result_df = job(spark, str(input_dir), input_dir / "out")
    assert_same_rows(result_df, run_sql(str(input_dir), get_job_sql(job)))
    return result_df


def make_lines_for_week(week, count):
    entry_date = date(2025, 1, 6) + timedelta(weeks=week)
    return [
        {"entry_date": entry_date, "quantity": quantity} for quantity in range(count)
    ]


def test_write_adds_no_shuffle_after_deduplication(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    write_plans = []
    original_parquet = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def parquet_spy(writer, path):
        write_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    deliver_and_load_lines(session, tmp_path, make_lines_for_week(0, 20))
    deliver_and_load_lines(
        session, tmp_path, make_lines_for_week(0, 30) + make_lines_for_week(1, 5)
    )
    # The second batch also shuffles the existing rows it is deduplicated against.
    assert [len(re.findall(r"- Exchange ", plan)) for plan in write_plans] == [1, 2]


def test_skewed_week_is_balanced_across_tasks_with_few_output_files(
    spark, tmp_path, monkeypatch, lower_limits
):
    lower_limits()
    monkeypatch.setattr("shelfrank.operators.increments._MOST_TASK_BYTES", 120_000)
    low_volume_lines = [
        line for week in range(1, 21) for line in make_lines_for_week(week, 20)
    ]
    deliver_and_load_lines(
        spark, tmp_path, make_lines_for_week(0, 1600) + low_volume_lines
    )
    files = list(tmp_path.glob("out/live/invoice_items/*/*/*.parquet"))
    rows_by_task = Counter()
    for file in files:
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert len(rows_by_task) == 10 and max(rows_by_task.values()) < 260
    assert len(files) < 21 + 10


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_deduplication_preserves_near_duplicate_lines(
    spark, tmp_path, monkeypatch, lower_limits, hashes_collide
):
    lower_limits()
    if hashes_collide:
        monkeypatch.setattr(
            "shelfrank.streaming.sales.with_null_flags", lambda columns: "0"
        )
    lines = [
        {column: text}
        for column in ("item_id", "invoice_id")
        for text in shops.EDGE_CASE_TEXTS
    ]
    lines += [
        {"entry_date": day} for day in (date(1969, 12, 31), date(1970, 1, 1), date.max)
    ]
    deliver_and_load_lines(spark, tmp_path, lines[::2] * 2 + [{}] * 50)
    assert (
        deliver_and_load_lines(spark, tmp_path, lines * 2 + [{}] * 50).count()
        == len(lines) + 1
    )
    assert deliver_and_load_lines(spark, tmp_path, []).count() == len(lines) + 1
