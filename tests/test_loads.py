"""Test the tables and files that load jobs write, beyond the DataFrames they return."""

from __future__ import annotations

import itertools
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.plain_sql import get_job_sql
from shelfrank.plans import loads, purchases, records
from shelfrank.sources.csv_files import (
    TransferError,
    compute_checksum,
    read_csv,
    write_csv,
    write_verified,
)
from shelfrank.sources.schemas import SchemaMismatchError
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse
from tests import shops
from tests.plain import assert_same_rows, run_sql


def test_loads_append_until_tables_are_recreated(spark, odd_shop, tmp_path):
    line_count = Shop(spark, odd_shop).lines.count()
    loads.create_tables(spark, odd_shop, tmp_path)
    loads.load_invoice_items(spark, odd_shop, tmp_path)
    assert loads.load_invoice_items(spark, odd_shop, tmp_path).count() == 2 * line_count
    assert Shop(spark, f"{tmp_path},{odd_shop}").lines.count() == 2 * line_count

    listing = loads.create_tables(spark, odd_shop, tmp_path).collect()
    assert len(listing) == 92 and {row.row_count for row in listing} == {0}


def test_unparseable_records_are_quarantined_unchanged(spark, tmp_path):
    feed = [
        {
            "record_id": 1,
            "account_id": " a ",
            "created_date": "2024-02-29 23:30:00 UTC",
        },
        {"record_id": 2, "account_id": " b ", "created_date": "2025-02-29 00:00:00"},
        {"record_id": 3, "created_date": "soon", "subscription_type": "1.5"},
    ]
    shop = shops.write_shop(tmp_path / "shop", account_feed=feed)
    (account,) = loads.load_accounts(spark, shop, tmp_path).toArrow().to_pylist()
    assert (account["account_id"], account["expired_date"]) == (
        "a",
        shops.utc(2026, 2, 28),
    )

    quarantined_df = Warehouse(spark, tmp_path).table("quarantine/accounts").read()
    assert_same_rows(
        quarantined_df.drop("failing_fields"),
        shops.to_arrow_table("account_feed", feed[1:]),
    )
    failing_fields = dict(
        quarantined_df.select("record_id", "failing_fields").collect()
    )
    assert failing_fields == {2: "created_date", 3: "created_date,subscription_type"}


def test_every_invoice_is_either_loaded_or_quarantined(spark, odd_shop, tmp_path):
    loaded_count = loads.load_invoices(spark, odd_shop, tmp_path).count()
    quarantined_df = (
        Warehouse(spark, tmp_path).table("quarantine/invoices").read().drop("reason")
    )
    invoices_df = Shop(spark, odd_shop).invoices
    assert 0 < quarantined_df.count() == invoices_df.count() - loaded_count
    assert quarantined_df.exceptAll(invoices_df).isEmpty()


# The thresholds allow broadcasting all accounts, only the ambiguous IDs, and nothing, respectively.
@pytest.mark.parametrize(("limit", "shuffled_joins"), [(2**20, 0), (200, 1), (0, 2)])
def test_quarantine_shuffles_invoices_only_if_ambiguous_ids_exceed_broadcast_threshold(
    spark, tmp_path, plans, monkeypatch, limit, shuffled_joins
):
    monkeypatch.setattr("shelfrank.operators.joins.BROADCAST_BYTES", limit)
    occupations = {
        "a": ["x", "x"],
        "b": ["x", "y"],
        "": ["x", None],
        "c": [None, None],
        None: ["x", "y"],
    }
    accounts = [
        {"account_id": key, "occupation": value}
        for key, values in occupations.items()
        for value in values
    ]
    invoices = [
        {"account_id": key, "occupation": "stale"}
        for key in [*occupations, "B", "b ", "unknown"]
    ] * 2
    shop = shops.write_shop(tmp_path / "shop", accounts=accounts, invoices=invoices)

    loaded_df = loads.load_invoices(spark, shop, tmp_path)
    assert_same_rows(loaded_df, run_sql(shop, get_job_sql(loads.load_invoices)))
    quarantined_df = Warehouse(spark, tmp_path).table("quarantine/invoices").read()
    ambiguous_invoices = [row for row in invoices if row["account_id"] in ("b", "")]
    assert_same_rows(
        quarantined_df.drop("reason"),
        shops.to_arrow_table("invoices", ambiguous_invoices),
    )
    assert {row.reason for row in quarantined_df.collect()} == {"ambiguous account"}
    assert "".join(plans).count("SortMergeJoin") == shuffled_joins


@pytest.mark.parametrize(
    "job", [loads.load_invoices, loads.load_invoice_items, records.validate_sources]
)
def test_schema_mismatch_raises(spark, tmp_path, job):
    shop = shops.write_shop(tmp_path)
    invoices = shops.to_arrow_table("invoices", []).drop_columns(["email", "load_id"])
    pq.write_table(
        invoices.append_column("load_id", pa.array([], pa.string())),
        f"{shop}/invoices.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="email is missing; load_id is string, not bigint"
    ):
        job(spark, shop)


def test_account_upsert_is_restartable_and_idempotent(
    spark, odd_shop, tmp_path, stop_before_commit
):
    stop_before_commit("current_accounts", version=2)
    with pytest.raises(InterruptedError):
        loads.upsert_accounts(spark, odd_shop, tmp_path)
    committed_df = Warehouse(spark, tmp_path).table("current_accounts").read()
    assert {row.merge_action for row in committed_df.collect()} == {"kept"}

    upserted_df = loads.upsert_accounts(spark, odd_shop, tmp_path)
    assert_same_rows(upserted_df, run_sql(odd_shop, get_job_sql(loads.upsert_accounts)))
    rerun_df = loads.upsert_accounts(spark, odd_shop, tmp_path)
    assert_same_rows(rerun_df.drop("merge_action"), upserted_df.drop("merge_action"))


def test_each_load_is_merged_exactly_once(
    spark, odd_shop, tmp_path, stop_before_commit
):
    stop_before_commit("merged_interactions", version=3)
    with pytest.raises(InterruptedError):
        purchases.merge_interactions(spark, odd_shop, tmp_path)
    table = Warehouse(spark, tmp_path).table("merged_interactions")
    assert table.stamp() == 2 and table.read().filter("last_load = 3").isEmpty()

    expected = run_sql(odd_shop, get_job_sql(purchases.merge_interactions))
    for _ in range(2):
        assert_same_rows(
            purchases.merge_interactions(spark, odd_shop, tmp_path), expected
        )
    assert len(table.folders()) == 3


def test_exported_files_are_globally_sorted(spark, small_shop, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for _ in range(2):
        exported_df = purchases.export_sorted_interactions(
            session, small_shop, tmp_path
        )
    files = sorted(Path(tmp_path, "exports/sorted_interactions").rglob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["row_position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, exported_df.count() + 1))


def test_csv_export_preserves_extreme_values_and_overwrites_on_rerun(spark, tmp_path):
    lines = [
        {
            "amount": Decimal("0.000000001"),
            "quantity": -(2**63),
            "description": "😀\\" * 20_000,
        },
        {
            "amount": Decimal("-" + "9" * 29 + "." + "9" * 9),
            "entry_date": date(1, 1, 1),
        },
        {
            "effective_load_time": shops.utc(1582, 10, 10),
            "inserted_date_time": datetime.max,
        },
        {},
        {},
    ]
    shop = shops.write_shop(tmp_path / "shop", invoice_items=lines)
    for _ in range(2):
        exported_df = loads.transfer_invoice_item_files(spark, shop, tmp_path)
    assert_same_rows(exported_df, shops.to_arrow_table("invoice_items", lines))
    files = [
        str(path) for path in Path(tmp_path, "exports/invoice_items").rglob("*.csv")
    ]
    assert read_csv(spark, files, exported_df.schema).count() == len(lines)


def test_csv_round_trips_special_character_combinations(spark, tmp_path):
    characters = ' ,"\\\n\r\t\x00#N\ufeff\u2028😀'
    combinations = (
        chars
        for length in range(5)
        for chars in itertools.product(characters, repeat=length)
    )
    texts = [None, *map("".join, combinations)]
    table = pa.table({"a": texts, "b": texts, "c": texts})
    path = str(tmp_path / "files")
    write_csv(spark.createDataFrame(table), path)
    assert_same_rows(read_csv(spark, path, "a string, b string, c string"), table)


# These synthetic files are intentionally malformed.
@pytest.mark.parametrize(
    "text", ["a,n\nx,1.5\n", "a,n\nx\n", "a,n\nx,1,2\n", "n,a\n1,2\n"]
)
def test_csv_schema_mismatch_raises(spark, tmp_path, text):
    (tmp_path / "broken.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a string, n bigint").collect()


def test_failed_csv_verification_preserves_previous_export(
    spark, odd_shop, tmp_path, monkeypatch
):
    def write_truncated_csv(df, path):
        write_csv(df.limit(2), path)
        return compute_checksum(df)

    previous_df = loads.transfer_invoice_item_files(spark, odd_shop, tmp_path)
    monkeypatch.setattr("shelfrank.sources.csv_files.write_csv", write_truncated_csv)
    with pytest.raises(TransferError):
        loads.transfer_invoice_item_files(spark, odd_shop, tmp_path)
    assert_same_rows(previous_df, Shop(spark, odd_shop).lines)


def test_load_time_filters_are_pushed_down_to_file_scans(spark, odd_shop, plans):
    purchases.merge_interactions(spark, odd_shop, last_load=2)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(
        "LessThan(effective_load_time," in scan.partition("PushedFilters")[2]
        for scan in scans
    )
    assert any("GreaterThanOrEqual(effective_load_time," in scan for scan in scans)


@pytest.mark.parametrize("splits", [1, 4])
def test_csv_files_respect_size_limit_with_skewed_row_sizes(
    spark, tmp_path, monkeypatch, splits
):
    monkeypatch.setattr("shelfrank.sources.csv_files.FILE_BYTES", 2**20, raising=False)
    ids_df = spark.range(30_000, numPartitions=splits)
    df = ids_df.selectExpr("id", "repeat('x', if(id < 5000, 999, 1)) AS text")
    write_csv(df, str(tmp_path / "files"))
    assert max(path.stat().st_size for path in tmp_path.glob("files/*.csv")) <= 2**20
    assert_same_rows(read_csv(spark, str(tmp_path / "files"), df.schema), df)


@pytest.mark.parametrize("splits", [1, 4])
def test_verified_export_scans_source_once_to_measure_and_once_to_write(
    spark, tmp_path, splits
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ids_df = spark.range(100, numPartitions=splits)
    df = ids_df.selectExpr(
        "nullif(id % 5, 0) AS id", "array('', 'null', NULL)[int(id % 3)] AS text"
    )
    write_verified(df.mapInArrow(count_rows, df.schema), str(tmp_path / "files"))
    assert rows_read.value == 200
    assert_same_rows(read_csv(spark, str(tmp_path / "files"), df.schema), df)


# Inject simulated writer faults: dropping duplicate rows and replacing nulls.
@pytest.mark.parametrize("spoil", [lambda df: df.distinct(), lambda df: df.fillna("")])
def test_verified_export_raises_on_lost_duplicates_or_nulls(
    spark, tmp_path, monkeypatch, spoil
):
    source_df = spark.createDataFrame(
        pa.table({"id": [1, 1, 2], "text": ["a", "a", None]})
    )
    monkeypatch.setattr(
        type(source_df), "write", property(lambda df: DataFrameWriter(spoil(df)))
    )
    with pytest.raises(TransferError):
        write_verified(source_df, str(tmp_path / "files"))
