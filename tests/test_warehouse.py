"""Tests for atomic writes to warehouse tables and models."""

from __future__ import annotations

import pytest

from shelfrank.models.factorization.model import Factorization
from shelfrank.sources.files import Folder
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse
from tests.plain import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "a warehouse")


def rows(spark, values):
    return spark.sql(
        f"SELECT key, int(a) AS a, int(b) AS b FROM VALUES {values} AS t(key, a, b)"
    )


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def test_read_missing_table_raises(warehouse):
    table = warehouse.table("t")
    assert not table.exists() and not table.has_batch(0)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    table = warehouse.table("t")
    snapshot_df = table.replace(rows(spark, "('x', 1, 2)"))
    table.replace(snapshot_df.selectExpr("key", "a + b AS total"))
    assert read_sorted_rows(table) == [("x", 3)]
    assert snapshot_df.collect() == [("x", 1, 2)]


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, warehouse):
    table = warehouse.table("t")
    table.append(rows(spark, "('x', 1, 2)"))
    table.append(rows(spark, "('x', 1, 2)").select("b", "a", "key"))
    assert read_sorted_rows(table) == [("x", 1, 2)] * 2
    with pytest.raises(ValueError, match="holds"):
        table.append(
            rows(spark, "('x', 1, 2)").selectExpr("key", "a", "string(b) AS b")
        )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(rows(spark, "('x', 1, 2)"), stamp=4)
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('halfway'), id) AS id"
            ),
            stamp=5,
        )
    assert read_sorted_rows(table) == [("x", 1, 2)]
    assert table.has_batch(4) and not table.has_batch(5)


def test_upsert_merges_rows_and_compacts_folders(spark, warehouse, monkeypatch):
    monkeypatch.setattr("shelfrank.sources.warehouse.COMPACT_AT_FOLDERS", 2)
    table = warehouse.table("t")
    for values in [
        "('x', 1, 1), ('y', 1, 1)",
        "('x', 2, 2)",
        "('x', 4, NULL), ('z', 1, 3)",
    ]:
        table.upsert(rows(spark, values), ["key"], combine={"a": "sum"})
    assert read_sorted_rows(table) == [("x", 7, None), ("y", 1, 1), ("z", 1, 3)]
    assert len(table.folders()) == 2


def test_repeated_appends_trigger_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr("shelfrank.sources.warehouse.COMPACT_AT_FOLDERS", 2)
    table = warehouse.table("t")
    for batch_id in range(9):
        table.append(spark.range(batch_id, batch_id + 1), stamp=batch_id)
    assert read_sorted_rows(table) == [(batch_id,) for batch_id in range(9)]
    assert len(table.folders()) == 2 and table.stamp() == 8


def test_publish_rejects_conflicting_write(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "second")
    assert folder.read_last(".json") == "first"


def test_model_save_is_atomic(
    spark, warehouse, odd_shop, small_shop, stop_before_commit
):
    old_model, new_model = (
        Factorization.from_shop(Shop(spark, shop)) for shop in (odd_shop, small_shop)
    )
    old_model.save(warehouse.model("mf"))

    stop_before_commit("models/mf", version=2)
    with pytest.raises(InterruptedError):
        new_model.save(warehouse.model("mf"))
    assert_same_rows(
        Factorization.load(warehouse.model("mf")).to_rows(), old_model.to_rows()
    )

    new_model.save(warehouse.model("mf"))
    assert_same_rows(
        Factorization.load(warehouse.model("mf")).to_rows(), new_model.to_rows()
    )


def test_reads_and_replaces_only_selected_partitions(spark, warehouse):
    table = warehouse.partitioned("t", "a")
    table.append(rows(spark, "('x', 1, 0), ('y', 2, 0), ('z', -3, 0)"))
    warehouse.partitioned("t", "b").append(rows(spark, "('w', 1, 7)"))
    assert {row.key for row in table.read_partitions({1, -3}).collect()} == {
        "x",
        "w",
        "z",
    }
    assert table.read_partitions({9}).isEmpty()

    table.replace_partitions({1, 2}, rows(spark, "('v', 1, 0)"))
    assert read_sorted_rows(warehouse.table("t")) == [("v", 1, 0), ("z", -3, 0)]


def test_superseded_lists_only_folders_unreferenced_by_retained_versions(
    spark, warehouse
):
    table, folders = warehouse.table("t"), []
    for write in (table.replace, table.replace, table.append, table.replace):
        write(spark.range(1))
        folders.append(table.folders()[-1])
    assert (
        warehouse.superseded() == folders[:3]
        and warehouse.superseded(keep_versions=2) == folders[:1]
    )
