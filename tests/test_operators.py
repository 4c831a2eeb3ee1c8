"""Tests for the generic operators on inputs with skewed keys and many partitions."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from shelfrank.functions.matrices import top_k_per_row
from shelfrank.operators.as_of import as_of_join
from shelfrank.operators.joins import Dimension, grid_join, find_hot_keys, salted_join
from shelfrank.operators.numbering import (
    expand_rows,
    sample_distinct_ids,
    number_rows,
    with_exclusive_prefix_sum,
)
from shelfrank.operators.ranking import flatten, collect_ranked_lists, top_k_per_group
from shelfrank.operators.reduction import sum_arrays
from shelfrank.sales.interactions import build_interaction_table, build_purchases
from shelfrank.sources.shop import Shop
from tests.plain import assert_same_rows, get_physical_plan


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def skewed_tables(spark):
    """Return a skewed fact table (one-third hot key, one-third null keys) and its lookup table."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    fact_df = spark.range(24_000, numPartitions=12).selectExpr(key_expr, "id")
    return fact_df, spark.range(400).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys(cluster, how):
    fact_df, lookup_df = skewed_tables(cluster)
    joined_df = salted_join(fact_df, lookup_df, "key", how)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", how))
    assert (
        max_partition_size(joined_df)
        < max_partition_size(fact_df.join(lookup_df, "key", how)) / 2
    )


def test_salted_join_distributes_duplicate_rows(cluster):
    fact_df, lookup_df = skewed_tables(cluster)
    duplicates_df = salted_join(fact_df.drop("id"), lookup_df, "key").where("value = 0")
    assert max_partition_size(duplicates_df) < duplicates_df.count() * 2 / 3


def test_salt_count_scales_with_hot_key_frequency(cluster, monkeypatch):
    monkeypatch.setattr("shelfrank.operators.joins.HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr("shelfrank.operators.joins.task_count", lambda spark: 250)
    keys_df = cluster.range(100_000).selectExpr(
        "CASE WHEN id < 45000 THEN id % 150 WHEN id < 75000 THEN -1 ELSE id END AS key"
    )
    assert dict(find_hot_keys(keys_df, "key").collect()) == {
        -1: 300,
        **dict.fromkeys(range(150), 3),
    }
    assert find_hot_keys(cluster.range(1_000), "id") is None


def test_grid_join_distributes_right_side_hot_key(cluster):
    fact_df, lookup_df = skewed_tables(cluster)
    joined_df = grid_join(lookup_df, fact_df, "key")
    assert_same_rows(joined_df, lookup_df.join(fact_df, "key"))
    assert max_partition_size(joined_df.where("value = 0")) < 8_000 / 3


def test_grid_join_matches_inner_join_when_both_sides_are_skewed(cluster, lower_limits):
    lower_limits()
    left_df, right_df = (
        cluster.range(60).selectExpr("least(id, 20) AS key", f"id AS {name}")
        for name in "ab"
    )
    assert_same_rows(grid_join(left_df, right_df, "key"), left_df.join(right_df, "key"))


def test_prefix_sum_accumulates_across_partitions(cluster):
    result_df = with_exclusive_prefix_sum(cluster.range(1_000), ["id"], "id", "before")
    assert sorted(result_df.collect()) == [(n, n * (n - 1) // 2) for n in range(1_000)]


@pytest.mark.parametrize("size", [0, 1, 5, 1_000])
def test_full_sample_contains_each_id_once(cluster, size):
    rows = sample_distinct_ids(cluster, size, size, seed=1).collect()
    assert sorted(row.id for row in rows) == list(range(size))


@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_splits_hot_key_across_partitions(cluster, inclusive):
    events_df = cluster.range(6_000).selectExpr("'hot' AS key", "id AS moment")
    versions_df = cluster.range(1_000, 6_000, 2_500).selectExpr(
        "'hot' AS key", "id AS time", "explode(array(1, NULL, 2)) AS value"
    )
    joined_df = as_of_join(
        events_df, versions_df, "key", "moment", "known", inclusive=inclusive
    )
    assert max_partition_size(joined_df) < 6_000 / 2
    for _, event_time, version in joined_df.collect():
        assert version == max(
            ((time, 2) for time in (1_000, 3_500) if time < event_time + inclusive),
            default=None,
        )


def test_dimension_is_broadcast_only_below_size_threshold(cluster, monkeypatch):
    monkeypatch.setattr("shelfrank.operators.joins.BROADCAST_BYTES", 10_000)
    fact_df = cluster.range(10)
    for length, is_broadcast in [(1, True), (2_000, False)]:
        dimension = Dimension.measure(
            fact_df.selectExpr("id", f"repeat('x', {length}) AS text")
        )
        assert (
            "Broadcast" in get_physical_plan(dimension.attach(fact_df, "id"))
        ) == is_broadcast


def test_interaction_plan_prunes_columns_and_shuffles_lines_once(cluster, small_shop):
    shop = Shop(cluster, small_shop)
    plan = get_physical_plan(build_interaction_table(shop.lines, shop.invoices))
    assert "GreaterThan(quantity,0)" in plan
    assert "struct<item_id:string,invoice_id:string,quantity:bigint>" in plan
    assert "struct<invoice_id:string,account_id:string>" in plan
    assert (
        plan.partition("SortMergeJoin")[2].partition("FileScan")[0].count("Exchange")
        == 1
    )


def test_duplicate_invoice_ids_on_both_sides_do_not_cause_join_explosion(cluster):
    base_df = cluster.range(300_000)
    lines_df = base_df.selectExpr(
        "'i' AS invoice_id", "'p' AS item_id", "2L AS quantity"
    )
    invoices_df = base_df.selectExpr("'i' AS invoice_id", "'u' AS account_id")
    assert build_interaction_table(lines_df, invoices_df).collect() == [
        ("u", "p", 2 * 300_000**2)
    ]


def test_accounts_sharing_an_invoice_id_are_distributed_across_partitions(cluster):
    invoices_df = cluster.range(60_000).selectExpr(
        "'i' AS invoice_id", "string(id) AS account_id"
    )
    lines_df = cluster.range(4).selectExpr(
        "'i' AS invoice_id", "string(id % 2) AS item_id", "1L AS quantity"
    )
    purchases_df = build_purchases(lines_df, invoices_df)
    assert purchases_df.selectExpr("count(*)", "sum(quantity)").first() == (
        120_000,
        240_000,
    )
    assert max_partition_size(purchases_df) < 120_000 / 4


def test_rows_are_numbered_across_partitions(cluster):
    df = cluster.range(3_000).selectExpr("if(id % 3 = 0, 0, xxhash64(id)) AS key", "id")
    numbered = number_rows(df, [F.desc("key"), "id"])
    actual = numbered.rows.toPandas().sort_values(
        ["key", "id"], ascending=[False, True]
    )
    assert numbered.count == 3_000 and list(actual.position) == list(range(3_000))
    assert max_partition_size(numbered.rows) < 3_000 / 6


def test_expand_rows_distributes_large_quantity_across_partitions(cluster):
    expanded_df = expand_rows(
        cluster.range(1).selectExpr("id + 3000001 AS quantity"), "quantity", "n"
    )
    summary = expanded_df.selectExpr("count(*)", "min(n)", "max(n)", "sum(n)").first()
    assert tuple(summary) == (3_000_001, 1, 3_000_001, 3_000_001 * 3_000_002 // 2)
    assert max_partition_size(expanded_df) < 3_000_001 / 4


def test_top_k_limits_groups_before_shuffle_and_round_trips_through_lists(cluster):
    df = cluster.range(100).selectExpr("id % 3 AS key", "id")
    ranked_df = top_k_per_group(df, ["key"], [F.desc("id")], 12).select(
        "key", "rank", "id"
    )
    assert "Partial" in get_physical_plan(ranked_df).partition("Exchange")[2]
    assert_same_rows(
        flatten(collect_ranked_lists(ranked_df, ["key"], ["id"], "best"), "best"),
        ranked_df,
    )


def test_sum_arrays_with_multilevel_reduction(cluster, lower_limits):
    def accumulate(acc, batch):
        acc += np.bincount(np.asarray(batch["id"]) % 3, minlength=3)

    lower_limits()
    assert list(
        sum_arrays(cluster.range(100, numPartitions=7), 7, (3,), accumulate)
    ) == [34, 33, 33]


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, min_side=0, max_side=8),
        elements=st.sampled_from([-np.inf, -1.0, -0.0, 0.0, 0.5, 2.0]),
    ),
    st.integers(1, 9),
)
def test_top_k_per_row_matches_full_sort(scores, k):
    expected = [
        (row, column, rank)
        for row, values in enumerate(scores)
        for rank, column in enumerate(
            sorted(np.flatnonzero(values > -np.inf), key=lambda c: -values[c])[:k], 1
        )
    ]
    assert list(zip(*top_k_per_row(scores, k))) == expected


@pytest.mark.parametrize(
    "payload", ["text", "binary(text)", "array(text)", "map(1, text)", "struct(text)"]
)
def test_dimension_size_reflects_content_for_each_data_type(spark, payload):
    df = (
        spark.range(3)
        .selectExpr("repeat('x', 10000) AS text")
        .selectExpr(f"{payload} AS payload")
    )
    assert Dimension.measure(df).size_bytes >= 30_000
