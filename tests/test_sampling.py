"""Tests that samples are valid, unbiased and reproducible."""

from __future__ import annotations

import numpy as np
import pytest

from shelfrank.functions import draws
from shelfrank.operators.numbering import number_rows
from shelfrank.operators.sampling import (
    mark_stratified_evaluation_rows,
    sample_one_per_group,
    sample_negative_pairs,
)
from shelfrank.plans import logistic_training, purchases, records
from shelfrank.sales.market import Market
from shelfrank.sources.shop import Shop
from tests import shops
from tests.plain import run_query, assert_same_rows, to_pandas, to_pair_set

NEGATIVE_PAIRS_SQL = "SELECT user_id, product_id FROM pairs WHERE NOT is_bought"


@pytest.fixture(scope="module")
def reordered_shop(odd_shop, tmp_path_factory):
    sources = ["accounts", "invoices", "invoice_items"]
    return shops.stage_stream_files(
        odd_shop, tmp_path_factory.mktemp("reordered"), sources, range(3), of=3
    )


def assert_counts_close(counts, expected, deviations):
    counts = counts.reindex(expected.index, fill_value=0)
    assert (abs(counts - expected) <= deviations * np.sqrt(expected) + 2).all()


@pytest.mark.parametrize(
    "job",
    [
        logistic_training.sample_unseen_pairs,
        logistic_training.negative_pairs_per_user,
        logistic_training.build_training_data,
        purchases.train_eval_split,
        records.sample_line_per_invoice,
    ],
)
def test_sample_depends_on_seed_but_not_row_order(spark, odd_shop, reordered_shop, job):
    sample_df = job(spark, odd_shop)
    assert_same_rows(job(spark, reordered_shop), sample_df)
    assert not job(spark, odd_shop, seed=1).exceptAll(sample_df).isEmpty()


def test_samples_ten_percent_of_negatives_per_user_and_product(spark, medium_shop):
    sample = to_pandas(logistic_training.sample_unseen_pairs(spark, medium_shop))
    negatives = run_query(medium_shop, NEGATIVE_PAIRS_SQL)
    assert to_pair_set(sample) <= to_pair_set(negatives)
    for key in ("user_id", "product_id"):
        assert_counts_close(
            sample[key].value_counts(), negatives[key].value_counts() / 10, deviations=5
        )


def test_negatives_per_user_are_sampled_uniformly(spark, medium_shop):
    sample = to_pandas(logistic_training.negative_pairs_per_user(spark, medium_shop))
    negatives = run_query(medium_shop, NEGATIVE_PAIRS_SQL)
    probabilities = (
        10 / negatives.groupby("user_id").product_id.transform("size")
    ).clip(upper=1)
    assert to_pair_set(sample) <= to_pair_set(negatives)
    assert_counts_close(
        sample.product_id.value_counts(),
        probabilities.groupby(negatives.product_id).sum(),
        deviations=5,
    )


def test_heavy_buyers_get_all_remaining_negatives_regardless_of_partitioning(
    spark, odd_shop, lower_limits
):
    baseline_df = logistic_training.negative_pairs_per_user(spark, odd_shop)
    sample = to_pandas(baseline_df)
    negatives = run_query(odd_shop, NEGATIVE_PAIRS_SQL)
    draw_numbers = sample.groupby("user_id").draw_number.agg(sorted).to_dict()
    expected_counts = negatives.user_id.value_counts().clip(upper=10)
    assert draw_numbers == {
        user: list(range(1, count + 1)) for user, count in expected_counts.items()
    }
    assert to_pair_set(sample) <= to_pair_set(negatives)

    lower_limits()
    assert_same_rows(
        logistic_training.negative_pairs_per_user(spark, odd_shop), baseline_df
    )


def test_uniform_negative_sample_has_exact_size(spark, small_shop):
    pair_space = Market.of_ids(Shop(spark, small_shop)).pair_space()
    negatives = run_query(small_shop, NEGATIVE_PAIRS_SQL)
    for size in (0, 6_000, 20_000, 10**9):
        sample = to_pandas(sample_negative_pairs(pair_space, size, seed=3))
        assert len(sample) == min(size, len(negatives)) and to_pair_set(
            sample
        ) <= to_pair_set(negatives)
        for key in ("user_id", "product_id"):
            expected = negatives[key].value_counts() * len(sample) / len(negatives)
            assert_counts_close(sample[key].value_counts(), expected, deviations=5)


def test_split_assignment_is_stable_as_data_grows(spark, tmp_path):
    sales = [(f"u{n // 50}", f"p{n % 50}", 1) for n in range(5_000)]
    subset, full = (
        to_pandas(
            purchases.train_eval_split(
                spark,
                shops.write_shop(tmp_path / name, **shops.make_sales_tables(rows)),
            )
        )
        for name, rows in [("few", sales[::7]), ("many", sales)]
    )
    assert to_pair_set(subset[subset.is_eval]) == to_pair_set(
        full[full.is_eval]
    ) & to_pair_set(subset)
    assert abs(full.is_eval.mean() - 0.2) < 0.02


def test_sampled_line_belongs_to_its_invoice(spark, odd_shop):
    sample_df = records.sample_line_per_invoice(spark, odd_shop)
    lines_df = Shop(spark, odd_shop).lines.where("invoice_id IS NOT NULL")
    line_counts_df = (
        lines_df.groupBy("invoice_id").count().toDF("invoice_id", "line_count")
    )
    assert_same_rows(sample_df.select("invoice_id", "line_count"), line_counts_df)
    sample_df = sample_df.drop("line_count")
    assert sample_df.subtract(lines_df.select(*sample_df.columns)).isEmpty()


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark):
    duplicate_rows_expr = (
        "stack(4, 'x', NULL, 'x', NULL, 'x', NULL, NULL, 'x') AS (a, b)"
    )
    df = spark.range(4_000).selectExpr("id", duplicate_rows_expr)
    sample = to_pandas(sample_one_per_group(df, "id", seed=1, count_name="rows"))
    assert abs(sample.a.notna().mean() - 0.75) < 0.03


@pytest.mark.parametrize("fraction", [0.0, 0.25, 1.0])
def test_stratified_split_selects_lowest_random_values_without_full_sort(
    spark, monkeypatch, fraction
):
    def number_rows_with_size_check(df, order):
        assert df.count() < 100
        return number_rows(df, order)

    monkeypatch.setattr(
        "shelfrank.operators.sampling.number_rows", number_rows_with_size_check
    )
    df = spark.range(50_001).selectExpr(
        "string(id) AS key", "bigint(id % 7 = 0) AS label"
    )
    split_df = mark_stratified_evaluation_rows(df, ["key"], "label", fraction, seed=5)
    actual = to_pandas(
        split_df.selectExpr("*", f"{draws.random_bits(5, 'split', 'key')} AS draw")
    )
    assert len(actual) == 50_001
    for _, stratum in actual.sort_values("draw").groupby("label"):
        assert list(stratum.is_eval) == list(
            np.arange(len(stratum)) < int(len(stratum) * fraction)
        )


def test_dense_and_sparse_sampling_return_same_pairs(spark, odd_shop, monkeypatch):
    monkeypatch.setattr("shelfrank.operators.pairs.SHELF_WIDTH", 4)
    pair_space = Market.of_ids(Shop(spark, odd_shop)).pair_space()
    samples = []
    for density_threshold in (0.0, 2.0):
        monkeypatch.setattr("shelfrank.operators.pairs._DENSE_SHARE", density_threshold)
        samples.append(
            to_pair_set(
                to_pandas(
                    pair_space.draw_exactly(
                        lambda num_negatives: num_negatives // 2, seed=1
                    )
                )
            )
        )
    assert samples[0] and samples[0] == samples[1]
