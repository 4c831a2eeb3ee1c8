"""Tests for scratch directory resolution and concurrent Spark actions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shelfrank.session import SHARED_FOLDER_SETTING, run_concurrently, get_shared_folder


def make_fake_session(master, conf):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_shared_folder_is_read_from_spark_conf():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_shared_folder_raises_on_cluster(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session(master, {}))


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        results = run_concurrently(
            spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [3, "nightly"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
