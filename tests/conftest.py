"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import build_session
from shelfrank.sources.files import Folder
from shelfrank.sources.warehouse import Table
from tests import shops
from tests.plain import get_physical_plan

# Thresholds low enough that a few dozen rows exercise the code paths for tables too large to broadcast.
CLUSTER_SCALE_LIMITS = {
    "operators.joins.BROADCAST_BYTES": 0,
    "operators.joins.HOT_KEY_SAMPLE": 1.0,
    "operators.numbering.SERIES_RUN": 7,
    "operators.pairs.SHELF_WIDTH": 4,
    "operators.reduction.COLLECTED_BYTES": 0,
    "operators.reduction.FAN_IN": 2,
    "operators.tiles.BLOCK_POINTS": 4,
    "operators.tiles.SHARD_QUERIES": 8,
    "models.logistic.model.INLINE_WEIGHTS": 0,
    "models.logistic.margin_grid.BLOCK_TERMS": 3,
    "models.logistic.margin_grid.RANGE_MARGINS": 5,
    "sales.baskets.PIECE_WIDTH": 3,
}


def get_dataset_path(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a time zone with DST, since results must not depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    """Return the path of the smallest provided dataset."""
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    """Return the path of a provided dataset large enough to evaluate a trained model."""
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Return the path of the only provided dataset with enough ratings per product for training."""
    return get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic dataset of edge cases and return its path."""
    return shops.write_shop(
        tmp_path_factory.mktemp("odd"), **shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with model tables but no accounts or sales, and return its path."""
    tables = shops.make_edge_case_tables()
    model_tables = {
        name: rows
        for name, rows in tables.items()
        if name.startswith(("mf_", "logistic_"))
    }
    return shops.write_shop(tmp_path_factory.mktemp("empty"), **model_tables)


@pytest.fixture
def lower_limits(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that lowers the size thresholds to force the large-table code paths."""

    def apply_limits() -> None:
        for name, value in CLUSTER_SCALE_LIMITS.items():
            monkeypatch.setattr(f"shelfrank.{name}", value)

    return apply_limits


@pytest.fixture
def plans(monkeypatch: pytest.MonkeyPatch, spark: SparkSession) -> list[str]:
    """Capture the physical plan of every subsequent table commit and checkpoint."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_commit = Table._commit
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan(df: DataFrame) -> DataFrame:
        captured_plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        Table,
        "_commit",
        lambda table, base, df, *args, **kwargs: original_commit(
            table, base, capture_plan(df), *args, **kwargs
        ),
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(capture_plan(df))
    )
    return captured_plans


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str, int], None]:
    """Return a function that injects one failure between writing a table's files and publishing its manifest."""

    def inject_failure(table: str, version: int) -> None:
        original_publish = Folder.publish
        pending = [f"{table}/_manifests/{version:010d}.json"]

        def publish_or_fail(folder: Folder, name: str, text: str) -> None:
            if pending and f"{folder.path}/{name}".endswith(f"/{pending[0]}"):
                pending.clear()
                raise InterruptedError("stopped by the test")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish", publish_or_fail)

    return inject_failure
