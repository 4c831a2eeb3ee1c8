"""Test that the batched writes used for explanations are idempotent across task failures and retries."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelfrank.sources.batches import BatchedRows
from shelfrank.sources.warehouse import Warehouse
from tests.plain import assert_same_rows


def test_failed_and_retried_tasks_do_not_duplicate_rows(spark, tmp_path):
    def fail_after_first_batch(batches):
        yield next(batches)
        raise InterruptedError("stopped by the test")

    df = spark.range(100, numPartitions=2)
    table = Warehouse(spark, str(tmp_path)).table("numbers")
    complete = BatchedRows(df, iter, df.schema)
    failing = BatchedRows(df, fail_after_first_batch, df.schema)
    table.replace_batched(complete)
    (folder,) = table.folders()
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace_batched(failing)
    with pytest.raises(Exception, match="stopped by the test"):
        failing.write_parquet(folder)
    complete.write_parquet(folder)
    assert table.folders() == [folder] and any(Path(folder).glob("*.draft"))
    assert_same_rows(table.read(), df)
