"""Running plain SQL over a shop's tables, and comparing its rows with a job's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.plain_sql import with_shared_tables
from shelfrank.sources.schemas import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """The result of a complete statement over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def run_query(data_dir: str, query: str) -> pd.DataFrame:
    """The result of a query that may use the shared tables, such as `bought` and `pairs`."""
    return run_sql(data_dir, with_shared_tables(query)).to_pandas()


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    """A job's result in memory."""
    return rows.toArrow().to_pandas()


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as text."""
    return rows._jdf.queryExecution().executedPlan().toString()


def to_pair_set(rows: pd.DataFrame) -> set[tuple[str, str]]:
    """The pairs of `rows`, which must not repeat."""
    pairs = set(zip(rows.user_id, rows.product_id))
    assert len(pairs) == len(rows)
    return pairs


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Same columns, same types and the same bag of rows, with doubles equal to nine digits."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    found = actual.toArrow()
    assert len(found) == len(expected)
    for ours, theirs in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert ours == theirs or _is_close(ours, theirs), f"{ours} != {theirs}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    exact = [
        f.name
        for f in table.schema
        if not pa.types.is_nested(f.type) and f.type != "double"
    ]
    return table.sort_by([(name, "ascending") for name in exact]).to_pylist()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return all(_is_close(left[key], right[key]) for key in left)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
