"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

import random
import re

import pytest

from shelfrank.jobs import JOBS
from shelfrank.plain_sql import get_job_sql
from tests.plain import assert_same_rows, get_physical_plan, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture
def check(spark, plans):
    def assert_job_matches_sql(name, shop):
        result_df = JOBS[name](spark, shop)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            "".join([*plans, get_physical_plan(result_df)]),
        )
        assert_same_rows(result_df, run_sql(shop, get_job_sql(JOBS[name])))

    return assert_job_matches_sql


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases(check, odd_shop, name):
    check(name, odd_shop)
