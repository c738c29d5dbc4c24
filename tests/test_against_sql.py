"""Each job with an independent SQL statement of its result matches DuckDB on real and odd data."""

from __future__ import annotations

import os

import pytest

from compare import diff_rows, duckdb_over
from fleetscope import entrypoints as E
from fleetscope.plans.sql import oracle_queries

QUERIES = sorted(oracle_queries().items())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_matches_sql(spark, name, sql, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = [tuple(r) for r in getattr(E, name)(spark, folder).collect()]
    want = [tuple(r) for r in duckdb_over(folder).execute(sql).fetchall()]
    assert diff_rows(got, want) == []


@pytest.mark.parametrize("name", [q[0] for q in QUERIES])
def test_columns_follow_sql(spark, tiny, name):
    sql = dict(QUERIES)[name]
    want = [d[0] for d in duckdb_over(tiny).execute(sql).description]
    assert getattr(E, name)(spark, tiny).columns == want
