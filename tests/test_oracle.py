"""Each query against an independent DuckDB statement of the same result at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from welltide.plans import oracle as O


@pytest.mark.parametrize("name", sorted(O.ORACLE_JOBS))
def test_query_matches_independent_sql(spark, sf001, duck001, name):
    job, sql = O.ORACLE_JOBS[name], O.oracle_sql()[name]
    df = job(spark, sf001)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck001, sql, cols), label=name)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    from tests.conftest import duck_for
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", sorted(O.ORACLE_JOBS))
def test_query_matches_independent_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    job, sql = O.ORACLE_JOBS[name], O.oracle_sql()[name]
    df = job(spark, odd_dir)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck_odd, sql, cols), label=name)
