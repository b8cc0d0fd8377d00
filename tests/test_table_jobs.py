"""Table jobs compared with the SQL stating what they return, run in DuckDB."""

from __future__ import annotations

import pytest

from pricescope.plans import expected_sql, tables
from tests.helpers import assert_same_rows, duckdb_frame

JOBS = sorted(name for name in expected_sql.BY_QUERY if hasattr(tables, name))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, small, name):
    actual = getattr(tables, name)(spark, small).toPandas()
    expected = duckdb_frame(small, expected_sql.BY_QUERY[name])
    assert_same_rows(actual, expected, ordered=name.endswith(("preview", "quoted")))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    actual = getattr(tables, name)(spark, odd).toPandas()
    expected = duckdb_frame(odd, expected_sql.BY_QUERY[name])
    assert_same_rows(actual, expected, ordered=name.endswith(("preview", "quoted")))
