"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from courtstats import jobs
from courtstats.plans.sql import reference_sql
from tests.compare import close, duckdb_over, first_difference, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.fixture(scope="module")
def duck():
    return duckdb_over(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    cols, expected = rows_of_duckdb(duck, SQL[name])
    assert df.columns == cols
    got = rows_of_spark(df)
    assert close(got, expected), first_difference(got, expected)


@pytest.fixture(scope="module")
def duck_odd():
    return duckdb_over(odd_dir())


def odd_dir() -> str:
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    """Tables with NULLs, repeated rows and repeated keys: a job either matches
    its SQL or, when it curates extracts holding two different rows for one
    player, fails as the curation requires."""
    try:
        got = rows_of_spark(getattr(jobs, name)(spark, odd_dir()))
    except Exception as exc:
        assert "conflicting rows" in str(exc)
        return
    _, expected = rows_of_duckdb(duck_odd, SQL[name])
    assert close(got, expected), first_difference(got, expected)
