"""Every job with reference SQL gives exactly the SQL's rows (as a multiset)."""

import pytest

import oracle
from tripgraph.plans import jobs, reference_sql
from tripgraph.streaming import jobs as stream_jobs

# The recursive walk in SQL is quadratic; anchored windows are checked against a brute-force walk instead.
CHECKED = [n for n in reference_sql.BY_QUERY if n != "anchored_window_ids"]


def run(spark, name, data):
    module = stream_jobs if name in reference_sql.STREAMING else jobs
    return getattr(module, name)(spark, data)


@pytest.fixture(scope="module")
def duck_sf001():
    return oracle.duck(oracle.data_dir("sf0.01"))


@pytest.fixture(scope="module")
def duck_odd():
    return oracle.duck(oracle.data_dir("odd"))


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, duck_sf001, name):
    got = oracle.rows_of_spark(run(spark, name, oracle.data_dir("sf0.01")))
    want = oracle.rows_of_duck(duck_sf001, reference_sql.BY_QUERY[name])
    assert got == want, oracle.diff(got, want)


@pytest.mark.parametrize("name", CHECKED)
def test_odd_tables_match_reference_sql(spark, duck_odd, name):
    """The odd tables hold nulls, repeated rows and repeated keys."""
    got = oracle.rows_of_spark(run(spark, name, oracle.data_dir("odd")))
    want = oracle.rows_of_duck(duck_odd, reference_sql.BY_QUERY[name])
    assert got == want, oracle.diff(got, want)
