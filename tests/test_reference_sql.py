"""Every report that has reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from badgeworks import sql
from badgeworks.plans import doors, events, registers, sites, uploads
from tests.oracle import assert_same, duck

JOBS = {n: getattr(m, n) for m in (events, registers, uploads, doors, sites) for n in dir(m)
        if not n.startswith("_") and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__}
NAMES = [n for n in sql.names() if n in JOBS]


@pytest.fixture(scope="module")
def con_sf(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, con_sf, name):
    assert_same(JOBS[name](spark, sf001), con_sf, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, con_odd, name):
    assert_same(JOBS[name](spark, odd), con_odd, name)
