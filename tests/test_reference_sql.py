"""Every query with reference SQL returns what DuckDB computes from the same tables."""

import pytest

from chainhunt.plans import batch, hunting, ingest
from chainhunt.plans.reference_sql import PROCESSING_TIME_COLUMNS, reference_queries
from tests.compare import assert_same

PLANS = {}
for module in (batch, ingest, hunting):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            PLANS[name] = fn

SQL = reference_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small, name):
    drop = tuple(filter(None, [PROCESSING_TIME_COLUMNS.get(name)]))
    assert_same(PLANS[name](spark, small), SQL[name], small, drop=drop)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    drop = tuple(filter(None, [PROCESSING_TIME_COLUMNS.get(name)]))
    assert_same(PLANS[name](spark, odd), SQL[name], odd, drop=drop)
