"""Tests that each named query with reference SQL returns the same columns and rows as that SQL.

Each query runs on the sample tables, and on the edge-case tables with auto-broadcast disabled to
exercise the plans used for large data. At these sizes, single-threaded query planning dominates
the runtime, so several queries run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from channelmill.plans.catalog import get_named_queries, get_query_sql
from tests.support import NO_AUTO_BROADCAST_CONF, assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_named_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Submit the comparisons to a thread pool and yield their futures, keyed by selected test."""
    no_broadcast_session = spark.newSession()
    for key, value in NO_AUTO_BROADCAST_CONF.items():
        no_broadcast_session.conf.set(key, value)
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (no_broadcast_session, awkward_dir),
    }

    def compare_with_sql(name, tables):
        session, data_dir = setups[tables]
        assert_matches_sql(
            QUERIES_WITH_SQL[name](session, data_dir),
            get_query_sql(QUERIES_WITH_SQL[name]),
            data_dir,
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        test: pool.submit(compare_with_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_named_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
