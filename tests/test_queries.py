"""Compare each query with its reference SQL on sample data, edge cases and empty tables.

Query planning dominates the runtime on inputs this small, so queries run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.plan_checks import find_antipatterns, refusing_hazardous_writes
from wardline.operators.slicing import MIN_HOT_ROWS_SETTING
from wardline.queries.catalog import all_queries
from wardline.queries.statements import has_statement, load_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@contextmanager
def running(request, spark, folder):
    """Submit the queries selected for the requesting test class and yield their futures by name."""

    def run_query(name):
        result_df = QUERIES[name](spark, str(folder))
        assert find_antipatterns(result_df) == []
        return result_df.columns, collect_rows(result_df)

    selected_tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


def check_query_result(futures, name, folder):
    columns, rows = futures[name].result()
    if has_statement(name):
        expected = connect_duckdb(folder).sql(load_statement(name))
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
    return rows


class TestOnSampleData:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, samples):
        with running(request, spark, samples / "sf0.01") as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_result(self, outcomes, samples, name):
        assert check_query_result(outcomes, name, samples / "sf0.01")


class TestOnEdgeCasesWithLargeTablePlans:
    """Force skew handling, disable automatic broadcast joins and check every plan for antipatterns."""

    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, awkward_dir):
        session = spark.newSession()
        session.conf.set(MIN_HOT_ROWS_SETTING, "16")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        with refusing_hazardous_writes(), running(
            request, session, awkward_dir
        ) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, outcomes, awkward_dir, name):
        assert check_query_result(outcomes, name, awkward_dir)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, empty_dir):
        with running(request, spark, empty_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, outcomes, empty_dir, name):
        rows = check_query_result(outcomes, name, empty_dir)
        assert has_statement(name) or rows == []
