"""Check that every query with a DuckDB SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rinkcast.queries.catalog import QUERIES, get_duckdb_sql
from tests.support import LARGE_DATA_CONF, assert_same_rows, changed_settings, run_sql

STATED_IN_SQL = [name for name in QUERIES if get_duckdb_sql(name)]


def run_selected_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_data):
    return run_selected_queries(request, spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def dirty_results(request, spark, dirty_data):
    # The synthetic feed spans this time zone's spring daylight saving time (DST) gap.
    with changed_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"}
    ):
        return run_selected_queries(request, spark, dirty_data)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_sql_on_sample_data(sample_results, sample_data, name):
    assert_same_rows(
        sample_results[name].result(),
        run_sql(get_duckdb_sql(name), sample_data / "sf0.01"),
    )


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_sql_on_dirty_skewed_data(dirty_results, dirty_data, name):
    expected = run_sql(get_duckdb_sql(name), dirty_data)
    assert expected.num_rows > 0
    assert_same_rows(dirty_results[name].result(), expected)
