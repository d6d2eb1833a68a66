"""Tests that built-in queries match their reference SQL, where an equivalent exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from folhinha import plain_sql
from folhinha.registry import discover_queries
from tests.support import run_sql, settings, write_inputs

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(plain_sql.names() & QUERIES.keys())

SORT_KEYS = {
    "publish_calendar": ["Data"],
    "read_calendar": ["Data"],
    "refresh_calendar": ["Data"],
    "sort_by_label": ["label_column", "sort_position"],
}

# Pacific/Apia (Samoa) skipped 2011-12-30, which exposes time zone bugs. Disabling broadcasts
# forces every join onto the code path used for large data.
ADVERSARIAL_SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Apia",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.caseSensitive": "true",
}


def run_selected_queries(request, spark, folder, with_sql=True):
    """Concurrently run the query for each selected test that uses the requesting fixture.

    Also runs the reference SQL if ``with_sql`` is true. Returns futures keyed by query name.
    """
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow(), with_sql and run_sql(
            folder, name
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_results(request, spark, small_folder):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        return run_selected_queries(request, spark, small_folder)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_folder):
    with settings(spark, ADVERSARIAL_SPARK_CONF):
        return run_selected_queries(request, spark, odd_folder)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    folder = write_inputs(tmp_path_factory.mktemp("empty"))
    return run_selected_queries(request, spark, folder, with_sql=False)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_inputs(empty_results, name):
    fixed_row_counts = {
        "publish_calendar": 3653,
        "refresh_calendar": 3653,
        "annotate_calendar_model": 32,
    }
    actual, _ = empty_results[name].result()
    assert actual.num_rows == fixed_row_counts.get(name, 0)
