"""Compare every report that has a reference SQL query with that query's result in DuckDB."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    query_duckdb,
    settings,
    written_plans,
)
from waxledger import catalog

REPORTS = catalog.discover_reports()


def find_report_sql(report):
    sql_module = f"{report.__module__}_sql"
    return find_spec(sql_module) and getattr(
        import_module(sql_module), report.__name__.upper(), None
    )


SQL_BY_REPORT = {
    name: sql for name, report in REPORTS.items() if (sql := find_report_sql(report))
}

# These reports have no exact SQL equivalent. Their accuracy is tested in other modules.
REPORTS_WITHOUT_SQL = {
    "approx_distinct_counts",
    "artist_centrality",
    "cluster_folders",
    "forecast_acquisitions",
    "predict_genres",
    "predict_ratings",
    "predict_release_years",
    "recommend_releases",
    "resolve_artists",
}

# With size-based broadcasting disabled, any remaining broadcast join is a forced one. Only the
# hot key table may be broadcast this way, because its row count is bounded.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoop|BatchEvalPython|BroadcastHashJoin(?!.*\[_hash#)"
)


def run_selected_reports(request, spark, location) -> dict[str, Future]:
    """Run the selected tests' reports concurrently, returning futures of (rows, plan) by name."""

    def run_report(name):
        result_df = REPORTS[name](spark, location)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    report_names = [
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in report_names or REPORTS}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_data):
    return run_selected_reports(request, spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def odd_writes() -> list[str]:
    """Collect the query plans of all intermediate results and tables written by ``odd_results``."""
    return []


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_tables, odd_writes):
    with settings(spark, LARGE_SCALE_CONF), written_plans(pytest.MonkeyPatch) as plans:
        results = run_selected_reports(request, spark, odd_tables)
    odd_writes += (plan.toString() for plan in plans)
    return results


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    return run_selected_reports(request, spark, empty_tables)


def test_every_report_has_reference_sql_or_is_exempt():
    assert set(REPORTS) - set(SQL_BY_REPORT) == REPORTS_WITHOUT_SQL


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_report_on_sample_tables(sample_results, sample_data, name):
    actual, _ = sample_results[name].result()
    assert_same_rows(actual, query_duckdb(sample_data / "sf0.01", SQL_BY_REPORT[name]))


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_edge_case_rows_with_hot_keys(odd_results, odd_tables, name):
    actual, plan = odd_results[name].result()
    assert actual.num_rows > 0
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
    if name in SQL_BY_REPORT:
        assert_same_rows(actual, query_duckdb(odd_tables, SQL_BY_REPORT[name]))


def test_intermediate_writes_use_no_unscalable_operators(odd_results, odd_writes):
    assert (
        odd_writes
        and list(filter(UNSCALABLE_OPERATOR_PATTERN.search, odd_writes)) == []
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables(empty_results, empty_tables, name):
    actual, _ = empty_results[name].result()
    if name in SQL_BY_REPORT:
        assert_same_rows(actual, query_duckdb(empty_tables, SQL_BY_REPORT[name]))
    else:
        assert actual.num_rows == 0
