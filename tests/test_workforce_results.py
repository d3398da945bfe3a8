"""Check every job with an exact result against the reference SQL query defined in its module."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from keyfold.workforce import estimates, predictions
from keyfold.workforce.catalog import JOBS, discover_jobs
from tests.support import LARGE_TABLE_SETTINGS, assert_same_as_sql, settings

REFERENCE_QUERIES = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}
WAREHOUSE_SETTINGS = {
    "sample_dir": {},
    "odd_dir": LARGE_TABLE_SETTINGS,
    "empty_dir": {},
}


def compare(spark, name, data_dir, changed_settings):
    with settings(spark, changed_settings):
        assert_same_as_sql(
            JOBS[name](spark, data_dir), data_dir, REFERENCE_QUERIES[name]
        )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently in separate Spark sessions, since each leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)

    def submit(warehouse, name):
        data_dir = request.getfixturevalue(warehouse)
        return pool.submit(
            compare, spark.newSession(), name, data_dir, WAREHOUSE_SETTINGS[warehouse]
        )

    yield {(case["warehouse"], case["name"]): submit(**case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("warehouse", WAREHOUSE_SETTINGS)
def test_result_matches_reference_sql(comparisons, warehouse, name):
    comparisons[warehouse, name].result()


def test_only_estimates_predictions_and_fuzzy_matches_lack_reference_sql():
    assert JOBS.keys() - REFERENCE_QUERIES.keys() == {
        *discover_jobs([estimates, predictions]),
        "fuzzy_duplicate_employees",
    }
