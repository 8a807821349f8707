"""Test that each job with a reference SQL query matches that query's DuckDB result."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from funnelwright.jobs import get_all_jobs
from funnelwright.statements import statement_names
from tests.compare import assert_same_rows, sql_table
from tests.large_tables import treated_as_large
from tests.samples import generate_edge_case_exports, write_exports

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statement_names()]
# Together, these jobs cover every code path that derives layers from the exports.
DERIVED_LAYER_JOBS = [
    "gold_user_metrics",
    "data_quality_audit",
    "ordered_funnel",
    "multi_touch_attribution",
    "presignup_event_share",
    "event_sessions",
]
# Jobs without reference SQL whose row count is independent of the input.
EXPECTED_ROW_COUNTS = {"outcome_driver_regression": 20, "propensity_weighted_lift": 4}


def compare_concurrently(spark, source, job_names) -> dict[str, Future]:
    """Run job comparisons concurrently, since query planning dominates runtime on small tables."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(_compare_job_to_sql, spark, source, name)
            for name in job_names
        }


def _compare_job_to_sql(spark, source, name: str) -> int:
    """Run a job, compare its output to the reference SQL (if any), and return the row count."""
    actual = JOBS[name](spark, source).toArrow()
    if name in JOBS_WITH_SQL:
        assert_same_rows(actual, sql_table(source, name))
    return len(actual)


@pytest.fixture(scope="module")
def on_sample(spark, sample_source):
    return compare_concurrently(spark, sample_source, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_exports(spark, sample_exports):
    return compare_concurrently(spark, sample_exports, DERIVED_LAYER_JOBS)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_source):
    with treated_as_large(spark):
        return compare_concurrently(spark, odd_source, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_odd_exports(spark, tmp_path_factory):
    source = write_exports(
        tmp_path_factory.mktemp("exports"), **generate_edge_case_exports(seed=2)
    )
    return compare_concurrently(spark, source, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_no_rows(spark, empty_source):
    return compare_concurrently(spark, empty_source, JOBS)


@pytest.mark.parametrize("name", DERIVED_LAYER_JOBS)
def test_jobs_match_sql_with_layers_derived_from_exports(on_exports, name):
    assert on_exports[name].result() > 0
