"""Verify that every job with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import LOW_SKEW_THRESHOLD_CONF, session_settings
from tests.comparison import assert_matches_sql
from varve.catalog import discover_jobs, load_sql_definitions

JOBS = discover_jobs()
DEFINITIONS = load_sql_definitions()
SETTINGS = {"small_dir": {}, "awkward_dir": LOW_SKEW_THRESHOLD_CONF}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Compare each selected job with its SQL and return the completed futures by job name.

    Small jobs spend most of their time waiting, so the comparisons run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_matches_its_sql
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare_with_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), DEFINITIONS[name], data_dir)

    with session_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in selected_jobs}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_only_approximate_sampling_and_ml_jobs_lack_sql_definitions():
    assert set(JOBS) - set(DEFINITIONS) == {
        "approx_active_customers",
        "approx_fact_profile",
        "approx_heavy_customers",
        "approx_measure_quantiles",
        "approx_year_overlap",
        "customer_history_sample",
        "fact_anomaly_scores",
        "lapse_prediction",
        "measure_forecast",
        "next_band_prediction",
        "trajectory_segments",
    }
