"""Test that file-writing, iterative and model-training jobs handle empty input tables."""

import pytest

from roadgauge.cli import find_jobs
from tests.builders import write_tables

EXPECTED_ROWS = {
    "load_warehouse": 5,
    "export_sorted_weather_log": 0,
    "export_wide_facts": 0,
    "ingest_count_files": 0,
    "restate_facts_late_weather": 0,
    "linked_authority_groups": 0,
    "stream_weather_dimension": 1,
    "stream_count_sessions": 0,
    "approx_distinct_sites": 1,
    "sampled_traffic_estimate": 0,
    "cluster_site_profiles": 0,
    "balanced_traffic_index": 0,
    "fit_weather_response": 28,
    "predict_hourly_flow": 0,
    "forecast_authority_flow": 0,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, start_cases):
    empty_data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return start_cases(lambda job: find_jobs()[job](spark, empty_data_dir).collect())


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_handles_empty_tables(results, job):
    assert len(results[job].result()) == EXPECTED_ROWS[job]
