"""Every job expressible in SQL matches its reference query on sample and edge-case data."""

import pytest

from roadgauge.estimates import jobs as estimates
from roadgauge.incremental import jobs as incremental
from roadgauge.loads import jobs as loads
from roadgauge.quality import jobs as quality
from roadgauge.reports import jobs as reports
from roadgauge.sql import build_query
from roadgauge.streaming import jobs as streaming
from roadgauge.traffic import jobs as traffic
from roadgauge.weather import jobs as weather
from tests.comparison import assert_same_rows, run_sql

SQL_BY_JOB = {
    loads.load_authorities: "authority_dimension",
    loads.load_weathers: "weather_dimension",
    loads.load_covering_calendar: "covering_calendar",
    loads.load_facts: "fact_table",
    loads.load_facts_file_order: "line_order_fact_table",
    loads.load_facts_lossless: "lossless_fact_table",
    loads.append_facts_no_limit: "unlimited_fact_table",
    loads.load_warehouse: "control_totals",
    loads.ingest_count_files: "file_counts",
    loads.infer_count_file_schemas: "file_schemas",
    loads.parse_weather_log: "parsed_log",
    loads.stage_count_events: "count_events",
    loads.count_row_keys: "row_keys",
    loads.export_sorted_weather_log: "sorted_observations",
    loads.export_wide_facts: "wide_facts",
    reports.traffic_by_decade_hour: "traffic_by_decade_hour",
    reports.traffic_by_class: "traffic_by_class",
    reports.weather_share_by_class: "weather_share_by_class",
    reports.traffic_by_region_year_class: "traffic_by_region_year_class",
    reports.pivot_decade_hour: "pivot_decade_hour",
    reports.pivot_weather_class: "pivot_weather_class",
    reports.pivot_year_region: "pivot_year_region",
    reports.weather_share_by_region: "weather_share_by_region",
    reports.weather_share_by_usual_spelling: "weather_share_by_usual_spelling",
    reports.decade_change_selected_classes: "decade_change",
    reports.traffic_rollup: "traffic_rollup",
    reports.preview_largest_facts: "largest_facts",
    quality.validate_counts: "count_verdicts",
    quality.dedupe_loss_audit: "merge_losses",
    quality.motor_subtotal_audit: "wrong_subtotals",
    quality.count_revision_audit: "revisions",
    quality.stuck_counter_runs: "stuck_runs",
    quality.count_outliers: "outliers",
    quality.conflicting_observations: "conflicts",
    quality.condition_spelling_map: "spelling_map",
    quality.weather_match_coverage: "match_coverage",
    quality.neighbour_order_diff: "line_order_differences",
    quality.line_order_defect_audit: "line_order_defects",
    quality.star_integrity_audit: "star_integrity",
    quality.key_collision_audit: "key_collisions",
    incremental.incremental_fact_load: "facts_by_delivery",
    incremental.restate_facts_late_weather: "restated_hours",
    incremental.upsert_current_counts: "latest_counts",
    incremental.reload_fact_year: "totals_after_reload",
    incremental.refresh_region_report: "region_report_changes",
    incremental.site_authority_history: "site_versions",
    traffic.fill_missing_hours: "missing_hours",
    traffic.site_daily_peaks: "daily_peaks",
    traffic.expand_to_daily_flow: "daily_flows",
    traffic.annual_average_daily_flow: "annual_average_flows",
    traffic.design_hour_flows: "design_hours",
    traffic.top_sites_per_region: "busiest_sites",
    traffic.seasonal_factors: "seasonal_factors",
    traffic.site_level_shifts: "level_shifts",
    traffic.like_for_like_growth: "like_for_like_growth",
    traffic.vehicle_mix_by_authority: "vehicle_mix",
    traffic.rolling_authority_flow: "rolling_flow",
    traffic.linked_authority_groups: "linked_groups",
    weather.weather_validity_intervals: "validity_intervals",
    weather.hourly_weather_grid: "hourly_grid",
    weather.weather_spells: "spells",
    weather.weather_exposure_by_month: "monthly_exposure",
    weather.weather_transitions: "transitions",
    weather.weather_outlook: "outlook",
    weather.nearest_weather_join: "nearest_weather",
    weather.regional_weather_fallback: "regional_fallback",
    weather.weather_effect_on_traffic: "observed_against_expected",
    weather.traffic_around_rain_onset: "around_rain_onset",
    streaming.stream_weather_dimension: "condition_tallies",
    streaming.stream_latest_weather: "latest_weather",
    streaming.stream_weather_outages: "weather_outages",
    streaming.stream_fact_load: "fact_table",
    streaming.stream_hourly_totals: "hourly_totals",
    streaming.stream_counts_with_weather: "counts_with_weather",
    streaming.stream_count_sessions: "count_sessions",
    streaming.stream_delivery_monitor: "delivery_windows",
    estimates.approx_heavy_authority_years: "heavy_authority_years",
}


@pytest.fixture(scope="module")
def results(spark, data_dir, start_cases):
    return start_cases(lambda job: job(spark, data_dir).toArrow())


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_query(results, data_dir, job):
    expected = run_sql(build_query(SQL_BY_JOB[job]), data_dir)
    assert expected.num_rows, "the test data gives this job nothing to find"
    assert_same_rows(results[job].result(), expected)
