"""Test the statistics on examples small enough to check by hand."""

from datetime import date, datetime

import pytest

from roadgauge.incremental.site_history import site_versions
from roadgauge.plans.counts import current_counts, get_current_flows, valid_counts
from roadgauge.plans.observations import observations, build_timeline
from roadgauge.quality.counts import merge_losses, stuck_runs
from roadgauge.traffic import authorities, days, sites
from roadgauge.weather import effects, timelines, transitions
from tests.builders import (
    row_multiset,
    car_only_values,
    count,
    make_counts_df,
    make_log_df,
    report,
)


def entries(spark, *lines):
    return build_timeline(
        observations(make_log_df(spark, *(report("A", *line) for line in lines)))
    )


def test_negative_flow_is_treated_as_missing(spark):
    flow_by_hour = {7: 10, 8: -1, 10: 40, 11: 40, 12: 5}
    rows = [
        count(hour=hour, values=car_only_values(flow))
        for hour, flow in flow_by_hour.items()
    ]
    flows_df = get_current_flows(make_counts_df(spark, *rows))
    assert row_multiset(days.missing_hours(flows_df)["flow_estimate", "gap_hours"]) == {
        (20, 2): 1,
        (30, 2): 1,
    }
    assert days.daily_peaks(flows_df).first()[2:] == (4, 95, 10, 40, 10, 85)


def test_rolling_window_excludes_site_after_365_days(spark):
    measurements = [(1, "2001-01-01", 10), (2, "2001-12-31", 20), (2, "2002-01-01", 40)]
    rows = [
        count(site, day=day, values=car_only_values(flow))
        for site, day, flow in measurements
    ]
    rolling_df = authorities.rolling_flow(
        get_current_flows(make_counts_df(spark, *rows))
    )
    assert [row[3:] for row in sorted(rolling_df.collect())] == [
        (1, 1, 10),
        (2, 2, 15),
        (2, 1, 30),
    ]


def test_detects_level_shift_and_uses_earliest_change_point_for_flat_series(spark):
    flows_by_site = {1: [10, 10, 10, 10, 30, 30, 30], 2: [7] * 7}
    rows = [
        count(site, day=f"{2001 + n}-05-01", values=car_only_values(flow))
        for site, flows in flows_by_site.items()
        for n, flow in enumerate(flows)
    ]
    shifts_df = sites.level_shifts(get_current_flows(make_counts_df(spark, *rows)))
    assert sorted(shifts_df.collect()) == [
        (1, 7, 2005, 10, 30, 3),
        (2, 7, 2004, 7, 7, 1),
    ]


def test_design_hour_is_third_busiest_hour_for_one_month_of_counts(spark):
    rows = [
        count(1, "A", f"2006-06-{n // 24 + 1:02d}", n % 24, car_only_values(n))
        for n in range(720)
    ]
    (row,) = sites.design_hours(
        get_current_flows(make_counts_df(spark, *rows, count(2)))
    ).collect()
    assert (row.hours, row.position, row.flow) == (720, 3, 717)


def test_stuck_run_spans_midnight_and_authority_change_starts_new_version(spark):
    measurements = [
        ("A", "2006-10-31", 22),
        ("B", "2006-10-31", 23),
        ("A", "2006-11-01", 0),
    ]
    current_df = current_counts(
        make_counts_df(spark, *(count(1, *fields) for fields in measurements))
    )
    times = [
        datetime(2006, 10, 31, 22),
        datetime(2006, 10, 31, 23),
        datetime(2006, 11, 1),
        None,
    ]
    assert stuck_runs(current_df).collect() == [(1, times[0], times[2], 3, 20)]
    assert sorted(site_versions(current_df).collect()) == [
        (1, n + 1, code, times[n], times[n + 1], 1) for n, code in enumerate("ABA")
    ]


def test_merge_losses_include_only_duplicate_values_across_sites(spark):
    rows = [
        count(site, values=car_only_values(flow))
        for site, flow in [(1, 5), (1, 5), (2, 5), (3, 8)]
    ]
    losses_df = merge_losses(valid_counts(make_counts_df(spark, *rows)))
    assert losses_df.filter("vehicle_type_id = 3").first()[3:] == (23, 18, 13, 5)


def test_single_observation_is_valid_two_days_either_side_and_split_by_month(spark):
    exposure_df = timelines.monthly_exposure(
        entries(spark, ("31/10/2006", "00:00", "Hail"))
    )
    assert dict(exposure_df["month_start", "seconds"].collect()) == {
        date(2006, 10, 1): 3 * 86400,
        date(2006, 11, 1): 86400,
    }


def test_outlook_uses_observed_transition_probabilities(spark):
    lines = [
        ("31/10/2006", f"{hour}:00", weather) for hour, weather in enumerate("ssrs")
    ]
    outlook_rows = transitions.outlook(entries(spark, *lines), steps=2).collect()
    assert {
        (row.step, row.weather): row.probability for row in outlook_rows
    } == pytest.approx({(1, "s"): 0.5, (1, "r"): 0.5, (2, "s"): 0.75, (2, "r"): 0.25})


def test_rain_onset_offset_is_floored_to_whole_hours(spark):
    timeline_df = entries(
        spark, ("31/10/2006", "02:30", "Dry"), ("31/10/2006", "08:30", "Rain")
    )
    current_df = current_counts(
        make_counts_df(spark, *(count(hour=hour) for hour in (2, 8, 9, 15)))
    )
    offsets = effects.around_rain_onset(current_df, timeline_df).collect()
    assert sorted(row.offset_hours for row in offsets) == [-1, 0]
