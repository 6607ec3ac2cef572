"""Edge-case tests for jobs, using small synthetic inputs and hand-calculated results."""

from datetime import datetime

import pytest

from roadgauge.loads import jobs as loads
from roadgauge.quality import jobs as quality
from roadgauge.reports import jobs as reports
from roadgauge.traffic import jobs as traffic
from roadgauge.weather import jobs as weather
from tests.builders import (
    authority,
    row_multiset,
    car_only_values,
    count,
    log,
    region_row,
    report,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, counts=(), lines=(), authority_codes="A"):
        return job(
            spark,
            write_tables(
                tmp_path,
                traffic_counts=list(counts),
                weather_log=log(*lines),
                area_authorities=[authority(code) for code in authority_codes],
                area_regions=[region_row()],
            ),
        )

    return run_job


def full_day_counts(site: int, day: str, flow: int, hours=range(7, 19)) -> list[dict]:
    return [count(site, "A", day, hour, car_only_values(flow)) for hour in hours]


def test_calendar_adds_only_years_with_valid_counts(run):
    rows = [count(day="1996-05-05"), count(day="2030-01-01", hour=24)]
    days_by_year = dict(
        run(loads.load_covering_calendar, rows).groupBy("year").count().collect()
    )
    assert sorted(days_by_year) == [1996, *range(2000, 2019)]
    assert (days_by_year[1996], sum(days_by_year.values())) == (366, 7306)


def test_seasonal_factors_require_two_counts_per_site_and_hour(run):
    monday, sunday = "2006-01-02", "2006-07-02"
    rows = [
        count(1, "A", monday, 8, car_only_values(10)),
        count(1, "A", sunday, 8, car_only_values(30)),
    ]
    rows += [
        count(2, "A", monday, 8, car_only_values(900)),
        count(2, "A", sunday, 8, car_only_values(-1)),
    ]
    assert row_multiset(run(traffic.seasonal_factors, rows)) == {
        (1, 1, 1, 0.5): 1,
        (7, 7, 1, 1.5): 1,
    }


def test_daytime_count_is_expanded_and_seasonally_adjusted(run):
    january, july = "2006-01-02", "2006-07-03"
    rows = full_day_counts(1, january, 10, range(24)) + full_day_counts(
        1, july, 30, range(24)
    )
    rows += full_day_counts(2, january, 5) + full_day_counts(
        3, january, 5, range(7, 18)
    )
    flows_df = run(traffic.annual_average_daily_flow, rows)
    assert row_multiset(flows_df) == {
        (1, 2006, 2, 2, 480.0): 1,
        (2, 2006, 1, 0, 240.0): 1,
    }


def test_growth_compares_only_matching_hours_in_consecutive_years(run):
    samples = [(2005, 8, 10), (2006, 8, 15), (2006, 9, 99), (2008, 8, 20)]
    rows = [
        count(1, "A", f"{year}-06-01", hour, car_only_values(flow))
        for year, hour, flow in samples
    ]
    assert row_multiset(run(traffic.like_for_like_growth, rows)) == {
        ("A", 2006, 1, 1, 10.0, 15.0, 1.5): 1
    }


def test_design_hour_ignores_bad_records_and_scales_short_counts(run):
    days = [f"2006-06-{day:02d}" for day in range(1, 16)]
    long_counts = [
        row for day in days for row in full_day_counts(1, day, 100, range(23))
    ]
    long_counts += [count(1, "A", day, 23, car_only_values(150)) for day in days]
    short_counts = [
        row
        for site in (2, 3)
        for row in full_day_counts(site, "2006-09-01", 40, range(7, 16))
    ]
    # Synthetic bad records: an error code, a tenfold typo and an incorrect subtotal.
    bad_records = [
        (16, car_only_values(9999)),
        (17, car_only_values(400)),
        (18, (0, 0, 40, 0, 0, 0, 90)),
    ]
    short_counts += [
        count(3, "A", "2006-09-01", hour, values) for hour, values in bad_records
    ]
    assert sorted(
        run(traffic.design_hour_flows, long_counts + short_counts).collect()
    ) == [
        (1, 2006, 360, 100.0, 2, 150.0),
        (2, 2006, 9, 40.0, None, 60.0),
        (3, 2006, 9, 40.0, None, 60.0),
    ]


def test_outliers_require_over_eight_deviations_and_24_hourly_counts(run):
    flows = [108, 109, 91, *[100] * 21]
    rows = [
        count(
            site, "A", f"2006-06-0{1 + i // 12}", 7 + i % 12, (flow, 0, 0, 0, 0, 0, 0)
        )
        for site, num_hours in [(1, 24), (2, 23)]
        for i, flow in enumerate(flows[:num_hours])
    ]
    assert sorted(run(quality.count_outliers, rows).collect()) == [
        (1, datetime(2006, 6, 1, 8), 1, 109, 100.0, 0.0),
        (1, datetime(2006, 6, 1, 9), 1, 91, 100.0, 0.0),
    ]


def test_unchanged_redelivery_is_not_a_revision(run):
    rows = [count(hour=hour, values=car_only_values(10)) for hour in (8, 9, 10, 10)]
    rows.append(
        count(hour=8, values=car_only_values(10), received=datetime(2007, 1, 1))
    )
    rows.append(
        count(hour=9, values=car_only_values(7), received=datetime(2006, 11, 4))
    )
    assert row_multiset(run(quality.count_revision_audit, rows)) == {
        ("A", 2006, 3, 2, 1, -3, 3): 1
    }


def test_line_order_defects_are_classified_from_adjacent_lines(run):
    lines = [report(time=f"{hour}:00") for hour in (1, 2, 9, 4, 3, 3)]
    assert row_multiset(run(quality.line_order_defect_audit, lines=lines)) == {
        ("A", 6, 1, 2, 1, 1, 1): 1
    }


def test_line_order_matching_misses_hours_at_upload_boundaries(run):
    lines = [report(time=f"{hour}:00", weather=f"at {hour}") for hour in (6, 10, 14)]
    rows = [
        *(count(hour=hour) for hour in (7, 8, 11, 12)),
        count(day="2006-11-02", hour=14),
    ]
    assert row_multiset(run(quality.neighbour_order_diff, rows, lines)) == {
        ("A", 5, 2, 0, 0, 2, 1): 1
    }


def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(run):
    lines = [report(weather=text) for text in ("EA", "Ea", "Ea", "fb", "FB", "É", "é")]
    mapping_df = run(quality.condition_spelling_map, lines=lines)[
        "weather", "canonical_id"
    ]
    expected_ids = {"EA": 2236, "Ea": 2236, "fb": 2236, "FB": 2236, "É": 201, "é": 233}
    assert dict(mapping_df.collect()) == expected_ids


def test_weather_shares_aggregate_spelling_variants(run):
    samples = [(7, "Fog", 1), (8, "Fog", 2), (9, "FOG", 3), (10, "Hail", 2)]
    lines = [report(time=f"{hour}:00", weather=text) for hour, text, _ in samples]
    rows = [count(hour=hour, values=car_only_values(flow)) for hour, _, flow in samples]
    shares_df = run(reports.weather_share_by_usual_spelling, rows, lines)
    assert sorted(
        shares_df.filter("type_name IN ('cars_and_taxis', 'lgvs')").collect()
    ) == [
        ("Fog", "cars_and_taxis", 6, 0.75),
        ("Fog", "lgvs", 0, None),
        ("Hail", "cars_and_taxis", 2, 0.25),
        ("Hail", "lgvs", 0, None),
    ]


def test_regional_fallback_prefers_later_donor_report_and_expires_at_two_days(run):
    lines = [
        report("B", time="07:00"),
        report("C", time="09:00", weather="Fog"),
        report("Z"),
    ]
    rows = [count(), count(day="2006-11-02", hour=9), count(authority="B")]
    assert row_multiset(run(weather.regional_weather_fallback, rows, lines, "ABC")) == {
        ("A", datetime(2006, 10, 31, 8), "C", datetime(2006, 10, 31, 9), "Fog"): 1,
        ("A", datetime(2006, 11, 2, 9), None, None, None): 1,
    }
