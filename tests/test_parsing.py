"""Test parsing and validation of weather log lines, traffic counts and CSV lines."""

from datetime import datetime

from roadgauge.functions.text import parse_csv_fields, mentions_rain
from roadgauge.plans.counts import current_counts, screen_counts, with_verdict
from roadgauge.plans.observations import parse_lines
from roadgauge.sources.tables import literal_table
from tests.builders import (
    row_multiset,
    car_only_values,
    count,
    make_counts_df,
    make_log_df,
    report,
)

# The malformed lines and rows in this file are synthetic test data.


def evaluate(spark, sql_expr: str, texts) -> dict:
    df = literal_table(spark, [(text,) for text in texts], "text STRING")
    return dict(df.selectExpr("text", sql_expr).collect())


def test_parses_log_line_times(spark):
    expected = {
        "unknown": (0, 0),
        "12:": (0, 0),
        "7:05": (7, 5),
        "08:30:41": (8, 30),
        "23:59::": (23, 59),
        "24:10": None,
        ":30": None,
        "12::30": None,
    }
    rows = parse_lines(
        make_log_df(spark, *(report(time=time) for time in expected))
    ).collect()
    times = [
        (r.observed_at.hour, r.observed_at.minute) if r.status == "ok" else None
        for r in rows
    ]
    assert times == list(expected.values())


def test_log_line_status_uses_first_matching_rule(spark):
    expected = {
        "": "too_short",
        report(day="never", weather=" "): "too_short",
        report(day="31/02/2006", time="24:00"): "bad_date",
        report(day="31/10/06"): "bad_date",
        report().replace(" ", "  ", 1): "bad_date",
        report(time="8:60"): "bad_time",
        report(day="1/2/2006"): "ok",
    }
    assert (
        dict(parse_lines(make_log_df(spark, *expected))["value", "status"].collect())
        == expected
    )


def test_trims_only_trailing_spaces_from_weather_condition(spark):
    row = parse_lines(make_log_df(spark, report(weather=" Light  RAIN\t  "))).first()
    assert row.weather == " Light  RAIN\t"


def test_count_validation_uses_first_matching_rule(spark):
    cases = [
        (count(authority="", day=None), "no_authority"),
        (count(day=" 2006-10-31", hour=24), "bad_date"),
        (count(day="2006-02-29"), "bad_date"),
        (count(hour=None, values=[None] * 7), "bad_hour"),
        (count(values=[1, 1, 1, 1, 1, 1, None]), "null_count"),
        (count(None, " a", "2006-10-31T23:00", values=[-1] * 7), "valid"),
    ]
    validated_rows = with_verdict(
        make_counts_df(spark, *(row for row, _ in cases))
    ).collect()
    assert [row.verdict for row in validated_rows] == [verdict for _, verdict in cases]


def test_string_counts_are_cast_or_rejected_with_raw_values(spark):
    typed_df = make_counts_df(spark, count(hour=8), count(hour=9))
    string_df = typed_df.selectExpr(
        *(f"string({name}) AS {name}" for name in typed_df.columns)
    )
    valid_df, invalid_df = screen_counts(string_df.replace("9", "n/a", "hour"))
    assert row_multiset(valid_df.select("hour", "flow")) == {(8, 20): 1}
    assert row_multiset(invalid_df.select("hour", "verdict")) == {
        ("n/a", "bad_hour"): 1
    }


def test_current_counts_keeps_latest_valid_record_and_breaks_ties_by_max_value(spark):
    later = datetime(2007, 1, 1)
    latest = datetime(2008, 1, 1)
    raw_counts_df = make_counts_df(
        spark,
        count(authority="Z", values=car_only_values(9)),
        count(authority="A", values=car_only_values(8), received=later),
        count(authority="B", values=car_only_values(1), received=later),
        count(authority="B", values=car_only_values(2), received=later),
        count(authority=None, values=car_only_values(7), received=latest),
    )
    assert row_multiset(current_counts(raw_counts_df).select("authority", "flow")) == {
        ("B", 2): 1
    }


def test_parses_csv_fields(spark):
    expected = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        '"a,b","","c""d", e': ["a,b", "", 'c"d', " e"],
        'a"b': None,
        '"a"b,c': None,
        '"open,c': None,
    }
    assert evaluate(spark, parse_csv_fields("text"), expected) == expected


def test_mentions_rain_matches_whole_word_only(spark):
    expected = {
        "RAIN": True,
        "hail/rain2": True,
        "Blocked drain": False,
        "rainbow": False,
    }
    assert evaluate(spark, mentions_rain("text"), expected) == expected
