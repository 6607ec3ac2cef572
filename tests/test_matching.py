"""Test how each rule matches counts to weather observations, and the resulting facts."""

from collections import defaultdict

import pytest

from roadgauge.plans import matching
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.facts import LOSSLESS, FactOptions, build_facts
from roadgauge.plans.observations import observations, build_timeline
from roadgauge.plans.value_sets import BAND_WIDTH, collect_value_sets
from tests.builders import (
    row_multiset,
    car_only_values,
    count,
    make_counts_df,
    make_log_df,
    report,
)

# A is sorted, B has one line without a time, C has a duplicate timestamp and D is unsorted.
LINES = [
    ("A", "31/10/2006", "06:00", "a6"),
    ("A", "31/10/2006", "08:00", "a8"),
    ("A", "31/10/2006", "12:00", "a12"),
    ("A", "10/11/2006", "12:00", "late"),
    ("B", "31/10/2006", "unknown", "b0"),
    ("C", "31/10/2006", "06:00", "c6"),
    ("C", "31/10/2006", "09:00", "c9z"),
    ("C", "31/10/2006", "09:00", "c9"),
    ("C", "31/10/2006", "12:00", "c12"),
    ("D", "31/10/2006", "06:00", "d6"),
    ("D", "31/10/2006", "12:00", "d12"),
    ("D", "31/10/2006", "10:00", "d10"),
    ("D", "31/10/2006", "04:00", "d4"),
    ("D", "31/10/2006", "18:00", "d18"),
]
RULES = {
    "time order": lambda df: matching.build_nearest_spans(build_timeline(df)),
    "line order": matching.line_order_spans,
    "line order, no limit": lambda df: matching.line_order_spans(df, None),
    "within an hour, earlier wins": lambda df: matching.build_nearest_spans(
        build_timeline(df),
        matching.MatchRule(1, limit_inclusive=True, ties_to_earlier=True),
    ),
}
# Expected weather conditions for each (authority, date, hour), one entry per rule in RULES order.
EXPECTED_MATCHES = {
    ("A", "2006-10-31", 6): ("a6", "", "", "a6"),
    ("A", "2006-10-31", 7): ("a8", "a8", "a8", "a6"),
    ("A", "2006-10-31", 10): ("a12", "a12", "a12", ""),
    ("A", "2006-11-02", 11): ("a12", "a12", "a12", ""),
    ("A", "2006-11-02", 12): ("", "", "a12", ""),
    ("A", "2006-11-10", 12): ("late", "", "", "late"),
    ("B", "2006-10-31", 7): ("b0", "", "", ""),
    ("C", "2006-10-31", 9): ("c9", "", "", "c9"),
    ("D", "2006-10-31", 9): ("d10", "d12 d4", "d12 d4", "d10"),
    ("E", "2006-10-31", 9): ("", "", "", ""),
}


@pytest.fixture
def observed(spark):
    return observations(make_log_df(spark, *(report(*line) for line in LINES)))


@pytest.mark.parametrize("rule", RULES)
def test_rule_matches_expected_observations(spark, observed, rule):
    counts_df = make_counts_df(
        spark, *(count(site, *key) for site, key in enumerate(EXPECTED_MATCHES))
    )
    weather_by_site = defaultdict(list)
    for row in matching.join_spans(
        valid_counts(counts_df), RULES[rule](observed)
    ).collect():
        weather_by_site[row.count_point_id].append(row.weather)
    expected = [
        matches[list(RULES).index(rule)] for matches in EXPECTED_MATCHES.values()
    ]
    assert [
        " ".join(sorted(weather_by_site[site])) for site in range(len(EXPECTED_MATCHES))
    ] == expected


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (FactOptions(), {("A", True): 1, ("D", True): 1}),
        (FactOptions(limit_hours=49), {("A", True): 2, ("D", True): 1}),
        (FactOptions(line_order=True), {("A", True): 1, ("D", True): 2}),
        (FactOptions(None, line_order=True), {("A", True): 2, ("D", True): 2}),
        (FactOptions(merge_equal=False), {("A", True): 2, ("D", True): 1}),
        (
            FactOptions(None, keep_unmatched=True),
            {("A", True): 2, ("D", True): 1, ("E", False): 1},
        ),
        (LOSSLESS, {("A", True): 2, ("A", False): 1, ("D", True): 1, ("E", False): 1}),
    ],
)
def test_fact_options(spark, observed, options, expected):
    counts_df = make_counts_df(
        spark,
        count(1, "A", hour=10),
        count(2, "A", hour=10),
        count(3, "A", "2006-11-02", 12),
        count(4, "D", hour=9),
        count(5, "E"),
    )
    facts_df = build_facts(valid_counts(counts_df), observed, options)
    match_status_df = facts_df.selectExpr(
        "local_authority_ons_code", "weather_id <> -1"
    )
    assert row_multiset(match_status_df) == {
        key: 7 * num_rows for key, num_rows in expected.items()
    }


def test_rejects_conflicting_options():
    with pytest.raises(ValueError, match="line-order"):
        FactOptions(line_order=True, keep_unmatched=True)
    with pytest.raises(ValueError, match="nothing can match"):
        matching.MatchRule(0)


def test_value_set_never_spans_multiple_bands(spark):
    values = [0, 5, 5, -1, BAND_WIDTH - 1, BAND_WIDTH, BAND_WIDTH + 1, -3 * BAND_WIDTH]
    counts_df = make_counts_df(
        spark, *(count(values=car_only_values(value)) for value in values)
    )
    value_sets = collect_value_sets(valid_counts(counts_df)).collect()
    assert {row.band: sorted(row.cars_and_taxis) for row in value_sets} == {
        -3: [-3 * BAND_WIDTH],
        0: [-1, 0, 5, BAND_WIDTH - 1],
        1: [BAND_WIDTH, BAND_WIDTH + 1],
    }
    assert {row.band: row.lgvs for row in value_sets} == {-3: [], 0: [0], 1: []}
