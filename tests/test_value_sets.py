"""Tests that repartitioning the counts does not change their value sets."""

from roadgauge.operators import sizing
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.facts import explode_value_sets
from roadgauge.plans.value_sets import BAND_WIDTH, collect_value_sets
from tests.builders import row_multiset, car_only_values, count, make_counts_df


def test_repartitioned_counts_use_one_collect_set_per_group(spark, monkeypatch, capsys):
    flows = (0, 7, 7, -1, BAND_WIDTH, -BAND_WIDTH, 2**31 - 1)
    rows = (
        count(hour=hour, values=car_only_values(flow))
        for hour in range(12)
        for flow in flows
    )
    counts_df = valid_counts(make_counts_df(spark, *rows))
    expected = row_multiset(explode_value_sets(collect_value_sets(counts_df)))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    value_sets_df = collect_value_sets(counts_df)
    value_sets_df.explain()
    assert capsys.readouterr().out.count("partial_collect_set") == 1
    assert row_multiset(explode_value_sets(value_sets_df)) == expected
    assert sum(expected.values()) == 12 * (5 + 2 * len(set(flows)))
