"""Test that late-arriving weather shuffles only affected counts, and stored facts only once."""

import pytest

from roadgauge.incremental.facts import FactStore, prepare_weather
from roadgauge.operators import joins
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.facts import build_facts
from roadgauge.plans.observations import observations
from tests.builders import (
    row_multiset,
    car_only_values,
    count,
    make_counts_df,
    make_log_df,
    report,
)


@pytest.mark.parametrize("masks, most", [(1, 1200), (1 << 19, 12)])
def test_bitmask_prefilter_keeps_each_matching_row_once(
    spark, monkeypatch, masks, most
):
    monkeypatch.setattr(joins, "MAX_MASKS", masks)
    df = spark.range(-600, 600).selectExpr("string(id % 3) AS key", "int(id) AS day")
    keys_df = df.filter("day % 100 = 0").selectExpr("key", "bigint(day) AS day")
    result = row_multiset(
        joins.prefilter_by_bitmask(df, keys_df.union(keys_df), "key", "day")
    )
    assert (
        row_multiset(keys_df).items() <= result.items() and sum(result.values()) <= most
    )


def test_restatement_finds_stale_facts_without_sort_merge_join(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    # Synthetic counts in two value bands, and a late-arriving report that matches the later hour.
    rows = (
        count(1, "A", "2006-10-10", hour, car_only_values(n))
        for hour in (8, 17)
        for n in (5, 70_000)
    )
    raw_counts_df = make_counts_df(spark, *rows)
    existing_weather_df = observations(
        make_log_df(spark, report("A", "10/10/2006", "08:00", "Fog"))
    )
    late_weather_df = observations(
        make_log_df(spark, report("A", "10/10/2006", "17:00", "Snow"))
    )
    store = FactStore(spark, str(tmp_path))
    store.add_delivery(1, raw_counts_df, prepare_weather(existing_weather_df))
    original_replace = store.table.replace

    def explain_and_replace(batch_id, facts_df, *args, **kwargs):
        facts_df.explain()
        original_replace(batch_id, facts_df, *args, **kwargs)

    monkeypatch.setattr(store.table, "replace", explain_and_replace)
    store.restate(2, valid_counts(raw_counts_df), existing_weather_df, late_weather_df)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.split("Scan")[0].count("Exchange") == 1
    expected_df = build_facts(
        valid_counts(raw_counts_df), existing_weather_df.union(late_weather_df)
    )
    assert row_multiset(store.read().drop("batch")) == row_multiset(expected_df)
