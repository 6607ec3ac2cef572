"""Test that repartitioning by row count preserves all rows and avoids oversized partitions."""

from roadgauge.incremental.current_counts import CurrentCountStore
from roadgauge.operators import sizing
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


def rows_per_task(df) -> list[int]:
    return list(row_multiset(df.selectExpr("spark_partition_id()")).values())


def test_repartitioning_splits_large_groups_and_keeps_groups_of_unknown_size(spark):
    df = spark.range(2000).selectExpr("id", "int(least(id div 10, 50)) AS day")
    sizes = sizing.group_sizes(df.filter("day <> 7"), "day")
    repartitioned_df = sizing.deal_in_order(df, "day", sizes, ["id"], 200)
    assert row_multiset(repartitioned_df.drop("_task")) == row_multiset(df)
    assert max(rows_per_task(repartitioned_df)) <= 250


def test_partition_count_scales_with_row_count_unless_keys_are_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    for num_rows in (1000, 4000):
        partition_sizes = rows_per_task(
            sizing.repartition_for_grouping(spark.range(num_rows), ["id"])
        )
        assert sum(partition_sizes) == num_rows and max(partition_sizes) <= 260
    skewed_df = spark.range(4000).selectExpr("least(id, 1000) AS id")
    assert sizing.repartition_for_grouping(skewed_df, ["id"]) is skewed_df


def test_build_facts_shuffles_large_counts_input_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4)
    raw_counts_df = make_counts_df(
        spark, *(count(day=f"2006-10-{day}") for day in range(10, 32))
    )
    build_facts(
        valid_counts(raw_counts_df), observations(make_log_df(spark, report()))
    ).explain()
    counts_plan = capsys.readouterr().out.split("Scan")[0]
    assert "collect_set" in counts_plan and counts_plan.count("Exchange") == 1


def test_merge_deduplicates_by_site_and_hour_when_day_spans_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    store = CurrentCountStore(spark, str(tmp_path))
    for batch_id, flows in enumerate([(1, 5, 5), (2, 3)]):
        conflicting_rows = (
            count(site, values=car_only_values(flow))
            for site in range(20)
            for flow in flows
        )
        store.merge(batch_id, valid_counts(make_counts_df(spark, *conflicting_rows)))
    stored_df = store.table.read()["count_point_id", "cars_and_taxis"]
    assert row_multiset(stored_df) == {(site, 5): 1 for site in range(20)}
