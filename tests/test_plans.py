"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from roadgauge.plans.counts import current_counts, valid_counts
from roadgauge.plans.facts import build_facts
from roadgauge.plans.observations import observations
from roadgauge.quality import jobs as quality
from roadgauge.reports import jobs as reports
from roadgauge.sources.deliveries import split_deliveries
from roadgauge.sources.tables import read_counts, read_weather_log
from roadgauge.traffic import jobs as traffic
from roadgauge.weather import jobs as weather


def explain_plan(df, capsys, mode="formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_build_facts_scans_each_input_once_with_pruning_and_pushdown(
    spark, data_dir, capsys
):
    counts_df = valid_counts(split_deliveries(read_counts(spark, data_dir))[1])
    plan = explain_plan(
        build_facts(counts_df, observations(read_weather_log(spark, data_dir))), capsys
    )
    counts_schema, log_schema = re.findall(r"ReadSchema: (.*)", plan)
    assert "area" not in counts_schema and "count_point_id" not in counts_schema
    assert log_schema == "struct<value:string>"
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(hour,23\)", plan)
    assert "partial_collect_set" in plan
    assert "Broadcast" not in plan
    assert plan.count("RLIKE(count_date") == 1


def test_count_deduplication_partially_aggregates_before_single_shuffle(
    spark, data_dir, capsys
):
    plan = explain_plan(current_counts(read_counts(spark, data_dir)), capsys, "simple")
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "partial_max" in pre_shuffle and "partial_max" not in post_shuffle


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.1"])
def test_read_weather_log_does_not_shuffle_at_any_scale(spark, samples, capsys, sample):
    assert "Exchange" not in explain_plan(
        read_weather_log(spark, str(samples / sample)), capsys
    )


def test_top_sites_applies_group_limit_before_ranking_shuffle(spark, data_dir, capsys):
    plan = explain_plan(traffic.top_sites_per_region(spark, data_dir), capsys, "simple")
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "job", [reports.pivot_weather_class, reports.weather_share_by_region]
)
def test_shares_and_totals_use_single_scan(spark, data_dir, capsys, job):
    shares_df = job(spark, data_dir)
    shares_df.collect()
    final_plan = explain_plan(shares_df, capsys, "simple").split("== Initial Plan ==")[
        0
    ]
    assert len(re.findall(r"FileScan parquet \[[^]]*count_date", final_plan)) == 1


@pytest.mark.parametrize(
    "job",
    [
        quality.neighbour_order_diff,
        quality.stuck_counter_runs,
        reports.traffic_rollup,
        weather.nearest_weather_join,
        weather.traffic_around_rain_onset,
        weather.weather_spells,
        weather.weather_validity_intervals,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition_windows(
    spark, data_dir, capsys, job
):
    plan = explain_plan(job(spark, data_dir), capsys, "simple")
    whole_key_window_pattern = (
        r"windowspecdefinition\((authority|count_point_id)#\w+, [\w#]+ [AD]"
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert "windowspecdefinition" in plan and not re.search(
        whole_key_window_pattern, plan
    )
