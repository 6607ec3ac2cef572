"""Incremental tables reach the same state when batches are replayed, reordered or interrupted."""

from datetime import datetime

import pytest

from roadgauge.incremental.current_counts import CurrentCountStore
from roadgauge.incremental.facts import FactStore, prepare_weather
from roadgauge.incremental.region_report import RegionReport
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.observations import observations
from roadgauge.plans.star import Star
from roadgauge.sources.tables import Inputs, read_counts, read_weather_log
from roadgauge.sql import build_query
from tests.builders import (
    authority,
    row_multiset,
    car_only_values,
    count,
    make_counts_df,
    make_df,
    make_log_df,
    region_row,
    report,
)
from tests.comparison import assert_matches_sql
from tests.faults import SimulatedCrash, crash_before_commit


@pytest.fixture(scope="module")
def weather(spark):
    return prepare_weather(
        observations(make_log_df(spark, report(), report(day="1/1/2007")))
    )


def test_value_is_stored_only_by_first_batch_containing_it(spark, tmp_path, weather):
    first_df = make_counts_df(spark, count(values=car_only_values(5)), count(hour=99))
    second_df = make_counts_df(
        spark,
        count(2, values=car_only_values(5)),
        count(3, values=car_only_values(100_000)),
    )
    for batch_id, batch_df in [
        (1, first_df),
        (1, first_df),
        (2, second_df),
        (3, second_df),
    ]:
        store = FactStore(spark, str(tmp_path))
        store.add_delivery(batch_id, batch_df, weather)
    assert row_multiset(store.read()["count", "batch"]) == {
        (0, 1): 5,
        (5, 1): 2,
        (100_000, 2): 2,
    }
    assert row_multiset(store.rejected.read()["hour", "verdict"]) == {
        (99, "bad_hour"): 1
    }


def test_reload_year_overwrites_all_and_only_its_partitions(spark, tmp_path, weather):
    store = FactStore(spark, str(tmp_path))
    store.add_delivery(
        1, make_counts_df(spark, count(), count(day="2007-01-01")), weather
    )
    other_year_files = store.table.read([200701]).inputFiles()
    reload_df = make_counts_df(
        spark,
        count(day="2006-12-31", values=car_only_values(1)),
        count(day="2007-01-02"),
    )
    for batch_id in (2, 3):
        store.reload_year(batch_id, 2006, reload_df, weather)
    totals_df = store.yearly_totals().groupBy("year").sum("total")
    assert dict(totals_df.collect()) == {2006: 2, 2007: 41}
    assert store.table.read([200701]).inputFiles() == other_year_files


def test_restatement_matches_full_load_and_is_idempotent(spark, tmp_path, data_dir):
    counts_df = read_counts(spark, data_dir)
    observations_df = observations(read_weather_log(spark, data_dir))
    existing_df = observations_df.filter("hash(line_no) < 0")
    late_df = observations_df.filter("hash(line_no) >= 0")
    store = FactStore(spark, str(tmp_path), "year")
    store.add_delivery(1, counts_df, prepare_weather(existing_df))
    for batch_id in (2, 3):
        changes_df = store.restate(
            batch_id, valid_counts(counts_df), existing_df, late_df
        )
        assert_matches_sql(
            store.read().drop("batch"), build_query("fact_table"), data_dir
        )
    assert set(row_multiset(changes_df.select("change"))) == {("insert",), ("update",)}


def test_current_counts_handle_crash_and_out_of_order_batches(spark, tmp_path):
    corrected_at = datetime(2012, 1, 1)
    correction_df = make_counts_df(
        spark, count(values=car_only_values(2), received=corrected_at)
    )
    original_df = make_counts_df(
        spark, count(values=car_only_values(9)), count(site=None), count(hour=None)
    )
    store = CurrentCountStore(spark, str(tmp_path))
    store.add_delivery(2, correction_df)
    rows_before = row_multiset(store.table.read())
    with crash_before_commit("current_counts"), pytest.raises(SimulatedCrash):
        store.add_delivery(1, original_df)
    assert row_multiset(store.table.read()) == rows_before

    store.add_delivery(1, original_df)
    (row,) = store.table.read().collect()
    assert (row.cars_and_taxis, row.received_at, row.first_received_at.year) == (
        2,
        corrected_at,
        2006,
    )
    assert row_multiset(store.rejected.read().select("verdict")) == {
        ("no_site",): 1,
        ("bad_hour",): 1,
    }


def test_interrupted_or_replayed_refresh_applies_batch_exactly_once(
    spark, tmp_path, weather
):
    first_df = make_counts_df(spark, count(values=car_only_values(5)))
    second_df = make_counts_df(
        spark, count(2, values=car_only_values(5)), count(3, values=car_only_values(7))
    )
    authorities_df = make_df(spark, "area_authorities", [authority()])
    regions_df = make_df(spark, "area_regions", [region_row(name=None)])
    star = Star.derived(
        Inputs(first_df, make_log_df(spark), authorities_df, regions_df)
    )
    region_report = RegionReport(spark, str(tmp_path))
    region_report.refresh(1, first_df, weather, star)
    with crash_before_commit("region_report"), pytest.raises(SimulatedCrash):
        region_report.refresh(2, second_df, weather, star)

    for _ in range(2):
        changes_df = region_report.refresh(2, second_df, weather, star)
        assert row_multiset(changes_df.drop("type_name")) == {(None, 2006, 5, 12): 2}
        assert row_multiset(region_report.totals.read().select("total")) == {
            (12,): 2,
            (0,): 5,
        }
