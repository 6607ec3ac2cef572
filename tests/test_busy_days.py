"""Test that an upsert shuffles counts once, in packed form, for any number of sites per day."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from roadgauge.incremental.jobs import upsert_current_counts
from roadgauge.operators import sizing
from roadgauge.schemas import VEHICLE_CLASSES
from roadgauge.sources.batch_table import BatchTable
from roadgauge.sql import build_query
from tests.builders import row_multiset, car_only_values, count, write_tables
from tests.comparison import assert_same_rows, run_sql

ROWS_PER_TASK = 100
# Synthetic counts for 150 sites on one day, with two conflicting records per key.
SKEWED_DAY_COUNTS = [
    count(site, values=car_only_values(cars)) for site in range(150) for cars in (1, 2)
]


@pytest.fixture
def first_shuffle(spark, tmp_path, monkeypatch):
    """Provide a helper that upserts counts, checks the table and returns the first shuffled batch."""
    original_deal, shuffled_dfs = BatchTable.deal, []

    def spy_deal(*args):
        shuffled_dfs.append(original_deal(*args))
        return shuffled_dfs[-1]

    def upsert(counts: list[dict]) -> DataFrame:
        data_dir = write_tables(tmp_path, traffic_counts=counts)
        latest = upsert_current_counts(spark, data_dir).toArrow()
        assert_same_rows(latest, run_sql(build_query("latest_counts"), data_dir))
        return shuffled_dfs[0]

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(BatchTable, "deal", spy_deal)
    return upsert


def test_skewed_day_is_shuffled_once_without_sorting(first_shuffle, capsys):
    first_shuffle(SKEWED_DAY_COUNTS).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert "Sort" not in plan


def test_only_day_with_hot_key_is_deduplicated_before_shuffle(first_shuffle):
    duplicates = [
        count(day="2006-10-30", received=datetime(2007, 1, 1 + n % 9))
        for n in range(900)
    ]
    partition_sizes = row_multiset(
        first_shuffle(SKEWED_DAY_COUNTS + duplicates).selectExpr("spark_partition_id()")
    ).values()
    assert sum(partition_sizes) == len(SKEWED_DAY_COUNTS) + 1
    assert max(partition_sizes) <= 1.5 * ROWS_PER_TASK


def test_packed_shuffle_preserves_extreme_values_and_timestamps(first_shuffle):
    # Synthetic extreme values. The two 2006 dates are DST transitions in the session time zone.
    values = (-(2**31), 2**31 - 1, -1, 0, 255, 256, 1 << 24)
    counts = [
        count(site, "A", day, hour, values[shift:] + values[:shift])
        for site in range(7)
        for shift in (site, site + 1)
        for day in (
            "0001-01-01",
            "1969-12-31",
            "2006-04-02",
            "2006-10-29",
            "9999-12-31",
        )
        for hour in (0, 1, 2, 23)
    ]
    assert set(first_shuffle(counts).columns).isdisjoint(VEHICLE_CLASSES)
