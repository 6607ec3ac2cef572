"""Merging a few late-arriving counts into every stored day does not shuffle the full history."""

from datetime import datetime

import pytest

from roadgauge.incremental import current_counts
from roadgauge.incremental.current_counts import CurrentCountStore
from roadgauge.incremental.jobs import upsert_current_counts
from roadgauge.operators import joins, sizing
from roadgauge.plans.counts import valid_counts
from roadgauge.sources.batch_table import BatchTable
from roadgauge.sql import build_query
from roadgauge.streaming.jobs import stream_hourly_totals
from tests.builders import (
    row_multiset,
    car_only_values,
    count,
    make_counts_df,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql

DAYS = ("2005-03-01", "2005-03-02", "2006-10-31")
HISTORY = [
    count(site, "A", day, hour) for site in range(50) for day in DAYS for hour in (8, 9)
]
# Synthetic late rows: a correction that changes the authority, a second correction, and a new hour.
LATE_COUNTS = [
    count(site, code, day, hour, car_only_values(year), datetime(year, 1, 1))
    for site, code, hour, year in [
        (1, "B", 8, 2011),
        (1, "C", 8, 2017),
        (2, "A", 10, 2017),
    ]
    for day in DAYS
]


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record each merge's shuffled row count, with a per-task limit well below the history size."""
    original_deal, row_counts = BatchTable.deal, []

    def spy_on_shuffle(table, rows, *args):
        row_counts.append(rows.count())
        return original_deal(table, rows, *args)

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(BatchTable, "deal", spy_on_shuffle)
    return row_counts


def test_hourly_totals_shuffle_only_corrected_site_days(spark, tmp_path, shuffled):
    data_dir = write_tables(tmp_path, traffic_counts=HISTORY + LATE_COUNTS)
    totals = stream_hourly_totals(spark, data_dir).toArrow()
    assert_same_rows(totals, run_sql(build_query("hourly_totals"), data_dir))
    assert shuffled == [len(HISTORY), 3 * len(DAYS), 6 * len(DAYS)]


def test_upsert_shuffles_only_corrected_site_days(spark, tmp_path, shuffled):
    data_dir = write_tables(tmp_path, traffic_counts=HISTORY + LATE_COUNTS)
    latest_counts = upsert_current_counts(spark, data_dir).toArrow()
    assert_same_rows(latest_counts, run_sql(build_query("latest_counts"), data_dir))
    assert shuffled == [len(HISTORY), 3 * len(DAYS), 6 * len(DAYS)]


def test_upsert_preserves_counts_when_site_masks_collide(
    spark, tmp_path, shuffled, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_MASKS", 4)
    data_dir = write_tables(tmp_path, traffic_counts=HISTORY + LATE_COUNTS)
    latest_counts = upsert_current_counts(spark, data_dir).toArrow()
    assert_same_rows(latest_counts, run_sql(build_query("latest_counts"), data_dir))
    assert 3 * len(DAYS) < shuffled[1] < len(HISTORY)


def test_failure_during_copy_leaves_table_unchanged(
    spark, tmp_path, shuffled, monkeypatch
):
    def raise_disk_error(rows, **_):
        raise OSError("made-up disk error")

    store = CurrentCountStore(spark, str(tmp_path))
    store.merge(1, valid_counts(make_counts_df(spark, *HISTORY)))
    rows_before = row_multiset(store.table.read())
    late_df = valid_counts(make_counts_df(spark, *LATE_COUNTS))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(current_counts, "outside_masks", raise_disk_error)
        store.merge(2, late_df)
    assert row_multiset(store.table.read()) == rows_before
    for _ in range(2):
        assert store.merge(2, late_df) == [20050301, 20050302, 20061031]
        assert store.table.read().count() == len(HISTORY) + len(DAYS)
