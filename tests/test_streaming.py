"""Tests that streaming results are unaffected by arrival order or a mid-batch crash."""

from datetime import datetime
from pathlib import Path
from shutil import copytree, ignore_patterns

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadgauge.plans.observations import observations
from roadgauge.sources.tables import read_weather_log
from roadgauge.sql import build_query
from roadgauge.streaming.counts import DeliveryMonitor, FactLoad, HourlyTotals
from roadgauge.streaming.counts_with_weather import CountsWithWeather
from roadgauge.streaming.jobs import stream_weather_dimension
from roadgauge.streaming.sessions import CountSessions
from roadgauge.streaming.weather import LatestWeather, WeatherDimension, WeatherOutages
from tests.builders import arrow_table, car_only_values, count, log, report
from tests.comparison import assert_matches_sql
from tests.faults import crash_before_commit

# (job class, reference SQL query name, last table committed in each micro-batch)
JOBS = [
    (WeatherDimension, "condition_tallies", "weathers"),
    (LatestWeather, "latest_weather", "latest_weather"),
    (WeatherOutages, "weather_outages", "outages"),
    (FactLoad, "fact_table", "facts"),
    (HourlyTotals, "hourly_totals", "hourly_totals"),
    (CountsWithWeather, "counts_with_weather", "counts_with_weather"),
    (CountSessions, "count_sessions", "sessions"),
    (DeliveryMonitor, "delivery_windows", "delivery_windows"),
]


def write_to_inbox(inbox: Path, table) -> str:
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / "_arriving")
    (inbox / "_arriving").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")
    return str(inbox)


@pytest.mark.parametrize(
    ("kind", "expected", "last_table"), JOBS, ids=[job[1] for job in JOBS]
)
def test_crash_recovery_with_unordered_input(
    spark, data_dir, tmp_path, kind, expected, last_table
):
    def create_job():
        static_dfs = (
            [observations(read_weather_log(spark, data_dir))]
            if kind is FactLoad
            else []
        )
        return kind(spark, str(tmp_path / "job"), *static_dfs, period="year")

    def deliver_half(half: int) -> list[str]:
        inboxes = []
        for table_name in kind.inputs:
            table = pq.read_table(f"{data_dir}/{table_name}.parquet")
            mask = np.random.default_rng(0).integers(2, size=table.num_rows) == half
            inboxes.append(write_to_inbox(tmp_path / table_name, table.filter(mask)))
        return inboxes

    job = create_job()
    job.start(*deliver_half(0)).awaitTermination()
    inboxes = deliver_half(1)
    with crash_before_commit(last_table), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        job.start(*inboxes).awaitTermination()
    job = create_job()
    job.start(*inboxes).awaitTermination()
    assert_matches_sql(job.result(), build_query(expected), data_dir)


def test_backfill_runs_one_batch_per_delivery_and_is_idempotent(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        dimension_df = stream_weather_dimension(spark, data_dir, str(tmp_path))
        assert_matches_sql(dimension_df, build_query("condition_tallies"), data_dir)
    job = WeatherDimension(spark, str(tmp_path), period="year")
    assert job.dimension.next_batch() == 3
    too_short_sql = (
        f"SELECT line_no FROM ({build_query('log_lines')}) WHERE status = 'too_short'"
    )
    assert_matches_sql(job.rejected.read().select("line_no"), too_short_sql, data_dir)


def test_start_raises_when_tables_exist_without_checkpoint(spark, tmp_path):
    inbox = write_to_inbox(
        tmp_path / "inbox", arrow_table("weather_log", log(report()))
    )
    LatestWeather(spark, str(tmp_path / "job")).start(inbox).awaitTermination()
    copytree(tmp_path / "job", tmp_path / "copy", ignore=ignore_patterns("_checkpoint"))
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        LatestWeather(spark, str(tmp_path / "copy")).start(inbox)


def test_late_reports_split_and_retract_outage_in_running_stream(spark, tmp_path):
    def make_log(*days):
        return arrow_table(
            "weather_log", log(*(report(day=f"{day}/1/2007") for day in days))
        )

    job = WeatherOutages(spark, str(tmp_path / "job"))
    query = job.start(
        write_to_inbox(tmp_path / "inbox", make_log(1)), every="100 milliseconds"
    )
    try:
        for days, outage_days in [((9,), [8]), ((5,), [4, 4]), ((2, 8), [])]:
            write_to_inbox(tmp_path / "inbox", make_log(*days))
            query.processAllAvailable()
            assert [
                row.minutes // 1440 for row in job.result().collect()
            ] == outage_days
    finally:
        query.stop()


def test_late_count_merges_sessions_starting_several_periods_apart(spark, tmp_path):
    def make_counts(*hours, flow=1):
        rows = [
            count(1, "A", f"2007-01-0{t // 24}", t % 24, car_only_values(flow))
            for t in hours
        ]
        return arrow_table("traffic_counts", rows)

    inbox = write_to_inbox(
        tmp_path / "inbox", make_counts(*range(24, 109, 3), 114, 118)
    )
    write_to_inbox(tmp_path / "inbox", make_counts(111, 114, flow=9))
    job = CountSessions(spark, str(tmp_path / "job"), period="day")
    job.start(inbox, max_files=1).awaitTermination()
    assert sorted(job.result().collect()) == [
        (1, datetime(2007, 1, 1, 0), datetime(2007, 1, 4, 18), 31, 9),
        (1, datetime(2007, 1, 4, 22), datetime(2007, 1, 4, 22), 1, 1),
    ]


def test_monitor_preserves_caller_session_config_and_expires_old_versions(
    spark, tmp_path, monkeypatch
):
    for site in range(4):
        inbox = write_to_inbox(
            tmp_path / "inbox", arrow_table("traffic_counts", [count(site)])
        )
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"set {setting}")
    )
    monkeypatch.setattr(DeliveryMonitor, "STATE_PARTITIONS", 2)
    job = DeliveryMonitor(spark, str(tmp_path / "job"))
    job.start(inbox, max_files=1, keep_versions=1).awaitTermination()
    assert [row.row_count for row in job.result().collect()] == [4] * 4
    assert len(list(tmp_path.glob("job/_checkpoint/state/0/[0-9]*"))) == 2
    assert len(list(tmp_path.glob("job/delivery_windows/version_*"))) == 2
