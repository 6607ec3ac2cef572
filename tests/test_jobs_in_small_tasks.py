"""When input far exceeds the per-task row limit, jobs use more tasks and return the same rows."""

from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from roadgauge.incremental import jobs as incremental
from roadgauge.loads import jobs as loads
from roadgauge.operators import sizing
from roadgauge.quality import jobs as quality
from roadgauge.sql import build_query
from roadgauge.streaming import jobs as streaming
from roadgauge.traffic import jobs as traffic
from roadgauge.weather import jobs as weather
from tests.builders import authority, count, log, region_row, report, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.test_jobs_against_sql import SQL_BY_JOB

ROWS_PER_TASK, FACTS_PER_TASK = 200, 1500
DAYS = [date(year, 6, day) for year in (2009, 2011, 2017) for day in range(1, 9)]
SITES, HOURS = range(1, 16), range(7, 19)
ROWS = len(DAYS) * len(SITES) * len(HOURS)


def small_files(table, most, job, spark, data_dir, folder):
    """Run the job and check rows per file, a proxy for memory since each task sorts its output."""
    result = job(spark, data_dir, str(folder)).toArrow()
    row_counts = [
        pq.read_metadata(file).num_rows for file in (folder / table).rglob("*.parquet")
    ]
    assert max(row_counts) <= 1.5 * most
    return result


def many_tasks(job, spark, data_dir, folder):
    """Run the job and check its largest stage far exceeds the session's four shuffle partitions."""
    spark.sparkContext.setJobGroup(str(folder), job.__name__)
    result = job(spark, data_dir).toArrow()
    tracker = spark.sparkContext.statusTracker()
    job_infos = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(folder)))
    )
    stages = filter(
        None,
        (
            tracker.getStageInfo(stage_id)
            for info in job_infos
            for stage_id in info.stageIds
        ),
    )
    assert max(stage.numTasks for stage in stages) >= 0.6 * ROWS / ROWS_PER_TASK
    return result


small_fact_files = partial(small_files, "facts", FACTS_PER_TASK)

CHECKS = {
    incremental.restate_facts_late_weather: small_fact_files,
    incremental.reload_fact_year: small_fact_files,
    incremental.incremental_fact_load: small_fact_files,
    streaming.stream_fact_load: small_fact_files,
    incremental.refresh_region_report: small_fact_files,
    loads.export_wide_facts: partial(small_files, "wide_facts", FACTS_PER_TASK),
    quality.key_collision_audit: many_tasks,
    loads.load_facts: many_tasks,
    loads.load_warehouse: many_tasks,
    loads.load_facts_file_order: many_tasks,
    streaming.stream_hourly_totals: partial(
        small_files, "current_counts", ROWS_PER_TASK
    ),
    traffic.design_hour_flows: many_tasks,
    incremental.upsert_current_counts: partial(
        small_files, "current_counts", ROWS_PER_TASK
    ),
    traffic.annual_average_daily_flow: many_tasks,
    traffic.seasonal_factors: many_tasks,
    quality.dedupe_loss_audit: many_tasks,
    quality.validate_counts: many_tasks,
    loads.append_facts_no_limit: many_tasks,
    weather.weather_effect_on_traffic: many_tasks,
}


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    """Write synthetic counts and weather; corrections and closer reports arrive years late."""
    counts, lines = [], []
    for day in DAYS:
        on_time, late = (
            datetime(day.year, 6, 8) + timedelta(days) for days in (0, 3000)
        )
        for site in SITES:
            for hour in range(24) if site == 1 else HOURS:
                value = 10 * site + hour + day.day
                counts.append(
                    count(
                        site, "A", str(day), hour, (value,) * 6 + (5 * value,), on_time
                    )
                )
        counts.append(count(1, "A", str(day), 8, received=late))
        for time, condition, received_at in [
            ("08:00", "Aa", on_time),
            ("17:00", "BB", late),
        ]:
            line = report("A", f"{day:%d/%m/%Y}", time, condition)
            lines += log(line, first_line=len(lines), received=received_at)
    return write_tables(
        tmp_path_factory.mktemp("data"),
        traffic_counts=counts,
        weather_log=lines,
        area_authorities=[authority()],
        area_regions=[region_row()],
    )


@pytest.fixture(scope="module")
def results(spark, made_up_dir, start_cases, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
        patch.setattr(sizing, "FACTS_PER_TASK", FACTS_PER_TASK)
        yield start_cases(
            lambda job: CHECKS[job](job, spark, made_up_dir, output_dir / job.__name__)
        )


@pytest.mark.parametrize("job", CHECKS, ids=lambda job: job.__name__)
def test_job_limits_rows_per_task(results, made_up_dir, job):
    expected = run_sql(build_query(SQL_BY_JOB[job]), made_up_dir)
    assert expected.num_rows, "the test data gives this job nothing to find"
    assert_same_rows(results[job].result(), expected)
