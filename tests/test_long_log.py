"""A log far longer than a task may take is dealt to many tasks and gives the same results."""

from datetime import datetime

import pytest

from roadgauge.incremental import jobs as incremental
from roadgauge.loads import jobs as loads
from roadgauge.operators import sizing
from roadgauge.sql import build_query
from roadgauge.streaming import jobs as streaming
from roadgauge.weather import jobs as weather
from tests.builders import (
    authority,
    car_only_values,
    count,
    log,
    region_row,
    report,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.test_jobs_against_sql import SQL_BY_JOB

ROWS_PER_TASK = 200
AUTHORITIES = "ABC"
MONTHS = range(1, 13)
DAYS = range(1, 22, 3)
HOURS = (8, 12, 16)
CONDITIONS = ("Snow", "Fog", "Fog")
LINE_COUNT = len(AUTHORITIES) * len(MONTHS) * len(DAYS) * len(HOURS) * len(CONDITIONS)

JOBS = [
    incremental.reload_fact_year,
    incremental.incremental_fact_load,
    streaming.stream_fact_load,
    incremental.refresh_region_report,
    loads.load_facts,
    loads.export_wide_facts,
    loads.load_warehouse,
    loads.append_facts_no_limit,
    weather.weather_effect_on_traffic,
]


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    """Made-up reports with rivals, repeats and a silence every month, and a few counts."""
    times = datetime(2011, 6, 30), datetime(2017, 1, 1)
    lines = [
        report(
            code, f"{day}/{month}/2011", f"{hour}:10", f"{condition} {hour + day % 2}"
        )
        for code in AUTHORITIES
        for month in MONTHS
        for day in DAYS
        for condition in CONDITIONS
        for hour in HOURS
    ]
    counts = [
        count(
            1,
            "A",
            f"2011-{month:02d}-{day:02d}",
            7 + day % 12,
            car_only_values(day),
            times[day % 2],
        )
        for month in MONTHS
        for day in range(1, 29)
    ]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        traffic_counts=counts,
        weather_log=log(*lines, received=times[0]),
        area_authorities=[authority()],
        area_regions=[region_row()],
    )


@pytest.fixture(scope="module")
def results(spark, made_up_dir, start_cases):
    def rows_and_most_tasks(job):
        group = f"{made_up_dir}/{job.__name__}"
        spark.sparkContext.setJobGroup(group, job.__name__)
        rows = job(spark, made_up_dir).toArrow()
        tracker = spark.sparkContext.statusTracker()
        runs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(group)))
        stages = (tracker.getStageInfo(stage) for run in runs for stage in run.stageIds)
        return rows, max(stage.numTasks for stage in stages if stage)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
        yield start_cases(rows_and_most_tasks)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_tasks_grow_with_the_log(results, made_up_dir, job):
    rows, most_tasks = results[job].result()
    expected = run_sql(build_query(SQL_BY_JOB[job]), made_up_dir)
    assert expected.num_rows, "the test data gives this job nothing to find"
    assert_same_rows(rows, expected)
    assert most_tasks >= LINE_COUNT / ROWS_PER_TASK
