"""Test load guarantees beyond output rows: quarantine, strict mode, restarts and file layout."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from roadgauge.loads import dimensions, facts, jobs, quarantine, staging, warehouse
from roadgauge.plans.facts import FactOptions
from roadgauge.plans.star import Star
from roadgauge.quality.counts import validate_counts
from roadgauge.reports.jobs import traffic_by_class
from roadgauge.sources import tables
from roadgauge.sources.catalog import Database
from roadgauge.sources.extracts import RawFolder
from roadgauge.sources.tables import Inputs
from tests.builders import (
    authority,
    row_multiset,
    count,
    make_counts_df,
    make_df,
    log,
    make_log_df,
    region_row,
    report,
    write_tables,
)

# The malformed lines and rows in this file are synthetic test data.
TRUNCATED_LINE = "Report for the"


@pytest.fixture
def inputs(spark) -> Inputs:
    return Inputs(
        make_counts_df(spark, count()),
        make_log_df(spark, report(weather="Ea")),
        make_df(spark, "area_authorities", [authority()]),
        make_df(spark, "area_regions", [region_row()]),
    )


def test_invalid_rows_are_quarantined_unchanged(spark, database):
    log_df = make_log_df(spark, report(), TRUNCATED_LINE, report(time="25:00"))
    dimensions.load_weathers(database, log_df)
    facts_df = facts.load_facts(
        database, make_counts_df(spark, count(), count(hour=700)), log_df
    )
    assert facts_df.count() == 7
    assert row_multiset(
        database.read(quarantine.LINES_WITHOUT_CONDITION)[["value"]]
    ) == {(TRUNCATED_LINE,): 1}
    rejected_df = database.read(quarantine.REJECTED_COUNTS)
    assert row_multiset(rejected_df["hour", "verdict"]) == {(700, "bad_hour"): 1}
    assert dict(
        database.read(quarantine.UNREADABLE_LINES)["status", "value"].collect()
    ) == {
        "too_short": TRUNCATED_LINE,
        "bad_time": report(time="25:00"),
    }


def test_aborted_load_leaves_existing_tables_unchanged(spark, database, inputs):
    weathers_before = row_multiset(
        dimensions.load_weathers(database, inputs.weather_log, strict=True)
    )
    facts_before = row_multiset(
        facts.load_facts(database, inputs.counts, inputs.weather_log, strict=True)
    )
    new_counts_df = make_counts_df(spark, count(hour=9))
    invalid_log_df = make_log_df(spark, TRUNCATED_LINE)

    with pytest.raises(quarantine.BadInputError, match="without a condition"):
        dimensions.load_weathers(database, invalid_log_df, strict=True)
    with pytest.raises(quarantine.BadInputError, match="invalid count.*bad_date"):
        facts.load_facts(
            database, make_counts_df(spark, count(day="")), invalid_log_df, strict=True
        )
    with pytest.raises(quarantine.BadInputError, match="unreadable log line"):
        facts.load_facts(database, new_counts_df, invalid_log_df, strict=True)
    with pytest.raises(quarantine.BadInputError, match="unreadable log line"):
        staging.stage_observations(database, invalid_log_df, strict=True)
    with pytest.raises(
        quarantine.BadInputError, match="missing from the weathers table.*Sleet"
    ):
        facts.load_facts(
            database, new_counts_df, make_log_df(spark, report("Z", weather="Sleet"))
        )
    with pytest.raises(
        quarantine.BadInputError, match="missing from the weathers table.*Sleet"
    ):
        facts.append_facts(
            database, new_counts_df, make_log_df(spark, report(weather="Sleet"))
        )

    assert row_multiset(database.read("weathers")) == weathers_before
    assert row_multiset(database.read("facts")) == facts_before


def test_weather_ids_come_from_stored_dimension(database, inputs):
    weathers_df = dimensions.load_weathers(database, inputs.weather_log)
    database.overwrite("weathers", weathers_df.replace(2236, 42))
    facts_df = facts.load_facts(database, inputs.counts, inputs.weather_log)
    assert row_multiset(facts_df.select("weather_id")) == {(42,): 7}


def test_resumed_load_skips_completed_tables(spark, database, inputs):
    failing_expr = expr("if(lgvs > 0, raise_error('made-up failure'), lgvs)")
    failing_inputs = replace(
        inputs, counts=inputs.counts.withColumn("lgvs", failing_expr)
    )
    warehouse.create_warehouse(database)
    with pytest.raises(
        warehouse.LoadFailedError, match="attempt 1 failed while loading facts"
    ):
        warehouse.resume_load(failing_inputs, database)
    assert database.read("facts").isEmpty()
    weather_files = database.read("weathers").inputFiles()

    reopened_db = Database(spark, database.folder)
    warehouse.resume_load(inputs, reopened_db)
    events = warehouse.LoadAttemptLog(reopened_db).events()
    warehouse.resume_load(failing_inputs, reopened_db)

    assert warehouse.LoadAttemptLog(reopened_db).events() == events
    assert reopened_db.read("weathers").inputFiles() == weather_files
    assert sorted(
        row[:3] for row in warehouse.build_load_report(reopened_db).collect()
    ) == [
        ("authorities", 2, 1),
        ("dates", 2, 6940),
        ("facts", 2, 7),
        ("vehicle_types", 2, 7),
        ("weathers", 1, 2),
    ]


def test_validation_routes_every_row_unchanged_to_clean_or_rejected(spark, database):
    counts_df = make_counts_df(
        spark, count(), count(), count(day=" 2006-10-31"), count(authority="")
    )
    validate_counts(database, counts_df)
    clean_df = database.read("clean_counts")
    rejected_df = database.read(quarantine.REJECTED_COUNTS)
    assert clean_df.count() == 2
    assert row_multiset(clean_df.union(rejected_df.drop("verdict"))) == row_multiset(
        counts_df
    )


def test_rejected_count_lines_preserve_raw_text(spark, data_dir, tmp_path):
    jobs.ingest_count_files(spark, data_dir, str(tmp_path))
    database = Database(spark, str(tmp_path))
    assert database.read("file_counts").filter("status <> 'ok'").isEmpty()
    rejected_rows = row_multiset(
        database.read(quarantine.REJECTED_COUNT_LINES)["status", "value"]
    )
    assert (
        rejected_rows["malformed", '1,"a,2,b,3']
        == rejected_rows["bad_number", " 1,a,1.5,b,+3"]
        == 1
    )


def test_sorted_export_writes_sorted_non_overlapping_files(spark, data_dir, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.export_sorted_weather_log(spark, data_dir, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = Path(tmp_path, "sorted_observations").glob("*.parquet")
    seqs_per_file = sorted(pq.read_table(file)["seq"].to_pylist() for file in files)
    all_seqs = [0, *(seq for file_seqs in seqs_per_file for seq in file_seqs)]
    assert len(seqs_per_file) > 1
    assert all(current == previous + 1 for previous, current in pairwise(all_seqs))


def test_both_line_order_loads_respect_line_number_gaps(spark, tmp_path):
    lines = log(*(report(time=f"{hour}:00") for hour in range(0, 20, 2)))
    del lines[5]
    counts = [count(hour=hour) for hour in range(20)]
    data_dir = write_tables(tmp_path / "data", traffic_counts=counts, weather_log=lines)
    settings = warehouse.LoadSettings(facts=FactOptions(line_order=True))
    jobs.load_warehouse(spark, data_dir, str(tmp_path / "warehouse"), settings=settings)
    stored_facts = row_multiset(
        Database(spark, str(tmp_path / "warehouse")).read("facts")
    )
    assert stored_facts == row_multiset(jobs.load_facts_file_order(spark, data_dir))
    assert {fact[3] for fact in stored_facts} == {1, 2, 3, 4, 5, 6, 13, 14, 15, 16}


def test_append_job_starts_from_empty_table_on_every_run(spark, tmp_path):
    counts = [count(), count(day="2012-01-01"), count(hour=99)]
    data_dir = write_tables(
        tmp_path / "data", traffic_counts=counts, weather_log=log(report())
    )
    for _ in range(2):
        assert (
            jobs.append_facts_no_limit(spark, data_dir, str(tmp_path / "out")).count()
            == 14
        )
    assert (
        Database(spark, str(tmp_path / "out")).read(quarantine.REJECTED_COUNTS).count()
        == 1
    )


def test_strict_reload_of_invalid_input_leaves_warehouse_readable(spark, tmp_path):
    valid_dir = write_tables(
        tmp_path / "good", traffic_counts=[count()], weather_log=log(report())
    )
    invalid_dir = write_tables(
        tmp_path / "dirty",
        traffic_counts=[count(hour=99)],
        weather_log=log(report(weather="Fog")),
    )
    warehouse_dir = str(tmp_path / "warehouse")
    jobs.load_warehouse(spark, valid_dir, warehouse_dir)
    with pytest.raises(quarantine.BadInputError):
        jobs.load_warehouse(
            spark,
            invalid_dir,
            warehouse_dir,
            settings=warehouse.LoadSettings(strict=True),
        )
    with pytest.raises(quarantine.BadInputError):
        jobs.load_facts(spark, invalid_dir, warehouse_dir, strict=True)
    star = Star.stored(Database(spark, warehouse_dir))
    assert star.facts.count() == 7
    assert set(row_multiset(star.weathers.select("weather"))) == {
        ("Light rain",),
        ("Not defined",),
    }


def test_reports_reject_incomplete_load(database):
    warehouse.create_warehouse(database)
    with pytest.raises(RuntimeError, match="has not finished"):
        Star.stored(database)


@pytest.mark.parametrize(
    "job",
    [
        jobs.load_warehouse,
        jobs.load_facts,
        jobs.append_facts_no_limit,
        traffic_by_class,
    ],
)
def test_load_scans_weather_log_once(spark, tmp_path, monkeypatch, job):
    lines_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    def instrument_reader(read_fn):
        return lambda *args: (lines_df := read_fn(*args)).mapInArrow(
            count_rows, lines_df.schema
        )

    uses_staging = job in (jobs.load_warehouse, jobs.load_facts)
    target, reader_name = (
        (RawFolder, "read_log") if uses_staging else (tables, "read_weather_log")
    )
    monkeypatch.setattr(
        target, reader_name, instrument_reader(getattr(target, reader_name))
    )
    data_dir = write_tables(
        tmp_path, traffic_counts=[count()], weather_log=log(report(), TRUNCATED_LINE)
    )
    job(spark, data_dir).collect()
    assert lines_read.value == 2


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.export_wide_facts, "wide_facts"),
        (jobs.export_sorted_weather_log, "sorted_observations"),
    ],
)
def test_export_overwrites_previous_export_but_not_unrelated_files(
    spark, tmp_path, job, name
):
    lookup_tables = {"area_authorities": [authority()], "area_regions": [region_row()]}
    for condition in ("first", "second"):
        lines = log(report(weather=condition))
        data_dir = write_tables(
            tmp_path / condition,
            traffic_counts=[count()],
            weather_log=lines,
            **lookup_tables,
        )
        expected = ["second"] * job(spark, data_dir, str(tmp_path / "out")).count()
    export_path = f"{tmp_path}/out/{name}"
    assert pq.read_table(export_path)["weather"].to_pylist() == expected
    assert [
        row.weather for row in spark.read.parquet(export_path).collect()
    ] == expected

    (tmp_path / name).mkdir()
    (tmp_path / name / "theirs.txt").touch()
    with pytest.raises(FileExistsError, match="not an export"):
        job(spark, data_dir, str(tmp_path))
    assert [file.name for file in (tmp_path / name).iterdir()] == ["theirs.txt"]
