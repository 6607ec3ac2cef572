"""End-to-end CLI tests, from raw input files to reports."""

import pyarrow.parquet as pq
import pytest

from roadgauge import cli
from roadgauge.sources.extracts import AUTHORITIES, COUNTS
from tests.builders import report

# Synthetic input files for two areas; the second has its column order reversed.
FILES = {
    "mainDataNorth.csv": [
        ",".join(COUNTS.columns),
        "1,A,2006-10-31 00:00:00,8,1,0,10,0,0,0,10",
        "1,A,2006-10-31 00:00:00,20,2,0,20,0,0,0,20",
        "1,A,n/a,8,1,0,10,0,0,0,10",
    ],
    "mainDataSouth.csv": [
        ",".join(COUNTS.columns[::-1]),
        "40,0,0,0,40,0,4,9,2006-10-31,B,2",
    ],
    "authoritiesNorth.csv": [",".join(AUTHORITIES.columns), "A,a,N"],
    "authoritiesSouth.csv": [",".join(AUTHORITIES.columns[::-1]), "S,b,B"],
    "regionsNorth.csv": ["region_ons_code,region_name", "N,Moor"],
    "regionsSouth.csv": ["region_ons_code,region_name", "S,Fen"],
    "weather.txt": [
        *(report("A", time=f"{hour}:00") for hour in (6, 8, 10)),
        report("B"),
    ],
}


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args) -> list[tuple]:
        result_path = tmp_path_factory.mktemp("cli") / "result"
        cli.main([*map(str, args), "--save", str(result_path)])
        return sorted(
            (tuple(row.values()) for row in pq.read_table(result_path).to_pylist()),
            key=str,
        )

    return run_command


def test_load_report_and_reload_with_other_options(run, tmp_path):
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "warehouse"
    raw_dir.mkdir()
    for name, lines in FILES.items():
        (raw_dir / name).write_text("\n".join(lines))

    totals = {row[0]: row[1] for row in run("load", warehouse_dir, raw_dir)}
    assert totals == dict(
        authorities=2, dates=6940, facts=21, vehicle_types=7, weathers=2
    )
    assert list(warehouse_dir.glob("facts/*/*.orc"))
    assert run(
        "report",
        warehouse_dir,
        "traffic_by_region_year_class",
        "--classes",
        "pedal_cycles",
    ) == [
        ("Fen", 2006, "pedal_cycles", 4),
        ("Moor", 2006, "pedal_cycles", 3),
    ]
    pivoted = run(
        "report",
        warehouse_dir,
        "traffic_by_region_year_class",
        "--pivot",
        "--regions",
        "Fen",
    )
    assert pivoted == [(2006, 84, 63)]
    assert {row[1] for row in run("load", warehouse_dir, raw_dir, "--resume")} == {1}

    run(
        "load",
        warehouse_dir,
        raw_dir,
        "--line-order",
        "--format",
        "parquet",
        "--years",
        2006,
        2006,
    )
    assert list(warehouse_dir.glob("facts/*/*.parquet"))
    assert run("sql", warehouse_dir, "SELECT * FROM traffic_by_decade_hour") == [
        (2000, 8, 21)
    ]
    assert run("sql", warehouse_dir, "SELECT count(*) AS days FROM traffic.dates") == [
        (365,)
    ]


def test_runs_job_by_name(run, data_dir, tmp_path):
    assert run("run", "load_authorities", data_dir, "--output-dir", tmp_path)
    assert (tmp_path / "authorities").is_dir()
    assert len(run("run", "preview_largest_facts", data_dir, "--set", "size", 3)) == 3
    with pytest.raises(SystemExit, match="takes no output_dir"):
        run("run", "weather_spells", data_dir, "--output-dir", tmp_path)


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.find_jobs())
    assert all(line.endswith(".") for line in lines)


def write_raw_files(raw_dir):
    raw_dir.mkdir()
    for name, lines in FILES.items():
        (raw_dir / name).write_text("\n".join(lines))
    return raw_dir


def test_reloading_dimensions_does_not_rewrite_fact_files(run, tmp_path):
    raw_dir = write_raw_files(tmp_path / "raw")
    warehouse_dir = tmp_path / "warehouse"
    run("load", warehouse_dir, raw_dir)
    fact_mtimes = {
        file: file.stat().st_mtime_ns for file in (warehouse_dir / "facts").rglob("*")
    }
    (raw_dir / "regionsSouth.csv").write_text("region_ons_code,region_name\nS,Marsh")
    totals = run(
        "load",
        warehouse_dir,
        raw_dir,
        "--only",
        "authorities",
        "dates",
        "--years",
        2006,
        2006,
    )
    assert {row[0]: row[1] for row in totals}["dates"] == 365
    regions = {
        row[0] for row in run("report", warehouse_dir, "traffic_by_region_year_class")
    }
    assert regions == {"Moor", "Marsh"}
    assert {
        file: file.stat().st_mtime_ns for file in (warehouse_dir / "facts").rglob("*")
    } == fact_mtimes


def test_ingest_and_infer_accept_csv_directory(run, tmp_path):
    raw_dir = write_raw_files(tmp_path / "raw")
    (raw_dir / "west end.csv").write_text("hour,lgvs\n7,1.5\n")
    ingested = [row[:3] for row in run("ingest", tmp_path / "warehouse", raw_dir)]
    assert ingested == [
        *((1, n, "North") for n in (1, 2, 3)),
        (2, 1, "South"),
        (3, 1, "west end"),
    ]
    inferred = [row for row in run("infer", raw_dir) if row[0] == 3]
    assert ["int" in inferred[0], "double" in inferred[1]] == [True, True]
