"""Load a road-traffic and weather warehouse, report from it, or run any other job."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from roadgauge.loads import count_files, warehouse
from roadgauge.plans.facts import FactOptions
from roadgauge.plans.star import Star
from roadgauge.reports import charts, shares, totals
from roadgauge.reports.jobs import CHART_REGIONS
from roadgauge.schemas import VEHICLE_CLASSES, WAREHOUSE_SCHEMAS
from roadgauge.session import build_session
from roadgauge.sources.catalog import FILE_FORMATS, Database
from roadgauge.sources.extracts import RawFolder

JOB_PACKAGES = (
    "loads",
    "reports",
    "quality",
    "incremental",
    "traffic",
    "weather",
    "streaming",
    "estimates",
    "models",
)
REPORTS_BY_NAME = {
    report.__name__: report
    for report in (
        totals.traffic_by_decade_hour,
        totals.traffic_by_class,
        shares.weather_share_by_class,
        totals.traffic_by_region_year_class,
    )
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"roadgauge.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = warehouse.LoadSettings(
        years=tuple(options.years),
        file_format=options.format,
        strict=options.strict,
        facts=FactOptions(
            limit_hours=options.limit_hours or None,
            line_order=options.line_order,
            merge_equal=not options.lossless,
            keep_unmatched=options.lossless,
        ),
    )
    raw_folder = RawFolder(spark, options.raw_dir, options.multiline)
    database = Database(spark, options.warehouse_dir, options.database)
    if options.only:
        return warehouse.reload_tables(raw_folder, database, options.only, settings)
    if not options.resume:
        return warehouse.load_warehouse(raw_folder, database, settings)
    warehouse.resume_load(
        raw_folder.read_inputs(options.line_order), database, settings
    )
    return warehouse.build_load_report(database)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines_df = RawFolder(spark, options.raw_dir).read_count_lines()
    database = Database(spark, options.warehouse_dir, options.database)
    return count_files.ingest_count_files(database, lines_df)


def _infer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return count_files.infer_schemas(
        RawFolder(spark, options.raw_dir).read_count_lines()
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    star = Star.stored(Database(spark, options.warehouse_dir, options.database))
    report_df = REPORTS_BY_NAME[options.name](star.only_classes(options.classes))
    if not options.pivot:
        return report_df
    pivots = {
        "traffic_by_decade_hour": charts.pivot_decade_hour,
        "weather_share_by_class": charts.pivot_weather_class,
        "traffic_by_region_year_class": partial(
            charts.pivot_year_region, regions=options.regions
        ),
    }
    if options.name not in pivots:
        raise SystemExit(f"{options.name} has no pivot")
    return pivots[options.name](report_df)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    star = Star.stored(Database(spark, options.warehouse_dir, options.database))
    for name, report in REPORTS_BY_NAME.items():
        charts.publish_view(report(star), name)
    return spark.sql(options.query)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = find_jobs()[options.job]
    job_kwargs = {name: ast.literal_eval(value) for name, value in options.set}
    if options.output_dir:
        job_kwargs["output_dir"] = options.output_dir
    if unknown := sorted(job_kwargs.keys() - inspect.signature(job).parameters):
        raise SystemExit(f"{options.job} takes no {', '.join(unknown)}")
    return job(spark, options.data_dir, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' can start")

    def add_command(
        name: str, action: Callable[..., DataFrame], help_text: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        if name not in ("run", "infer"):
            subparser.add_argument(
                "warehouse_dir", help="the folder of the warehouse's tables"
            )
            subparser.add_argument(
                "--database", default="traffic", help="its name in the catalog"
            )
        return subparser.add_argument

    defaults = warehouse.LoadSettings()
    add_arg = add_command(
        "load", _load, "build the star schema from a folder of raw files"
    )
    add_arg("raw_dir", help="the folder of the CSV extracts and the weather log")
    add_arg(
        "--years", type=int, nargs=2, default=defaults.years, metavar=("FIRST", "LAST")
    )
    add_arg("--format", choices=FILE_FORMATS, default=defaults.file_format)
    add_arg(
        "--limit-hours",
        type=int,
        default=defaults.facts.limit_hours,
        help="0 for no limit",
    )
    add_arg(
        "--line-order",
        action="store_true",
        help="take neighbours from the log's line order",
    )
    add_arg(
        "--lossless",
        action="store_true",
        help="merge no values and keep unmatched counts",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="stop on a bad row instead of quarantining it",
    )
    add_arg(
        "--multiline",
        action="store_true",
        help="allow line breaks in quoted CSV values",
    )
    add_arg(
        "--resume",
        action="store_true",
        help="keep the tables that an earlier attempt finished",
    )
    add_arg(
        "--only",
        nargs="+",
        choices=WAREHOUSE_SCHEMAS,
        help="replace these tables and no other",
    )

    add_arg = add_command(
        "ingest", _ingest, "read CSV count files with any headers into one typed table"
    )
    add_arg("raw_dir", help="the folder of the CSV files")

    add_arg = add_command("infer", _infer, "infer the column types of CSV count files")
    add_arg(
        "raw_dir", help="the folder of the CSV files, which are numbered in name order"
    )

    add_arg = add_command(
        "report", _report, "run a standard report on a loaded warehouse"
    )
    add_arg("name", choices=REPORTS_BY_NAME)
    add_arg(
        "--classes",
        nargs="+",
        choices=VEHICLE_CLASSES,
        default=VEHICLE_CLASSES,
        metavar="CLASS",
    )
    add_arg("--pivot", action="store_true", help="shape the report for its chart")
    add_arg(
        "--regions",
        nargs="+",
        default=CHART_REGIONS,
        help="the regional chart's own columns",
    )

    add_arg = add_command(
        "sql", _sql, "query a loaded warehouse, with the standard reports as views"
    )
    add_arg("query")

    add_arg = add_command("run", _run, "run a job on a folder of input tables")
    add_arg("job", choices=find_jobs(), metavar="job")
    add_arg("data_dir", help="the folder of the input tables")
    add_arg(
        "--output-dir",
        help="where the job keeps its tables; without it they are temporary",
    )
    add_arg(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="give one of the job's parameters as a Python literal",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    result_df = options.action(build_session(f"roadgauge {options.command}"), options)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)
