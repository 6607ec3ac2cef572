"""Entry points for the load jobs.

Each job reads the input tables in ``data_dir`` and writes its tables under ``output_dir``, or to
scratch space if none is given. Loads that normally start from raw files first write the input
tables out in that format, so they follow the same code path as a real delivery.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadgauge.loads import (
    count_files,
    dimensions,
    exports,
    facts,
    quarantine,
    staging,
    warehouse,
)
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.facts import LOSSLESS, FactOptions
from roadgauge.plans.observations import observations, screen_lines
from roadgauge.session import run_concurrently
from roadgauge.sources import extracts, scratch, tables
from roadgauge.sources.catalog import Database


@contextmanager
def _temporary_raw_folder(spark: SparkSession) -> Iterator[extracts.RawFolder]:
    with scratch.temporary_folder(spark, "raw") as path:
        yield extracts.RawFolder(spark, path, multiline=True)


def _round_trip_csv(
    raw: extracts.RawFolder, extract: extracts.Extract, rows: DataFrame
) -> DataFrame:
    raw.write(extract, rows)
    return raw.read(extract)


def _load_with_weathers(
    output_dir: str | None,
    raw_counts: DataFrame,
    log: DataFrame,
    options: FactOptions,
    strict: bool = False,
) -> DataFrame:
    """Load weathers and facts from one parse. If ``strict``, raise on bad rows before any write."""
    database = Database(log.sparkSession, output_dir)
    with scratch.short_lived_steps(database.spark):
        counts, lines = facts.validate_inputs(raw_counts, log, strict)
        dimensions.load_weathers(database, lines)
        return facts.load_facts(database, counts, lines, options)


def load_authorities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the geography dimension from each area's CSV lists of authorities and regions."""
    authorities, regions = tables.read_area_lists(spark, data_dir)
    with _temporary_raw_folder(spark) as raw:
        area_lists = run_concurrently(
            spark,
            partial(_round_trip_csv, raw, extracts.AUTHORITIES, authorities),
            partial(_round_trip_csv, raw, extracts.REGIONS, regions),
        )
        return dimensions.load_authorities(Database(spark, output_dir), *area_lists)


def load_weathers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the weather dimension from the text log, with one keyed row per distinct condition."""
    with _temporary_raw_folder(spark) as raw:
        raw.write_log(tables.read_weather_log(spark, data_dir))
        return dimensions.load_weathers(
            Database(spark, output_dir), raw.read_log(), strict
        )


def load_covering_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the date dimension, extended to every year with counts so that reports drop no facts."""
    counts = valid_counts(tables.read_counts(spark, data_dir))
    return dimensions.load_dates(Database(spark, output_dir), covering=counts)


def load_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load facts from CSV counts and the text log, matching each to the weather nearest in time."""
    inputs = tables.read_inputs(spark, data_dir)
    with _temporary_raw_folder(spark) as raw:
        raw_counts, _ = run_concurrently(
            spark,
            partial(_round_trip_csv, raw, extracts.COUNTS, inputs.counts),
            partial(raw.write_log, inputs.weather_log),
        )
        return _load_with_weathers(
            output_dir, raw_counts, raw.read_log(), FactOptions(), strict
        )


def load_facts_file_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load facts, deriving observation intervals from log line order instead of time order."""
    log = tables.read_weather_log(spark, data_dir)
    with _temporary_raw_folder(spark) as raw:
        raw_counts = _round_trip_csv(
            raw, extracts.COUNTS, tables.read_counts(spark, data_dir)
        )
        return _load_with_weathers(
            output_dir, raw_counts, log, FactOptions(line_order=True), strict
        )


def load_facts_lossless(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load seven facts per valid count, without deduplicating or dropping unmatched counts."""
    inputs = tables.read_inputs(spark, data_dir)
    return _load_with_weathers(output_dir, inputs.counts, inputs.weather_log, LOSSLESS)


def append_facts_no_limit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_run_from: int = 2010,
) -> DataFrame:
    """Truncate the facts, then append two batches by year, matching weather with no time limit."""
    database = Database(spark, output_dir)
    raw_counts = tables.read_counts(spark, data_dir)
    before_cutoff = f"count_date < '{second_run_from:04d}'"
    with scratch.short_lived_steps(spark):
        lines = screen_lines(tables.read_weather_log(spark, data_dir))
        for table in ("facts", quarantine.REJECTED_COUNTS):
            database.truncate(table)
        dimensions.load_weathers(database, lines)
        for predicate in (before_cutoff, f"NOT {before_cutoff} OR count_date IS NULL"):
            facts.append_facts(
                database,
                raw_counts.filter(predicate),
                lines,
                FactOptions(limit_hours=None),
            )
    return database.read("facts")


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    settings: warehouse.LoadSettings = warehouse.LoadSettings(),
) -> DataFrame:
    """Build the full star schema from a raw folder and return each table's control totals."""
    inputs = tables.read_inputs(spark, data_dir)
    with _temporary_raw_folder(spark) as raw:
        raw.write_inputs(inputs, settings.facts.line_order)
        return warehouse.load_warehouse(
            raw, Database(spark, output_dir, database), settings
        )


def ingest_count_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV count files with differing headers into one typed table, by column name."""
    lines = tables.read_table(spark, data_dir, "count_file_lines")
    return count_files.ingest_count_files(Database(spark, output_dir), lines)


def infer_count_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV count file's column types to detect schema drift that would break a load."""
    return count_files.infer_schemas(
        tables.read_table(spark, data_dir, "count_file_lines")
    )


def parse_weather_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the log into a table of observations, recording a reason for each rejected line."""
    log = tables.read_weather_log(spark, data_dir)
    return staging.stage_observations(Database(spark, output_dir), log, strict)


def stage_count_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage counts with a timestamp, epoch time and date key, defaulting missing dates to 1970."""
    raw_counts = tables.read_counts(spark, data_dir)
    return staging.stage_count_events(Database(spark, output_dir), raw_counts)


def count_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric hour key and hashed row key for each site and hour with a valid count."""
    return staging.build_count_row_keys(
        valid_counts(tables.read_counts(spark, data_dir))
    )


def export_sorted_weather_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all observations sorted by authority and time, with consecutive row numbers."""
    parsed = observations(tables.read_weather_log(spark, data_dir))
    return exports.export_sorted_observations(
        parsed, scratch.resolve_output_folder(spark, output_dir)
    )


def export_wide_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the star schema and export it as a denormalized Parquet dataset partitioned by year."""
    database = Database(spark, output_dir)
    star = warehouse.store_star(tables.read_inputs(spark, data_dir), database)
    return exports.export_wide_facts(star, database.folder)
