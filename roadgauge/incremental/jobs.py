"""Entry points for the incremental loads.

Each job replays the archived input tables in ``data_dir`` as their original deliveries. When rerun
on the same ``output_dir``, a job resumes after its last committed batch. A batch rewrites only the
affected days. ``period`` sets the partition granularity and defaults to a year because the archived
deliveries span multiple years.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadgauge.incremental.current_counts import CurrentCountStore
from roadgauge.incremental.facts import FactStore, prepare_weather
from roadgauge.incremental.region_report import RegionReport
from roadgauge.incremental.site_history import site_versions
from roadgauge.plans.counts import current_counts, valid_counts
from roadgauge.plans.observations import materialize_observations
from roadgauge.plans.star import Star
from roadgauge.sources.catalog import Database
from roadgauge.sources.deliveries import filter_received_between, split_deliveries
from roadgauge.sources.scratch import resolve_output_folder
from roadgauge.sources.tables import read_counts, read_inputs, read_weather_log


def incremental_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Append each delivery's new facts and return the fact table with its ``batch`` column."""
    store = FactStore(spark, resolve_output_folder(spark, output_dir), period)
    weather = prepare_weather(
        materialize_observations(read_weather_log(spark, data_dir))
    )
    for batch_id, delivery in split_deliveries(read_counts(spark, data_dir)).items():
        store.add_delivery(batch_id, delivery, weather)
    return store.read()


def restate_facts_late_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_after_days: int = 7,
    period: str = "year",
) -> DataFrame:
    """Load facts using on-time weather, restate them for late arrivals, and return the changes."""
    store = FactStore(spark, resolve_output_folder(spark, output_dir), period)
    counts = read_counts(spark, data_dir)
    is_late_sql = (
        f"received_at > observed_at + INTERVAL {late_after_days} DAYS AS is_late"
    )
    observations = materialize_observations(
        read_weather_log(spark, data_dir), is_late_sql
    )
    on_time = observations.filter("NOT is_late")
    store.add_delivery(1, counts, prepare_weather(on_time))
    return store.restate(
        2, valid_counts(counts), on_time, observations.filter("is_late")
    )


def upsert_current_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Upsert each delivery into the table of the latest counts per site and hour."""
    store = CurrentCountStore(spark, resolve_output_folder(spark, output_dir), period)
    for batch_id, delivery in split_deliveries(read_counts(spark, data_dir)).items():
        store.add_delivery(batch_id, delivery)
    return store.table.read()


def reload_fact_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2011,
    loaded_until: date = date(2011, 7, 1),
    period: str = "year",
) -> DataFrame:
    """Load the facts received up to a cutoff date, backfill one year, and return yearly totals."""
    store = FactStore(spark, resolve_output_folder(spark, output_dir), period)
    counts = read_counts(spark, data_dir)
    weather = prepare_weather(
        materialize_observations(read_weather_log(spark, data_dir))
    )
    store.add_delivery(1, filter_received_between(counts, None, loaded_until), weather)
    store.reload_year(store.table.next_batch(), year, counts, weather)
    return store.yearly_totals()


def refresh_region_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reported_until: date = date(2016, 1, 1),
    period: str = "year",
) -> DataFrame:
    """Build the regional report as of a date, merge later counts, and return the changed rows."""
    report = RegionReport(spark, resolve_output_folder(spark, output_dir), period)
    inputs = read_inputs(spark, data_dir)
    weather = prepare_weather(materialize_observations(inputs.weather_log))
    dimensions = Star.derived(inputs, facts=report.facts.read())
    deliveries = split_deliveries(inputs.counts, [reported_until])
    report.refresh(1, deliveries[1], weather, dimensions)
    return report.refresh(2, deliveries[2], weather, dimensions)


def site_authority_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 dimension that tracks each site's authority over time."""
    versions = site_versions(current_counts(read_counts(spark, data_dir)))
    return Database(spark, output_dir).store("site_history", versions)
