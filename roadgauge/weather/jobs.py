"""Entry points for the weather statistics jobs. Each reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgauge.plans.counts import current_counts, valid_counts
from roadgauge.plans.dimensions import authority_dimension, region_members
from roadgauge.plans.observations import (
    observations,
    materialize_observations,
    build_timeline,
)
from roadgauge.sources.catalog import Database
from roadgauge.sources.tables import read_area_lists, read_counts, read_weather_log
from roadgauge.weather import effects, lookups, timelines, transitions


def _read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_timeline(observations(read_weather_log(spark, data_dir)))


def weather_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interval in which each observation is the nearest one for its authority."""
    return timelines.validity_intervals(_read_timeline(spark, data_dir))


def hourly_weather_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample the irregular weather log to one row per authority and hour, and store it."""
    grid = timelines.hourly_grid(_read_timeline(spark, data_dir))
    return Database(spark, output_dir).store("hourly_weather", grid)


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each authority's observations into runs of unchanged weather."""
    return timelines.spells(_read_timeline(spark, data_dir))


def weather_exposure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly duration of each condition, as a baseline for traffic shares."""
    return timelines.monthly_exposure(_read_timeline(spark, data_dir))


def weather_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one condition follows another in each authority."""
    return transitions.transitions(_read_timeline(spark, data_dir))


def weather_outlook(spark: SparkSession, data_dir: str, steps: int = 6) -> DataFrame:
    """Forecast each authority's weather up to ``steps`` observations after its latest one."""
    return transitions.outlook(_read_timeline(spark, data_dir), steps)


def nearest_weather_join(
    spark: SparkSession, data_dir: str, limit_hours: int = 120
) -> DataFrame:
    """Left join each count to the nearest observation within ``limit_hours``."""
    counts = valid_counts(read_counts(spark, data_dir))
    return lookups.nearest_weather(counts, _read_timeline(spark, data_dir), limit_hours)


def regional_weather_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute weather from the same region for the counted hours that the fact load drops."""
    counts = valid_counts(read_counts(spark, data_dir))
    authority_regions = region_members(
        authority_dimension(*read_area_lists(spark, data_dir))
    )
    return lookups.regional_fallback(
        counts, _read_timeline(spark, data_dir), authority_regions
    )


def weather_effect_on_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far traffic in each condition deviates from the baseline for the same sites."""
    counts = current_counts(read_counts(spark, data_dir))
    weather_observations = materialize_observations(read_weather_log(spark, data_dir))
    return effects.observed_against_expected(counts, weather_observations)


def traffic_around_rain_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cycling and motor traffic in the hours before and after rain onset."""
    counts = current_counts(read_counts(spark, data_dir))
    return effects.around_rain_onset(counts, _read_timeline(spark, data_dir))
