"""Entry points that compute traffic statistics from the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgauge.functions.clock import with_calendar_columns
from roadgauge.operators import sizing
from roadgauge.plans.counts import (
    SITE_HOUR_KEY,
    current_counts,
    get_current_flows,
    valid_counts,
)
from roadgauge.plans.dimensions import authority_dimension, region_members
from roadgauge.sources import scratch
from roadgauge.sources.tables import read_area_lists, read_counts
from roadgauge.traffic import authorities, days, sites


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate flows for the missing hours within each site's counting day."""
    return days.missing_hours(get_current_flows(read_counts(spark, data_dir)))


def site_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counting day's total, peak hour and busiest three-hour span."""
    return days.daily_peaks(get_current_flows(read_counts(spark, data_dir)))


def expand_to_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 24-hour flows from 12-hour counts, using expansion factors from full-day counts."""
    return days.daily_flows(get_current_flows(read_counts(spark, data_dir)))


def annual_average_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's annual average daily flow for every year in which it was counted."""
    projected = get_current_flows(read_counts(spark, data_dir)).select(
        *SITE_HOUR_KEY, "flow"
    )
    flows = with_calendar_columns(scratch.materialize(projected))
    row_count = flows.count()
    daily_flows = days.daily_flows(sizing.deal(flows, ["count_point_id"], row_count))
    return days.annual_average_flows(
        daily_flows, sites.seasonal_factors(flows, row_count)
    )


def design_hour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's design-hour flow, the near-peak flow its road should be sized for."""
    return sites.design_hours(get_current_flows(read_counts(spark, data_dir)))


def top_sites_per_region(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Rank the ``size`` busiest sites per region and year."""
    authority_regions = region_members(
        authority_dimension(*read_area_lists(spark, data_dir))
    )
    return sites.busiest_sites(
        get_current_flows(read_counts(spark, data_dir)), authority_regions, size
    )


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month and weekday factors that make counts from different days comparable."""
    raw_counts = read_counts(spark, data_dir)
    return sites.seasonal_factors(get_current_flows(raw_counts), raw_counts.count())


def site_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the year of the clearest traffic level shift at each site with enough history."""
    return sites.level_shifts(get_current_flows(read_counts(spark, data_dir)))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each authority's year-on-year growth over sites and hours counted in both years."""
    return authorities.like_for_like_growth(
        get_current_flows(read_counts(spark, data_dir))
    )


def vehicle_mix_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authorities by each vehicle class's share of their traffic."""
    return authorities.vehicle_mix(current_counts(read_counts(spark, data_dir)))


def rolling_authority_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each authority's mean hourly flow over a rolling one-year window."""
    return authorities.rolling_flow(get_current_flows(read_counts(spark, data_dir)))


def linked_authority_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authorities that share sites into areas that are stable across boundary changes."""
    return authorities.linked_groups(valid_counts(read_counts(spark, data_dir)))
