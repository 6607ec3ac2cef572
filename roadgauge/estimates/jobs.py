"""Entry points for the estimation jobs. Each reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgauge.estimates import samples, sketches
from roadgauge.plans.counts import valid_counts
from roadgauge.sources.catalog import Database
from roadgauge.sources.tables import read_counts


def approx_distinct_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a site sketch per authority and year, then estimate distinct site counts."""
    sketches_df = sketches.site_sketches(valid_counts(read_counts(spark, data_dir)))
    return sketches.estimate_distinct_sites(
        Database(spark, output_dir).store("site_sketches", sketches_df)
    )


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly volume quantiles for each authority and vehicle class."""
    return sketches.estimate_flow_quantiles(valid_counts(read_counts(spark, data_dir)))


def approx_heavy_authority_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter (authority, year) pairs whose rows dominate unweighted reports."""
    return sketches.heavy_authority_years(valid_counts(read_counts(spark, data_dir)))


def sampled_traffic_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a stratified sample of the counts, then estimate yearly motor traffic from it."""
    sample_df = samples.sample_counts(valid_counts(read_counts(spark, data_dir)), seed)
    return samples.estimate_yearly_flows(
        Database(spark, output_dir).store("count_sample", sample_df)
    )
