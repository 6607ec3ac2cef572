"""Stratified sampling of traffic counts and estimation of totals from the sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.operators.sampling import stratified_sample
from roadgauge.schemas import FLOW_CLASS, VEHICLE_CLASSES

STRATUM_COLUMNS = ("authority", "year")


def sample_counts(
    counts_df: DataFrame, seed: int, downsample_factor: int = 10, min_size: int = 30
) -> DataFrame:
    """Draw a simple random sample of valid counts per authority and year, adding ``weight``."""
    projected_df = counts_df.select(
        *STRATUM_COLUMNS, "count_point_id", "count_time", *VEHICLE_CLASSES
    )
    size_sql = f"greatest((population + {downsample_factor - 1}) div {downsample_factor}, {min_size})"
    return stratified_sample(projected_df, STRATUM_COLUMNS, size_sql, seed)


def estimate_yearly_flows(sample_df: DataFrame) -> DataFrame:
    """Estimate yearly motor traffic by scaling each stratum's sample mean to its population."""
    strata_df = sample_df.groupBy(*STRATUM_COLUMNS, "population").agg(
        expr("count(*) AS sampled"), expr(f"sum({FLOW_CLASS}) * max(weight) AS flow")
    )
    return strata_df.groupBy("year").agg(
        expr("sum(population) AS population"),
        expr("sum(sampled) AS sampled"),
        # Sum as decimals so the result does not depend on row order.
        expr("double(sum(CAST(flow AS DECIMAL(38, 9)))) AS flow_estimate"),
    )
