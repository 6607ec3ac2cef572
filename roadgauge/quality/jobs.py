"""Entry points for the data quality audits. Each reads the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgauge.plans.counts import current_counts, valid_counts
from roadgauge.plans.dimensions import weather_dimension
from roadgauge.plans.observations import observations, materialize_observations
from roadgauge.plans.star import Star
from roadgauge.quality import conditions, counts, keys, matches
from roadgauge.sources.catalog import Database
from roadgauge.sources.tables import read_counts, read_inputs, read_weather_log


def validate_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw counts into valid and rejected rows, and report row counts by area."""
    return counts.validate_counts(
        Database(spark, output_dir), read_counts(spark, data_dir)
    )


def dedupe_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the real traffic that the fact load drops by deduplicating equal values."""
    return counts.merge_losses(valid_counts(read_counts(spark, data_dir)))


def motor_subtotal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counts whose motor subtotal does not equal the sum of the five motor classes."""
    return counts.wrong_subtotals(valid_counts(read_counts(spark, data_dir)))


def count_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, size and delay of revisions to the initial counts."""
    return counts.revisions(valid_counts(read_counts(spark, data_dir)))


def stuck_counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters that reported identical values for at least three consecutive hours."""
    return counts.stuck_runs(current_counts(read_counts(spark, data_dir)))


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values that are outliers relative to the median for their site and class."""
    return counts.outliers(current_counts(read_counts(spark, data_dir)))


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minutes for which an authority reported conflicting conditions."""
    return conditions.conflicts(observations(read_weather_log(spark, data_dir)))


def condition_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each condition to its canonical spelling so that reports can group the variants."""
    return conditions.spelling_map(observations(read_weather_log(spark, data_dir)))


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many counts would match an observation at tolerances other than 48 hours."""
    return matches.match_coverage(
        valid_counts(read_counts(spark, data_dir)),
        observations(read_weather_log(spark, data_dir)),
    )


def neighbour_order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours that a line-order load drops, duplicates or matches to different weather."""
    observations_df = materialize_observations(
        read_weather_log(spark, data_dir), "line_no"
    )
    return matches.line_order_differences(
        valid_counts(read_counts(spark, data_dir)), observations_df
    )


def line_order_defect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare adjacent log lines to diagnose why a line-order load mishandles observations."""
    observations_df = materialize_observations(
        read_weather_log(spark, data_dir), "line_no"
    )
    return matches.line_order_defects(observations_df)


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the facts that reports drop or duplicate due to missing or duplicate dimension keys."""
    return keys.star_integrity(Star.derived(read_inputs(spark, data_dir)))


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions in the weather, date and count row keys."""
    weather_dim_df = weather_dimension(read_weather_log(spark, data_dir))
    return keys.key_collisions(
        valid_counts(read_counts(spark, data_dir)), weather_dim_df
    )
