"""Data quality audits for the raw traffic counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.classes import unpivot_classes
from roadgauge.functions.clock import date_sql, hour_to_timestamp
from roadgauge.loads import quarantine
from roadgauge.operators import sizing
from roadgauge.operators.joins import dimension_join, salted_join
from roadgauge.operators.sequences import collapse_runs
from roadgauge.plans.counts import (
    AUTHORITY_HOUR_KEY,
    IS_DAYTIME,
    DEDUP_ORDER,
    SITE_HOUR_KEY,
    LATEST_RECORD,
    with_verdict,
)
from roadgauge.plans.value_sets import collect_bucketed_value_sets, collect_value_sets
from roadgauge.schemas import FLOW_CLASS, MOTOR_CLASSES, VEHICLE_CLASSES
from roadgauge.sources import scratch
from roadgauge.sources.catalog import Database


def validate_counts(staging: Database, raw_df: DataFrame) -> DataFrame:
    """Write valid rows, quarantine invalid rows, and return row counts by area and ``verdict``."""
    valid_df, rejected_df = staging.split(
        with_verdict(raw_df),
        "verdict = 'valid'",
        ("clean_counts", raw_df.columns),
        (quarantine.REJECTED_COUNTS, [*raw_df.columns, "verdict"]),
    )
    staged_df = valid_df.selectExpr("*", "'valid' AS verdict").union(rejected_df)
    return (
        sizing.repartition_for_grouping(staged_df, ["count_point_id", "count_date"])
        .groupBy(*staged_df.columns)
        .count()
        .groupBy("area", "verdict")
        .agg(expr("sum(count) AS row_count"), expr("count(*) AS distinct_rows"))
    )


def merge_losses(counts_df: DataFrame) -> DataFrame:
    """Measure the traffic ``lost`` by deduplicating equal values from different sites.

    Valid counts are aggregated by authority, year and class. ``raw_total`` sums all values,
    ``site_total`` sums the distinct values per site and hour, and ``merged_total`` sums the
    distinct values per hour.
    """

    def sum_by_year(df: DataFrame, name: str, template: str) -> DataFrame:
        totals_df = df.groupBy("authority", expr(f"year({date_sql()}) AS year")).agg(
            *(
                expr(f"sum({template.format(column)}) AS {column}")
                for column in VEHICLE_CLASSES
            )
        )
        return unpivot_classes(totals_df, ["authority", "year"], **{name: "{0}"})

    array_sum_template = "aggregate({0}, 0L, (total, value) -> total + value)"
    # Partition by site and day: adjacent rows from one day compress better than scattered hours.
    site_day_key = ["count_point_id", "count_day"]
    site_sets_df = collect_value_sets(
        counts_df, [*AUTHORITY_HOUR_KEY, *site_day_key], site_day_key
    )
    measures = {
        "raw_total": (counts_df, "{0}"),
        "site_total": (site_sets_df, array_sum_template),
        "merged_total": (collect_bucketed_value_sets(counts_df), array_sum_template),
    }
    yearly_dfs = [
        sum_by_year(df, name, template) for name, (df, template) in measures.items()
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            yearly_dfs,
        )
        .groupBy("authority", "year", "vehicle_type_id")
        .agg(*(expr(f"sum({name}) AS {name}") for name in measures))
        .selectExpr("*", "site_total - merged_total AS lost")
    )


def wrong_subtotals(counts_df: DataFrame) -> DataFrame:
    """Return the valid counts whose flow does not equal the sum of the motor classes.

    ``corrected`` indicates whether a consistent count for the same site and hour arrived later.
    """
    summed_df = counts_df.selectExpr(
        "*", f"0L + {' + '.join(MOTOR_CLASSES)} AS class_sum"
    )
    mismatched_df = summed_df.filter("flow <> class_sum").select(
        *SITE_HOUR_KEY, "authority", "received_at", "flow", "class_sum"
    )
    mismatched_df = scratch.materialize(mismatched_df)
    affected_keys_df = mismatched_df.select(*SITE_HOUR_KEY).distinct()
    consistent_df = dimension_join(
        summed_df.filter("flow = class_sum"), affected_keys_df, SITE_HOUR_KEY
    )
    latest_consistent_df = consistent_df.groupBy(*SITE_HOUR_KEY).agg(
        expr("max(received_at) AS consistent_at")
    )
    return salted_join(
        mismatched_df, latest_consistent_df, SITE_HOUR_KEY, "left"
    ).select(
        "count_point_id",
        "authority",
        hour_to_timestamp().alias("count_time"),
        "received_at",
        "flow",
        "class_sum",
        expr("flow - class_sum AS difference"),
        expr("(consistent_at > received_at) IS TRUE AS corrected"),
    )


def revisions(counts_df: DataFrame) -> DataFrame:
    """Summarize the frequency and size of revisions to initial counts by authority and year.

    This shows how provisional a recent report is and how long its values take to stabilize.
    """
    value_columns = ", ".join(DEDUP_ORDER[1:])
    first_arrival_expr = (
        f"struct(TIMESTAMP_NTZ '1970-01-01' - received_at, {value_columns})"
    )
    history_df = (
        counts_df.filter("count_point_id IS NOT NULL")
        .groupBy(*SITE_HOUR_KEY)
        .agg(
            expr(f"max({first_arrival_expr}) AS initial"),
            expr("min(received_at) AS first_received_at"),
            expr(f"{LATEST_RECORD} AS final"),
        )
    )
    is_revised = " OR ".join(
        f"initial.{name} <> final.{name}" for name in DEDUP_ORDER[1:]
    )
    delay_days = "datediff(date(final.received_at), date(first_received_at))"
    return history_df.groupBy(
        "final.authority", expr(f"year({date_sql()}) AS year")
    ).agg(
        expr("count(*) AS site_hours"),
        expr("count_if(final.received_at > first_received_at) AS resent"),
        expr(f"count_if({is_revised}) AS revised"),
        expr(f"sum(bigint(final.{FLOW_CLASS}) - initial.{FLOW_CLASS}) AS flow_change"),
        expr(f"max(if({is_revised}, {delay_days}, NULL)) AS max_days_to_revision"),
    )


def stuck_runs(current_df: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find consecutive hours in which a site reported the same seven values and a positive flow."""
    positive_flow_df = current_df.filter("flow > 0")
    runs_df = collapse_runs(
        positive_flow_df,
        ["count_point_id"],
        "epoch_hour",
        VEHICLE_CLASSES,
        1,
        min_hours,
    )
    return runs_df.select(
        "count_point_id",
        hour_to_timestamp("run_start").alias("first_time"),
        hour_to_timestamp("run_end").alias("last_time"),
        expr("run_length AS hours"),
        expr(f"{FLOW_CLASS} AS flow"),
    )


def outliers(
    current_df: DataFrame, min_values: int = 24, max_deviations: int = 8
) -> DataFrame:
    """Find daytime outliers per site and class using the median absolute deviation (MAD).

    Exact medians need all of a site's values in one partition. This is safe for current counts,
    which have at most twelve daytime rows per site and day. All seven classes share one shuffle.
    """
    site_window = "OVER (PARTITION BY count_point_id)"
    median_exprs = [
        f"median({name}) {site_window} AS {name}_median" for name in VEHICLE_CLASSES
    ]
    mad_exprs = [
        f"median(abs({name} - {name}_median)) {site_window} AS {name}_mad"
        for name in VEHICLE_CLASSES
    ]
    stats_df = (
        current_df.filter(IS_DAYTIME)
        .selectExpr(
            *SITE_HOUR_KEY,
            *VEHICLE_CLASSES,
            *median_exprs,
            f"count(*) {site_window} AS size",
        )
        .filter(f"size >= {min_values}")
        .selectExpr("*", *mad_exprs)
    )
    unpivoted_df = unpivot_classes(
        stats_df, SITE_HOUR_KEY, count="{0}", median="{0}_median", mad="{0}_mad"
    )
    return unpivoted_df.filter(
        f"abs(count - median) > {max_deviations} * greatest(mad, 1D)"
    ).select(
        "count_point_id",
        hour_to_timestamp().alias("count_time"),
        "vehicle_type_id",
        "count",
        "median",
        "mad",
    )
