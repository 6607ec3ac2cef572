"""Audits of how traffic counts are matched to weather observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import MINUTES_PER_HOUR, with_calendar_columns
from roadgauge.operators.joins import shuffle_join
from roadgauge.plans import matching
from roadgauge.plans.counts import AUTHORITY_HOUR_KEY, counted_hours
from roadgauge.plans.observations import build_timeline


def match_coverage(
    counts_df: DataFrame,
    observations_df: DataFrame,
    tolerances: Sequence[int] = (1, 6, 24, 48, 120),
) -> DataFrame:
    """Count valid rows with weather within each tolerance (in hours), by authority and year."""
    nearest_df = matching.with_nearest_weather(
        counted_hours(counts_df), build_timeline(observations_df)
    )
    gap_minutes = f"abs(epoch_hour * {MINUTES_PER_HOUR}L - epoch_minute)"
    coverage_exprs = [
        f"sum(if({gap_minutes} < {hours * MINUTES_PER_HOUR}, counts, 0)) AS under_{hours}h"
        for hours in tolerances
    ]
    agg_exprs = [
        "sum(counts) AS counts",
        *coverage_exprs,
        f"max({gap_minutes}) AS max_minutes",
    ]
    return (
        with_calendar_columns(nearest_df)
        .groupBy("authority", "year")
        .agg(*map(expr, agg_exprs))
    )


def line_order_differences(
    counts_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Compare line-order and time-order weather matches for counted hours, by authority."""
    line_matches_df = (
        matching.explode_spans_to_hours(matching.line_order_spans(observations_df))
        .groupBy(*AUTHORITY_HOUR_KEY)
        .agg(expr("count(*) AS spans"), expr("min(weather) AS line_weather"))
    )
    joined_df = shuffle_join(
        counted_hours(counts_df), line_matches_df, AUTHORITY_HOUR_KEY, "left"
    )
    outcomes = {
        "hours": "true",
        "agreed": "spans = 1 AND line_weather = weather",
        "changed": "spans = 1 AND line_weather <> weather",
        "multiplied": "spans > 1",
        "lost": "spans IS NULL AND weather IS NOT NULL",
        "unmatched": "spans IS NULL AND weather IS NULL",
    }
    return (
        matching.with_matched_weather(
            joined_df, build_timeline(observations_df), "left"
        )
        .groupBy("authority")
        .agg(
            *(
                expr(f"count_if({predicate}) AS {name}")
                for name, predicate in outcomes.items()
            )
        )
    )


def line_order_defects(observations_df: DataFrame) -> DataFrame:
    """Count the observations that a line-order load mishandles, by authority and cause."""
    cause_expr = """CASE
        WHEN (previous_authority = authority AND next_authority = authority) IS NOT TRUE
            THEN 'at_upload_edge'
        WHEN epoch_minute IN (previous_epoch_minute, next_epoch_minute) THEN 'repeated_time'
        WHEN previous_epoch_minute >= next_epoch_minute THEN 'inverted'
        WHEN epoch_minute < previous_epoch_minute OR epoch_minute > next_epoch_minute
            THEN 'displaced'
        ELSE 'in_order'
    END AS cause"""
    causes = ("in_order", "at_upload_edge", "repeated_time", "inverted", "displaced")
    return (
        matching.with_adjacent_lines(observations_df)
        .selectExpr("authority", cause_expr)
        .groupBy("authority")
        .agg(
            expr("count(*) AS observations"),
            *(expr(f"count_if(cause = '{name}') AS {name}") for name in causes),
        )
    )
