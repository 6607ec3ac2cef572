"""Intervals, hourly grids and durations derived from each authority's weather timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import (
    hour_to_timestamp,
    minute_to_timestamp,
    second_to_timestamp,
)
from roadgauge.functions.keys import with_weather_key
from roadgauge.operators.sequences import (
    collapse_runs,
    with_near_neighbours,
    with_neighbours,
)
from roadgauge.plans import matching

# Midpoints between an observation and the previous and next ones, in epoch seconds.
_MIDPOINT_BEFORE = "(previous_epoch_minute + epoch_minute) * 30"
_MIDPOINT_AFTER = "(epoch_minute + next_epoch_minute) * 30"


def validity_intervals(timeline: DataFrame) -> DataFrame:
    """Return the half-open interval where each observation is nearest; unbounded ends are null."""
    return with_neighbours(timeline, ["authority"], "epoch_minute").select(
        "authority",
        minute_to_timestamp().alias("observed_at"),
        "weather",
        second_to_timestamp(_MIDPOINT_BEFORE).alias("valid_from"),
        second_to_timestamp(_MIDPOINT_AFTER).alias("valid_to"),
    )


def hourly_grid(timeline: DataFrame) -> DataFrame:
    """Return one row per authority and hour with matched weather, for joining to hourly data."""
    return matching.explode_spans_to_hours(
        with_weather_key(matching.build_nearest_spans(timeline))
    ).select(
        "authority",
        hour_to_timestamp().alias("hour_start"),
        "weather",
        "weather_id",
        minute_to_timestamp().alias("observed_at"),
    )


def spells(timeline: DataFrame) -> DataFrame:
    """Collapse consecutive observations of the same condition into runs, splitting at outages."""
    max_gap_minutes = matching.OUTAGE_THRESHOLD_MINUTES - 1
    return collapse_runs(
        timeline, ["authority"], "epoch_minute", ["weather"], max_gap_minutes
    ).select(
        "authority",
        minute_to_timestamp("run_start").alias("first_seen"),
        minute_to_timestamp("run_end").alias("last_seen"),
        "weather",
        expr("run_length AS entries"),
    )


def monthly_exposure(timeline: DataFrame) -> DataFrame:
    """Compute each condition's duration in seconds and share of time per authority and month."""
    limit_seconds = matching.MATCH_LIMIT_HOURS * 3600
    intervals = with_near_neighbours(
        timeline, ["authority"], "epoch_minute", matching.OUTAGE_THRESHOLD_MINUTES
    ).selectExpr(
        "authority",
        "weather",
        f"greatest({_MIDPOINT_BEFORE}, epoch_minute * 60 - {limit_seconds}) AS since",
        f"least({_MIDPOINT_AFTER}, epoch_minute * 60 + {limit_seconds}) AS until",
    )
    to_month_start = (
        "trunc(date_from_unix_date(int(floor(({}) / 86400))), 'month')".format
    )
    to_epoch_seconds = "unix_date({}) * 86400L".format
    # An interval lasts at most four days, so it overlaps at most two months.
    months_expr = f"array_distinct(array({to_month_start('since')}, {to_month_start('until - 1')}))"
    overlap_expr = (
        f"least(until, {to_epoch_seconds('add_months(month_start, 1)')})"
        f" - greatest(since, {to_epoch_seconds('month_start')})"
    )
    share_expr = (
        "seconds / sum(seconds) OVER (PARTITION BY month_start, authority) AS share"
    )
    return (
        intervals.selectExpr("*", f"explode({months_expr}) AS month_start")
        .groupBy("authority", "month_start", "weather")
        .agg(expr(f"sum({overlap_expr}) AS seconds"))
        .selectExpr("*", share_expr)
    )
