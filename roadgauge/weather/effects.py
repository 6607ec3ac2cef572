"""Weather effects on traffic. Both functions take current counts and a weather timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.classes import type_name, unpivot_classes
from roadgauge.functions.clock import MINUTES_PER_HOUR, with_calendar_columns
from roadgauge.functions.text import mentions_rain
from roadgauge.operators import sizing
from roadgauge.operators.joins import shuffle_join
from roadgauge.operators.sequences import with_near_neighbours
from roadgauge.plans.counts import AUTHORITY_HOUR_KEY, NO_NEGATIVE_CLASS
from roadgauge.plans.matching import join_spans, build_observation_spans
from roadgauge.schemas import VEHICLE_CLASSES
from roadgauge.sources import scratch


def observed_against_expected(counts: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compare observed and expected traffic per weather condition and vehicle class.

    A count's expected value is the leave-one-out mean for its site and hour of day, computed by
    subtracting its own value from the group sum. Each group has at most one count per day.
    Passing materialized observations as ``timeline`` avoids a shuffle of the weather log.
    """
    site_hour_window = "OVER (PARTITION BY count_point_id, hour)"
    expected_exprs = [
        f"try_divide(sum({name}) {site_hour_window} - {name}, count(*) {site_hour_window} - 1) AS {name}_expected"
        for name in VEHICLE_CLASSES
    ]
    # The salted join reads its input twice, so materialize it to avoid recomputing current counts.
    non_negative_counts = scratch.materialize(
        counts.filter(NO_NEGATIVE_CLASS).select(
            "count_point_id", *AUTHORITY_HOUR_KEY, *VEHICLE_CLASSES
        )
    )
    matched = with_calendar_columns(
        join_spans(non_negative_counts, build_observation_spans(timeline), salted=True)
    )
    with_expected = (
        sizing.deal(matched, ["count_point_id"], non_negative_counts.count())
        .selectExpr("weather", *VEHICLE_CLASSES, *expected_exprs)
        .dropna()
    )
    weather_totals = with_expected.groupBy("weather").agg(
        expr("count(*) AS counts"),
        *(expr(f"sum({name}) AS {name}") for name in with_expected.columns[1:]),
    )
    per_class = unpivot_classes(
        weather_totals, ["weather", "counts"], observed="{0}", expected="{0}_expected"
    )
    ratio = expr("try_divide(observed, expected) AS ratio")
    return per_class.select(
        "weather", type_name(), "counts", "observed", "expected", ratio
    )


def around_rain_onset(
    counts: DataFrame,
    timeline: DataFrame,
    hours_around: int = 6,
    dry_within_hours: int = 6,
) -> DataFrame:
    """Compute mean cycling and motor traffic by hour offset from rain onset.

    An onset is a rain observation that follows a recent dry one. Each onset pairs with every count
    in its authority and time window, but the pairs are never materialized: both sides are
    pre-aggregated per authority and hour, and their product weights the means.
    """
    max_gap_minutes = dry_within_hours * MINUTES_PER_HOUR
    onsets = (
        with_near_neighbours(
            timeline, ["authority"], "epoch_minute", max_gap_minutes, ["weather"]
        )
        .filter(
            f"{mentions_rain('weather')} AND NOT {mentions_rain('previous_weather')}"
        )
        .groupBy(
            "authority",
            expr(f"int(ceil(epoch_minute / {MINUTES_PER_HOUR})) AS first_wet"),
        )
        .agg(expr("count(*) AS onsets"))
        .selectExpr(
            "*",
            f"explode(sequence({-hours_around}, {hours_around - 1})) AS offset_hours",
        )
        .selectExpr("*", "first_wet + offset_hours AS epoch_hour")
    )
    hourly_totals = counts.groupBy(*AUTHORITY_HOUR_KEY).agg(
        expr("count(*) AS counts"),
        expr("double(sum(pedal_cycles)) AS cycles"),
        expr("double(sum(flow)) AS flow"),
    )
    return (
        shuffle_join(hourly_totals, onsets, AUTHORITY_HOUR_KEY)
        .groupBy("offset_hours")
        .agg(
            expr("sum(onsets * counts) AS pairs"),
            expr("sum(onsets) AS onsets"),
            expr("sum(onsets * cycles) / sum(onsets * counts) AS mean_cycles"),
            expr("sum(onsets * flow) / sum(onsets * counts) AS mean_flow"),
        )
    )
