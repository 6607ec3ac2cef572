"""Weather lookups for traffic counts, as alternatives to the matching used by the fact load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import (
    MINUTES_PER_HOUR,
    hour_to_timestamp,
    minute_to_timestamp,
)
from roadgauge.functions.keys import with_weather_key
from roadgauge.operators.joins import dimension_join
from roadgauge.plans import matching
from roadgauge.plans.counts import AUTHORITY_HOUR_KEY, counted_hours
from roadgauge.schemas import UNKNOWN_WEATHER_ID
from roadgauge.sources import scratch


def nearest_weather(
    counts: DataFrame, timeline: DataFrame, limit_hours: int = 120
) -> DataFrame:
    """Join each valid count to the nearest observation in time, defaulting to unknown weather.

    Unlike in the fact load, ties resolve to the earlier observation and the limit is inclusive.
    """
    rule = matching.MatchRule(limit_hours, limit_inclusive=True, ties_to_earlier=True)
    spans = with_weather_key(matching.build_nearest_spans(timeline, rule)).drop(
        "weather"
    )
    site_flows = counts.select("count_point_id", *AUTHORITY_HOUR_KEY, "flow")
    return matching.join_spans(site_flows, spans, "left", salted=True).select(
        "count_point_id",
        "authority",
        hour_to_timestamp().alias("count_time"),
        "flow",
        expr(f"coalesce(weather_id, {UNKNOWN_WEATHER_ID}) AS weather_id"),
        minute_to_timestamp().alias("observed_at"),
    )


def regional_fallback(
    counts: DataFrame, timeline: DataFrame, authority_regions: DataFrame
) -> DataFrame:
    """Find the nearest observation in the same region for each unmatched counted hour.

    Authority timelines are merged into one per region to avoid a pairwise join of authorities.
    ``donor`` is the authority that supplied the observation. It is never the unmatched authority
    itself, which has no observation within the match limit.
    """
    timeline = scratch.materialize(timeline)
    matched = matching.with_matched_weather(counted_hours(counts), timeline, "left")
    unmatched = matched.filter("epoch_minute IS NULL").select(*AUTHORITY_HOUR_KEY)

    region_key = "region_ons_code"
    regional_timeline = (
        dimension_join(timeline, authority_regions, ["authority"])
        .groupBy("epoch_minute", region_key)
        .agg(expr("min(struct(authority AS donor, weather)) AS entry"))
    )
    candidates = matching.join_spans(
        dimension_join(unmatched, authority_regions, ["authority"], "left"),
        matching.build_nearest_spans(regional_timeline, key=region_key),
        "left",
        key=region_key,
    )
    distance_expr = f"abs(epoch_minute - epoch_hour * {MINUTES_PER_HOUR}L)"
    candidate_struct = f"struct({distance_expr}, -epoch_minute AS age, entry)"
    best_match = expr(
        f"min({candidate_struct}) FILTER (WHERE entry IS NOT NULL) AS best"
    )
    return (
        candidates.groupBy(*AUTHORITY_HOUR_KEY)
        .agg(best_match)
        .select(
            "authority",
            hour_to_timestamp().alias("count_time"),
            "best.entry.donor",
            minute_to_timestamp("-best.age").alias("observed_at"),
            "best.entry.weather",
        )
    )
