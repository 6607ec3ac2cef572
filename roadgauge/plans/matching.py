"""Match hourly counts to weather observations.

Counts fall on whole hours, so the weather side is reduced first: each observation gets a *span* of
whole hours, ``first_hour`` to ``last_hour``, for which it is the best match. When built in time
order, an authority's spans do not overlap, so there are at most 24 per day however dense the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadgauge.functions.clock import HOURS_PER_DAY, MINUTES_PER_HOUR
from roadgauge.operators.sequences import with_near_neighbours
from roadgauge.operators.temporal import interval_join, nearest_join
from roadgauge.plans.observations import WEATHER_AGG_EXPR

MATCH_LIMIT_HOURS = 48
# A gap this long between two entries contains an instant that matches neither.
OUTAGE_THRESHOLD_MINUTES = 2 * MATCH_LIMIT_HOURS * MINUTES_PER_HOUR

SPAN_BOUNDS = ("first_hour", "last_hour")


@dataclass(frozen=True)
class MatchRule:
    """Time tolerance and tie-breaking rule for matching observations."""

    limit_hours: int = MATCH_LIMIT_HOURS
    limit_inclusive: bool = False
    ties_to_earlier: bool = False

    def __post_init__(self) -> None:
        if self.reach_minutes < 0:
            raise ValueError(f"nothing can match within {self.limit_hours} hours")

    @property
    def reach_minutes(self) -> int:
        """The maximum time difference, in minutes, that still matches."""
        return self.limit_hours * MINUTES_PER_HOUR - (0 if self.limit_inclusive else 1)


def _build_spans(
    neighbours_df: DataFrame, columns: list[str], rule: MatchRule | None
) -> DataFrame:
    """Build whole-hour spans between the midpoints to both neighbours, clipped to the tolerance."""
    tie_offset = 1 if rule and rule.ties_to_earlier else 0
    start_expr = f"ceil((previous_epoch_minute + epoch_minute + {tie_offset}) / 120)"
    end_expr = f"ceil((epoch_minute + next_epoch_minute + {tie_offset}) / 120) - 1"
    if rule:
        start_expr = (
            f"greatest({start_expr}, ceil((epoch_minute - {rule.reach_minutes}) / 60))"
        )
        end_expr = (
            f"least({end_expr}, floor((epoch_minute + {rule.reach_minutes}) / 60))"
        )
    bounds = [f"int({start_expr}) AS first_hour", f"int({end_expr}) AS last_hour"]
    return neighbours_df.selectExpr(*columns, *bounds).filter("first_hour <= last_hour")


def build_nearest_spans(
    timeline: DataFrame, rule: MatchRule = MatchRule(), key: str = "authority"
) -> DataFrame:
    """Build the span of hours for which each timeline entry is the nearest within the tolerance."""
    neighbours_df = with_near_neighbours(
        timeline, [key], "epoch_minute", 2 * rule.reach_minutes
    )
    return _build_spans(neighbours_df, timeline.columns, rule)


def build_observation_spans(
    observed: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Build spans directly from observations, without sorting entire input splits.

    Equivalent to ``build_nearest_spans`` on their timeline, but both steps share one shuffle and
    sort. Partition sizing scans the observations again, so they should be materialized.
    """
    columns = ["epoch_minute", "authority", "weather"]
    projected_df = observed.select(*columns)
    max_distance = 2 * rule.reach_minutes
    neighbours_df = with_near_neighbours(
        projected_df,
        ["authority"],
        "epoch_minute",
        max_distance,
        merged_by=[WEATHER_AGG_EXPR],
    )
    return _build_spans(neighbours_df, columns, rule)


def with_adjacent_lines(observed: DataFrame) -> DataFrame:
    """Add the authority and time of the previous and next log lines, if they could be parsed.

    Sizing the sort partitions scans the observations again, so they should be materialized.
    """
    lines = observed.select("line_no", "authority", "epoch_minute", "weather")
    return with_near_neighbours(
        lines, [], "line_no", 1, ["authority", "epoch_minute"], sized=True
    )


def line_order_spans(
    observed: DataFrame, rule: MatchRule | None = MatchRule()
) -> DataFrame:
    """Build each observation's span from the previous and next log lines.

    Both must be observations for the same authority at a different time. In an unsorted upload,
    spans can overlap or be dropped. Without a rule, they extend all the way to the midpoints.
    """
    eligible_df = with_adjacent_lines(observed).filter(
        "previous_authority = authority AND previous_epoch_minute <> epoch_minute "
        "AND next_authority = authority AND next_epoch_minute <> epoch_minute"
    )
    return _build_spans(
        eligible_df, ["line_no", "authority", "epoch_minute", "weather"], rule
    )


def explode_spans_to_hours(spans: DataFrame) -> DataFrame:
    """Return one row per span and ``epoch_hour``, exploding by day first to keep arrays small."""
    days = f"explode(sequence(first_hour, last_hour, {HOURS_PER_DAY})) AS _from"
    hours = f"explode(sequence(_from, least(_from + {HOURS_PER_DAY - 1}, last_hour))) AS epoch_hour"
    return (
        spans.selectExpr("*", days).selectExpr("*", hours).drop("_from", *SPAN_BOUNDS)
    )


def hours_to_spans(hours: DataFrame) -> DataFrame:
    """Convert each ``epoch_hour`` to a single-hour span."""
    bounds = [f"epoch_hour AS {bound}" for bound in SPAN_BOUNDS]
    return hours.selectExpr("*", *bounds).drop("epoch_hour")


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    how: str = "inner",
    salted: bool = False,
    key: str = "authority",
) -> DataFrame:
    """Join each row to the span containing its ``epoch_hour``, shuffling by key and day."""
    return interval_join(
        df, spans, key, "epoch_hour", SPAN_BOUNDS, HOURS_PER_DAY, how, salted
    )


def with_matched_weather(
    df: DataFrame, timeline: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``weather`` and ``epoch_minute`` of each row's match under the default rule."""
    return join_spans(df, build_nearest_spans(timeline), how).drop("slot")


def with_nearest_weather(hours: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add the nearest timeline entry's ``weather`` and ``epoch_minute`` to distinct counted hours.

    There is no time limit, so both are null only if the authority has no observations.
    """
    points = hours.selectExpr("*", f"epoch_hour * {MINUTES_PER_HOUR}L AS epoch_minute")
    return nearest_join(points, timeline, "authority", "epoch_minute").selectExpr(
        *hours.columns, "nearest.epoch_minute", "nearest.weather"
    )
