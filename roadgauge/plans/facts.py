"""Build the fact table: one row per counted hour, vehicle class and value, with its weather."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from roadgauge.functions.classes import unpivot_classes
from roadgauge.functions.clock import date_sql
from roadgauge.functions.keys import with_date_key, with_weather_key
from roadgauge.operators.joins import salted_join
from roadgauge.plans import matching
from roadgauge.plans.counts import AUTHORITY_HOUR_KEY, counted_hours
from roadgauge.plans.observations import build_timeline
from roadgauge.plans.value_sets import collect_bucketed_value_sets, collect_value_sets
from roadgauge.schemas import AUTHORITY_CODE, UNKNOWN_WEATHER_ID, VEHICLE_CLASSES
from roadgauge.sources import scratch

# Adds ``weather_id`` to a DataFrame that has a ``weather`` column.
WeatherIdMapper = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FactOptions:
    """Options for the fact table load.

    Attributes:
        limit_hours: Exclusive time tolerance for matching a count to weather; None means no limit.
        line_order: Find an observation's neighbours by log line order instead of time order. This
            drops and duplicates facts, but reproduces figures that were loaded that way.
        merge_equal: Deduplicate facts when several sites report the same value in the same hour.
        keep_unmatched: Keep counts with no weather match, assigning them the unknown weather ID.
    """

    limit_hours: int | None = matching.MATCH_LIMIT_HOURS
    line_order: bool = False
    merge_equal: bool = True
    keep_unmatched: bool = False

    def __post_init__(self) -> None:
        if self.line_order and (self.keep_unmatched or not self.merge_equal):
            raise ValueError(
                "a line-order load merges equal values and drops unmatched counts"
            )


LOSSLESS = FactOptions(merge_equal=False, keep_unmatched=True)


def build_facts(
    counts: DataFrame,
    observations: DataFrame,
    options: FactOptions = FactOptions(),
    add_weather_id: WeatherIdMapper = with_weather_key,
) -> DataFrame:
    """Build the fact table from valid counts and weather observations."""
    rule = (
        None if options.limit_hours is None else matching.MatchRule(options.limit_hours)
    )
    if options.line_order:
        spans = matching.line_order_spans(observations, rule)
        return select_fact_columns(
            _build_overlapping_facts(counts, to_weather_id_spans(spans, add_weather_id))
        )

    if rule:
        spans = matching.build_observation_spans(observations, rule)
    else:
        # No candidates are lost: an entry nearest to a distant hour is also nearest to the whole
        # hour next to it, so it has a span.
        entries = matching.build_observation_spans(observations).drop(
            *matching.SPAN_BOUNDS
        )
        hours = matching.with_nearest_weather(counted_hours(counts), entries)
        spans = matching.hours_to_spans(hours.filter("weather IS NOT NULL"))
    build_fn = merged_facts if options.merge_equal else _build_facts_without_dedup
    how = "left" if options.keep_unmatched else "inner"
    return select_fact_columns(
        build_fn(counts, to_weather_id_spans(spans, add_weather_id), how)
    )


def to_weather_id_spans(
    spans: DataFrame, add_weather_id: WeatherIdMapper = with_weather_key
) -> DataFrame:
    """Project spans to their join columns and ``weather_id`` to avoid shuffling long strings."""
    return add_weather_id(spans).select(
        "authority", *matching.SPAN_BOUNDS, "weather_id"
    )


def build_weather_text_spans(observations: DataFrame) -> DataFrame:
    """Build spans using the default match rule, with the ``weather`` text as their only payload."""
    return matching.build_nearest_spans(build_timeline(observations)).drop(
        "epoch_minute"
    )


def merged_facts(counts: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Return one row per distinct hour, class and value of valid counts, joined to its span."""
    return explode_value_sets(
        matching.join_spans(collect_bucketed_value_sets(counts), spans, how)
    )


def explode_value_sets(value_sets: DataFrame) -> DataFrame:
    """Explode value sets into rows with ``date_id``, ``vehicle_type_id`` and ``count``."""
    return (
        _unpivot_to_facts(value_sets)
        .withColumn("count", explode("count"))
        .drop("slot", "band")
    )


def select_fact_columns(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the warehouse fact table columns, followed by any ``extra_columns``."""
    return facts.selectExpr(
        f"authority AS {AUTHORITY_CODE}",
        f"coalesce(weather_id, {UNKNOWN_WEATHER_ID}) AS weather_id",
        "date_id",
        "pmod(epoch_hour, 24) AS hour",
        "vehicle_type_id",
        "count",
        *extra_columns,
    )


def _unpivot_to_facts(matched_df: DataFrame) -> DataFrame:
    id_columns = [name for name in matched_df.columns if name not in VEHICLE_CLASSES]
    return unpivot_classes(
        with_date_key(matched_df, date_sql()), [*id_columns, "date_id"]
    )


def _build_facts_without_dedup(
    counts: DataFrame, spans: DataFrame, how: str
) -> DataFrame:
    wide_df = counts.selectExpr(*AUTHORITY_HOUR_KEY, *VEHICLE_CLASSES)
    return _unpivot_to_facts(matching.join_spans(wide_df, spans, how, salted=True))


def _build_overlapping_facts(counts: DataFrame, spans: DataFrame) -> DataFrame:
    """Emit each fact once per matching span, joining the value sets before exploding them."""
    span_hours = matching.explode_spans_to_hours(scratch.materialize(spans))
    return explode_value_sets(
        salted_join(span_hours, collect_value_sets(counts), AUTHORITY_HOUR_KEY)
    )
