"""Staging tables: raw input with types and keys applied, ahead of the warehouse load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadgauge.functions.clock import date_sql, hour_to_timestamp, with_calendar_columns
from roadgauge.functions.keys import (
    hour_key,
    hash_long_sql,
    hash_text,
    with_date_key,
    with_tuple_key,
    with_weather_key,
)
from roadgauge.loads import quarantine
from roadgauge.operators import sizing
from roadgauge.plans.counts import EPOCH_HOUR, with_count_day
from roadgauge.plans.observations import parse_lines
from roadgauge.schemas import RAW_AUTHORITY_CODE, VEHICLE_CLASSES
from roadgauge.sources.catalog import Database

_OBSERVATION_COLUMNS = (
    "line_no",
    "status",
    "authority",
    "observed_at",
    "weather",
    "weather_id",
)
_EVENT_COLUMNS = (
    "count_point_id",
    "authority",
    "count_time",
    "epoch_ms",
    "date_id",
    "hour",
    "is_fallback",
    *VEHICLE_CLASSES,
)


def stage_observations(
    staging: Database, log: DataFrame, strict: bool = False
) -> DataFrame:
    """Stage the log's observations. Quarantine unparseable lines, or raise if ``strict``.

    Returns one row per line with its ``status``; the parsed columns are null unless that is ``ok``.
    """
    parsed = parse_lines(log)
    if strict:
        invalid_lines = parsed.filter("status <> 'ok'").select(*log.columns, "status")
        quarantine.raise_on_bad_rows(invalid_lines, "unreadable log line")
    accepted, rejected = staging.split(
        with_weather_key(parsed),
        "status = 'ok'",
        ("observations", _OBSERVATION_COLUMNS),
        (quarantine.UNREADABLE_LINES, [*log.columns, "status"]),
    )
    return accepted.unionByName(
        rejected.select("line_no", "status"), allowMissingColumns=True
    )


def stage_count_events(staging: Database, raw_counts: DataFrame) -> DataFrame:
    """Stage counts with a timestamp, epoch milliseconds and date key, and quarantine invalid rows.

    A row whose date is missing or truncated, or whose hour exceeds two characters, defaults to
    1970-01-01 00:00 and is flagged with ``is_fallback`` instead of being rejected.
    """
    has_null_count = " OR ".join(f"{name} IS NULL" for name in VEHICLE_CLASSES)
    is_fallback = "coalesce(length(count_date), 0) < 10 OR hour > 99 OR hour < -9"
    events = (
        with_count_day(raw_counts)
        .selectExpr(
            "*", f"{RAW_AUTHORITY_CODE} AS authority", f"{is_fallback} AS is_fallback"
        )
        .selectExpr(
            "*",
            f"""CASE
                WHEN hour IS NULL THEN 'bad_hour'
                WHEN {has_null_count} THEN 'null_count'
                WHEN is_fallback THEN 'accepted'
                WHEN count_day IS NULL THEN 'bad_date'
                WHEN hour < 0 OR hour > 23 THEN 'bad_hour'
                ELSE 'accepted'
            END AS verdict""",
            f"if(is_fallback, 0, {EPOCH_HOUR}) AS epoch_hour",
        )
        .selectExpr("*", "epoch_hour * 3600000L AS epoch_ms")
        .withColumn("count_time", hour_to_timestamp())
    )
    accepted, _ = staging.split(
        with_date_key(events, date_sql()),
        "verdict = 'accepted'",
        ("count_events", _EVENT_COLUMNS),
        (quarantine.REJECTED_COUNTS, [*raw_counts.columns, "verdict"]),
    )
    return accepted


def build_count_row_keys(counts: DataFrame) -> DataFrame:
    """Build ``hour_key`` and a hashed ``row_key`` per site, authority and hour in valid counts."""
    site_counts = counts.filter("count_point_id IS NOT NULL")
    site_hours = site_counts.select("count_point_id", "epoch_hour", "authority")
    deduped = with_calendar_columns(
        sizing.repartition_for_grouping(site_hours, ["count_point_id"]).distinct()
    )
    key_parts = deduped.withColumns(
        {
            "hour_key": hour_key("count_day", "hour"),
            "authority_key": hash_text("authority"),
        }
    )
    hash_exprs = [
        hash_long_sql("count_point_id"),
        hash_long_sql("hour_key"),
        "authority_key",
    ]
    return with_tuple_key(key_parts, "row_key", hash_exprs).select(
        "count_point_id", "authority", "count_time", "hour_key", "row_key"
    )
