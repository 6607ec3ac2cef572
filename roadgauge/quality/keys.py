"""Referential integrity and key collision audits for the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from roadgauge.functions.keys import with_date_key
from roadgauge.loads.staging import build_count_row_keys
from roadgauge.operators import sizing
from roadgauge.plans.star import Star
from roadgauge.schemas import AUTHORITY_CODE


def star_integrity(star: Star) -> DataFrame:
    """Count the facts per authority that inner joins to the dimensions would drop or duplicate."""
    # Safe to broadcast: the date dimension has one row per day regardless of data volume.
    dates_df = broadcast(
        star.dates.selectExpr("id AS date_id", "true AS in_calendar").distinct()
    )
    weather_ids_df = star.weathers.groupBy(expr("id AS weather_id")).agg(
        expr("count(*) > 1 AS is_shared")
    )
    authority_counts_df = star.authorities.groupBy(AUTHORITY_CODE).agg(
        expr("count(*) AS listings")
    )
    return (
        star.facts.join(dates_df, "date_id", "left")
        .groupBy(AUTHORITY_CODE, "weather_id")
        .agg(
            expr("count(*) AS fact_rows"),
            expr("sum(count) AS total"),
            expr("count_if(in_calendar IS NULL) AS outside_calendar"),
        )
        .join(weather_ids_df.filter("is_shared"), "weather_id", "left")
        .groupBy(AUTHORITY_CODE)
        .agg(
            expr("sum(fact_rows) AS fact_rows"),
            expr("sum(total) AS total"),
            expr("sum(outside_calendar) AS outside_calendar"),
            expr("sum(if(is_shared, fact_rows, 0)) AS ambiguous_weather"),
        )
        .join(authority_counts_df, AUTHORITY_CODE, "left")
        .selectExpr(
            f"{AUTHORITY_CODE} AS authority",
            "fact_rows",
            "total",
            "coalesce(listings, 0) AS dimension_rows",
            """CASE
                WHEN listings IS NULL THEN 'lost' WHEN listings = 1 THEN 'ok' ELSE 'multiplied'
            END AS status""",
            "outside_calendar",
            "ambiguous_weather",
        )
    )


def key_collisions(counts_df: DataFrame, weather_dim_df: DataFrame) -> DataFrame:
    """Return the 32-bit keys shared by multiple conditions, count dates or measurements."""
    dates_df = with_date_key(counts_df.select("count_day").distinct(), "count_day")
    key_dfs = [
        weather_dim_df.selectExpr("'weather' AS kind", "id AS key_value"),
        dates_df.selectExpr("'date'", "date_id"),
        build_count_row_keys(counts_df).selectExpr("'count_row'", "row_key"),
    ]
    # Nearly all keys are unique, so partial aggregation before the shuffle would only waste memory.
    partitioned_df = sizing.deal(
        reduce(DataFrame.union, key_dfs), ["key_value"], counts_df.count()
    )
    grouped = partitioned_df.groupBy("kind", "key_value")
    return grouped.agg(expr("count(*) AS members")).filter("members > 1")
