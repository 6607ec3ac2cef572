"""Reports on traffic totals.

As in any inner star join, a fact is counted once per matching dimension row: an authority missing
from the dimension is dropped and one with two rows is double-counted. Facts are pre-aggregated by
authority, so the join handles a few thousand rows regardless of the fact table's size. To report
on selected vehicle classes, pass ``star.only_classes(...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from roadgauge.functions.classes import get_class_ids, type_name
from roadgauge.functions.clock import date_sql, hour_to_timestamp
from roadgauge.plans.star import Star
from roadgauge.schemas import AUTHORITY_CODE, DISJOINT_CLASSES


def aggregate_by_authority(
    facts_df: DataFrame, authorities_df: DataFrame, *keys: str
) -> DataFrame:
    """Compute ``total`` and ``fact_rows`` by authority and ``keys``, then join the authorities."""
    totals_df = facts_df.groupBy(AUTHORITY_CODE, *keys).agg(
        expr("sum(count) AS total"), expr("count(*) AS fact_rows")
    )
    return totals_df.join(authorities_df, AUTHORITY_CODE)


def with_vehicle_type_name(df: DataFrame, star: Star) -> DataFrame:
    """Add ``type_name`` with a broadcast join to the seven-row vehicle type dimension."""
    vehicle_types_df = star.vehicle_types.withColumnRenamed(
        "type_id", "vehicle_type_id"
    )
    return df.join(broadcast(vehicle_types_df), "vehicle_type_id")


def roll_up_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``total`` to the coarser grain given by ``keys``."""
    return df.groupBy(*keys).agg(expr("sum(total) AS total"))


def traffic_by_decade_hour(star: Star) -> DataFrame:
    """Sum traffic by decade and hour. Including all classes double-counts motor vehicles."""
    facts_df = star.facts_with_year().selectExpr("*", "floor(year / 10) * 10 AS decade")
    keys = ("decade", "hour")
    return roll_up_totals(
        aggregate_by_authority(facts_df, star.authorities, *keys), *keys
    )


def traffic_by_class(star: Star) -> DataFrame:
    """Sum traffic by vehicle class, including years outside the date dimension."""
    totals_df = aggregate_by_authority(star.facts, star.authorities, "vehicle_type_id")
    return roll_up_totals(with_vehicle_type_name(totals_df, star), "type_name")


def traffic_by_region_year_class(star: Star) -> DataFrame:
    """Sum traffic by region name, calendar year and vehicle class."""
    totals_df = aggregate_by_authority(
        star.facts_with_year(), star.authorities, "year", "vehicle_type_id"
    )
    return roll_up_totals(
        with_vehicle_type_name(totals_df, star), "region_name", "year", "type_name"
    )


def decade_change(
    facts_df: DataFrame,
    authorities_df: DataFrame,
    earlier: int = 2000,
    later: int = 2010,
) -> DataFrame:
    """Compute the mean count per class and hour for two decades, and the ratio between them.

    Means stay comparable when one decade has more samples. ``facts_df`` needs a ``year`` column.
    """
    with_decade_df = facts_df.selectExpr("*", "floor(year / 10) * 10 AS decade")
    filtered_df = with_decade_df.filter(f"decade IN ({earlier}, {later})")
    totals_df = aggregate_by_authority(
        filtered_df, authorities_df, "decade", "vehicle_type_id", "hour"
    )

    def sum_for_decade(measure: str, decade: int) -> str:
        return f"sum(if(decade = {decade}, {measure}, 0))"

    row_count_exprs = [
        f"{sum_for_decade('fact_rows', d)} AS facts_{d}s" for d in (earlier, later)
    ]
    mean_exprs = [
        f"try_divide({sum_for_decade('total', d)}, {sum_for_decade('fact_rows', d)}) AS mean_{d}s"
        for d in (earlier, later)
    ]
    return (
        totals_df.groupBy(type_name(), "hour")
        .agg(*map(expr, row_count_exprs + mean_exprs))
        .selectExpr("*", f"try_divide(mean_{later}s, mean_{earlier}s) AS ratio")
    )


def traffic_rollup(facts_df: DataFrame, authorities_df: DataFrame) -> DataFrame:
    """Roll up fact rows, traffic and distinct days overall and by year, region and authority.

    The motor subtotal is excluded to avoid double counting. ``facts_df`` needs ``epoch_hour``.
    """
    filtered_df = facts_df.filter(
        col("vehicle_type_id").isin(get_class_ids(DISJOINT_CLASSES))
    )
    with_day_df = filtered_df.selectExpr("*", f"{date_sql()} AS day")
    daily_df = aggregate_by_authority(with_day_df, authorities_df, "day")
    levels = ("year", "region_name", "authority")
    return (
        daily_df.selectExpr("*", "year(day) AS year", f"{AUTHORITY_CODE} AS authority")
        .rollup(*levels)
        .agg(
            expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
            expr("sum(fact_rows) AS fact_rows"),
            expr("sum(total) AS total"),
            expr("count(DISTINCT day) AS days"),
        )
        .select("depth", *levels, "fact_rows", "total", "days")
    )


def largest_facts(facts_df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` facts by count, formatted for display.

    ``facts_df`` needs ``epoch_hour`` and the ``weather`` text.
    """
    sort_keys = ("count DESC", AUTHORITY_CODE, "epoch_hour", "vehicle_type_id")
    top_df = facts_df.orderBy(desc("count"), *sort_keys[1:]).limit(limit)
    return top_df.select(
        expr(f"row_number() OVER (ORDER BY {', '.join(sort_keys)}) AS position"),
        expr(f"{AUTHORITY_CODE} AS authority"),
        hour_to_timestamp().alias("count_time"),
        type_name(),
        "weather",
        "count",
    )
