"""Traffic statistics per authority: growth, vehicle mix, rolling means and linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.classes import type_name, unpivot_classes
from roadgauge.operators.components import connected_components
from roadgauge.operators.joins import with_group_total
from roadgauge.schemas import DISJOINT_CLASSES
from roadgauge.sources import scratch


def like_for_like_growth(flows: DataFrame) -> DataFrame:
    """Compute year-on-year growth over the sites and hours of the day counted in both years."""
    group_cols = ("count_point_id", "hour", "authority")
    window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY year)"
    # A group has at most one count per day. The aggregation and the window share one shuffle.
    return (
        flows.repartition(*group_cols)
        .groupBy(*group_cols, "year")
        .agg(expr("sum(flow) / count(*) AS mean"))
        .selectExpr(
            "*", f"lag(year) {window} AS last_year", f"lag(mean) {window} AS last_mean"
        )
        .filter("last_year = year - 1")
        .groupBy("authority", "year")
        .agg(
            expr("count(DISTINCT count_point_id) AS sites"),
            expr("count(*) AS pairs"),
            expr("sum(last_mean) AS flow_before"),
            expr("sum(mean) AS flow_now"),
        )
        .selectExpr("*", "try_divide(flow_now, flow_before) AS ratio")
    )


def vehicle_mix(current_counts: DataFrame) -> DataFrame:
    """Compute each vehicle class's share per authority and year, ranked across authorities."""
    totals = (
        current_counts.filter(f"least({', '.join(DISJOINT_CLASSES)}) >= 0")
        .groupBy("authority", "year")
        .agg(*(expr(f"sum({name}) AS {name}") for name in DISJOINT_CLASSES))
    )
    share_sql = f"try_divide({{0}}, {' + '.join(DISJOINT_CLASSES)})"
    mix = unpivot_classes(
        totals, ["authority", "year"], DISJOINT_CLASSES, total="{0}", share=share_sql
    )
    # Each window partition has one row per authority, regardless of the number of counts.
    rank_sql = "rank() OVER (PARTITION BY year, vehicle_type_id ORDER BY share DESC NULLS LAST)"
    return mix.select(
        "authority",
        "year",
        type_name(),
        "total",
        "share",
        expr(f"if(share IS NULL, NULL, {rank_sql}) AS share_rank"),
    )


def rolling_flow(flows: DataFrame, window_days: int = 365) -> DataFrame:
    """Compute rolling counts, distinct sites and mean flow per authority and counted day.

    To avoid a range join, each site-day emits a positive delta on its own day and a negative delta
    when it leaves the window. A running sum over the daily deltas then gives all three metrics.
    The distinct site count changes only when the site has no other day in the window.
    """
    site_key = ("count_point_id", "authority")
    site_window = f"OVER (PARTITION BY {', '.join(site_key)} ORDER BY day)"
    site_days = (
        flows.groupBy(*site_key, expr("unix_date(count_day) AS day"))
        .agg(expr("count(*) AS counts"), expr("sum(flow) AS flow"))
        .selectExpr(
            "*",
            f"if(day - lag(day) {site_window} < {window_days}, 0, 1) AS enters",
            f"if(lead(day) {site_window} - day < {window_days}, 0, 1) AS leaves",
        )
    )
    deltas = site_days.selectExpr(
        "authority",
        f"""stack(2, day, counts, flow, enters, day + {window_days}, -counts, -flow, -leaves)
            AS (day, counts, flow, sites)""",
    )
    daily_deltas = deltas.groupBy("authority", "day").agg(
        expr(
            "try_divide(sum(greatest(flow, 0)), sum(greatest(counts, 0))) AS day_mean"
        ),
        *(expr(f"sum({name}) AS {name}") for name in ("counts", "flow", "sites")),
    )
    running_window = (
        "OVER (PARTITION BY authority ORDER BY day ROWS UNBOUNDED PRECEDING)"
    )
    return daily_deltas.selectExpr(
        "authority",
        "date_from_unix_date(day) AS count_day",
        "day_mean",
        f"sum(counts) {running_window} AS window_counts",
        f"sum(sites) {running_window} AS window_sites",
        f"try_divide(sum(flow) {running_window}, sum(counts) {running_window}) AS window_mean",
    ).filter("day_mean IS NOT NULL")


def linked_groups(counts: DataFrame) -> DataFrame:
    """Group the authority codes in valid counts into components connected by shared sites.

    Each of a site's codes gets an edge to the site's smallest code, avoiding an all-pairs join.
    """
    memberships = counts.select("count_point_id", "authority").distinct()
    hub_sql = "if(count_point_id IS NULL, authority, min(authority) OVER (PARTITION BY count_point_id))"
    edges = scratch.materialize(
        memberships.selectExpr("*", f"{hub_sql} AS hub")
        .groupBy("authority", "hub")
        .agg(expr("count(if(authority = hub, count_point_id, NULL)) AS own_sites"))
    )
    components = connected_components(edges.select("authority", "hub")).toDF(
        "authority", "smallest"
    )
    members = (
        edges.groupBy("authority")
        .agg(expr("sum(own_sites) AS own_sites"))
        .join(components, "authority", "left")
        .selectExpr(
            "authority", "coalesce(smallest, authority) AS group_code", "own_sites"
        )
    )
    totals = with_group_total(
        members, ["group_code"], group_size="1", group_sites="own_sites"
    )
    return totals.drop("own_sites")
