"""A yearly traffic index adjusted for changes in the sampled sites."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.plans.counts import IS_DAYTIME
from roadgauge.sources import scratch
from roadgauge.sources.tables import literal_table


def fit_balanced_index(counts: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit positive daytime flows as site level times year index, by iterative proportional fitting.

    A site's level is linear in its total flow, so sites with the same schedule (number of counts
    in each year) can be aggregated. Each iteration scans the materialized schedules once and
    collects one value per year to the driver. The index is normalised to a mean of 1.
    """
    site_years = scratch.materialize(
        counts.filter(f"flow > 0 AND {IS_DAYTIME}")
        .groupBy("count_point_id", "year")
        .agg(expr("count(*) AS counts"), expr("sum(flow) AS flow"))
    )
    total_flow = expr("sum(flow) AS flow")
    schedules = scratch.materialize(
        site_years.groupBy("count_point_id")
        .agg(
            expr("sort_array(collect_list(struct(year, counts))) AS schedule"),
            total_flow,
        )
        .groupBy("schedule")
        .agg(total_flow)
    )
    year_totals = (
        site_years.groupBy("year").agg(expr("count(*) AS sites"), total_flow).collect()
    )
    index = {row.year: 1.0 for row in year_totals}
    for _ in range(iterations if year_totals else 0):
        exposure = _sum_levels_by_year(schedules, index)
        index = {row.year: row.flow / exposure[row.year] for row in year_totals}
    rows = [
        (row.year, row.sites, index[row.year] / fmean(index.values()))
        for row in sorted(year_totals)
    ]
    return literal_table(
        counts.sparkSession, rows, "year INT, sites BIGINT, traffic_index DOUBLE"
    )


def _sum_levels_by_year(
    schedules: DataFrame, index: dict[int, float]
) -> dict[int, float]:
    """Sum the site levels implied by ``index`` for each year, weighted by number of counts."""
    map_entries = ", ".join(f"{year}, {value!r}D" for year, value in index.items())
    weight = f"cell.counts * map({map_entries})[cell.year]"
    level = f"flow / aggregate(schedule, 0D, (sum, cell) -> sum + {weight}) AS level"
    exploded = schedules.selectExpr("schedule", level).selectExpr(
        "level", "inline(schedule)"
    )
    return dict(exploded.groupBy("year").agg(expr("sum(counts * level)")).collect())
