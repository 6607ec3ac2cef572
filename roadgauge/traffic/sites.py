"""Long-term site statistics. All functions take current counts with a non-negative flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from roadgauge.functions.clock import with_calendar_columns
from roadgauge.functions.numeric import is_outlier
from roadgauge.operators import sizing
from roadgauge.operators.joins import dimension_join
from roadgauge.plans.counts import IS_DAYTIME, SITE_HOUR_KEY, filter_consistent_counts
from roadgauge.sources import scratch

# Relative tolerance within which the errors of two splits are treated as tied.
_TIE_TOLERANCE = 1e-9
_HOURS_PER_YEAR = 366 * 24
# Two weeks of data is enough to measure the design hour directly without picking the maximum.
_LONG_COUNT_HOURS = 14 * 24


def busiest_sites(
    flows: DataFrame, authority_regions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sites by mean daytime flow in each region and year.

    ``authority_regions`` maps authorities to regions. Spark keeps only each task's top sites per
    region and year before shuffling for the ranking.
    """
    mean_flows = (
        dimension_join(flows.filter(IS_DAYTIME), authority_regions, ["authority"])
        .groupBy("region_ons_code", "year", "count_point_id")
        .agg(expr("count(*) AS hours"), expr("sum(flow) / count(*) AS mean_flow"))
    )
    rank_window = (
        "PARTITION BY region_ons_code, year ORDER BY mean_flow DESC, count_point_id"
    )
    return mean_flows.selectExpr(
        "region_ons_code",
        "year",
        f"row_number() OVER ({rank_window}) AS position",
        "count_point_id",
        "hours",
        "mean_flow",
    ).filter(f"position <= {top_n}")


def design_hours(
    flows: DataFrame, design_rank: int = 30, min_hours: int = 8
) -> DataFrame:
    """Estimate each site's design-hour ``flow``, that of the year's ``design_rank``-th busiest hour.

    Error codes, inconsistent subtotals and outliers are filtered out first. Long counts use the
    flow at rank ``position``, which is ``design_rank`` scaled to the number of hours counted. Short
    counts have a null ``position`` and use ``usual_peak``, the 87.5th percentile of seasonally
    adjusted daytime flows. It is scaled by the long counts' median ratio of design-hour flow to
    ``usual_peak``, or left unscaled if there are no long counts. Site-years with fewer than
    ``min_hours`` hours are dropped.
    """
    consistent_flows = with_calendar_columns(
        scratch.materialize(
            filter_consistent_counts(flows).select(*SITE_HOUR_KEY, "flow")
        )
    )
    row_count = consistent_flows.count()
    # Safe to broadcast: at most 84 rows, one per month and weekday.
    factors = broadcast(seasonal_factors(consistent_flows, row_count))
    join_condition = expr(
        "month = month(count_day) AND weekday = weekday(count_day) + 1"
    )
    site_year_window = "PARTITION BY count_point_id, year"
    adjusted_sql = f"if({IS_DAYTIME}, flow / coalesce(nullif(factor, 0), 1), NULL)"
    position_sql = f"int(ceil(hours * {design_rank} / {_HOURS_PER_YEAR}))"
    site_years = scratch.materialize(
        sizing.deal(consistent_flows, ["count_point_id", "year"], row_count)
        .join(factors, join_condition, "left")
        .selectExpr(
            "*",
            f"percentile({adjusted_sql}, 0.875) OVER ({site_year_window}) AS usual_peak",
        )
        .filter(f"NOT {is_outlier('flow', 'usual_peak')}")
        .groupBy("count_point_id", "year", "usual_peak")
        .agg(
            expr("count(*) AS hours"),
            expr("sort_array(collect_list(flow), false) AS flows"),
        )
        .selectExpr(
            "*", f"if(hours >= {_LONG_COUNT_HOURS}, {position_sql}, NULL) AS position"
        )
        .selectExpr("* EXCEPT (flows)", "get(flows, position - 1) AS measured")
        .filter(f"hours >= {min_hours}")
    )
    # Rounding keeps cardinality low, so the exact median needs little memory for any site count.
    ratio = site_years.selectExpr(
        "median(round(try_divide(measured, usual_peak), 3))"
    ).first()[0]
    design_flow = coalesce("measured", col("usual_peak") * (ratio or 1.0)).alias("flow")
    return site_years.select(
        "count_point_id", "year", "hours", "usual_peak", "position", design_flow
    )


def seasonal_factors(flows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Compute, per month and weekday, the ratio of flow to the mean for the same site and hour.

    Pass ``row_count``, the number of rows in ``flows`` or an upper bound, to skip counting them.
    """
    # A site has at most one count per hour. The aggregation and the window share one shuffle.
    repartitioned = sizing.deal(
        flows, ["count_point_id"], flows.count() if row_count is None else row_count
    )
    totals = repartitioned.groupBy(
        "count_point_id",
        "hour",
        expr("month(count_day) AS month"),
        expr("weekday(count_day) + 1 AS weekday"),
    ).agg(expr("count(*) AS counts"), expr("sum(flow) AS flow"))
    window = "OVER (PARTITION BY count_point_id, hour)"
    return (
        totals.selectExpr(
            "*",
            f"sum(counts) {window} AS all_counts",
            f"sum(flow) {window} AS all_flow",
        )
        .filter("all_counts >= 2")
        .groupBy("month", "weekday")
        .agg(
            expr("sum(counts) AS counts"),
            expr(
                "try_divide(sum(flow), sum(all_flow / all_counts * counts)) AS factor"
            ),
        )
    )


def level_shifts(flows: DataFrame, min_segment_years: int = 3) -> DataFrame:
    """Find the best single change point in each site's yearly mean daytime flow.

    Running variances from both ends give every split's squared error in one pass over the site's
    yearly means, avoiding the catastrophic cancellation of a sum-of-squares approach.
    """
    yearly_means = (
        flows.filter(IS_DAYTIME)
        .groupBy("count_point_id", "year")
        .agg(expr("sum(flow) / count(*) AS level"))
    )
    by_site = "PARTITION BY count_point_id"
    segment_windows = {
        "before": f"OVER ({by_site} ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "after": f"OVER ({by_site} ORDER BY year DESC ROWS UNBOUNDED PRECEDING)",
    }
    segment_stats = [
        f"{agg_func}(level) {window} AS {stat}_{segment}"
        for segment, window in segment_windows.items()
        for stat, agg_func in (
            ("years", "count"),
            ("mean", "avg"),
            ("variance", "var_pop"),
        )
    ]
    return (
        yearly_means.selectExpr("*", *segment_stats)
        .filter(f"least(years_before, years_after) >= {min_segment_years}")
        .selectExpr(
            "*",
            "years_before * variance_before + years_after * variance_after AS error",
        )
        .selectExpr("*", f"min(error) OVER ({by_site}) AS least_error")
        .filter(f"error <= least_error * (1 + {_TIE_TOLERANCE})")
        .selectExpr("*", f"min(year) OVER ({by_site}) AS shift_year")
        .filter("year = shift_year")
        .selectExpr(
            "count_point_id",
            "int(years_before + years_after) AS years",
            "shift_year",
            "mean_before",
            "mean_after",
            "try_divide(mean_after, mean_before) AS ratio",
        )
    )
