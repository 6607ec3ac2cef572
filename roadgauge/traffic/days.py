"""A site's counting day: its gaps, its peaks and its estimated total.

All functions take current counts with a non-negative flow, so a site's day is at most 24 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from roadgauge.functions.clock import HOURS_PER_DAY, hour_to_timestamp
from roadgauge.operators import sizing
from roadgauge.plans.counts import DAYTIME_HOURS, IS_DAYTIME
from roadgauge.sources import scratch

_SITE_DAY_KEY = ("count_point_id", "count_day")
_SITE_DAY_WINDOW = f"OVER (PARTITION BY {', '.join(_SITE_DAY_KEY)} ORDER BY epoch_hour)"


def missing_hours(flows: DataFrame) -> DataFrame:
    """The uncounted hours between two counts of one day, with a linearly interpolated flow."""
    gaps = flows.selectExpr(
        "count_point_id",
        "epoch_hour",
        "flow",
        f"lead(flow) {_SITE_DAY_WINDOW} AS next_flow",
        f"lead(epoch_hour) {_SITE_DAY_WINDOW} - epoch_hour - 1 AS gap_hours",
    ).filter("gap_hours > 0")
    return gaps.selectExpr("*", "explode(sequence(1, gap_hours)) AS step").select(
        "count_point_id",
        hour_to_timestamp("epoch_hour + step").alias("count_time"),
        expr(
            "flow + double(next_flow - flow) * step / (gap_hours + 1) AS flow_estimate"
        ),
        "gap_hours",
    )


def daily_peaks(flows: DataFrame, span_hours: int = 3) -> DataFrame:
    """Each day's total, busiest hour and busiest fully counted span; the earliest wins ties."""
    following = [
        f"lead(flow, {step}) {_SITE_DAY_WINDOW}" for step in range(1, span_hours)
    ]
    unbroken = (
        f"lead(hour, {span_hours - 1}) {_SITE_DAY_WINDOW} = hour + {span_hours - 1}"
    )
    span_total = f"if({unbroken}, {' + '.join(['bigint(flow)', *following])}, NULL) AS span_total"

    # A volume and its hour packed into one number keep the maximum in a hash aggregate.
    def best(volume: str) -> str:
        return f"max({volume} * 32L + 31 - hour)"

    measures = [
        "int(count(*)) AS hours",
        "sum(flow) AS total",
        f"int(31 - {best('flow')} % 32) AS peak_hour",
        "max(flow) AS peak_flow",
        f"int(31 - {best('span_total')} % 32) AS busiest_start",
        "max(span_total) AS busiest_total",
    ]
    spans = flows.selectExpr(*_SITE_DAY_KEY, "hour", "flow", span_total)
    return spans.groupBy(*_SITE_DAY_KEY).agg(*map(expr, measures))


def daily_flows(flows: DataFrame) -> DataFrame:
    """The 24-hour flow of each day with a full daytime count.

    It is measured where all hours were counted. Elsewhere the daytime flow is expanded by the
    ratio that measured days show on the same day of the week.
    """
    days = scratch.materialize(
        flows.groupBy(*_SITE_DAY_KEY)
        .agg(
            expr(f"count_if({IS_DAYTIME}) AS daytime_hours"),
            expr(f"sum(if({IS_DAYTIME}, flow, 0)) AS daytime_flow"),
            expr(f"count(*) = {HOURS_PER_DAY} AS measured"),
            expr("sum(flow) AS counted_flow"),
        )
        .filter(f"daytime_hours = {len(DAYTIME_HOURS)}")
        .selectExpr("*", "weekday(count_day) AS weekday")
    )
    per_weekday = days.filter("measured").groupBy("weekday")
    seven_factors = per_weekday.agg(
        expr("try_divide(sum(counted_flow), sum(daytime_flow)) AS factor")
    )
    return days.join(broadcast(seven_factors), "weekday", "left").selectExpr(
        *_SITE_DAY_KEY,
        "daytime_flow",
        "measured",
        "if(measured, double(counted_flow), daytime_flow * factor) AS daily_flow",
    )


def annual_average_flows(daily: DataFrame, factors: DataFrame) -> DataFrame:
    """Each site's annual average daily flow, from its daily flows in a year.

    A site is counted on a day or two, which may be a summer Friday or a winter Sunday. Dividing by
    the seasonal factor of the month and weekday turns each into an estimate for an average day.
    Sizing the tasks reads the daily flows once more, so they should be stored.
    """
    known = daily.filter("daily_flow IS NOT NULL")
    # Nearly every day is a group of its own, so grouping before the shuffle would only fill memory.
    dated = sizing.deal(known, ["count_point_id"], known.count()).selectExpr(
        "*", "month(count_day) AS month", "weekday(count_day) + 1 AS weekday"
    )
    # There are at most 12 x 7 factors.
    adjusted = dated.join(
        broadcast(factors.filter("factor > 0")), ["month", "weekday"], "left"
    )
    return adjusted.groupBy("count_point_id", expr("year(count_day) AS year")).agg(
        expr("count(*) AS days"),
        expr("count_if(measured) AS measured_days"),
        expr("avg(daily_flow / nvl(factor, 1)) AS average_daily_flow"),
    )
