"""Predict a site's hourly motor traffic.

``log(1 + flow)`` is modelled as the site's baseline level for that hour of the day, plus weekday,
month, weather and yearly trend effects shared by all sites. With one parameter per site and hour,
the model is too large for a single machine, so it is stored as three tables, fitted with
aggregations and applied with joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from roadgauge.functions.numeric import count_from_log
from roadgauge.operators.joins import dimension_join, shuffle_join
from roadgauge.plans.counts import IS_DAYTIME
from roadgauge.plans.facts import build_weather_text_spans, to_weather_id_spans
from roadgauge.plans.matching import join_spans
from roadgauge.schemas import UNKNOWN_WEATHER_ID
from roadgauge.sources.catalog import Database

# Maps each shared term to the SQL expression for a count's category.
_TERMS = {
    "weekday": "weekday(count_day)",
    "month": "month(count_day)",
    "trend": "0",
    "weather": "weather_id",
}
# Shrink each effect towards zero by adding this many pseudo-observations with no effect.
_PRIOR_COUNTS = 50
_TREND_ORIGIN = 2010
# Round parameters to mask floating-point differences caused by summation order across tasks.
_DECIMALS = 6


def with_weather_id(flows: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the matching ``weather_id`` to current flows, defaulting to the unknown weather ID."""
    joined = join_spans(
        flows,
        to_weather_id_spans(build_weather_text_spans(observations)),
        "left",
        salted=True,
    )
    return joined.fillna({"weather_id": UNKNOWN_WEATHER_ID})


def train(model_db: Database, history: DataFrame) -> None:
    """Fit the model to current flows that have a ``weather_id``, and store it."""
    log_flows = history.selectExpr("*", "log1p(flow) AS target")
    effects = model_db.store("flow_effects", _estimate_shared_effects(log_flows))
    daytime_level_sql = (
        f"avg(if({IS_DAYTIME}, level, NULL)) OVER (PARTITION BY count_point_id)"
    )
    site_levels = model_db.store(
        "flow_site_levels",
        _with_shared_effect(log_flows, effects)
        .groupBy("count_point_id", "hour")
        .agg(expr(f"round(avg(target - shared), {_DECIMALS}) AS level"))
        .selectExpr("*", f"round({daytime_level_sql}, {_DECIMALS}) AS daytime_level"),
    )
    model_db.store(
        "flow_day_curve",
        site_levels.groupBy("hour").agg(
            expr(f"round(avg(level - daytime_level), {_DECIMALS}) AS typical_offset"),
            expr(f"round(avg(level), {_DECIMALS}) AS typical_level"),
        ),
    )


def predict(model_db: Database, df: DataFrame) -> DataFrame:
    """Add the stored model's ``predicted`` flow to rows with a site, calendar and ``weather_id``.

    An unseen hour at a known site uses the site's daytime level plus the mean offset for that
    hour. An unseen site uses the mean level across sites for that hour.
    """
    site_levels = (
        model_db.read("flow_site_levels")
        .groupBy("count_point_id", "daytime_level")
        .agg(expr("map_from_entries(collect_list(struct(hour, level))) AS levels"))
    )
    with_effects = _with_shared_effect(df, model_db.read("flow_effects"))
    hourly_profile = broadcast(model_db.read("flow_day_curve"))
    joined = shuffle_join(with_effects, site_levels, ["count_point_id"], "left")
    level_sql = "coalesce(levels[hour], daytime_level + nvl(typical_offset, 0), typical_level, 0)"
    return joined.join(hourly_profile, "hour", "left").selectExpr(
        *df.columns, f"{count_from_log(f'{level_sql} + shared')} AS predicted"
    )


def _estimate_shared_effects(log_flows: DataFrame) -> DataFrame:
    """Estimate each effect from the deviations of log flows from their site and hour mean.

    That mean includes the observation itself, which scales its deviation by ``1 - 1/n``. The
    weights correct for this, so a site with a single count does not contribute to any effect.
    """
    window = "OVER (PARTITION BY count_point_id, hour)"
    deviations = log_flows.selectExpr(
        "*",
        f"target - avg(target) {window} AS deviation",
        f"year - avg(year) {window} AS years",
        f"1 - 1 / count(*) {window} AS weight",
    )
    stack_args = ", ".join(
        f"'{term}', {category}, "
        + (
            "deviation * years, years * years"
            if term == "trend"
            else "deviation, weight"
        )
        for term, category in _TERMS.items()
    )
    effect_sql = f"round(sum(deviation) / (sum(weight) + {_PRIOR_COUNTS}), {_DECIMALS}) AS effect"
    return (
        deviations.selectExpr(
            f"stack({len(_TERMS)}, {stack_args}) AS (term, category, deviation, weight)"
        )
        .groupBy("term", "category")
        .agg(expr(effect_sql))
    )


def _with_shared_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``shared``, the sum of the effects that apply to a row."""
    joined = df.selectExpr("*", *(f"{sql} AS _{term}" for term, sql in _TERMS.items()))
    for term in _TERMS:
        term_effects = effects.filter(f"term = '{term}'").selectExpr(
            f"category AS _{term}", f"effect AS {term}_effect"
        )
        # Weather conditions are free text, so their cardinality is unbounded. Calendar terms have
        # at most twelve categories and are always safe to broadcast.
        if term == "weather":
            joined = dimension_join(joined, term_effects, [f"_{term}"], "left")
        else:
            joined = joined.join(broadcast(term_effects), f"_{term}", "left")
    categorical = [f"nvl({term}_effect, 0)" for term in _TERMS if term != "trend"]
    trend = f"nvl(trend_effect, 0) * (year - {_TREND_ORIGIN})"
    return joined.selectExpr(
        *df.columns, f"{' + '.join([*categorical, trend])} AS shared"
    )
