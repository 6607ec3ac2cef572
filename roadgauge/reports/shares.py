"""Reports on traffic share by weather condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.classes import type_name
from roadgauge.operators.joins import with_group_total
from roadgauge.plans.star import Star
from roadgauge.reports.totals import (
    aggregate_by_authority,
    roll_up_totals,
    with_vehicle_type_name,
)
from roadgauge.schemas import UNKNOWN_WEATHER_ID


def weather_share_by_class(star: Star) -> DataFrame:
    """Compute the share of each class's traffic by condition in a single scan of the facts.

    Class totals are computed before joining the weather dimension. Shares therefore sum to less
    than 1 if a weather id is missing from it, and to more than 1 if two conditions share an id.
    """
    keys = ("weather_id", "vehicle_type_id")
    facts_df = star.facts.fillna({"weather_id": UNKNOWN_WEATHER_ID})
    totals_df = roll_up_totals(
        aggregate_by_authority(facts_df, star.authorities, *keys), *keys
    )
    with_class_total_df = with_group_total(
        totals_df, ["vehicle_type_id"], class_total="total"
    )
    return (
        with_vehicle_type_name(with_class_total_df, star)
        .join(star.weathers.withColumnRenamed("id", "weather_id"), "weather_id")
        .groupBy("weather", "type_name")
        .agg(expr("try_divide(sum(total), max(class_total)) AS share"))
    )


def weather_share_by_usual_spelling(
    facts_df: DataFrame, authorities_df: DataFrame, spellings_df: DataFrame
) -> DataFrame:
    """Compute the share of each class's traffic by condition, using canonical spellings.

    ``facts_df`` must contain the ``weather`` text, which ``spellings_df`` maps to ``canonical``.
    """
    keys = ("vehicle_type_id", "weather")
    totals_df = roll_up_totals(
        aggregate_by_authority(facts_df, authorities_df, *keys), *keys
    )
    mapped_df = totals_df.join(spellings_df.select("weather", "canonical"), "weather")
    canonical_totals_df = roll_up_totals(mapped_df, "vehicle_type_id", "canonical")
    return with_group_total(
        canonical_totals_df, ["vehicle_type_id"], whole="total"
    ).select(
        expr("canonical AS weather"),
        type_name(),
        "total",
        expr("try_divide(total, whole) AS share"),
    )


def weather_share_by_region(
    facts_df: DataFrame, authorities_df: DataFrame
) -> DataFrame:
    """Compute the percentage of traffic by condition within each region and class.

    ``facts_df`` must contain the ``weather`` text, so conditions with colliding keys stay separate.
    """
    totals_df = aggregate_by_authority(
        facts_df, authorities_df, "vehicle_type_id", "weather"
    )
    keys = ["region_name", "vehicle_type_id"]
    return with_group_total(
        roll_up_totals(totals_df, *keys, "weather"), keys, whole="total"
    ).select(
        "region_name",
        type_name(),
        "weather",
        "total",
        expr("try_divide(100D * total, whole) AS share_pct"),
    )
