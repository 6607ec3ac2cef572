"""The four dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgauge.functions.clock import days_of_year_sql
from roadgauge.functions.keys import with_date_key, with_weather_key
from roadgauge.operators.screening import ValidationResult
from roadgauge.plans.observations import conditions
from roadgauge.schemas import (
    AUTHORITY_CODE,
    UNKNOWN_WEATHER,
    UNKNOWN_WEATHER_ID,
    VEHICLE_CLASSES,
    WAREHOUSE_SCHEMAS,
)
from roadgauge.sources.tables import literal_table


def authority_dimension(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the authority dimension by joining authorities to regions on area and region code.

    Empty strings are treated as null. Unmatched authorities are dropped and duplicates are kept.
    """

    def nullify_empty_strings(df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(
            "area", *(f"nullif({name}, '') AS {name}" for name in columns)
        )

    authority_columns = (AUTHORITY_CODE, "local_authority_name", "region_ons_code")
    region_names = nullify_empty_strings(regions, "region_ons_code", "region_name")
    return (
        nullify_empty_strings(authorities, *authority_columns)
        .join(region_names, ["area", "region_ons_code"])
        .selectExpr(*authority_columns, "region_name")
    )


def region_members(dimension: DataFrame) -> DataFrame:
    """Return distinct ``authority`` and ``region_ons_code`` pairs from the authority dimension."""
    pairs = dimension.selectExpr(f"{AUTHORITY_CODE} AS authority", "region_ons_code")
    return pairs.filter("authority IS NOT NULL").distinct()


def weather_dimension(weather_log: DataFrame | ValidationResult) -> DataFrame:
    """Build the weather dimension: one keyed row per distinct condition, plus an unknown member."""
    return keyed_conditions(conditions(weather_log))


def keyed_conditions(lines: DataFrame) -> DataFrame:
    """Build the weather dimension from parsed log lines, which must all have a ``weather``."""
    distinct_df = lines.select("weather").distinct()
    keyed_df = with_weather_key(distinct_df).selectExpr("weather_id AS id", "weather")
    unknown_member = [(UNKNOWN_WEATHER_ID, UNKNOWN_WEATHER)]
    return keyed_df.union(
        literal_table(
            keyed_df.sparkSession, unknown_member, WAREHOUSE_SCHEMAS["weathers"]
        )
    )


def year_range(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Return one row per ``year`` in the inclusive range, or no rows if the bounds are reversed."""
    years = spark.range(first_year, max(first_year, last_year + 1), numPartitions=1)
    return years.selectExpr("int(id) AS year")


def date_dimension(years: DataFrame) -> DataFrame:
    """Build the date dimension with one keyed row per day of the given distinct years."""
    days = years.selectExpr(f"explode({days_of_year_sql('year')}) AS date")
    return with_date_key(days, "date", "id").selectExpr(
        "id", "year(date) AS year", "month(date) AS month", "day(date) AS day"
    )


def vehicle_type_dimension(spark: SparkSession) -> DataFrame:
    """Build the vehicle type dimension from the seven vehicle classes."""
    classes = enumerate(VEHICLE_CLASSES, start=1)
    return literal_table(spark, classes, WAREHOUSE_SCHEMAS["vehicle_types"]).coalesce(1)
