"""Entry points for the reports. Each reads the input tables in ``data_dir``.

The four standard reports load the star schema first and read the stored tables. If the warehouse
is already loaded, call the functions in ``totals`` and ``shares`` with ``Star.stored``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadgauge.functions.classes import get_class_ids
from roadgauge.functions.clock import with_calendar_columns
from roadgauge.loads.warehouse import store_star
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.dimensions import authority_dimension
from roadgauge.plans.facts import build_weather_text_spans, merged_facts
from roadgauge.plans.observations import observations
from roadgauge.plans.star import Star
from roadgauge.quality.conditions import spelling_map
from roadgauge.reports import charts, shares, totals
from roadgauge.schemas import AUTHORITY_CODE, CALENDAR_YEARS, VEHICLE_CLASSES
from roadgauge.sources import tables
from roadgauge.sources.catalog import Database

# Regions plotted as separate series in the yearly chart.
CHART_REGIONS = (
    "Brackenmoor",
    "Coldharrow",
    "Fenbury",
    "Glenmarrow",
    "Marldown",
    "Oakhollow",
    "Saltreach",
    "Skerrish",
    "Tarnwick",
    "Wexmere",
)


def _build_star_schema(spark: SparkSession, data_dir: str) -> Star:
    return Star.derived(tables.read_inputs(spark, data_dir))


def _run_warehouse_report(
    report_fn: Callable[[Star], DataFrame],
    inputs: tables.Inputs,
    output_dir: str | None,
    classes: Sequence[str],
) -> DataFrame:
    """Load the warehouse, run ``report_fn`` on it and publish a view named after the function."""
    star = store_star(inputs, Database(inputs.counts.sparkSession, output_dir))
    return charts.publish_view(
        report_fn(star.only_classes(classes)), report_fn.__name__
    )


def _read_authority_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return authority_dimension(*tables.read_area_lists(spark, data_dir))


def _build_denormalized_facts(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = VEHICLE_CLASSES,
    with_weather: bool = False,
) -> DataFrame:
    """Build facts with time columns, and optionally the weather text, instead of hashed keys."""
    spans_df = build_weather_text_spans(
        observations(tables.read_weather_log(spark, data_dir))
    )
    facts_df = merged_facts(
        valid_counts(tables.read_counts(spark, data_dir)),
        spans_df if with_weather else spans_df.drop("weather"),
    ).filter(col("vehicle_type_id").isin(get_class_ids(classes)))
    return with_calendar_columns(facts_df).withColumnRenamed(
        "authority", AUTHORITY_CODE
    )


def traffic_by_decade_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classes: Sequence[str] = VEHICLE_CLASSES,
) -> DataFrame:
    """Report total traffic by decade and hour of the day."""
    inputs = tables.read_inputs(spark, data_dir)
    return _run_warehouse_report(
        totals.traffic_by_decade_hour, inputs, output_dir, classes
    )


def traffic_by_class(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classes: Sequence[str] = VEHICLE_CLASSES,
) -> DataFrame:
    """Report total traffic for each vehicle class."""
    inputs = tables.read_inputs(spark, data_dir)
    return _run_warehouse_report(totals.traffic_by_class, inputs, output_dir, classes)


def weather_share_by_class(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classes: Sequence[str] = VEHICLE_CLASSES,
) -> DataFrame:
    """Report the share of each vehicle class's traffic by weather condition."""
    inputs = tables.read_inputs(spark, data_dir)
    return _run_warehouse_report(
        shares.weather_share_by_class, inputs, output_dir, classes
    )


def traffic_by_region_year_class(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classes: Sequence[str] = VEHICLE_CLASSES,
) -> DataFrame:
    """Report total traffic by region, year and vehicle class."""
    inputs = tables.read_inputs(spark, data_dir)
    return _run_warehouse_report(
        totals.traffic_by_region_year_class, inputs, output_dir, classes
    )


def pivot_decade_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data with one row per decade and one column per hour."""
    return charts.pivot_decade_hour(
        totals.traffic_by_decade_hour(_build_star_schema(spark, data_dir))
    )


def pivot_weather_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data with one row per condition and one share column per vehicle class."""
    return charts.pivot_weather_class(
        shares.weather_share_by_class(_build_star_schema(spark, data_dir))
    )


def pivot_year_region(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = CHART_REGIONS
) -> DataFrame:
    """Return chart data with one row per year and one column per region."""
    report_df = totals.traffic_by_region_year_class(_build_star_schema(spark, data_dir))
    return charts.pivot_year_region(report_df, regions)


def weather_share_by_region(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = (
        "pedal_cycles",
        "two_wheeled_motor_vehicles",
        "cars_and_taxis",
    ),
) -> DataFrame:
    """Compare regions by the percentage of the given classes' traffic in each condition."""
    facts_df = _build_denormalized_facts(spark, data_dir, classes, with_weather=True)
    return shares.weather_share_by_region(
        facts_df, _read_authority_dimension(spark, data_dir)
    )


def weather_share_by_usual_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each class's traffic by condition, using canonical spellings."""
    facts_df = _build_denormalized_facts(spark, data_dir, with_weather=True)
    spellings_df = spelling_map(observations(tables.read_weather_log(spark, data_dir)))
    return shares.weather_share_by_usual_spelling(
        facts_df, _read_authority_dimension(spark, data_dir), spellings_df
    )


def decade_change_selected_classes(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = ("pedal_cycles", "buses_and_coaches", "all_hgvs"),
) -> DataFrame:
    """Compare the calendar's two decades hour by hour for the given classes."""
    facts_df = _build_denormalized_facts(spark, data_dir, classes).filter(
        col("year").between(*CALENDAR_YEARS)
    )
    return totals.decade_change(facts_df, _read_authority_dimension(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic for a drill-down from the grand total to year, region and authority."""
    return totals.traffic_rollup(
        _build_denormalized_facts(spark, data_dir),
        _read_authority_dimension(spark, data_dir),
    )


def preview_largest_facts(
    spark: SparkSession, data_dir: str, size: int = 15
) -> DataFrame:
    """Return the top ``size`` facts by count as a quick sanity check of a load."""
    return totals.largest_facts(
        _build_denormalized_facts(spark, data_dir, with_weather=True), size
    )
