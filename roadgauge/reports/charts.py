"""Pivot reports for charts and publish them as SQL views.

Every pivot lists its values explicitly, which keeps the schema stable and avoids an extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit

from roadgauge.functions.clock import HOURS_PER_DAY
from roadgauge.schemas import VEHICLE_CLASSES

OTHER_REGIONS = "other_regions"


def publish_view(report: DataFrame, view_name: str) -> DataFrame:
    """Register a report as a temporary view and return a DataFrame that reads from it."""
    report.createOrReplaceTempView(view_name)
    return report.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:name)", {"name": view_name}
    )


def pivot_decade_hour(report: DataFrame) -> DataFrame:
    """Pivot the decade report to one row per decade with columns ``h00`` to ``h23``."""
    labelled_df = report.selectExpr("*", "format_string('h%02d', hour) AS label")
    labels = [f"h{hour:02d}" for hour in range(HOURS_PER_DAY)]
    return labelled_df.groupBy("decade").pivot("label", labels).sum("total")


def pivot_weather_class(report: DataFrame) -> DataFrame:
    """Pivot the weather report to one row per condition with a share column per class."""
    return (
        report.groupBy("weather").pivot("type_name", list(VEHICLE_CLASSES)).avg("share")
    )


def pivot_year_region(report: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Pivot the regional report by year, with a column per given region and one for the rest."""
    labels = [*(region.lower() for region in regions), OTHER_REGIONS]
    if len(set(labels)) < len(labels):
        raise ValueError("the regions' names must differ in more than case")
    label_map = create_map(
        *(lit(text) for pair in zip(regions, labels) for text in pair)
    )
    region_label = label_map.cast("map<string, string>")[col("region_name")]
    labelled_df = report.withColumn("label", coalesce(region_label, lit(OTHER_REGIONS)))
    return labelled_df.groupBy("year").pivot("label", labels).sum("total")
