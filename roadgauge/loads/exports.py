"""Exports for tools outside the warehouse.

An export is a plain Parquet folder at a fixed path. It is written to a temporary sibling folder
and moved into place only once complete. The previous export is archived in the sibling folder
``_replaced``, and a folder that is not an export is never overwritten. Each export function
returns the rows read back from its output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from roadgauge.functions.clock import minute_to_timestamp
from roadgauge.operators import sizing
from roadgauge.operators.joins import dimension_join, fits_broadcast
from roadgauge.operators.numbering import with_global_row_number
from roadgauge.plans.star import Star
from roadgauge.schemas import AUTHORITY_CODE
from roadgauge.sources import files

# Marks a folder as an export. Parquet readers skip names that start with an underscore.
_EXPORT_MARKER = "_roadgauge_export"


def export_sorted_observations(observations: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``sorted_observations`` in a folder, with one range of ``seq`` per file.

    ``seq`` is the global row number, ordered by authority, time and line number.
    """
    keys = ["authority", "epoch_minute", "line_no"]
    numbered = with_global_row_number(
        observations.select(*keys, "weather"), keys, "seq"
    ).select(
        "seq",
        "line_no",
        "authority",
        minute_to_timestamp().alias("observed_at"),
        "weather",
    )
    return _publish(numbered, folder, "sorted_observations")


def wide_facts(star: Star) -> DataFrame:
    """Denormalize the facts by joining all four dimensions, replacing surrogate keys with names."""
    # Safe to broadcast: one row per day and seven vehicle types, regardless of data volume.
    dates = broadcast(star.dates.withColumnRenamed("id", "date_id"))
    vehicle_types = broadcast(
        star.vehicle_types.withColumnRenamed("type_id", "vehicle_type_id")
    )
    wide = star.facts.join(dates, "date_id").join(vehicle_types, "vehicle_type_id")
    wide = dimension_join(wide, star.authorities, [AUTHORITY_CODE])
    wide = dimension_join(
        wide, star.weathers.withColumnRenamed("id", "weather_id"), ["weather_id"]
    )
    return wide.select(
        AUTHORITY_CODE,
        "local_authority_name",
        "region_name",
        "year",
        "month",
        "day",
        "hour",
        "weather",
        "type_name",
        "count",
    )


def export_wide_facts(star: Star, folder: str) -> DataFrame:
    """Overwrite ``wide_facts`` in a folder, partitioned by year."""
    # Each write task sorts by year, and one input split of stored facts is far too large to sort.
    wide = wide_facts(star)
    year_sizes = sizing.group_sizes(wide, "year")
    cluster_keys = [AUTHORITY_CODE, "month", "day", "hour", "type_name"]

    def repartition_for_write(df: DataFrame) -> DataFrame:
        return sizing.deal_in_order(
            df, "year", year_sizes, cluster_keys, sizing.FACTS_PER_TASK
        )

    if fits_broadcast(star.authorities) and fits_broadcast(star.weathers):
        # Broadcast joins preserve partitioning, so shuffle the narrow facts before joining names.
        facts = repartition_for_write(_with_day_and_class(star)).select(
            *star.facts.columns
        )
        wide = wide_facts(replace(star, facts=facts))
    else:
        wide = repartition_for_write(wide).drop("_task")
    return _publish(wide, folder, "wide_facts", partition_by="year")


def _with_day_and_class(star: Star) -> DataFrame:
    """Add each fact's date and vehicle type name, taking the minimum per key to avoid fan-out."""
    dates = star.dates.groupBy(expr("id AS date_id")).agg(
        expr("min(struct(year, month, day)) AS earliest")
    )
    vehicle_types = star.vehicle_types.groupBy(expr("type_id AS vehicle_type_id")).agg(
        expr("min(type_name) AS type_name")
    )
    dated_facts = star.facts.join(
        broadcast(dates.select("date_id", "earliest.*")), "date_id"
    )
    return dated_facts.join(broadcast(vehicle_types), "vehicle_type_id")


def _publish(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    target_path = f"{folder}/{name}"
    target_exists = files.exists(spark, target_path)
    if target_exists and not files.exists(spark, f"{target_path}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{target_path} exists and is not an export")
    temp_path = f"{folder}/{files.unique_name('_draft')}"
    df.write.parquet(temp_path, partitionBy=partition_by)
    files.make_folder(spark, f"{temp_path}/{_EXPORT_MARKER}")
    if target_exists:
        archive_path = files.make_folder(spark, f"{folder}/_replaced")
        files.publish(spark, target_path, f"{archive_path}/{files.unique_name(name)}")
    files.publish(spark, temp_path, target_path)
    return spark.read.schema(df.schema).parquet(target_path).select(*df.columns)
