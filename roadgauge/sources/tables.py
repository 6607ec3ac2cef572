"""Readers for the input tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadgauge.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """The four raw warehouse inputs. Loads also accept pre-validated counts and log lines."""

    counts: DataFrame
    weather_log: DataFrame
    authorities: DataFrame
    regions: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw counts: one row per site and hour, plus duplicates, corrections and errors."""
    return read_table(spark, data_dir, "traffic_counts")


def read_weather_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the free-text weather log, one row per line."""
    return read_table(spark, data_dir, "weather_log")


def read_area_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the authority and region lookup tables for all areas."""
    return (
        read_table(spark, data_dir, "area_authorities"),
        read_table(spark, data_dir, "area_regions"),
    )


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read all four warehouse inputs."""
    return Inputs(
        read_counts(spark, data_dir),
        read_weather_log(spark, data_dir),
        *read_area_lists(spark, data_dir),
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select a schema's columns by name and cast them safely. A missing column is an error."""
    return rows.selectExpr(*schema.names).to(schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the plan, so reading it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
