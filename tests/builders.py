"""Builders for small input tables. All test rows created with these helpers are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadgauge.schemas import (
    AUTHORITY_CODE,
    RAW_AUTHORITY_CODE,
    INPUT_SCHEMAS,
    VEHICLE_CLASSES,
)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
DEFAULT_RECEIVED_AT = datetime(2006, 11, 1)


def count(
    site=1,
    authority="A",
    day="2006-10-31",
    hour=8,
    values=(1, 2, 3, 4, 5, 6, 20),
    received=DEFAULT_RECEIVED_AT,
    area="North",
) -> dict:
    """Build a raw traffic count row."""
    return {
        "count_point_id": site,
        RAW_AUTHORITY_CODE: authority,
        "count_date": day,
        "hour": hour,
        **dict(zip(VEHICLE_CLASSES, values, strict=True)),
        "area": area,
        "received_at": received,
    }


def car_only_values(num_cars: int) -> tuple[int, ...]:
    """Return the seven vehicle class values for an hour with only car traffic."""
    return (0, 0, num_cars, 0, 0, 0, num_cars)


def report(authority="A", day="31/10/2006", time="08:00", weather="Light rain") -> str:
    """Format a weather log line."""
    return (
        f"Report for the area {authority} on {day} at {time} "
        f"the observer noted these weather conditions: {weather}"
    )


def log(
    *lines: str, first_line: int = 0, received: datetime = DEFAULT_RECEIVED_AT
) -> list[dict]:
    """Build weather log rows with consecutive line numbers."""
    return [
        {"line_no": line_no, "value": line, "received_at": received}
        for line_no, line in enumerate(lines, first_line)
    ]


def authority(code="A", name="Aton", region="R", area="North") -> dict:
    """Build a row for an area's authority list."""
    return {
        AUTHORITY_CODE: code,
        "local_authority_name": name,
        "region_ons_code": region,
        "area": area,
    }


def region_row(code="R", name="Fenbury", area="North") -> dict:
    """Build a row for an area's region list."""
    return {"region_ons_code": code, "region_name": name, "area": area}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in INPUT_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(c, _ARROW_TYPES[dtype]) for c, dtype in columns])
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), INPUT_SCHEMAS[name])


def make_counts_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "traffic_counts", list(rows))


def make_log_df(spark: SparkSession, *lines: str) -> DataFrame:
    return make_df(spark, "weather_log", log(*lines))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def row_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a Counter of row tuples for order-independent comparison."""
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())
