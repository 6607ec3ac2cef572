"""Split an archived input table into its original deliveries by arrival time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from roadgauge.sources import files

# Start dates of the archive's second and third deliveries.
DELIVERY_BOUNDARIES = (date(2010, 1, 1), date(2016, 1, 1))


def filter_received_between(
    rows: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return rows with ``received_at`` in ``[start, end)``. None means unbounded."""
    if start:
        rows = rows.filter(f"received_at >= TIMESTAMP_NTZ '{start.isoformat()}'")
    if end:
        rows = rows.filter(f"received_at < TIMESTAMP_NTZ '{end.isoformat()}'")
    return rows


def split_deliveries(
    rows: DataFrame, boundaries: Sequence[date] = DELIVERY_BOUNDARIES
) -> dict[int, DataFrame]:
    """Split rows by arrival time into deliveries numbered from 1. Each row is in exactly one."""
    date_ranges = zip([None, *boundaries], [*boundaries, None])
    return {
        number: filter_received_between(rows, *bounds)
        for number, bounds in enumerate(date_ranges, start=1)
    }


def hold_delivery(rows: DataFrame, inbox: str, number: int) -> Callable[[], None]:
    """Stage rows in a stream's input folder and return a callback that publishes them atomically.

    A delivery already published by an earlier run is not written again.
    """
    spark = rows.sparkSession
    target = f"{inbox}/delivery_{number}"
    if files.exists(spark, target):
        return lambda: None
    # Spark ignores folders that start with an underscore.
    staging_path = f"{inbox}/{files.unique_name('_draft')}"
    rows.write.parquet(staging_path)
    return partial(files.publish, spark, staging_path, target)
