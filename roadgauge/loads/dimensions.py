"""Load the dimension tables. Each load overwrites its table and returns the stored rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from roadgauge.loads import quarantine
from roadgauge.operators.screening import ValidationResult
from roadgauge.plans import dimensions
from roadgauge.plans.observations import screen_lines
from roadgauge.schemas import CALENDAR_YEARS, WAREHOUSE_SCHEMAS
from roadgauge.sources import scratch
from roadgauge.sources.catalog import Database

DEFAULT_FORMAT = "orc"


def declare(warehouse: Database, table: str, file_format: str = DEFAULT_FORMAT) -> None:
    """Create one of the five warehouse tables. An existing table keeps its rows and format."""
    warehouse.create(table, WAREHOUSE_SCHEMAS[table], file_format)


def load_authorities(
    warehouse: Database, authorities: DataFrame, regions: DataFrame
) -> DataFrame:
    """Load the geography dimension from each area's authority and region lists."""
    declare(warehouse, "authorities")
    return warehouse.overwrite(
        "authorities", dimensions.authority_dimension(authorities, regions)
    )


def load_weathers(
    warehouse: Database, log: DataFrame | ValidationResult, strict: bool = False
) -> DataFrame:
    """Load the weather dimension. Quarantine lines with no condition, or raise if ``strict``."""
    with scratch.short_lived_steps(warehouse.spark):
        lines = screen_lines(log)
        rejected = lines.rejected.filter("status = 'too_short'").drop("status")
        if strict:
            quarantine.raise_on_bad_rows(rejected, "log line without a condition")
        declare(warehouse, "weathers")
        store_rejects = partial(
            warehouse.store, quarantine.LINES_WITHOUT_CONDITION, rejected
        )
        return warehouse.overwrite(
            "weathers", dimensions.weather_dimension(lines), [store_rejects]
        )


def load_dates(
    warehouse: Database,
    years: tuple[int, int] = CALENDAR_YEARS,
    covering: DataFrame | None = None,
) -> DataFrame:
    """Load the date dimension for the ``years`` range, plus any ``year`` in ``covering``."""
    calendar_years = dimensions.year_range(warehouse.spark, *years)
    if covering is not None:
        calendar_years = calendar_years.union(covering.select("year")).distinct()
    declare(warehouse, "dates")
    return warehouse.overwrite("dates", dimensions.date_dimension(calendar_years))


def load_vehicle_types(warehouse: Database) -> DataFrame:
    """Load the seven vehicle classes."""
    declare(warehouse, "vehicle_types")
    return warehouse.overwrite(
        "vehicle_types", dimensions.vehicle_type_dimension(warehouse.spark)
    )
