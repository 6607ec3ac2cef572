"""Build the full star schema and resume interrupted loads."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

from pyspark.sql import DataFrame

from roadgauge.loads import dimensions
from roadgauge.loads.facts import load_facts, validate_inputs
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.dimensions import keyed_conditions
from roadgauge.plans.facts import FactOptions, build_facts
from roadgauge.plans.observations import parse_lines, screen_lines
from roadgauge.plans.star import Star
from roadgauge.schemas import CALENDAR_YEARS, WAREHOUSE_SCHEMAS
from roadgauge.session import run_concurrently
from roadgauge.sources import scratch
from roadgauge.sources.catalog import FILE_FORMATS, Database
from roadgauge.sources.extracts import AUTHORITIES, COUNTS, REGIONS, RawFolder
from roadgauge.sources.load_record import LoadAttemptLog
from roadgauge.sources.tables import Inputs, literal_table

# A load plan lists groups of tables. Groups run concurrently; tables in a group load sequentially.
SEQUENTIAL_LOAD_PLAN = (tuple(WAREHOUSE_SCHEMAS),)
PARALLEL_LOAD_PLAN = (("weathers", "facts"), ("dates", "vehicle_types", "authorities"))

# The (surrogate key, measure) expressions summed for each table's control totals.
_CONTROL_TOTALS = {
    "weathers": ("id", None),
    "facts": ("bigint(weather_id) + date_id", "count"),
    "dates": ("id", None),
    "vehicle_types": ("type_id", None),
    "authorities": (None, None),
}


@dataclass(frozen=True)
class LoadSettings:
    """Warehouse load settings: calendar years, file format, fact options and strict mode."""

    years: tuple[int, int] = CALENDAR_YEARS
    file_format: str = dimensions.DEFAULT_FORMAT
    facts: FactOptions = FactOptions()
    strict: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"format must be one of {FILE_FORMATS}, not {self.file_format!r}"
            )


class LoadFailedError(RuntimeError):
    """Raised when a table fails to load. Completed tables are kept for the next attempt."""

    def __init__(self, attempt: int, table: str):
        super().__init__(f"attempt {attempt} failed while loading {table}")
        self.attempt = attempt
        self.table = table


def create_warehouse(
    warehouse: Database, file_format: str = dimensions.DEFAULT_FORMAT
) -> None:
    """Reset the database and create the five warehouse tables."""
    LoadAttemptLog(warehouse).note("reset")
    warehouse.reset()
    create = partial(dimensions.declare, warehouse, file_format=file_format)
    run_concurrently(
        warehouse.spark, *(partial(create, table) for table in WAREHOUSE_SCHEMAS)
    )


def load_warehouse(
    raw: RawFolder, warehouse: Database, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Rebuild a warehouse from a folder of raw files and return its control totals.

    The counts and log are validated first, so a validation failure leaves the warehouse unchanged.
    """
    inputs = raw.read_inputs(numbered_log=settings.facts.line_order)
    with scratch.short_lived_steps(warehouse.spark):
        counts, lines = validate_inputs(
            inputs.counts, inputs.weather_log, settings.strict
        )
        create_warehouse(warehouse, settings.file_format)
        validated_inputs = replace(inputs, counts=counts, weather_log=lines)
        resume_load(validated_inputs, warehouse, settings, PARALLEL_LOAD_PLAN)
    return control_totals(warehouse)


def reload_tables(
    raw: RawFolder,
    warehouse: Database,
    tables: Collection[str],
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Reload the given tables, reading only their raw files, and return all control totals."""
    if unknown_tables := sorted(set(tables) - WAREHOUSE_SCHEMAS.keys()):
        raise ValueError(f"the warehouse has no {', '.join(unknown_tables)}")
    counts = log = authorities = regions = None
    with scratch.short_lived_steps(warehouse.spark):
        if "facts" in tables:
            log = raw.read_log(settings.facts.line_order)
            counts, log = validate_inputs(raw.read(COUNTS), log, settings.strict)
        elif "weathers" in tables:
            log = raw.read_log()
        if "authorities" in tables:
            authorities, regions = raw.read(AUTHORITIES), raw.read(REGIONS)
        steps = _build_load_steps(
            Inputs(counts, log, authorities, regions), warehouse, settings
        )
        for table, step in steps.items():
            dimensions.declare(warehouse, table, settings.file_format)
            if table in tables:
                step()
    return control_totals(warehouse)


def resume_load(
    inputs: Inputs,
    warehouse: Database,
    settings: LoadSettings = LoadSettings(),
    load_plan: Sequence[Sequence[str]] = SEQUENTIAL_LOAD_PLAN,
) -> None:
    """Load the tables not completed by an earlier attempt, logging the outcome of each.

    Raises ``LoadFailedError`` if a table cannot be loaded. That table keeps its existing rows.
    """
    attempt_log = LoadAttemptLog(warehouse)
    pending = WAREHOUSE_SCHEMAS.keys() - attempt_log.completed()
    if not pending:
        return
    attempt = attempt_log.attempts() + 1
    attempt_log.note("started", attempt)
    steps = _build_load_steps(inputs, warehouse, settings)

    def load_group(group: Sequence[str]) -> None:
        for table in (table for table in group if table in pending):
            try:
                dimensions.declare(warehouse, table, settings.file_format)
                steps[table]()
            except Exception as exc:
                attempt_log.note("failed", attempt, table)
                raise LoadFailedError(attempt, table) from exc
            attempt_log.note("completed", attempt, table)

    with scratch.short_lived_steps(warehouse.spark):
        run_concurrently(
            warehouse.spark, *(partial(load_group, group) for group in load_plan)
        )


def store_star(inputs: Inputs, warehouse: Database) -> Star:
    """Load the five tables with default settings and no quarantine, and return the star schema.

    Facts and weathers share the parsed log. It is cached rather than written out, so the counts
    can be aggregated concurrently.
    """
    parsed = parse_lines(inputs.weather_log.select("value")).filter(
        "weather IS NOT NULL"
    )
    parsed = parsed.select("status", "authority", "epoch_minute", "weather").persist()

    def write_table(table: str, build_df: Callable[[], DataFrame]) -> None:
        df, _ = run_concurrently(
            warehouse.spark, build_df, partial(dimensions.declare, warehouse, table)
        )
        warehouse.overwrite(table, df)

    def build_facts_df() -> DataFrame:
        return build_facts(valid_counts(inputs.counts), parsed.filter("status = 'ok'"))

    try:
        run_concurrently(
            warehouse.spark,
            partial(write_table, "weathers", partial(keyed_conditions, parsed)),
            partial(write_table, "facts", build_facts_df),
            partial(dimensions.load_dates, warehouse),
            partial(dimensions.load_vehicle_types, warehouse),
            partial(
                dimensions.load_authorities,
                warehouse,
                inputs.authorities,
                inputs.regions,
            ),
        )
    finally:
        parsed.unpersist()
    return Star(**{table: warehouse.read(table) for table in WAREHOUSE_SCHEMAS})


def control_totals(warehouse: Database) -> DataFrame:
    """Return each stored table's row count, key sum and measure sum for load reconciliation."""

    def sum_sql(expr: str | None) -> str:
        return f"coalesce(sum({expr}), 0L)" if expr else "bigint(NULL)"

    totals = [
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"{sum_sql(key_expr)} AS id_sum",
            f"{sum_sql(measure_expr)} AS total",
        )
        for table, (key_expr, measure_expr) in _CONTROL_TOTALS.items()
    ]
    return reduce(DataFrame.union, totals)


def build_load_report(warehouse: Database) -> DataFrame:
    """Return the control totals of a finished load, with the attempt that completed each table."""
    completed = LoadAttemptLog(warehouse).completed().items()
    attempts = literal_table(
        warehouse.spark, completed, "table_name STRING, completed_in INT"
    )
    return attempts.join(control_totals(warehouse), "table_name")


def _build_load_steps(
    inputs: Inputs, warehouse: Database, settings: LoadSettings
) -> dict[str, Callable[[], DataFrame]]:
    get_lines = cache(partial(screen_lines, inputs.weather_log))
    strict = settings.strict
    return {
        "weathers": lambda: dimensions.load_weathers(warehouse, get_lines(), strict),
        "facts": lambda: load_facts(
            warehouse, inputs.counts, get_lines(), settings.facts, strict
        ),
        "dates": partial(dimensions.load_dates, warehouse, settings.years),
        "vehicle_types": partial(dimensions.load_vehicle_types, warehouse),
        "authorities": partial(
            dimensions.load_authorities, warehouse, inputs.authorities, inputs.regions
        ),
    }
