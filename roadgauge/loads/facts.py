"""Load the fact table. The weather dimension must be loaded first."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from roadgauge.loads import quarantine
from roadgauge.loads.dimensions import declare
from roadgauge.operators.joins import dimension_join
from roadgauge.operators.screening import ValidationResult
from roadgauge.plans.counts import screen_counts
from roadgauge.plans.facts import FactOptions, build_facts
from roadgauge.plans.observations import screen_lines
from roadgauge.schemas import UNKNOWN_WEATHER, UNKNOWN_WEATHER_ID
from roadgauge.session import run_concurrently
from roadgauge.sources import scratch
from roadgauge.sources.catalog import Database


def load_facts(
    warehouse: Database,
    raw_counts: DataFrame | ValidationResult,
    log: DataFrame | ValidationResult,
    options: FactOptions = FactOptions(),
    strict: bool = False,
) -> DataFrame:
    """Overwrite the fact table and return the stored rows.

    Invalid counts and unparseable lines are quarantined, or fail the load if ``strict``. A weather
    condition missing from the stored dimension always fails the load. A failed load leaves the
    existing facts unchanged.
    """
    with scratch.short_lived_steps(warehouse.spark):
        counts, lines = validate_inputs(raw_counts, log, strict)
        # Finish all checks before writing the facts, which is the most expensive step.
        facts, *_ = run_concurrently(
            warehouse.spark,
            partial(_build_facts_with_stored_ids, warehouse, counts, lines, options),
            partial(declare, warehouse, "facts"),
            partial(_require_known_conditions, warehouse, lines),
            partial(warehouse.store, quarantine.REJECTED_COUNTS, counts.rejected),
            partial(warehouse.store, quarantine.UNREADABLE_LINES, lines.rejected),
        )
        return warehouse.overwrite("facts", facts)


def append_facts(
    warehouse: Database,
    raw_counts: DataFrame | ValidationResult,
    log: DataFrame | ValidationResult,
    options: FactOptions = FactOptions(),
    strict: bool = False,
) -> DataFrame:
    """Append facts for a new batch of counts and return the full table.

    Rows are not deduplicated against the stored facts. For batches that may overlap earlier ones,
    use ``roadgauge.incremental.facts``. Facts are written last, so a failed call appends none.
    """
    with scratch.short_lived_steps(warehouse.spark):
        counts, lines = validate_inputs(raw_counts, log, strict)
        facts, *_ = run_concurrently(
            warehouse.spark,
            partial(_build_facts_with_stored_ids, warehouse, counts, lines, options),
            partial(_require_known_conditions, warehouse, lines),
            partial(declare, warehouse, "facts"),
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.append, quarantine.REJECTED_COUNTS, counts.rejected),
            partial(warehouse.store, quarantine.UNREADABLE_LINES, lines.rejected),
        )
        return warehouse.append("facts", facts)


def validate_inputs(
    raw_counts: DataFrame | ValidationResult,
    log: DataFrame | ValidationResult,
    strict: bool = False,
) -> tuple[ValidationResult, ValidationResult]:
    """Parse and validate counts and log once per load. Raise on invalid rows if ``strict``."""
    spark = (log.accepted if isinstance(log, ValidationResult) else log).sparkSession
    counts, lines = run_concurrently(
        spark, partial(screen_counts, raw_counts), partial(screen_lines, log)
    )
    if strict:
        quarantine.raise_on_bad_rows(counts.rejected, "invalid count")
        quarantine.raise_on_bad_rows(lines.rejected, "unreadable log line")
    return counts, lines


def _read_weather_ids(warehouse: Database) -> DataFrame:
    """Read weather IDs, excluding the placeholder. An observed "Not defined" has a regular ID."""
    is_placeholder = f"id = {UNKNOWN_WEATHER_ID} AND weather = '{UNKNOWN_WEATHER}'"
    conditions = warehouse.read("weathers").filter(f"NOT ({is_placeholder})")
    return conditions.withColumnRenamed("id", "weather_id")


def _require_known_conditions(warehouse: Database, lines: ValidationResult) -> None:
    conditions = lines.accepted.select("weather").distinct()
    unmatched = conditions.join(_read_weather_ids(warehouse), "weather", "left_anti")
    quarantine.raise_on_bad_rows(unmatched, "condition missing from the weathers table")


def _build_facts_with_stored_ids(
    warehouse: Database,
    counts: ValidationResult,
    lines: ValidationResult,
    options: FactOptions,
) -> DataFrame:
    look_up_ids = partial(
        dimension_join, dimension=_read_weather_ids(warehouse), keys=["weather"]
    )
    return build_facts(counts.accepted, lines.accepted, options, look_up_ids)
