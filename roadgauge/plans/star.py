"""The star schema as five DataFrames, read from the warehouse or derived from the raw inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from roadgauge.functions.classes import get_class_ids
from roadgauge.plans import dimensions
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.facts import build_facts
from roadgauge.plans.observations import materialize_observations
from roadgauge.schemas import CALENDAR_YEARS, WAREHOUSE_SCHEMAS
from roadgauge.sources.catalog import Database
from roadgauge.sources.load_record import LoadAttemptLog
from roadgauge.sources.tables import Inputs


@dataclass(frozen=True)
class Star:
    """The fact table and its four dimensions."""

    facts: DataFrame
    weathers: DataFrame
    dates: DataFrame
    vehicle_types: DataFrame
    authorities: DataFrame

    @classmethod
    def stored(cls, warehouse: Database) -> Star:
        """The tables of a loaded warehouse. One whose load has not finished is refused."""
        if unfinished := LoadAttemptLog(warehouse).unfinished():
            raise RuntimeError(
                f"the load has not finished {', '.join(unfinished)}; resume it"
            )
        return cls(**{table: warehouse.read(table) for table in WAREHOUSE_SCHEMAS})

    @classmethod
    def derived(
        cls,
        inputs: Inputs,
        years: tuple[int, int] = CALENDAR_YEARS,
        facts: DataFrame | None = None,
    ) -> Star:
        """Build DataFrames over the raw inputs with the rows that a default load would write.

        Building the fact plan scans all counts and the weather log. Pass ``facts`` to skip this.
        """
        spark = inputs.counts.sparkSession
        if facts is None:
            observations_df = materialize_observations(inputs.weather_log)
            facts = build_facts(valid_counts(inputs.counts), observations_df)
        return cls(
            facts=facts,
            weathers=dimensions.weather_dimension(inputs.weather_log),
            dates=dimensions.date_dimension(dimensions.year_range(spark, *years)),
            vehicle_types=dimensions.vehicle_type_dimension(spark),
            authorities=dimensions.authority_dimension(
                inputs.authorities, inputs.regions
            ),
        )

    def only_classes(self, classes: Sequence[str]) -> Star:
        """Return a copy with the facts filtered to the given vehicle classes."""
        class_filter = col("vehicle_type_id").isin(get_class_ids(classes))
        return replace(self, facts=self.facts.filter(class_filter))

    def facts_with_year(self, how: str = "inner") -> DataFrame:
        """Join the facts to the date dimension to add ``year``.

        The date dimension is safe to broadcast: it has one row per day regardless of data volume.
        """
        dates_df = broadcast(self.dates.selectExpr("id AS date_id", "year"))
        return self.facts.join(dates_df, "date_id", how)
