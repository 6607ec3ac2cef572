"""The regional report as a materialized table, refreshed incrementally with each delivery."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadgauge.incremental.facts import FactStore
from roadgauge.plans.star import Star
from roadgauge.reports.totals import traffic_by_region_year_class
from roadgauge.sources.batch_table import BatchTable

_KEY_COLUMNS = ("region_name", "year", "type_name")
_KEY_SCHEMA = "region_name STRING, year INT, type_name STRING"


class RegionReport:
    """Traffic totals by region, year and class, with the underlying facts and a change log.

    A refresh aggregates only the delivery's new facts and adds the result to the stored totals.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        self.facts = FactStore(spark, folder, period)
        self.totals = BatchTable(
            spark, f"{folder}/region_report", f"{_KEY_SCHEMA}, total BIGINT"
        )
        self.changes = BatchTable(
            spark,
            f"{folder}/region_report_changes",
            f"{_KEY_SCHEMA}, old_total BIGINT, new_total BIGINT",
        )

    def refresh(
        self, batch_id: int, delivery: DataFrame, weather: BatchTable, dimensions: Star
    ) -> DataFrame:
        """Merge a delivery into the report and return the inserted or updated rows.

        The three tables commit sequentially, and each skips batches it has already committed. The
        refresh is therefore idempotent and safe to rerun after an interrupted or completed run.
        """
        self.facts.add_delivery(batch_id, delivery, weather)
        batch_star = replace(dimensions, facts=self.facts.table.written_by(batch_id))
        existing = self.totals.read().selectExpr("*", "total AS old_total")
        merged = (
            existing.unionByName(
                traffic_by_region_year_class(batch_star), allowMissingColumns=True
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(expr("sum(old_total) AS old_total"), expr("sum(total) AS new_total"))
        )
        self.changes.append(
            batch_id, merged.filter("old_total IS DISTINCT FROM new_total")
        )
        changed = self.changes.written_by(batch_id)
        self.totals.upsert(
            batch_id,
            changed.selectExpr(*_KEY_COLUMNS, "new_total AS total"),
            _KEY_COLUMNS,
        )
        return changed
