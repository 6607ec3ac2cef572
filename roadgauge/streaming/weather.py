"""Streaming jobs that consume the weather log."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import minute_to_timestamp
from roadgauge.functions.keys import hash_text
from roadgauge.loads.quarantine import LINES_WITHOUT_CONDITION
from roadgauge.plans.matching import OUTAGE_THRESHOLD_MINUTES
from roadgauge.plans.observations import (
    lines_without_condition,
    observations,
    with_condition,
)
from roadgauge.schemas import (
    INPUT_SCHEMAS,
    UNKNOWN_WEATHER,
    UNKNOWN_WEATHER_ID,
    WAREHOUSE_SCHEMAS,
)
from roadgauge.session import run_concurrently
from roadgauge.sources import scratch
from roadgauge.sources.batch_table import BatchTable
from roadgauge.sources.tables import literal_table
from roadgauge.streaming.job import StreamJob


class WeatherDimension(StreamJob):
    """Maintain the weather dimension, with each condition's line count and first arrival time.

    Conditions are hash-partitioned into buckets by key. A micro-batch reads and rewrites only the
    affected buckets, skipping nearly all the old one-off remarks that make up most of the table.
    """

    inputs = ("weather_log",)
    BUCKETS = 1024
    _SCHEMA = f"{WAREHOUSE_SCHEMAS['weathers']}, line_count BIGINT, first_received_at TIMESTAMP_NTZ"

    @cached_property
    def dimension(self) -> BatchTable:
        """Dimension table, seeded with the row for unknown weather."""
        table = self.table(
            "weathers", self._SCHEMA, partition_by=f"pmod(id, {self.BUCKETS})"
        )
        seed_rows = [(UNKNOWN_WEATHER_ID, UNKNOWN_WEATHER, 0, None)]
        table.append(-1, literal_table(self.spark, seed_rows, self._SCHEMA))
        return table

    @cached_property
    def rejected(self) -> BatchTable:
        """Quarantine table for log lines without a weather condition."""
        return self.table(LINES_WITHOUT_CONDITION, INPUT_SCHEMAS["weather_log"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(self.rejected.append, batch_id, lines_without_condition(batch_df)),
            partial(self._upsert, batch_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.dimension.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = scratch.materialize(
            with_condition(batch_df)
            .filter("weather IS NOT NULL")
            .groupBy("weather")
            .agg(
                expr("count(*) AS line_count"),
                expr("min(received_at) AS first_received_at"),
            )
            .withColumn("id", hash_text("weather"))
        )
        buckets = self.dimension.partitions_of(updates)
        merged = (
            self.dimension.read(buckets)
            .unionByName(updates)
            .groupBy("id", "weather")
            .agg(
                expr("sum(line_count) AS line_count"),
                expr("min(first_received_at) AS first_received_at"),
            )
        )
        self.dimension.replace(batch_id, merged, buckets)


class LatestWeather(StreamJob):
    """Track each authority's two latest timeline entries, the only state the job needs."""

    inputs = ("weather_log",)

    @cached_property
    def latest(self) -> BatchTable:
        """Output table of the latest and previous weather, with one row per authority."""
        return self.table(
            "latest_weather",
            "authority STRING, observed_at TIMESTAMP_NTZ, weather STRING, "
            "previous_at TIMESTAMP_NTZ, previous_weather STRING",
        )

    def prepare(self, weather_log: DataFrame) -> DataFrame:
        return observations(weather_log).select("authority", "observed_at", "weather")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self.latest.read().selectExpr(
            "authority", "stack(2, observed_at, weather, previous_at, previous_weather)"
        )
        recency_window = "OVER (PARTITION BY authority ORDER BY observed_at DESC)"
        # Spark pushes down the rank filter, so each task shuffles only two rows per authority.
        latest_two = (
            batch_df.union(existing.dropna())
            .groupBy("observed_at", "authority")
            .agg(expr("min(weather) AS weather"))
            .selectExpr("*", f"row_number() {recency_window} AS recency")
            .filter("recency <= 2")
        )
        with_previous = latest_two.selectExpr(
            "*",
            f"lead(observed_at) {recency_window} AS previous_at",
            f"lead(weather) {recency_window} AS previous_weather",
        )
        self.latest.replace(batch_id, with_previous.filter("recency = 1"))

    def result(self) -> DataFrame:
        return self.latest.read()


class WeatherOutages(StreamJob):
    """Detect gaps in the weather log long enough to leave counts without a weather match.

    Time is bucketed into blocks the length of the outage threshold, so no outage fits inside one.
    The first and last observation per block are then enough to detect every outage, which bounds
    the state at 92 rows per authority and year regardless of log volume. A late-arriving line
    updates its block, which shortens, splits or retracts the surrounding outage.
    """

    inputs = ("weather_log",)

    @cached_property
    def blocks(self) -> BatchTable:
        """State table of the first and last observed minute per authority and block."""
        return self.table(
            "observed_blocks", "authority STRING, first BIGINT, last BIGINT"
        )

    @cached_property
    def outages(self) -> BatchTable:
        """Output table of outages as of the latest micro-batch."""
        return self.table(
            "outages",
            "authority STRING, silent_from TIMESTAMP_NTZ, silent_until TIMESTAMP_NTZ, "
            "minutes BIGINT",
        )

    def prepare(self, weather_log: DataFrame) -> DataFrame:
        return observations(weather_log).selectExpr(
            "authority", "epoch_minute AS first", "epoch_minute AS last"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        blocks = (
            self.blocks.read()
            .union(batch_df)
            .groupBy(
                "authority", expr(f"floor(first / {OUTAGE_THRESHOLD_MINUTES}) AS block")
            )
            .agg(expr("min(first) AS first"), expr("max(last) AS last"))
        )
        self.blocks.replace(batch_id, blocks)
        next_start_sql = "lead(first) OVER (PARTITION BY authority ORDER BY first)"
        gaps = self.blocks.read().selectExpr("*", f"{next_start_sql} - last AS minutes")
        outages = gaps.filter(f"minutes >= {OUTAGE_THRESHOLD_MINUTES}").withColumns(
            {
                "silent_from": minute_to_timestamp("last"),
                "silent_until": minute_to_timestamp("last + minutes"),
            }
        )
        self.outages.replace(batch_id, outages)

    def result(self) -> DataFrame:
        return self.outages.read()
