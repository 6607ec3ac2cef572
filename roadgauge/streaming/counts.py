"""Streaming jobs that consume traffic counts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadgauge.functions.clock import hour_to_timestamp, timestamp_hour_sql
from roadgauge.incremental.current_counts import CurrentCountStore
from roadgauge.incremental.facts import FactStore, prepare_weather
from roadgauge.plans.counts import EPOCH_HOUR, DEDUP_ORDER, valid_counts, with_verdict
from roadgauge.sources import scratch
from roadgauge.sources.batch_table import BatchTable
from roadgauge.streaming.job import StreamJob


class FactLoad(StreamJob):
    """Load incoming counts into the fact table, matched to static weather observations."""

    inputs = ("traffic_counts",)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        observed: DataFrame,
        period: str = "month",
    ):
        super().__init__(spark, base_dir, period)
        self.store = FactStore(spark, base_dir, period)
        self.tables += self.store.table, self.store.rejected
        self._weather = prepare_weather(observed)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add_delivery(batch_id, batch_df, self._weather)

    def result(self) -> DataFrame:
        return self.store.read().drop("batch")


class HourlyTotals(StreamJob):
    """Maintain traffic totals per authority and hour, applying corrections as they arrive.

    The job upserts the current counts and re-aggregates the days affected by each micro-batch.
    This also retracts a count from its old authority when a correction reassigns it.
    """

    inputs = ("traffic_counts",)

    @cached_property
    def current(self) -> CurrentCountStore:
        """Store of the latest count per site and hour."""
        store = CurrentCountStore(self.spark, self.folder, self.period)
        self.tables.append(store.table)
        return store

    @cached_property
    def totals(self) -> BatchTable:
        """Output table of totals per authority and hour."""
        schema = "authority STRING, count_time TIMESTAMP_NTZ, sites LONG, cycles LONG, flow LONG"
        return self.table("hourly_totals", schema, "count_time")

    def prepare(self, raw_counts: DataFrame) -> DataFrame:
        site_counts = valid_counts(raw_counts).filter("count_point_id IS NOT NULL")
        return site_counts.select("count_point_id", "count_time", *DEDUP_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.current.merge(batch_id, batch_df)
        hourly_groups = self.current.table.read(partitions).groupBy(
            "count_time", "authority"
        )
        totals = hourly_groups.agg(
            expr("count(*) AS sites"),
            expr("sum(pedal_cycles) AS cycles"),
            expr("sum(all_motor_vehicles) AS flow"),
        )
        self.totals.replace(batch_id, totals, partitions)

    def result(self) -> DataFrame:
        return self.totals.read()


class DeliveryMonitor(StreamJob):
    """Track volume, invalid rows and lateness per area in four-week windows starting each Monday.

    The state is only one small row per area and week, so it fits in Spark's state store.
    """

    inputs = ("traffic_counts",)
    output_mode = "update"
    LATE_AFTER = "INTERVAL 7 DAYS"
    STATE_PARTITIONS = 4

    @cached_property
    def windows(self) -> BatchTable:
        """Output table of delivery metrics per area and window."""
        return self.table(
            "delivery_windows",
            "area STRING, window_start DATE, row_count BIGINT, invalid BIGINT, late BIGINT, "
            "max_delay_hours BIGINT",
        )

    def stream_session(self) -> SparkSession:
        # A stream keeps one state file per shuffle partition, and the count is fixed on first run.
        # With a cluster's typical setting, every micro-batch would write thousands of empty files.
        session = self.spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", self.STATE_PARTITIONS)
        return session

    def prepare(self, raw_counts: DataFrame) -> DataFrame:
        validated = with_verdict(raw_counts).selectExpr(
            "area",
            "received_at",
            f"if(verdict = 'valid', {EPOCH_HOUR}, NULL) AS epoch_hour",
        )
        # Windows align to 1970-01-01, a Thursday, so a four-day offset starts them on Mondays.
        window = F.window("received_at", "28 days", "7 days", "4 days")
        delay_sql = f"bigint({timestamp_hour_sql('received_at')}) - epoch_hour"
        return (
            validated.withColumn("count_time", hour_to_timestamp())
            .groupBy("area", window)
            .agg(
                expr("count(*) AS row_count"),
                expr("count_if(epoch_hour IS NULL) AS invalid"),
                expr(f"count_if(received_at > count_time + {self.LATE_AFTER}) AS late"),
                expr(f"max({delay_sql}) AS max_delay_hours"),
            )
            .selectExpr("* EXCEPT (window)", "date(window.start) AS window_start")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the state store, so do it exactly once, even on a retry.
        self.windows.upsert(
            batch_id, scratch.materialize(batch_df), ["area", "window_start"]
        )

    def result(self) -> DataFrame:
        return self.windows.read()
