"""Streaming join of traffic counts to weather observations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import MINUTES_PER_HOUR, hour_to_timestamp
from roadgauge.functions.text import mentions_rain
from roadgauge.operators.joins import salted_join
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.observations import observations
from roadgauge.sources import scratch
from roadgauge.sources.batch_table import BatchTable
from roadgauge.streaming.job import StreamJob

_HOUR_KEY = ("count_time", "authority")
_COUNT_KEY = ("count_point_id", *_HOUR_KEY)
_HOUR_SCHEMA = (
    "authority STRING, count_time TIMESTAMP_NTZ, observations BIGINT, rainy BIGINT, "
    "last_weather STRING"
)


class CountsWithWeather(StreamJob):
    """Enrich each counted site and hour with its authority's weather during that hour.

    A stream-stream outer join requires a watermark and cannot update emitted rows. Instead, both
    streams are unioned, and each micro-batch updates the hourly weather summaries and rejoins the
    counts for the affected days. The result does not depend on which side arrives first.
    """

    inputs = ("traffic_counts", "weather_log")

    @cached_property
    def weather_hours(self) -> BatchTable:
        """State table of observations aggregated per authority and hour."""
        return self.table(
            "weather_hours", f"{_HOUR_SCHEMA}, last_minute BIGINT", "count_time"
        )

    @cached_property
    def joined(self) -> BatchTable:
        """Output table of counts joined to their hourly weather summary."""
        schema = f"count_point_id BIGINT, {_HOUR_SCHEMA}"
        return self.table("counts_with_weather", schema, "count_time")

    def prepare(self, raw_counts: DataFrame, weather_log: DataFrame) -> DataFrame:
        counts = (
            valid_counts(raw_counts)
            .filter("count_point_id IS NOT NULL")
            .select(*_COUNT_KEY)
        )
        weather = observations(weather_log).select(
            "authority",
            hour_to_timestamp(f"floor(epoch_minute / {MINUTES_PER_HOUR})").alias(
                "count_time"
            ),
            expr("1L AS observations"),
            expr(f"bigint({mentions_rain('weather')}) AS rainy"),
            expr("weather AS last_weather"),
            expr("epoch_minute AS last_minute"),
        )
        return counts.unionByName(weather, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = scratch.materialize(batch_df)
        partitions = self.joined.partitions_of(batch_df)
        hourly_weather = (
            self.weather_hours.read(partitions)
            .unionByName(
                batch_df.filter("count_point_id IS NULL").drop("count_point_id")
            )
            .groupBy(*_HOUR_KEY)
            .agg(
                expr("sum(observations) AS observations"),
                expr("sum(rainy) AS rainy"),
                expr(
                    "min(struct(-last_minute, last_weather)).last_weather AS last_weather"
                ),
                expr("max(last_minute) AS last_minute"),
            )
        )
        self.weather_hours.replace(batch_id, hourly_weather, partitions)

        new_counts = batch_df.filter("count_point_id IS NOT NULL").select(*_COUNT_KEY)
        counts = self.joined.read(partitions).select(*_COUNT_KEY).union(new_counts)
        joined = salted_join(
            counts.distinct(), self.weather_hours.read(partitions), _HOUR_KEY, "left"
        )
        self.joined.replace(
            batch_id, joined.fillna(0, ["observations", "rainy"]), partitions
        )

    def result(self) -> DataFrame:
        return self.joined.read()
