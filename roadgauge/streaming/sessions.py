"""Gap-based sessionization of each site's hourly counts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.operators.joins import shuffle_join
from roadgauge.plans.counts import valid_counts
from roadgauge.sources import scratch
from roadgauge.sources.batch_table import BatchTable
from roadgauge.streaming.job import StreamJob

_SITE_HOUR_KEY = ("count_point_id", "count_time")


class CountSessions(StreamJob):
    """Group each site's counted hours into sessions using a four-hour inactivity gap.

    Sessions can only grow or merge. Each hour in a micro-batch is treated as its own session and
    merged with nearby stored sessions, so historical counts are never rescanned. A state table of
    processed hours prevents duplicates from being counted twice.
    """

    inputs = ("traffic_counts",)
    BREAK = "INTERVAL 4 HOURS"

    @cached_property
    def seen(self) -> BatchTable:
        """State table of every site and hour processed, used for deduplication."""
        schema = "count_point_id BIGINT, count_time TIMESTAMP_NTZ"
        return self.table("counted_hours", schema, "count_time")

    @cached_property
    def sessions(self) -> BatchTable:
        """Output table of sessions, partitioned by start date."""
        schema = (
            "count_point_id BIGINT, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ, "
            "hours BIGINT, max_flow INT"
        )
        return self.table("sessions", schema, "first_time")

    @cached_property
    def running_on(self) -> BatchTable:
        """Index from each ``day`` to the earlier start dates of sessions that extend into it."""
        return self.table("running_on", "day DATE, first_day DATE", "day")

    def prepare(self, raw_counts: DataFrame) -> DataFrame:
        site_counts = valid_counts(raw_counts).filter("count_point_id IS NOT NULL")
        return site_counts.select(*_SITE_HOUR_KEY, "flow")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        site_hours = scratch.materialize(
            batch_df.groupBy(*_SITE_HOUR_KEY).agg(expr("max(flow) AS max_flow"))
        )
        bounds_sql = f"array(count_time - {self.BREAK}, count_time + {self.BREAK})"
        nearby_days = self.seen.partitions_of(
            site_hours.selectExpr(f"explode({bounds_sql}) AS count_time")
        )
        self.seen.append(
            batch_id,
            shuffle_join(
                site_hours, self.seen.read(nearby_days), _SITE_HOUR_KEY, "left_anti"
            ),
        )

        def to_sessions(df: DataFrame, hours_sql: str, max_flow_sql: str) -> DataFrame:
            return df.selectExpr(*_SITE_HOUR_KEY, "count_time", hours_sql, max_flow_sql)

        earlier_starts = self.running_on.read(nearby_days).selectExpr(
            "first_day AS first_time"
        )
        partitions = {*nearby_days, *self.sessions.partitions_of(earlier_starts)}
        partial_sessions = (
            self.sessions.read(partitions)
            .union(to_sessions(self.seen.written_by(batch_id), "1L", "NULL"))
            .union(to_sessions(site_hours, "0L", "max_flow"))
        )
        self.sessions.replace(batch_id, self._merge(partial_sessions), partitions)
        self.running_on.append(
            batch_id, _explode_later_days(self.sessions.written_by(batch_id))
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge each site's sessions that overlap or are less than the inactivity gap apart.

        The input is already deduplicated: at most three partial sessions share a site and start hour.
        """
        site_window = "PARTITION BY count_point_id ORDER BY first_time"
        preceding_window = (
            f"OVER ({site_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        continues_session = (
            f"first_time < max(last_time) {preceding_window} + {self.BREAK}"
        )
        return (
            partial_sessions.selectExpr("*", f"if({continues_session}, 0, 1) AS starts")
            .selectExpr("*", f"sum(starts) OVER ({site_window}) AS session")
            .groupBy("count_point_id", "session")
            .agg(
                expr("min(first_time) AS first_time"),
                expr("max(last_time) AS last_time"),
                expr("sum(hours) AS hours"),
                expr("max(max_flow) AS max_flow"),
            )
        )


def _explode_later_days(sessions: DataFrame) -> DataFrame:
    """Return the distinct pairs of a session's ``first_day`` and each later ``day`` it spans."""
    by_start = sessions.groupBy(expr("date(first_time) AS first_day"))
    max_spans = by_start.agg(
        expr("max(datediff(date(last_time), date(first_time))) AS nights")
    )
    offsets = max_spans.filter("nights > 0").selectExpr(
        "*", "explode(sequence(1, nights)) AS night"
    )
    return offsets.selectExpr("date_add(first_day, night) AS day", "first_day")
