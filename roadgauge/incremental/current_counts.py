"""Incrementally maintained table of the latest counts for each site and hour."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadgauge.functions.clock import hour_to_timestamp, period_sql
from roadgauge.functions.packing import pack_ints, unpack_ints
from roadgauge.incremental.facts import get_count_quarantine_table
from roadgauge.operators import sizing
from roadgauge.operators.joins import apply_bitmasks, build_bitmasks, outside_masks
from roadgauge.plans.counts import (
    DEDUP_ORDER,
    LATEST_RECORD,
    get_invalid_counts,
    valid_counts,
)
from roadgauge.schemas import CLASS_COLUMNS, VEHICLE_CLASSES
from roadgauge.session import run_concurrently
from roadgauge.sources import scratch
from roadgauge.sources.batch_table import BatchTable, RowFilter

_KEY_COLUMNS = ("count_point_id", "count_time")
_DAY_SQL = period_sql("day", "count_time")
_SITE_DAY_EXPRS = {
    "key": "bigint(count_point_id)",
    "position": "unix_date(date(count_time))",
}
_SCHEMA = (
    f"count_point_id BIGINT, count_time TIMESTAMP_NTZ, authority STRING, {CLASS_COLUMNS}, "
    "received_at TIMESTAMP_NTZ, first_received_at TIMESTAMP_NTZ"
)


class CurrentCountStore:
    """Current counts partitioned by day, with one directory per calendar ``period``.

    A merge keeps the latest record (by ``DEDUP_ORDER``) and the earliest arrival time per key, so
    batches can arrive in any order. Only the days present in the batch are rewritten. When those
    days hold many existing rows, only the rows that the batch could replace are shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        self.spark = spark
        self.table = BatchTable.by_day(
            spark, f"{folder}/current_counts", _SCHEMA, "count_time", period
        )
        self.rejected = get_count_quarantine_table(spark, folder)

    def add_delivery(self, batch: int, delivery_df: DataFrame) -> None:
        """Merge a delivery, quarantining rows that are invalid or have no site ID."""
        valid_df = valid_counts(delivery_df).filter("count_point_id IS NOT NULL")
        run_concurrently(
            self.spark,
            partial(self.merge, batch, valid_df),
            partial(
                self.rejected.append,
                batch,
                get_invalid_counts(delivery_df, need_site=True),
            ),
        )

    def merge(self, batch: int, counts: DataFrame) -> list[int]:
        """Upsert valid counts that have a site ID and return the affected days."""
        incoming_sizes = self.table.sizes_of(counts)
        days = sorted(incoming_sizes)
        if self.table.has(batch):
            return days
        incoming_df = counts.selectExpr(
            *_KEY_COLUMNS, *DEDUP_ORDER, "received_at AS first_received_at"
        )
        incoming_df = _deduplicate_skewed_days(incoming_df, incoming_sizes)
        with scratch.short_lived_steps(self.spark):
            candidates_df, sizes, unaffected_filter = self._rivals(
                counts, incoming_sizes
            )
            partitioned_df = self._deal(
                candidates_df.unionByName(incoming_df), incoming_sizes + sizes
            )
            self.table.replace(
                batch,
                _deduplicate_counts(partitioned_df, "_task"),
                days,
                arranged=True,
                spare=unaffected_filter,
            )
        return days

    def _deal(self, df: DataFrame, sizes: Counter[int]) -> DataFrame:
        """Repartition the rows in a single shuffle shared by the merge and the write.

        Rows for the same site and day stay in one partition. Columns that vary by hour are packed
        and the rest repeat across rows, so the shuffle data compresses well.
        """
        hourly_cols = ("hour", *VEHICLE_CLASSES)
        date_hour_df = df.withColumns(
            {"hour": expr("hour(count_time)"), "count_time": expr("date(count_time)")}
        )
        partitioned_df = self.table.deal(
            pack_ints(date_hour_df, hourly_cols),
            sizes,
            ["count_point_id"],
            sizing.ROWS_PER_TASK,
        )
        count_time = hour_to_timestamp("unix_date(count_time) * 24 + hour")
        return (
            unpack_ints(partitioned_df, hourly_cols)
            .withColumn("count_time", count_time)
            .drop("hour")
        )

    def _rivals(
        self, counts: DataFrame, incoming_sizes: Counter[int]
    ) -> tuple[DataFrame, Counter[int], RowFilter | None]:
        """Return the existing rows to merge, their daily sizes and an optional filter for the rest.

        With many sites, nearly every stored day receives some late data. Merging whole days would
        then shuffle the full history on every batch, so only the affected site-days are merged.
        """
        existing_df = self.table.read(sorted(incoming_sizes))
        sizes = self.table.sizes_of(existing_df)
        excess_rows = sum(
            max(size - incoming_sizes[day], 0) for day, size in sizes.items()
        )
        if excess_rows <= 2 * sizing.ROWS_PER_TASK:
            return existing_df, sizes, None
        late_df = counts.filter(_build_day_predicate(sizes))
        masks_df = scratch.materialize(build_bitmasks(late_df, **_SITE_DAY_EXPRS))
        candidates_df = scratch.materialize(
            apply_bitmasks(existing_df, masks_df, **_SITE_DAY_EXPRS)
        )
        return (
            candidates_df,
            self.table.sizes_of(candidates_df),
            partial(outside_masks, masks=masks_df, **_SITE_DAY_EXPRS),
        )


def _deduplicate_skewed_days(incoming_df: DataFrame, sizes: Counter[int]) -> DataFrame:
    """Pre-deduplicate days on which a single site has enough rows to overload its task.

    This costs an extra sort and shuffle. Days that are large only because they have many sites
    need neither, since they are already split across tasks by site.
    """
    large_days = [day for day, size in sizes.items() if size > sizing.ROWS_PER_TASK]
    if not large_days:
        return incoming_df
    skewed_days = sizing.find_skewed_groups(
        incoming_df.filter(_build_day_predicate(large_days)),
        _DAY_SQL,
        ["count_point_id"],
    )
    if not skewed_days:
        return incoming_df
    is_skewed = _build_day_predicate(skewed_days)
    return incoming_df.filter(f"NOT ({is_skewed})").unionByName(
        _deduplicate_counts(incoming_df.filter(is_skewed))
    )


def _build_day_predicate(days: Iterable[int]) -> str:
    return f"{_DAY_SQL} IN ({', '.join(map(str, days))})"


def _deduplicate_counts(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest record and the earliest arrival time for each key."""
    merged_df = df.groupBy(*_KEY_COLUMNS, *partition_cols).agg(
        expr(f"{LATEST_RECORD} AS winner"),
        expr("min(first_received_at) AS first_received_at"),
    )
    return merged_df.select(*_KEY_COLUMNS, "winner.*", "first_received_at")
