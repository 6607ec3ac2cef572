"""Incrementally loaded fact table, with yearly backfills and restatement for late weather data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from roadgauge.functions.clock import (
    HOURS_PER_DAY,
    MINUTES_PER_HOUR,
    date_sql,
    days_of_year_sql,
    hour_to_timestamp,
)
from roadgauge.functions.keys import with_weather_key
from roadgauge.loads.quarantine import REJECTED_COUNTS
from roadgauge.operators import sizing
from roadgauge.operators.joins import shuffle_join, prefilter_by_bitmask
from roadgauge.plans import matching
from roadgauge.plans.counts import (
    AUTHORITY_HOUR_KEY,
    counted_hours,
    get_invalid_counts,
    valid_counts,
)
from roadgauge.plans.facts import (
    select_fact_columns,
    explode_value_sets,
    to_weather_id_spans,
)
from roadgauge.plans.value_sets import (
    collect_bucketed_value_sets,
    collect_value_sets,
    remove_known_values,
)
from roadgauge.schemas import (
    AUTHORITY_CODE,
    INPUT_SCHEMAS,
    VEHICLE_CLASSES,
    WAREHOUSE_SCHEMAS,
)
from roadgauge.session import run_concurrently
from roadgauge.sources import scratch
from roadgauge.sources.batch_table import BatchTable

# Hashed date keys can collide, so facts are identified by their epoch hour instead.
_SCHEMA = f"{WAREHOUSE_SCHEMAS['facts']}, batch INT, epoch_hour INT"
_SPAN_SCHEMA = "authority STRING, first_hour INT, last_hour INT, weather_id INT"
_EPOCH_DAY_SQL = f"floor(epoch_hour / {HOURS_PER_DAY})"
_FACTS_PER_SET_SQL = " + ".join(f"size({name})" for name in VEHICLE_CLASSES)
_MAX_FACTS_PER_COUNT_SQL = str(len(VEHICLE_CLASSES))


def prepare_weather(observations_df: DataFrame) -> BatchTable:
    """Precompute observation spans with their ``weather_id`` for reuse across deliveries.

    Spans are split at midnight and partitioned by day, so a delivery reads only the days it needs.
    """
    days_sql = f"sequence(floor(first_hour / {HOURS_PER_DAY}), floor(last_hour / {HOURS_PER_DAY}))"
    spans_df = to_weather_id_spans(matching.build_observation_spans(observations_df))
    daily_spans_df = spans_df.selectExpr("*", f"explode({days_sql}) AS day").selectExpr(
        "authority",
        f"int(greatest(first_hour, day * {HOURS_PER_DAY})) AS first_hour",
        f"int(least(last_hour, (day + 1) * {HOURS_PER_DAY} - 1)) AS last_hour",
        "weather_id",
    )
    spark = observations_df.sparkSession
    folder = scratch.create_scratch_folder(spark, "weather")
    weather_table = BatchTable.by_day(
        spark, folder, _SPAN_SCHEMA, date_sql("first_hour"), "year"
    )
    weather_table.append(0, daily_spans_df)
    return weather_table


def get_count_quarantine_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the quarantine table holding rejected counts and their rejection reasons."""
    schema = f"{INPUT_SCHEMAS['traffic_counts']}, verdict STRING"
    return BatchTable(spark, f"{folder}/{REJECTED_COUNTS}", schema)


class FactStore:
    """Facts partitioned by day, with one directory per calendar ``period``.

    Every change is a numbered, atomic and idempotent batch that reads and writes only the affected
    days. Each row records the ``batch`` that wrote it.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        self.spark = spark
        self.table = BatchTable.by_day(
            spark, f"{folder}/facts", _SCHEMA, date_sql(), period
        )
        self.rejected = get_count_quarantine_table(spark, folder)

    def read(self) -> DataFrame:
        """Return the stored facts, including the ``batch`` column."""
        return self.table.read().drop("epoch_hour")

    def add_delivery(
        self, batch: int, delivery_df: DataFrame, weather_table: BatchTable
    ) -> None:
        """Append the delivery's new facts and quarantine its invalid rows."""
        run_concurrently(
            self.spark,
            partial(
                self._add_new_values, batch, valid_counts(delivery_df), weather_table
            ),
            partial(self.rejected.append, batch, get_invalid_counts(delivery_df)),
        )

    def reload_year(
        self, batch: int, year: int, delivery_df: DataFrame, weather_table: BatchTable
    ) -> None:
        """Overwrite one year's facts from ``delivery_df``, leaving other years' files untouched."""
        counts_df = valid_counts(
            delivery_df.filter(col("count_date").startswith(f"{year:04d}-"))
        )
        dates_sql = f"explode({days_of_year_sql(year)})"
        day_starts_df = self.spark.sql(
            f"SELECT unix_date(col) * 24 AS epoch_hour FROM {dates_sql}"
        )
        days = self.table.partitions_of(day_starts_df)
        matched_df = matching.join_spans(
            collect_bucketed_value_sets(counts_df), weather_table.read(days)
        )
        sizes = self.table.sizes_of(counts_df, _MAX_FACTS_PER_COUNT_SQL)
        self.table.replace(
            batch, self._dealt_rows(batch, matched_df, sizes), days, arranged=True
        )

    def restate(
        self,
        batch: int,
        counts_df: DataFrame,
        known_weather_df: DataFrame,
        late_weather_df: DataFrame,
    ) -> DataFrame:
        """Apply late observations to facts built from ``counts_df`` and ``known_weather_df``.

        Returns one row per counted hour whose condition changed, marked as an insert or update.
        """
        changed_df = scratch.materialize(
            _rematch_sets_with_late_weather(
                counts_df, known_weather_df, late_weather_df
            )
        )
        sizes = self.table.sizes_of(changed_df, _FACTS_PER_SET_SQL)
        days = sorted(sizes)
        existing_df = self.table.read(days)
        join_keys = ["epoch_hour", AUTHORITY_CODE]
        sizes += self.table.sizes_of(existing_df)
        repartition = partial(
            self.table.deal, sizes=sizes, keys=join_keys, per_task=sizing.FACTS_PER_TASK
        )
        stale_keys_df = changed_df.selectExpr(
            "epoch_hour", f"authority AS {AUTHORITY_CODE}", "true AS stale"
        )
        new_facts_df = _build_fact_rows(batch, with_weather_key(changed_df)).selectExpr(
            "*", "true AS fresh"
        )
        # Co-partition both sides so the write tasks can drop stale facts without another shuffle.
        facts_df = repartition(
            existing_df.unionByName(new_facts_df, allowMissingColumns=True)
        )
        flagged_df = facts_df.join(
            repartition(stale_keys_df.distinct()).hint("shuffle_hash"),
            ["_task", *join_keys],
            "left",
        )
        restated_df = flagged_df.filter("fresh OR stale IS NULL")
        self.table.replace(batch, restated_df, days, arranged=True)

        return changed_df.groupBy(
            "authority",
            hour_to_timestamp().alias("count_time"),
            expr("if(old_weather IS NULL, 'insert', 'update') AS change"),
            "old_weather",
            expr("weather AS new_weather"),
        ).agg(expr(f"sum({_FACTS_PER_SET_SQL}) AS fact_rows"))

    def yearly_totals(self) -> DataFrame:
        """Return control totals of the stored facts per year and vehicle class."""
        facts_df = self.table.read().selectExpr("*", f"year({date_sql()}) AS year")
        return facts_df.groupBy("year", "vehicle_type_id").agg(
            expr("count(*) AS fact_rows"),
            expr("sum(count) AS total"),
            expr("sum(weather_id) AS weather_id_sum"),
        )

    def _add_new_values(
        self, batch: int, counts_df: DataFrame, weather_table: BatchTable
    ) -> None:
        """Append new facts, shuffling existing ones only for the delivery's authorities and days."""
        if self.table.has(batch):
            return
        with scratch.short_lived_steps(self.spark):
            value_sets_df, days = collect_bucketed_value_sets(counts_df), None
            if self.table.is_empty():
                sizes = self.table.sizes_of(counts_df, _MAX_FACTS_PER_COUNT_SQL)
            else:
                value_sets_df = scratch.materialize(value_sets_df)
                sizes = self.table.sizes_of(value_sets_df, _FACTS_PER_SET_SQL)
                days = sorted(sizes)
                existing_df = self.table.read(days).withColumnRenamed(
                    AUTHORITY_CODE, "authority"
                )
                authority_days_df = value_sets_df.selectExpr(
                    "authority", f"{_EPOCH_DAY_SQL} AS day"
                )
                value_sets_df = remove_known_values(
                    value_sets_df,
                    _prefilter_by_days(authority_days_df, existing_df),
                    existing_df.count(),
                )
            matched_df = matching.join_spans(value_sets_df, weather_table.read(days))
            self.table.append(
                batch, self._dealt_rows(batch, matched_df, sizes), arranged=True
            )

    def _dealt_rows(
        self, batch: int, matched_df: DataFrame, sizes: Mapping[int, int]
    ) -> DataFrame:
        """Repartition matched value sets, sizing tasks by fact count, then explode them to facts."""
        return _build_fact_rows(
            batch,
            self.table.deal(
                matched_df, sizes, AUTHORITY_HOUR_KEY, sizing.FACTS_PER_TASK
            ),
        )


def _prefilter_by_days(
    authority_days_df: DataFrame, df: DataFrame, day_sql: str = _EPOCH_DAY_SQL
) -> DataFrame:
    """Keep rows matching the given (``authority``, ``day``) pairs, with a few false positives."""
    return prefilter_by_bitmask(
        df.selectExpr("*", f"{day_sql} AS day"), authority_days_df, "authority", "day"
    ).drop("day")


def _build_fact_rows(batch: int, matched_df: DataFrame) -> DataFrame:
    return select_fact_columns(
        explode_value_sets(matched_df), f"{batch} AS batch", "epoch_hour"
    )


def _rematch_sets_with_late_weather(
    counts_df: DataFrame, known_weather_df: DataFrame, late_weather_df: DataFrame
) -> DataFrame:
    """Return the value sets for hours whose weather is changed by a late observation.

    An hour changes if it had no match, or if its best late observation is a better match with a
    different condition. These hours are identified first, from the days around each late
    observation, so that only their counts are shuffled.
    """
    late_spans_df = scratch.materialize(
        matching.build_observation_spans(late_weather_df)
    )

    def get_days_within(margin_hours: int) -> DataFrame:
        first_day = f"floor((first_hour - {margin_hours}) / {HOURS_PER_DAY})"
        last_day = f"floor((last_hour + {margin_hours}) / {HOURS_PER_DAY})"
        days_sql = f"explode(sequence({first_day}, {last_day})) AS day"
        return late_spans_df.selectExpr("authority", days_sql)

    candidate_hours_df = counted_hours(
        _prefilter_by_days(get_days_within(0), counts_df)
    )
    late_matches_df = matching.join_spans(candidate_hours_df, late_spans_df)
    observed_day_sql = f"floor(epoch_minute / {MINUTES_PER_HOUR * HOURS_PER_DAY})"
    nearby_weather_df = _prefilter_by_days(
        get_days_within(matching.MATCH_LIMIT_HOURS), known_weather_df, observed_day_sql
    )
    old_spans_df = matching.build_observation_spans(
        nearby_weather_df
    ).withColumnsRenamed({"epoch_minute": "old_minute", "weather": "old_weather"})

    def rank_sql(minute_col: str, weather_col: str) -> str:
        distance = f"abs({minute_col} - epoch_hour * {MINUTES_PER_HOUR}L)"
        return f"struct({distance} AS distance, -{minute_col} AS age, {weather_col} AS text)"

    is_better_match = f"{rank_sql('epoch_minute', 'weather')} < {rank_sql('old_minute', 'old_weather')}"
    changed_df = scratch.materialize(
        matching.join_spans(late_matches_df, old_spans_df, "left")
        .filter(f"old_weather IS NULL OR weather <> old_weather AND {is_better_match}")
        .select(*AUTHORITY_HOUR_KEY, "weather", "old_weather")
    )
    values_df = counts_df.select(*AUTHORITY_HOUR_KEY, *VEHICLE_CLASSES)
    affected_df = scratch.materialize(
        prefilter_by_bitmask(values_df, changed_df, "authority", "epoch_hour")
    )
    return shuffle_join(collect_value_sets(affected_df), changed_df, AUTHORITY_HOUR_KEY)
