"""Collect the distinct values of each vehicle class into arrays to defer unpivoting.

Facts are the distinct values per authority, hour and class. Unpivoting before deduplicating would
send seven rows per count through a shuffle and two hash tables. Here each count is shuffled at
most once, and only one row per authority and hour is joined to the weather data.

Set size is bounded regardless of the number of counts: values are grouped by ``band``, and each
band covers fewer than 2^17 distinct integers. Realistic hourly counts all fall in band 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import HOURS_PER_DAY
from roadgauge.operators import sizing
from roadgauge.operators.joins import shuffle_join
from roadgauge.operators.temporal import with_time_bucket
from roadgauge.plans.counts import AUTHORITY_HOUR_KEY
from roadgauge.schemas import VEHICLE_CLASSES

BAND_WIDTH = 1 << 16


def collect_value_sets(
    counts_df: DataFrame,
    keys: Sequence[str] = AUTHORITY_HOUR_KEY,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``keys`` and ``band``, with an array of distinct values for each class.

    Large inputs are first repartitioned by ``keys``, or by the subset given in ``partition_keys``.
    """

    def build_class_struct(name: str) -> str:
        fields = ", ".join(
            f"{c if c == name else 'NULL'} AS {c}" for c in VEHICLE_CLASSES
        )
        return f"struct({name} div {BAND_WIDTH} AS band, {fields})"

    class_columns = ", ".join(VEHICLE_CLASSES)
    band_expr = f"""inline(if(
        least({class_columns}) > -{BAND_WIDTH} AND greatest({class_columns}) < {BAND_WIDTH},
        array(struct(0L AS band, {class_columns})),
        array({", ".join(map(build_class_struct, VEHICLE_CLASSES))})
    ))"""
    selected_df = counts_df.select(*keys, *VEHICLE_CLASSES)
    partitioned_df = sizing.repartition_for_grouping(
        selected_df, partition_keys or keys
    )
    grouped = partitioned_df.selectExpr(*keys, band_expr).groupBy(*keys, "band")
    if partitioned_df is selected_df:
        return grouped.agg(
            *(expr(f"collect_set({name}) AS {name}") for name in VEHICLE_CLASSES)
        )
    # After repartitioning, each group fits in its task, and a single set of structs is much
    # cheaper than one set per class.
    set_exprs = [
        f"array_except(_counts.{name}, array(int(NULL))) AS {name}"
        for name in VEHICLE_CLASSES
    ]
    collected_df = grouped.agg(expr(f"collect_set(struct({class_columns})) AS _counts"))
    return collected_df.selectExpr(*keys, "band", *set_exprs)


def collect_bucketed_value_sets(counts_df: DataFrame) -> DataFrame:
    """Collect hourly value sets with their ``slot`` time bucket.

    For large inputs, this aggregation and ``join_spans`` share a single shuffle.
    """
    bucketed_df = with_time_bucket(counts_df, "epoch_hour", HOURS_PER_DAY)
    return collect_value_sets(
        bucketed_df, [*AUTHORITY_HOUR_KEY, "slot"], ["slot", "authority"]
    )


def remove_known_values(
    sets_df: DataFrame, known_df: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Remove the values in ``known_df`` from the hourly value sets.

    ``known_df`` holds distinct rows of hour, class and ``count``. Pass its ``row_count``, or an
    upper bound, to avoid a count action.
    """
    keys = (*AUTHORITY_HOUR_KEY, "band")
    banded_df = known_df.selectExpr("*", f"count div {BAND_WIDTH} AS band")
    # Repartition first: an input split of stored facts is too large for one task to aggregate.
    known_sets_df = (
        sizing.deal(
            banded_df, keys, known_df.count() if row_count is None else row_count
        )
        .groupBy(*keys)
        .agg(expr("collect_list(struct(vehicle_type_id, count)) AS known"))
    )
    remaining_exprs = [f"""if(known IS NULL, {name}, array_except(
            {name}, filter(known, fact -> fact.vehicle_type_id = {type_id}).count
        )) AS {name}""" for type_id, name in enumerate(VEHICLE_CLASSES, start=1)]
    return shuffle_join(sets_df, known_sets_df, keys, "left").selectExpr(
        *keys, *remaining_exprs
    )
