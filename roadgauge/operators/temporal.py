"""Range and as-of joins on an integer time column that avoid Spark's per-key nested loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.operators import sequences, sizing
from roadgauge.operators.joins import dimension_join, salted_join, shuffle_join
from roadgauge.sources import scratch


def with_time_bucket(points: DataFrame, time_col: str, bucket_size: int) -> DataFrame:
    """Add ``slot``, the time bucket that ``interval_join`` uses as a join key."""
    return points.selectExpr("*", f"floor({time_col} / {bucket_size}) AS slot")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    bounds: tuple[str, str],
    bucket_size: int,
    how: str = "inner",
    salted: bool = False,
) -> DataFrame:
    """Join each point on ``key`` to the intervals whose inclusive ``bounds`` contain its time.

    Each interval is replicated to every time bucket it overlaps, making this an equi-join on key
    and bucket. A point belongs to one bucket, so no match is duplicated. The result keeps the
    bucket in ``slot``: grouping by it and the key needs no further shuffle. Set ``salted`` if the
    points can be skewed towards one bucket, as with duplicate rows. Points that come from
    ``with_time_bucket`` and are already partitioned by bucket and key are not reshuffled.
    """
    start_col, end_col = bounds
    buckets = f"sequence(floor({start_col} / {bucket_size}), floor({end_col} / {bucket_size}))"
    join_fn = salted_join if salted else shuffle_join
    return join_fn(
        (
            points
            if "slot" in points.columns
            else with_time_bucket(points, time_col, bucket_size)
        ),
        intervals.filter(f"{start_col} <= {end_col}").selectExpr(
            "*", f"explode({buckets}) AS slot"
        ),
        ["slot", key],
        how,
        f"{time_col} >= {start_col} AND {time_col} <= {end_col}",
    ).drop(start_col, end_col)


def nearest_join(
    points: DataFrame, events: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add ``nearest``, the event with the same key that is closest in time, at any distance.

    Ties go to the later event. ``nearest`` is a struct of the event's columns, or null if the key
    has no events. Times must be unique per key on both sides. Points and events are sorted together
    within blocks, each extended with the last event before it and the first event after it. Blocks
    without points are pruned before the sort.
    """
    payload = [name for name in events.columns if name not in (key, time_col)]
    event_structs = events.selectExpr(
        key, time_col, f"struct({', '.join([time_col, *payload])}) AS _event"
    )
    combined_df = scratch.materialize(
        points.unionByName(event_structs, allowMissingColumns=True)
    ).selectExpr("*", f"floor({time_col} / {sequences.BLOCK_LENGTH}) AS _block")

    def last_non_null_sql(column: str, partition_by: str, order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last({column}, true) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    boundary_events = (
        combined_df.groupBy(key, "_block")
        .agg(expr("min(_event) AS _first"), expr("max(_event) AS _last"))
        .selectExpr(
            key,
            "_block",
            f"{last_non_null_sql('_last', key, '_block')} AS _before",
            f"{last_non_null_sql('_first', key, '_block DESC')} AS _after",
        )
        .selectExpr(key, "_block", "explode(array(_before, _after)) AS _event")
        .filter("_event IS NOT NULL")
        .selectExpr("*", f"_event.{time_col} AS {time_col}")
    )
    block_key = f"_block, {key}"
    hash_expr = f"xxhash64({block_key}) AS _block_hash"
    blocks_with_points = scratch.materialize(
        combined_df.filter("_event IS NULL").selectExpr(hash_expr).distinct()
    )
    blocks_df = combined_df.unionByName(
        boundary_events, allowMissingColumns=True
    ).selectExpr("*", hash_expr)
    pruned_df = dimension_join(blocks_df, blocks_with_points, ["_block_hash"])
    earlier_is_nearer = f"_after IS NULL OR {time_col} - _before.{time_col} < _after.{time_col} - {time_col}"
    return (
        sizing.deal(pruned_df, ["_block", key], combined_df.count())
        .selectExpr("*", "_event IS NULL AS _is_point")
        .selectExpr(
            "*",
            f"{last_non_null_sql('_event', block_key, f'{time_col}, _is_point')} AS _before",
            f"{last_non_null_sql('_event', block_key, f'{time_col} DESC, _is_point')} AS _after",
        )
        .filter("_is_point")
        .selectExpr(
            *points.columns, f"if({earlier_is_nearer}, _before, _after) AS nearest"
        )
    )
