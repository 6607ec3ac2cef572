"""Lag/lead and gaps-and-islands operators that avoid sorting an entire key in one task.

Each operator splits an integer position column into blocks and partitions by key and block.
Positions are unique within a key, so the block length bounds the row count. Results that cross a
block boundary are resolved from the few rows next to that boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.operators import sizing

BLOCK_LENGTH = 1 << 16

_OFFSET_FUNCTIONS = {"previous": "lag", "next": "lead"}
# Interior rows stay partitioned by block; all boundary rows of a key share one window partition.
_EDGE_PARTITION_SQL = "if(_edge, NULL, _block)"


def _over_clause(partition_by: Sequence[str], order_by: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"


def with_near_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    max_distance: int,
    columns: Sequence[str] = (),
    merged_by: Sequence[str] = (),
    sized: bool = False,
) -> DataFrame:
    """Add ``previous_<name>`` and ``next_<name>`` for ``position`` and each of ``columns``.

    Values come from the adjacent row with the same key, and are null if that row is more than
    ``max_distance`` away. Rows within that distance of a block boundary are replicated to the
    adjacent block, so only one shuffle is needed.

    Duplicate positions are allowed if ``merged_by`` lists the aggregates that deduplicate them.
    An extra scan then estimates the row count, and large inputs are repartitioned accordingly. Set
    ``sized`` to enable this for unique positions too.
    """
    block_length = max(BLOCK_LENGTH, 16 * max_distance)
    blocks_expr = f"""CASE
        WHEN _offset < {max_distance} THEN array(_home, _home - 1)
        WHEN _offset >= {block_length - max_distance} THEN array(_home, _home + 1)
        ELSE array(_home)
    END"""
    window = _over_clause(["_block", *keys], position)
    in_range = {
        "previous": f"try_subtract({position}, lag({position}) {window}) <= {max_distance}",
        "next": f"try_subtract(lead({position}) {window}, {position}) <= {max_distance}",
    }
    neighbour_exprs = [
        f"if({in_range[direction]}, {offset_fn}({name}) {window}, NULL) AS {direction}_{name}"
        for direction, offset_fn in _OFFSET_FUNCTIONS.items()
        for name in (position, *columns)
    ]
    blocks_df = df.selectExpr(
        "*",
        f"{position} div {block_length} - int({position} % {block_length} < 0) AS _home",
        f"pmod({position}, {block_length}) AS _offset",
    ).selectExpr(*df.columns, "_home", f"explode({blocks_expr}) AS _block")
    if sized or merged_by:
        blocks_df = sizing.repartition_for_grouping(blocks_df, ["_block", *keys])
    if merged_by:
        blocks_df = blocks_df.groupBy("_block", *keys, position, "_home").agg(
            *map(expr, merged_by)
        )
    return (
        blocks_df.selectExpr("*", *neighbour_exprs)
        .filter("_block = _home")
        .drop("_block", "_home")
    )


def with_neighbours(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Add ``previous_<position>`` and ``next_<position>`` with no distance limit."""

    def fill_neighbours(input_df: DataFrame, partition_col: str) -> DataFrame:
        window = _over_clause([partition_col, *keys], position)
        return input_df.withColumns(
            {
                f"{direction}_{position}": expr(
                    f"coalesce({direction}_{position}, {offset_fn}({position}) {window})"
                )
                for direction, offset_fn in _OFFSET_FUNCTIONS.items()
            }
        )

    null_columns = [
        f"NULL AS {direction}_{position}" for direction in _OFFSET_FUNCTIONS
    ]
    blocks_df = df.selectExpr(
        "*", *null_columns, f"floor({position} / {BLOCK_LENGTH}) AS _block"
    )
    within_block_df = fill_neighbours(blocks_df, "_block").selectExpr(
        "*", f"previous_{position} IS NULL OR next_{position} IS NULL AS _edge"
    )
    grouped_df = within_block_df.selectExpr("*", f"{_EDGE_PARTITION_SQL} AS _group")
    return fill_neighbours(grouped_df, "_group").drop("_block", "_edge", "_group")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value_columns: Sequence[str],
    max_step: int | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_columns`` into runs.

    Adjacent rows in a run are at most ``max_step`` apart. Returns ``keys``, ``value_columns``,
    ``run_start``, ``run_end`` and ``run_length`` for every maximal run of at least ``min_length``
    rows.
    """

    def merge_runs(
        runs: DataFrame, merge_template: str, boundary_template: str
    ) -> DataFrame:
        window = _over_clause([*keys, "_group"], "run_start")
        conditions = [
            merge_template.format(window),
            *(f"{name} <=> lag({name}) {window}" for name in value_columns),
        ]
        if max_step is not None:
            conditions.append(f"run_start - lag(run_end) {window} <= {max_step}")
        return (
            runs.selectExpr(
                "*",
                f"if({' AND '.join(conditions)}, 0, 1) AS _starts",
                f"{boundary_template.format(window)} AS _outer",
            )
            .selectExpr("*", f"sum(_starts) {window} AS _run")
            .groupBy(*keys, "_group", "_run", *value_columns)
            .agg(
                expr("min(run_start) AS run_start"),
                expr("max(run_end) AS run_end"),
                expr("sum(run_length) AS run_length"),
                expr("bool_or(_outer) AS _edge"),
            )
            .filter(f"_edge OR run_length >= {min_length}")
            .drop("_run")
        )

    single_row_runs = df.selectExpr(
        *keys,
        *value_columns,
        f"{position} AS run_start",
        f"{position} AS run_end",
        "1L AS run_length",
        f"floor({position} / {BLOCK_LENGTH}) AS _group",
    )
    block_runs = merge_runs(
        single_row_runs,
        "true",
        "(lag(run_end) {0} IS NULL OR lead(run_end) {0} IS NULL)",
    )
    regrouped_runs = block_runs.withColumnRenamed("_group", "_block").selectExpr(
        "*", f"{_EDGE_PARTITION_SQL} AS _group"
    )
    merged_runs = merge_runs(regrouped_runs, "_block <> lag(_block) {0}", "false")
    return merged_runs.drop("_group", "_edge")
