"""Consecutive global row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from roadgauge.sources import scratch

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in ascending ``order_by`` order, using one shuffle.

    The sorted partitions are checkpointed to fix their boundaries, and cumulative row counts give
    each partition's starting offset. The result remains sorted and range-partitioned.
    """
    sorted_df = scratch.checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            f"monotonically_increasing_id() & {_POSITION_MASK}L AS _position",
        )
    )
    sizes = dict(sorted_df.groupBy("_partition").count().collect())
    preceding_sizes = [
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    ]
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=1)
    )
    return sorted_df.selectExpr(
        f"array({offsets})[_partition] + _position AS {output_col}", *df.columns
    )
