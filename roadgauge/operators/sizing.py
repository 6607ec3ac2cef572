"""Repartitioning helpers that choose the number of partitions from the row count.

Spark sizes tasks by compressed bytes. Counts and facts need ten to fifty times as much memory in a
sort or hash table, so those tasks spill. The sizes used here affect only partitioning, never the
resulting rows, so an estimate or upper bound is sufficient.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from roadgauge.sources.tables import literal_table

# This many count rows use about 100 MB in a sort or hash table.
ROWS_PER_TASK = 500_000
# Facts use about two bytes each on disk, so fewer per task would produce very small files.
FACTS_PER_TASK = 2_000_000
# This sample size estimates a task's row count to within 5%.
_SAMPLE_ROWS_PER_TASK = 400


def deal(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Hash-partition approximately ``size`` rows by ``keys``, assuming the keys are not skewed."""
    return rows.repartition(_estimate_task_count(rows, size, ROWS_PER_TASK), *keys)


def repartition_for_grouping(
    rows: DataFrame, keys: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Repartition a large input by ``keys`` so that no task aggregates an entire input split.

    Row counts are estimated from a small sample, which costs an extra scan of the keys. If the
    input is small or a hot key would overload a task, ``rows`` is returned unchanged, so Spark's
    partial aggregation reduces that key before the shuffle. If given, ``source`` is sampled
    instead: it should be cheaper to read and contain at least the keys of every row.
    """
    fraction = _sample_fraction()
    source = rows if source is None else source
    key_counts = (
        source.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    sample_stats = key_counts.selectExpr("sum(count)", "max(count)").first()
    size, max_key_size = (round((count or 0) / fraction) for count in sample_stats)
    if size <= 2 * ROWS_PER_TASK or max_key_size > ROWS_PER_TASK:
        return rows
    return deal(rows, keys, size)


def group_sizes(rows: DataFrame, group: str, weight: str = "1") -> Counter[int]:
    """Sum ``weight`` per ``group``, a SQL expression for a day or year number."""
    totals = rows.groupBy(expr(f"{group} AS _group")).agg(expr(f"sum({weight})"))
    return Counter(dict(totals.collect()))


def find_skewed_groups(rows: DataFrame, group: str, keys: Sequence[str]) -> list[int]:
    """Return the groups where a key exceeds 10% of ``ROWS_PER_TASK``, estimated from a sample."""
    fraction = _sample_fraction()
    sample_df = rows.selectExpr(f"{group} AS _group", *keys).sample(fraction, seed=0)
    sizes = sample_df.groupBy("_group", *keys).count()
    skewed_df = (
        sizes.filter(f"count > {fraction * ROWS_PER_TASK / 10}")
        .select("_group")
        .distinct()
    )
    return sorted(group_id for (group_id,) in skewed_df.collect())


def deal_in_order(
    rows: DataFrame,
    group: str,
    sizes: Mapping[int, int],
    keys: Sequence[str],
    per_task: int,
) -> DataFrame:
    """Repartition into ranges of consecutive groups, with a target size of ``per_task`` each.

    ``sizes`` is the result of ``group_sizes``. A group that does not fit overflows into the next
    partition, but its rows with equal ``keys`` stay colocated. Grouping by the added ``_task``
    column needs no further shuffle.
    """
    group_ids = sorted(sizes)
    total_size = sum(sizes.values())
    num_partitions = _estimate_task_count(rows, total_size, per_task)
    lengths = [sizes[group_id] for group_id in group_ids]
    group_offsets = literal_table(
        rows.sparkSession,
        zip(group_ids, accumulate(lengths, initial=0), lengths),
        "_group INT, _start BIGINT, _length BIGINT",
    )
    offset_expr = (
        f"coalesce(_start + pmod(xxhash64({', '.join(keys)}), greatest(_length, 1)), 0)"
    )
    return (
        rows.join(broadcast(group_offsets), expr(f"({group}) = _group"), "left")
        .selectExpr(
            *rows.columns,
            f"int({offset_expr} div {total_size // num_partitions + 1}) AS _task",
        )
        .repartitionById(num_partitions, "_task")
    )


def _sample_fraction() -> float:
    return min(_SAMPLE_ROWS_PER_TASK / ROWS_PER_TASK, 1.0)


def _estimate_task_count(rows: DataFrame, size: int, per_task: int) -> int:
    """Return the number of tasks for ``size`` rows.

    Extra tasks are added to use idle cores, as long as each gets about 10% of ``per_task`` rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(ceil(size / per_task), min(cores, ceil(10 * size / per_task)), 1)
