"""Exact-size stratified sampling, reproducible regardless of row order or file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadgauge.operators import joins
from roadgauge.sources import scratch

_MIN_RANGE_BITS = 4


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size_expr: str, seed: int
) -> DataFrame:
    """Sample each stratum uniformly without replacement, adding ``population`` and ``weight``.

    ``size_expr`` is a SQL expression for a stratum's sample size in terms of ``population``. Each
    row is hashed with the seed, and the smallest hashes in a stratum form its sample. Hashes are
    bucketed into ranges small enough for one task. Row counts identify the ranges that contribute
    to the sample, and only those are shuffled and ranked. Strata must not be null.
    """
    row_counts = scratch.materialize(
        df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    )
    total_rows = row_counts.agg(F.sum("_copies")).first()[0] or 0
    range_bits = max(_MIN_RANGE_BITS, (total_rows // joins.ROWS_PER_SLICE).bit_length())
    hashed_df = (
        _explode_copies(row_counts)
        .selectExpr("*", f"xxhash64({seed}L, _copy, {', '.join(df.columns)}) AS _draw")
        .selectExpr("*", f"shiftright(_draw, {64 - range_bits}) AS _range")
    )
    partition_clause = f"PARTITION BY {', '.join(strata)}"
    candidate_ranges = scratch.materialize(
        hashed_df.groupBy(*strata, "_range")
        .count()
        .selectExpr(
            *strata,
            "_range",
            f"sum(count) OVER ({partition_clause} ORDER BY _range) - count AS _earlier",
            f"sum(count) OVER ({partition_clause}) AS population",
        )
        .selectExpr("*", f"least({size_expr}, population) AS _size")
        .filter("_earlier < _size")
    )
    rank_expr = f"_earlier + row_number() OVER ({partition_clause}, _range ORDER BY _draw) AS _rank"
    return (
        joins.dimension_join(hashed_df, candidate_ranges, [*strata, "_range"])
        .selectExpr("*", rank_expr)
        .filter("_rank <= _size")
        .selectExpr(*df.columns, "population", "population / _size AS weight")
    )


def _explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, indexed by ``_copy`` so duplicates hash independently.

    Regenerating duplicates avoids sorting them. Large expansions are split across multiple tasks.
    """
    slice_size = joins.ROWS_PER_SLICE
    extra_slices = (
        row_counts.filter(f"_copies > {slice_size}")
        .selectExpr(
            "*",
            f"explode(sequence({slice_size + 1}L, _copies, {slice_size}L)) AS _from",
        )
        .repartition(row_counts.sparkSession.sparkContext.defaultParallelism)
    )
    slices = row_counts.selectExpr("*", "1L AS _from").union(extra_slices)
    slice_end = f"least(_from + {slice_size - 1}, _copies)"
    return slices.selectExpr("*", f"explode(sequence(_from, {slice_end})) AS _copy")
