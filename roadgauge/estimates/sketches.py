"""Bounded-size sketches and summaries of valid traffic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadgauge.functions.classes import type_name, unpivot_classes
from roadgauge.schemas import VEHICLE_CLASSES
from roadgauge.sources import scratch

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}


def site_sketches(counts_df: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of site IDs per authority and year."""
    # Sketch aggregation falls back to sorting its input, so pre-aggregate to one row per site.
    grouped_by_site = counts_df.filter("count_point_id IS NOT NULL").groupBy(
        "authority", "year", "count_point_id"
    )
    return (
        grouped_by_site.count()
        .groupBy("authority", "year")
        .agg(
            expr("sum(count) AS counts"),
            expr(f"hll_sketch_agg(count_point_id, {SKETCH_PRECISION}) AS sketch"),
        )
    )


def estimate_distinct_sites(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct sites per authority and year, merging sketches for subtotals and total."""
    measures = [
        expr("coalesce(sum(counts), 0) AS counts"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS sites"),
    ]
    grouping_sets = [["authority", "year"], ["authority"], ["year"]]
    subtotals_df = sketches_df.groupingSets(grouping_sets, "authority", "year").agg(
        *measures
    )
    return subtotals_df.unionByName(
        sketches_df.agg(*measures), allowMissingColumns=True
    )


def estimate_flow_quantiles(counts_df: DataFrame) -> DataFrame:
    """Estimate hourly volume quantiles per authority for all vehicle classes in one pass."""
    quantiles_sql = f"array({', '.join(map(str, QUANTILES.values()))})"
    quantiles_df = counts_df.groupBy("authority").agg(
        expr("count(*) AS counts"),
        *(
            expr(
                f"percentile_approx({name}, {quantiles_sql}, {QUANTILE_ACCURACY}) AS {name}"
            )
            for name in VEHICLE_CLASSES
        ),
    )
    quantile_exprs = {label: f"{{0}}[{index}]" for index, label in enumerate(QUANTILES)}
    per_class_df = unpivot_classes(
        quantiles_df, ["authority", "counts"], **quantile_exprs
    )
    return per_class_df.select("authority", type_name(), "counts", *QUANTILES)


def heavy_authority_years(
    counts_df: DataFrame, support_divisor: int = 500
) -> DataFrame:
    """Return the (authority, year) pairs with at least ``1 / support_divisor`` of all rows.

    Key cardinality is low enough that each task's exact partial counts are as small as a sketch.
    """
    frequencies_df = scratch.materialize(
        counts_df.groupBy("authority", "year").agg(expr("count(*) AS counts"))
    )
    return frequencies_df.filter(
        col("counts") * support_divisor
        >= frequencies_df.select(F.sum("counts")).scalar()
    )
