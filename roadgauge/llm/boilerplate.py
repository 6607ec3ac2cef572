"""Remove boilerplate lines shared by many sites, such as cookie notices and footers.

Distinct sites per line are estimated with a HyperLogLog sketch. Tasks build partial sketches that
the aggregation merges, so a line on a billion pages shuffles only a few kilobytes per task. Exact
distinct counts are computed only for lines whose estimate is too close to the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from roadgauge.llm.documents import ROW_KEY_SQL, with_decisions
from roadgauge.operators.joins import dimension_join
from roadgauge.sources.scratch import materialize

MIN_SITES = 10
# A sketch has 2^12 registers, which gives a standard error of 1.6%.
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold, plus one site, are counted exactly.
_ERROR_MARGIN_SIGMAS = 6


def extract_line_occurrences(docs: DataFrame, site_column: str = "source") -> DataFrame:
    """Return ``row_key``, ``site``, ``position`` and ``line_hash`` for each non-blank line."""
    # Compute the key before posexplode; in the same select it would rehash the text for every line.
    keyed = docs.select(expr(ROW_KEY_SQL), xxhash64(site_column).alias("site"), "text")
    lines = keyed.selectExpr(
        "row_key", "site", r"posexplode(split(text, '\n')) (position, line)"
    )
    lines = lines.withColumn("line", btrim("line", lit(" \t\v\f\r"))).filter(
        "line <> ''"
    )
    return lines.selectExpr(
        "row_key", "site", "position", "xxhash64(line) AS line_hash"
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites.

    ``sites`` is the distinct site count, and ``exact`` is false when that count is an estimate.
    """
    margin = 1 + _ERROR_MARGIN_SIGMAS * min_sites * 1.04 / math.sqrt(1 << sketch_bits)
    approx_sites = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    estimates = occurrences.groupBy("line_hash").agg(approx_sites)
    estimates = materialize(estimates.filter(f"sites >= {min_sites - margin}"))

    borderline = estimates.filter(f"sites <= {min_sites + margin}").select("line_hash")
    to_recount = dimension_join(
        occurrences.select("line_hash", "site"), borderline, ["line_hash"]
    )
    recounted = to_recount.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )
    frequent = estimates.filter(f"sites > {min_sites + margin}").withColumn(
        "exact", lit(False)
    )
    return frequent.union(
        recounted.filter(f"sites >= {min_sites}").withColumn("exact", lit(True))
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_column: str = "source",
    spare_mirrors: bool = False,
) -> DataFrame:
    """Return the original ``document``, cleaned ``text`` and ``removed`` for each input row.

    ``removed`` holds the zero-based positions of lines found on at least ``min_sites`` sites. Lines
    are split on line feeds and compared after trimming ASCII whitespace; blank lines are always
    kept. A document with only boilerplate and blank lines is a mirrored page. ``spare_mirrors``
    leaves these unchanged so that downstream deduplication can keep one copy of their content.

    Null text stays null, and text is never truncated. All null sites count as a single site. Null
    ids and duplicate rows get no special handling, and empty input produces empty output.
    """
    occurrences = materialize(extract_line_occurrences(docs, site_column))
    boilerplate = materialize(
        find_boilerplate_lines(occurrences, min_sites).select("line_hash")
    )
    matches = dimension_join(occurrences.drop("site"), boilerplate, ["line_hash"])
    positions = matches.groupBy("row_key").agg(collect_set("position").alias("removed"))
    annotated = with_decisions(docs, materialize(positions)).selectExpr(
        "document",
        r"split(document.text, '\n') AS lines",
        "sort_array(coalesce(removed, array())) AS removed",
    )
    if spare_mirrors:
        is_mirror_sql = r"size(removed) = size(filter(lines, line -> line RLIKE '\\S'))"
        annotated = annotated.withColumn(
            "removed", expr(f"if({is_mirror_sql}, array(), removed)")
        )
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return annotated.selectExpr(
        "document",
        rf"if(size(removed) = 0, document.text, array_join({retained_sql}, '\n')) AS text",
        "removed",
    )
