"""Slowly changing dimension (SCD Type 2) of sites and their authorities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import hour_to_timestamp
from roadgauge.operators.sequences import collapse_runs


def site_versions(current_counts: DataFrame) -> DataFrame:
    """Return one version per run of a site's consecutive counts under the same authority.

    Each version is valid until the next one starts. Counts are first collapsed into runs block by
    block, so the per-site window only processes one row per change of authority.
    """
    runs = collapse_runs(
        current_counts, ["count_point_id"], "epoch_hour", ["authority"]
    )
    window_sql = "OVER (PARTITION BY count_point_id ORDER BY run_start)"
    return runs.select(
        "count_point_id",
        expr(f"row_number() {window_sql} AS version"),
        "authority",
        hour_to_timestamp("run_start").alias("valid_from"),
        hour_to_timestamp(f"lead(run_start) {window_sql}").alias("valid_to"),
        expr("run_length AS counts"),
    )
