"""Split valid and invalid rows in a single pass over a source that is expensive to read."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadgauge.sources import scratch


class ValidationResult(NamedTuple):
    """The rows accepted and rejected by validation."""

    accepted: DataFrame
    rejected: DataFrame


def split_by_condition(
    df: DataFrame,
    condition: str,
    accepted_columns: Sequence[str],
    rejected_columns: Sequence[str],
) -> ValidationResult:
    """Split rows by a condition into accepted and rejected outputs, each with its own columns.

    Both outputs are materialized in one Parquet table in scratch space, so text is parsed only
    once however often they are read. Raw text is retained only for rejected rows.
    """
    materialized_df = scratch.materialize(
        df.selectExpr("*", f"({condition}) IS TRUE AS _accepted").selectExpr(
            *accepted_columns,
            "_accepted",
            f"if(_accepted, NULL, struct({', '.join(rejected_columns)})) AS _rejected",
        )
    )
    return ValidationResult(
        materialized_df.filter("_accepted").drop("_accepted", "_rejected"),
        materialized_df.filter("NOT _accepted").select("_rejected.*"),
    )
