"""Quarantine table names for rejected input, and error handling for strict loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

REJECTED_COUNTS = "rejected_counts"
REJECTED_COUNT_LINES = "rejected_count_lines"
UNREADABLE_LINES = "unreadable_lines"
LINES_WITHOUT_CONDITION = "lines_without_condition"


class BadInputError(ValueError):
    """Raised when a load fails on invalid input. The stored table is left unchanged."""


def raise_on_bad_rows(bad_rows: DataFrame, reason: str) -> None:
    """Raise ``BadInputError`` with a sample row if ``bad_rows`` is not empty."""
    if sample_row := bad_rows.first():
        raise BadInputError(f"{reason}: {sample_row.asDict()}")
