"""Shared expressions and joins for document tables.

A document has a ``doc_id`` and a ``text``. Either may be null and rows may be duplicated, so
decisions are joined back to documents on ``row_key``, a digest of both columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from roadgauge.operators.joins import dimension_join

ROW_KEY_SQL = (
    "substring(unhex(sha2(concat(coalesce(string(doc_id), ''), ':', coalesce(text, '')), 256)),"
    " 1, 16) AS row_key"
)
TEXT_BYTES_SQL = "binary(coalesce(text, '')) AS text"


def held_out(folds: int, fold: int) -> str:
    """Return a SQL predicate for the held-out fold. Documents with null ids are always held out."""
    return f"coalesce(crc32(string(doc_id)) % {folds} = {fold}, true)"


def with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left-join documents to materialized decisions, which must be unique per ``row_key``.

    The original columns are nested in the ``document`` struct to avoid name collisions.
    """
    nested_docs = docs.select(expr(ROW_KEY_SQL), struct("*").alias("document"))
    return dimension_join(nested_docs, decisions, ["row_key"], "left")
