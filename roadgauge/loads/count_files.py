"""Parse count extracts delivered as lines of CSV text, where each file has its own header.

The input has one row per line: ``file_id``, ``line_no``, ``area`` and ``value``. Lines are never
grouped by file. Headers are extracted by aggregation and joined back, so one large file is parsed
with the same parallelism as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.text import (
    parse_csv_fields,
    parse_integer,
    with_parsed_columns,
)
from roadgauge.loads import quarantine
from roadgauge.operators.joins import dimension_join
from roadgauge.schemas import AUTHORITY_CODE, RAW_AUTHORITY_CODE, VEHICLE_CLASSES
from roadgauge.sources import scratch
from roadgauge.sources.catalog import Database

_LINE_COLUMNS = ("file_id", "line_no", "area", "status")
_COLUMN_TYPES = {
    "count_point_id": "BIGINT",
    "authority": "STRING",
    "count_date": "STRING",
    "hour": "INT",
    **dict.fromkeys(VEHICLE_CLASSES, "INT"),
}
# Header aliases for columns that have a different name in the source, in order of preference.
_HEADER_ALIASES = {"authority": (RAW_AUTHORITY_CODE, AUTHORITY_CODE)}
# The types that can be inferred, from the narrowest to the widest.
_INFERRED_TYPES = ("int", "bigint", "double", "string")


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line, without its byte-order mark, and the parsed ``names``."""
    first_lines = lines.groupBy("file_id").agg(
        expr("min(line_no) AS header_line_no"),
        expr(r"regexp_replace(min_by(value, line_no), r'^\uFEFF', '') AS header"),
    )
    return scratch.materialize(
        first_lines.selectExpr("*", f"{parse_csv_fields('header')} AS names")
    )


def _extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return non-empty, non-header lines. ``fields`` is null for malformed lines."""
    layouts = headers.selectExpr("*", "array_size(names) AS width").drop("names")
    data_lines = dimension_join(lines, layouts, ["file_id"]).filter(
        "line_no <> header_line_no AND value <> '' AND value <> header"
    )
    return with_parsed_columns(
        data_lines, _fields=parse_csv_fields("value")
    ).selectExpr("*", "if(array_size(_fields) = width, _fields, NULL) AS fields")


def _column_index_sql(column: str) -> str:
    aliases = _HEADER_ALIASES.get(column, (column,))
    positions_sql = ", ".join(
        f"nullif(array_position(names, '{name}'), 0)" for name in aliases
    )
    return f"int(coalesce({positions_sql}) - 1) AS {column}_at"


def parse_count_files(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row with a ``status`` of ok, bad_number or malformed."""
    headers = _extract_headers(lines).selectExpr(
        "*", *map(_column_index_sql, _COLUMN_TYPES)
    )
    raw_fields = with_parsed_columns(
        _extract_data_lines(lines, headers),
        **{
            f"{name}_text": f"nullif(get(fields, {name}_at), '')"
            for name in _COLUMN_TYPES
        },
    )
    typed = with_parsed_columns(
        raw_fields,
        **{
            name: (
                f"{name}_text"
                if dtype == "STRING"
                else parse_integer(f"{name}_text", dtype)
            )
            for name, dtype in _COLUMN_TYPES.items()
        },
    )
    parse_failed = " OR ".join(
        f"isnull({name}) AND isnotnull({name}_text)" for name in _COLUMN_TYPES
    )
    status_sql = f"""CASE
        WHEN fields IS NULL THEN 'malformed' WHEN {parse_failed} THEN 'bad_number' ELSE 'ok'
    END AS status"""
    return typed.selectExpr("*", status_sql).selectExpr(
        *_LINE_COLUMNS, *_COLUMN_TYPES, "value"
    )


def ingest_count_files(staging: Database, lines: DataFrame) -> DataFrame:
    """Store valid lines as typed counts, quarantine invalid lines, and return the union of both."""
    columns = [*_LINE_COLUMNS, *_COLUMN_TYPES]
    accepted, rejected = staging.split(
        parse_count_files(lines),
        "status = 'ok'",
        ("file_counts", columns),
        (quarantine.REJECTED_COUNT_LINES, [*columns, "value"]),
    )
    return accepted.union(rejected.drop("value"))


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and flag drift from the most common type."""
    headers = _extract_headers(lines)
    type_rank_sql = r"""CASE
        WHEN text RLIKE r'^-?[0-9]+\z' THEN CASE
            WHEN try_cast(text AS INT) IS NOT NULL THEN 1
            WHEN try_cast(text AS BIGINT) IS NOT NULL THEN 2
            ELSE 3
        END
        WHEN text RLIKE r'^-?[0-9]+\.[0-9]+\z' THEN 3
        ELSE 4
    END"""
    column_stats = (
        _extract_data_lines(lines, headers)
        .selectExpr("file_id", "posexplode(fields) AS (index, text)")
        .filter("text <> ''")
        .groupBy("file_id", "index")
        .agg(expr(f"max({type_rank_sql}) AS type_rank"), expr("count(*) AS filled"))
    )
    column_types = scratch.materialize(
        headers.selectExpr("file_id", "posexplode(names) AS (index, column_name)")
        .join(column_stats, ["file_id", "index"], "left")
        .fillna({"type_rank": len(_INFERRED_TYPES), "filled": 0})
    )
    most_common_types = (
        column_types.groupBy("column_name", "type_rank")
        .count()
        .groupBy("column_name")
        .agg(expr("min_by(type_rank, struct(-count, type_rank)) AS usual_rank"))
    )
    return dimension_join(column_types, most_common_types, ["column_name"]).selectExpr(
        "file_id",
        "index + 1 AS position",
        "column_name",
        f"elt(type_rank, {', '.join(map(repr, _INFERRED_TYPES))}) AS data_type",
        "filled",
        "type_rank <> usual_rank AS drifted",
    )
