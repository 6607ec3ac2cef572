"""Parsers for dirty text. Each returns a SQL expression that is null for invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
# Reject impossible days up front, because each failed cast throws a costly exception internally.
_MONTH_DAY_PATTERN = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9])|(?:0[13-9]|1[0-2])-30|(?:0[13578]|1[02])-31"
)
# Possessive quantifiers keep matching linear and avoid recursion on very long lines.
_CSV_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'


def with_parsed_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns without having downstream filters re-evaluate them.

    Catalyst inlines a projected expression into every filter that references it. It cannot do so
    across a generator, so a single-row generator ensures that each string is parsed only once.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def parse_iso_date_prefix(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date from the start of a string."""
    pattern = f"^{_YEAR_PATTERN}-(?:{_MONTH_DAY_PATTERN})"
    return f"if({text} RLIKE r'{pattern}', try_cast(left({text}, 10) AS DATE), NULL)"


def parse_day_first_date(text: str) -> str:
    """Parse an entire string as a valid ``d/M/yyyy`` date."""
    pattern = rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}\z"
    year_first_sql = f"concat_ws('-', reverse(split({text}, '/')))"
    return f"if({text} RLIKE r'{pattern}', try_cast({year_first_sql} AS DATE), NULL)"


def parse_minute_of_day(text: str) -> str:
    """Parse ``H:m`` as minutes since midnight, ignoring seconds. Input without minutes gives 0."""
    return rf"""CASE
        WHEN {text} RLIKE r'^([01]?[0-9]|2[0-3]):[0-5]?[0-9](:|\z)'
            THEN int(substring_index({text}, ':', 1)) * 60
                + int(substring_index(substring_index({text}, ':', 2), ':', -1))
        WHEN NOT contains(trim(TRAILING ':' FROM {text}), ':') THEN 0
    END"""


def parse_integer(text: str, data_type: str) -> str:
    """Parse digits with an optional minus sign, rejecting whitespace and out-of-range values."""
    return rf"if({text} RLIKE r'^-?[0-9]+\z', try_cast({text} AS {data_type}), NULL)"


def parse_csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, or null if quotes do not enclose whole fields."""
    unquote_sql = """if(
        startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field
    )"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN concat({line}, ',') RLIKE r'^(?:(?:{_CSV_FIELD_PATTERN}),)++\z' THEN transform(
            regexp_extract_all(concat({line}, ','), r'({_CSV_FIELD_PATTERN}),', 1), field -> {unquote_sql}
        )
    END"""


def mentions_rain(text: str) -> str:
    """Return a case-insensitive SQL predicate for the whole word "rain" (so not "drain")."""
    return f"({text} RLIKE r'(?i)(?<![a-z])rain(?![a-z])')"
