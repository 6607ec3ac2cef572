"""Parse weather log lines into observations and timelines.

Each line is split on single spaces into tokens with fixed positions. An *observation* is a line
with a weather condition, a valid date and a valid time. An authority's *timeline* has one row for
each minute with an observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import minute_to_timestamp
from roadgauge.functions.text import (
    parse_day_first_date,
    parse_minute_of_day,
    with_parsed_columns,
)
from roadgauge.operators.screening import ValidationResult, split_by_condition
from roadgauge.sources import scratch

# Zero-based token positions in a log line. The condition spans the rest of the line.
_AUTHORITY, _DATE, _TIME, _CONDITION = 4, 6, 8, 15

WEATHER_AGG_EXPR = "min(weather) AS weather"


def _with_words(log: DataFrame) -> DataFrame:
    tokenized_df = with_parsed_columns(
        log, _words=f"split(rtrim(value), ' ', {_CONDITION + 1})"
    )
    return tokenized_df.selectExpr("*", f"get(_words, {_CONDITION}) AS weather")


def with_condition(log: DataFrame) -> DataFrame:
    """Add the line's condition as ``weather``, or null if the line is too short to have one."""
    return _with_words(log).drop("_words")


def lines_without_condition(log: DataFrame) -> DataFrame:
    """Return the raw lines that are too short to contain a condition."""
    return with_condition(log).filter("weather IS NULL").drop("weather")


def parse_lines(log: DataFrame) -> DataFrame:
    """Add a parse ``status`` and the ``authority``, time and ``weather`` columns.

    The parsed columns are only valid where ``status`` is ``ok``.
    """
    parsed_df = with_parsed_columns(
        _with_words(log),
        _day=parse_day_first_date(f"get(_words, {_DATE})"),
        _minute=parse_minute_of_day(f"get(_words, {_TIME})"),
    )
    return parsed_df.selectExpr(
        *log.columns,
        """CASE
            WHEN weather IS NULL THEN 'too_short'
            WHEN _day IS NULL THEN 'bad_date'
            WHEN _minute IS NULL THEN 'bad_time'
            ELSE 'ok'
        END AS status""",
        f"get(_words, {_AUTHORITY}) AS authority",
        "unix_date(_day) * 1440L + _minute AS epoch_minute",
        "weather",
    ).withColumn("observed_at", minute_to_timestamp())


def screen_lines(log: DataFrame | ValidationResult) -> ValidationResult:
    """Parse a log once and split it into observations and rejected lines with their ``status``.

    An already validated log is returned unchanged, so multiple loads can reuse the parsed result.
    """
    if isinstance(log, ValidationResult):
        return log
    passthrough_columns = [name for name in log.columns if name != "value"]
    return split_by_condition(
        parse_lines(log),
        "status = 'ok'",
        [*passthrough_columns, "authority", "epoch_minute", "weather"],
        [*log.columns, "status"],
    )


def conditions(log: DataFrame | ValidationResult) -> DataFrame:
    """Return all non-null ``weather`` values, including from lines with an invalid date or time."""
    if isinstance(log, ValidationResult):
        return log.accepted.select("weather").union(conditions(log.rejected))
    return with_condition(log).select("weather").filter("weather IS NOT NULL")


def observations(log: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, including duplicates."""
    return parse_lines(log).filter("status = 'ok'").drop("value", "status")


def materialize_observations(log: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the observations' timeline columns and ``extra_columns`` to avoid reparsing."""
    selected_df = observations(log).selectExpr(
        "authority", "epoch_minute", "weather", *extra_columns
    )
    return scratch.materialize(selected_df)


def build_timeline(observations_df: DataFrame) -> DataFrame:
    """Deduplicate by ``authority`` and ``epoch_minute``, keeping the minimum ``weather`` value."""
    return observations_df.groupBy("epoch_minute", "authority").agg(
        expr(WEATHER_AGG_EXPR)
    )
