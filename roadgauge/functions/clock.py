"""Conversions between wall-clock time and integer epoch offsets.

Plans represent count times as ``epoch_hour`` and observation times as ``epoch_minute``, both
measured from 1970-01-01 00:00. Integers are cheap to shuffle and compare and are unaffected by
daylight saving, so they are converted to timestamps only for output. Date and time arguments are
column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24

# SQL for the integer partition value at each granularity, such as 2011 or 201107.
_PERIOD_SQL_TEMPLATES = {
    "year": "year({0})",
    "month": "year({0}) * 100 + month({0})",
    "day": "year({0}) * 10000 + month({0}) * 100 + day({0})",
}


def second_to_timestamp(epoch_second: str) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ``."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({epoch_second}) * INTERVAL '1' SECOND"
    )


def minute_to_timestamp(epoch_minute: str = "epoch_minute") -> Column:
    """Convert epoch minutes to a ``TIMESTAMP_NTZ``."""
    return second_to_timestamp(f"({epoch_minute}) * 60L")


def hour_to_timestamp(epoch_hour: str = "epoch_hour") -> Column:
    """Convert epoch hours to a ``TIMESTAMP_NTZ``."""
    return second_to_timestamp(f"({epoch_hour}) * 3600L")


def timestamp_hour_sql(timestamp: str) -> str:
    """Return SQL for the epoch hour of a wall-clock timestamp."""
    return f"(unix_date(date({timestamp})) * 24 + hour({timestamp}))"


def date_sql(epoch_hour: str = "epoch_hour") -> str:
    """Return SQL for the date of an epoch hour."""
    return f"date_from_unix_date(int(floor(({epoch_hour}) / 24)))"


def days_of_year_sql(year: str | int) -> str:
    """Return SQL for an array of all dates in a year."""
    first_day = f"unix_date(make_date({year}, 1, 1))"
    last_day = f"unix_date(make_date({year}, 12, 31))"
    return (
        f"transform(sequence({first_day}, {last_day}), day -> date_from_unix_date(day))"
    )


def period_sql(period: str, date: str) -> str:
    """Return SQL for a date's integer partition value at year, month or day granularity."""
    if period not in _PERIOD_SQL_TEMPLATES:
        raise ValueError(
            f"period must be one of {', '.join(_PERIOD_SQL_TEMPLATES)}, not {period!r}"
        )
    return _PERIOD_SQL_TEMPLATES[period].format(date)


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Derive ``count_time``, ``count_day``, ``year`` and ``hour`` from ``epoch_hour``."""
    return df.withColumns(
        {
            "count_time": hour_to_timestamp(),
            "count_day": expr(date_sql()),
            "year": expr(f"year({date_sql()})"),
            "hour": expr("int(pmod(epoch_hour, 24))"),
        }
    )
