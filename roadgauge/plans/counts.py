"""Validate and deduplicate raw count rows.

A *valid count* has an authority, a valid date and hour, and all seven vehicle classes. Duplicates,
negative values and missing sites are allowed. The *current count* for a site and hour is the most
recently received valid count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import with_calendar_columns
from roadgauge.functions.text import parse_iso_date_prefix, with_parsed_columns
from roadgauge.operators import sizing
from roadgauge.operators.screening import ValidationResult, split_by_condition
from roadgauge.schemas import (
    RAW_AUTHORITY_CODE,
    FLOW_CLASS,
    MOTOR_CLASSES,
    VEHICLE_CLASSES,
)

# The hours of a standard twelve-hour count.
DAYTIME_HOURS = range(7, 19)
IS_DAYTIME = f"hour >= {DAYTIME_HOURS[0]} AND hour <= {DAYTIME_HOURS[-1]}"
NO_NEGATIVE_CLASS = f"least({', '.join(VEHICLE_CLASSES)}) >= 0"
# Sentinel value that a counter reports when it overflows or fails.
ERROR_CODE = 9999

# The modulo prevents integer overflow from out-of-range hours in rejected rows.
EPOCH_HOUR = "unix_date(count_day) * 24 + try_cast(hour AS INT) % 24"

AUTHORITY_HOUR_KEY = ("epoch_hour", "authority")
SITE_HOUR_KEY = ("count_point_id", "epoch_hour")
# For each site and hour, the row that sorts highest by these columns is the current count.
DEDUP_ORDER = ("received_at", "authority", *VEHICLE_CLASSES)
LATEST_RECORD = f"max(struct({', '.join(DEDUP_ORDER)}))"

# Conditions a valid count must meet, keyed by rejection reason. Numbers may still be strings.
_VALIDATION_RULES = {
    "no_authority": f"{RAW_AUTHORITY_CODE} <> ''",
    "bad_date": "count_day IS NOT NULL",
    "bad_hour": "try_cast(hour AS INT) >= 0 AND try_cast(hour AS INT) <= 23",
    "null_count": " AND ".join(
        f"try_cast({name} AS INT) IS NOT NULL" for name in VEHICLE_CLASSES
    ),
}
_SITE_RULE = {"no_site": "try_cast(count_point_id AS BIGINT) IS NOT NULL"}
_SITE_ID_EXPR = "try_cast(count_point_id AS BIGINT) AS count_point_id"


def with_count_day(delivered: DataFrame) -> DataFrame:
    """Add ``count_day``, parsed from the date prefix of ``count_date``, or null if invalid."""
    return with_parsed_columns(delivered, count_day=parse_iso_date_prefix("count_date"))


def with_verdict(delivered: DataFrame, need_site: bool = False) -> DataFrame:
    """Add ``count_day`` and ``verdict``: the first validation rule a row fails, or ``valid``."""
    rules = {**_VALIDATION_RULES, **_SITE_RULE} if need_site else _VALIDATION_RULES
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in rules.items()
    )
    return with_count_day(delivered).selectExpr(
        "*", f"CASE {cases} ELSE 'valid' END AS verdict"
    )


def valid_counts(delivered: DataFrame) -> DataFrame:
    """Return the valid counts with typed columns.

    Includes the site, ``authority``, ``epoch_hour``, calendar columns, classes and ``flow``.
    """
    valid_df = with_count_day(delivered).filter(
        " AND ".join(_VALIDATION_RULES.values())
    )
    return _with_derived_columns(valid_df.selectExpr(*_typed_columns(delivered)))


def get_invalid_counts(delivered: DataFrame, need_site: bool = False) -> DataFrame:
    """Return the rows that fail validation, with their original columns and ``verdict``."""
    return (
        with_verdict(delivered, need_site)
        .filter("verdict <> 'valid'")
        .drop("count_day")
    )


def screen_counts(delivered: DataFrame | ValidationResult) -> ValidationResult:
    """Split counts into valid and invalid rows, returning already validated input unchanged.

    String input is parsed in a single pass. Typed input is cheaper to read twice.
    """
    if isinstance(delivered, ValidationResult):
        return delivered
    if dict(delivered.dtypes)["hour"] != "string":
        return ValidationResult(valid_counts(delivered), get_invalid_counts(delivered))
    checked_df = with_verdict(delivered)
    valid_df, invalid_df = split_by_condition(
        checked_df,
        "verdict = 'valid'",
        _typed_columns(delivered),
        [*delivered.columns, "verdict"],
    )
    return ValidationResult(_with_derived_columns(valid_df), invalid_df)


def current_counts(delivered: DataFrame) -> DataFrame:
    """Return the latest valid count per site and hour, breaking ties by ``DEDUP_ORDER``.

    Large inputs are repartitioned by site. If a skewed site would overload a task, partial
    aggregation instead deduplicates within each task before the shuffle. The result has at most
    one row per site and epoch hour, regardless of the input.
    """
    site_counts = valid_counts(delivered).filter("count_point_id IS NOT NULL")
    site_ids = delivered.selectExpr(_SITE_ID_EXPR).dropna()
    repartitioned_df = sizing.repartition_for_grouping(
        site_counts, ["count_point_id"], site_ids
    )
    latest_df = repartitioned_df.groupBy(*SITE_HOUR_KEY).agg(
        expr(f"{LATEST_RECORD} AS winner")
    )
    return _with_derived_columns(latest_df.selectExpr(*SITE_HOUR_KEY, "winner.*"))


def get_current_flows(delivered: DataFrame) -> DataFrame:
    """Return the current counts, excluding negative flows, which are not real measurements."""
    return current_counts(delivered).filter("flow >= 0")


def filter_consistent_counts(counts: DataFrame) -> DataFrame:
    """Keep counts whose motor classes sum to ``flow``, with no negative values or error codes."""
    no_error_code = f"{ERROR_CODE} NOT IN ({', '.join(VEHICLE_CLASSES)})"
    sum_matches_flow = f"flow = 0L + {' + '.join(MOTOR_CLASSES)}"
    return counts.filter(
        f"{NO_NEGATIVE_CLASS} AND {no_error_code} AND {sum_matches_flow}"
    )


def counted_hours(counts: DataFrame) -> DataFrame:
    """Return the number of valid counts per ``authority`` and ``epoch_hour``, as ``counts``."""
    return counts.groupBy(*AUTHORITY_HOUR_KEY).agg(expr("count(*) AS counts"))


def _typed_columns(delivered: DataFrame) -> list[str]:
    return [
        _SITE_ID_EXPR,
        f"{RAW_AUTHORITY_CODE} AS authority",
        f"{EPOCH_HOUR} AS epoch_hour",
        *(f"try_cast({name} AS INT) AS {name}" for name in VEHICLE_CLASSES),
        *(["received_at"] if "received_at" in delivered.columns else []),
    ]


def _with_derived_columns(counts: DataFrame) -> DataFrame:
    return with_calendar_columns(counts).selectExpr("*", f"{FLOW_CLASS} AS flow")
