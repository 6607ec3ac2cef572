"""Numeric SQL expressions shared by the models."""

from __future__ import annotations

_FIXED_POINT_SCALE = 1 << 26


def count_from_log(log_count: str) -> str:
    """Return SQL that inverts ``log(1 + count)``, clamped to the valid range of hourly counts."""
    return f"least(greatest(expm1({log_count}), 0D), {2**31 - 1}D)"


def is_outlier(count: str, baseline: str) -> str:
    """Return a SQL predicate for counts far above the baseline.

    The multiplier allows for rush-hour peaks, and the offset for random noise on low-volume roads.
    """
    return f"({count} > 4 * {baseline} + 10.5D)"


def repeatable_mean(value: str) -> str:
    """Return SQL for a mean of values in [-1, 1] that is bit-identical for any row order.

    Floating-point sums depend on the order of addition, and iterative models amplify the error.
    This sums the high and low 26 fractional bits as integers, which is exact for up to 2^37 rows.
    """
    high_bits = f"floor({value} * {_FIXED_POINT_SCALE})"
    low_bits = (
        f"floor(({value} * {_FIXED_POINT_SCALE} - {high_bits}) * {_FIXED_POINT_SCALE})"
    )
    return f"(sum({high_bits}) + sum({low_bits}) / {_FIXED_POINT_SCALE}) / {_FIXED_POINT_SCALE} / count({value})"
