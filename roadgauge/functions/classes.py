"""Helpers for looking up vehicle classes and unpivoting their columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from roadgauge.schemas import VEHICLE_CLASSES


def get_class_ids(names: Iterable[str]) -> list[int]:
    """Return the IDs of the given vehicle classes."""
    names = list(names)
    if unknown := sorted(set(names) - set(VEHICLE_CLASSES)):
        raise ValueError(f"unknown vehicle classes: {', '.join(unknown)}")
    return [VEHICLE_CLASSES.index(name) + 1 for name in names]


def type_name() -> Column:
    """Map ``vehicle_type_id`` to its vehicle class name."""
    names_sql = ", ".join(f"'{name}'" for name in VEHICLE_CLASSES)
    return expr(f"elt(vehicle_type_id, {names_sql}) AS type_name")


def unpivot_classes(
    df: DataFrame,
    keep: Sequence[str],
    classes: Sequence[str] = VEHICLE_CLASSES,
    **measures: str,
) -> DataFrame:
    """Unpivot to one row per class with the ``keep`` columns, ``vehicle_type_id`` and measures.

    Each measure is a SQL template where ``{0}`` is the class's column name. By default, the
    column's value is returned as ``count``.
    """
    fields = ", ".join(
        f"{sql} AS {name}" for name, sql in (measures or {"count": "{0}"}).items()
    )
    structs = ", ".join(
        f"struct({type_id} AS vehicle_type_id, {fields.format(name)})"
        for type_id, name in zip(get_class_ids(classes), classes)
    )
    return df.selectExpr(*keep, f"inline(array({structs}))")
