"""Byte transposition of small integers to improve shuffle compression.

Shuffle data is row-oriented, so its compressed size grows with each position where a row differs
from earlier rows. Small integers differ mostly in their lowest byte. Packing the lowest bytes of
all columns into one BIGINT, the second bytes into the next and so on makes those differences
contiguous.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_PACKED_COLUMNS = tuple(f"_bytes_{byte_index}" for byte_index in range(4))
_MAX_COLUMNS = 8


def pack_ints(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Losslessly pack up to eight non-null INT columns into four BIGINTs that replace them."""
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(
            f"at most {_MAX_COLUMNS} columns can be packed, not {len(columns)}"
        )
    return _transpose_bytes(df, columns, _PACKED_COLUMNS, "bigint")


def unpack_ints(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by ``pack_ints``. They must be listed in the same order."""
    return _transpose_bytes(df, _PACKED_COLUMNS, columns, "int")


def _transpose_bytes(
    df: DataFrame,
    source_cols: Sequence[str],
    target_cols: Sequence[str],
    data_type: str,
) -> DataFrame:
    """Move byte i of source column j to byte j of target column i."""

    def build_target_sql(byte_index: int) -> str:
        return " | ".join(
            f"shiftleft({data_type}(shiftright({name}, {8 * byte_index}) & 255), {8 * source_index})"
            for source_index, name in enumerate(source_cols)
        )

    columns = {
        name: expr(build_target_sql(index)) for index, name in enumerate(target_cols)
    }
    return df.withColumns(columns).drop(*source_cols)
