"""Surrogate key generation for the warehouse.

Surrogate keys are hashes of the natural keys, so they are stable across loads without a lookup.
Strings use Java's ``String.hashCode`` and tuples use 32-bit MurmurHash3. Spark's built-in ``hash``
has a different seed and finalization, so both are implemented as arithmetic on unsigned 32-bit
words stored in a BIGINT. Every step avoids overflow, which would raise an error in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# MurmurHash3 (x86, 32-bit): the tuple seed and the algorithm's published constants.
_TUPLE_SEED = 0xCAFEBABE
_BLOCK_FACTORS = (0xCC9E2D51, 0x1B873593)
_STATE_INCREMENT = 0xE6546B64
_AVALANCHE_STEPS = ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1))

_WORD_MASK = f"{0xFFFFFFFF}L"
_SIGN_BIT = f"{0x80000000}L"


def _multiply(word: str, factor: int) -> str:
    signed_factor = (factor ^ 0x80000000) - 0x80000000
    return f"((({word}) * {signed_factor}L) & {_WORD_MASK})"


def _rotate_left(word: str, bits: int) -> str:
    # Rotate by multiplying modulo 2^32 - 1. Unlike two shifts, this references the operand once,
    # so nested rotations do not double the size of the expression.
    return f"((({word}) * {1 << bits}L - 1) % {_WORD_MASK} + 1)"


def _to_signed_int(word: str) -> str:
    return f"int((({word}) ^ {_SIGN_BIT}) - {_SIGN_BIT})"


def hash_text(text: str) -> Column:
    """Hash a string to a signed integer using ``h = 31h + unit`` over its UTF-16 code units."""
    surrogate_pair = "h * 961 + (55232 + point div 1024) * 31 + 56320 + point % 1024"
    step_sql = f"if(point < 65536, h * 31 + point, {surrogate_pair}) & {_WORD_MASK}"
    code_points = f"transform(split({text}, ''), letter -> ascii(letter))"
    return expr(
        _to_signed_int(f"aggregate({code_points}, 0L, (h, point) -> {step_sql})")
    )


def hash_long_sql(value: str) -> str:
    """Return SQL hashing a BIGINT tuple element: itself if it fits an INT, else its halves XORed."""
    xor_sql = f"({value} ^ shiftrightunsigned({value}, 32)) & {_WORD_MASK}"
    return f"if({value} >= -{_SIGN_BIT} AND {value} < {_SIGN_BIT}, {value}, {xor_sql})"


def with_tuple_key(rows: DataFrame, key_col: str, blocks: Sequence[str]) -> DataFrame:
    """Add a MurmurHash3 key for a tuple of non-null 32-bit integers given as SQL expressions."""
    state = f"{_TUPLE_SEED}L"
    for block in blocks:
        mixed = _multiply(
            _rotate_left(_multiply(block, _BLOCK_FACTORS[0]), 15), _BLOCK_FACTORS[1]
        )
        state = f"(({_rotate_left(f'{state} ^ {mixed}', 13)} * 5 + {_STATE_INCREMENT}L) & {_WORD_MASK})"
    # Make the key non-nullable so joins do not inline the whole hash into an inferred null filter.
    rows = rows.withColumn(key_col, expr(f"coalesce({state} ^ {len(blocks)}, 0L)"))
    for shift, factor in _AVALANCHE_STEPS:
        step_sql = _multiply(f"{key_col} ^ shiftright({key_col}, {shift})", factor)
        rows = rows.withColumn(key_col, expr(step_sql))
    return rows.withColumn(key_col, expr(_to_signed_int(key_col)))


def with_date_key(rows: DataFrame, date: str, key_col: str = "date_id") -> DataFrame:
    """Add a date's surrogate key, the hash of its (year, month, day) tuple."""
    return with_tuple_key(
        rows, key_col, [f"year({date})", f"month({date})", f"day({date})"]
    )


def with_weather_key(rows: DataFrame) -> DataFrame:
    """Add ``weather_id``, the surrogate key of the ``weather`` condition."""
    return rows.withColumn("weather_id", hash_text("weather"))


def hour_key(date: str, hour: str) -> Column:
    """Encode a date and hour as the integer ``yyyyMMddHH00``."""
    return expr(
        f"((year({date}) * 10000L + month({date}) * 100 + day({date})) * 100 + {hour}) * 100"
    )
