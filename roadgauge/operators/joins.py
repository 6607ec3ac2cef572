"""Skew-aware joins that salt hot keys and broadcast only tables known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, desc, expr, lit

from roadgauge.sources.tables import literal_table

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SLICE = 100_000
# Only the most frequent keys are salted, which bounds the broadcast hot-key list. Any other key
# holds under 1/10,000 of the rows and goes through the regular shuffle.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000
# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 64 << 20
# Maximum number of (id, mask) pairs ``prefilter_by_bitmask`` broadcasts, whatever the lookup size.
MAX_MASKS = 1 << 19
# Sampled rows needed to estimate a salt bucket's size to within about 10%.
_SAMPLES_PER_SALT_BUCKET = 100


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _key_hash")


def _find_hot_keys(hashed: DataFrame) -> list[Row]:
    """Return (key hash, salt bucket count) rows for up to ``MAX_HOT_KEYS`` hot keys."""
    samples_per_bucket = min(_SAMPLES_PER_SALT_BUCKET, ROWS_PER_SLICE)
    sample = hashed.select("_key_hash").sample(
        samples_per_bucket / ROWS_PER_SLICE, seed=0
    )
    key_counts = (
        sample.groupBy("_key_hash").count().filter(f"count > {samples_per_bucket}")
    )
    top_keys = key_counts.orderBy(desc("count"), "_key_hash").limit(MAX_HOT_KEYS)
    num_buckets = f"int(least(ceil(count / {samples_per_bucket}), {MAX_SALT_BUCKETS}))"
    return top_keys.selectExpr("_key_hash", num_buckets).collect()


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``_slice``, to both sides of a join or cogroup as an additional key.

    Hot keys are detected from a small sample, which affects only partitioning and never which rows
    match. A hot key's rows are split across salt buckets, and only that key's lookup rows are
    replicated to each bucket. The salt is derived from the input partition id, so even exact
    duplicates are distributed, and a retried task assigns the same salts.
    """
    key_types = dict(rows.dtypes)
    hashed = _with_key_hash(rows, keys)
    hot_keys = _find_hot_keys(hashed)
    if not hot_keys:
        return rows.withColumn("_slice", lit(0)), lookup.withColumn("_slice", lit(0))
    bucket_counts = broadcast(
        literal_table(rows.sparkSession, hot_keys, "_key_hash LONG, _slices INT")
    )
    salted_rows = hashed.join(bucket_counts, "_key_hash", "left").selectExpr(
        *rows.columns, "spark_partition_id() % coalesce(_slices, 1) AS _slice"
    )
    salted_lookup = (
        _with_key_hash(lookup, [f"CAST({key} AS {key_types[key]})" for key in keys])
        .join(bucket_counts, "_key_hash", "left")
        .selectExpr(
            *lookup.columns, "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
        )
    )
    return salted_rows, salted_lookup


def shuffle_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Sort-merge join two tables of unbounded size on equal keys and an additional condition.

    The strategy is forced because Spark's size estimates ignore ``explode`` and compression, so it
    could otherwise broadcast millions of rows. The result keeps the left side's key columns.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [
        *(f"{key} = {alias}" for key, alias in key_aliases.items()),
        f"({condition})",
    ]
    right = lookup.withColumnsRenamed(key_aliases).hint("merge")
    return rows.join(right, expr(" AND ".join(predicates)), how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Run an inner or left ``shuffle_join``, salting hot keys to handle skew in ``rows``."""
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    salted_rows, salted_lookup = salt_hot_keys(rows, lookup, keys)
    return shuffle_join(
        salted_rows, salted_lookup, [*keys, "_slice"], how, condition
    ).drop("_slice")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Triggers a Spark job."""
    size_bytes = (
        table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def dimension_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a dimension table, using a broadcast join if it fits and a salted join otherwise.

    The size check triggers a job, so the dimension should be materialized or cheap to compute.
    """
    if fits_broadcast(dimension):
        value_columns = [name for name in dimension.columns if name not in keys]
        return rows.join(broadcast(dimension), list(keys), how).selectExpr(
            *rows.columns, *value_columns
        )
    return salted_join(rows, dimension, keys, how)


def prefilter_by_bitmask(
    rows: DataFrame, lookup: DataFrame, key: str, position: str
) -> DataFrame:
    """Before a join, drop most rows whose ``key`` and integer ``position`` are not in ``lookup``.

    ``rows`` is not shuffled and there are no false negatives. Each block of 64 positions for a key
    forms one bitmask. Masks are merged on hash collisions, which causes some false positives.
    """
    return apply_bitmasks(rows, build_bitmasks(lookup, key, position), key, position)


def build_bitmasks(lookup: DataFrame, key: str, position: str) -> DataFrame:
    """Build the bitmasks that ``prefilter_by_bitmask`` uses to test membership in ``lookup``."""
    mask_id, bit = _bitmask_position_sql(key, position)
    return lookup.groupBy(expr(mask_id)).agg(expr(f"bit_or({bit}) AS _mask"))


def apply_bitmasks(
    rows: DataFrame, masks: DataFrame, key: str, position: str
) -> DataFrame:
    """Return the rows whose bit is set in ``masks``: all true matches plus some false positives."""
    mask_id, bit = _bitmask_position_sql(key, position)
    masked = rows.selectExpr("*", mask_id).join(broadcast(masks), "_number")
    return masked.filter(f"(_mask & {bit}) <> 0").select(*rows.columns)


def outside_masks(
    rows: DataFrame, masks: DataFrame, key: str, position: str
) -> DataFrame:
    """Return exactly the rows that ``apply_bitmasks`` drops, which are guaranteed not to match."""
    mask_id, bit = _bitmask_position_sql(key, position)
    masked = rows.selectExpr("*", mask_id).join(broadcast(masks), "_number", "left")
    return masked.filter(f"coalesce(_mask & {bit}, 0) = 0").select(*rows.columns)


def _bitmask_position_sql(key: str, position: str) -> tuple[str, str]:
    """Return SQL expressions for a row's mask id and its bit within that mask."""
    mask_id = f"pmod(xxhash64({key}, shiftright(bigint({position}), 6)), {MAX_MASKS}) AS _number"
    return mask_id, f"shiftleft(1L, int(pmod({position}, 64)))"


def with_group_total(rows: DataFrame, keys: Sequence[str], **values: str) -> DataFrame:
    """Add each group's sums of the named ``values`` to its rows; null keys form groups too.

    A window function would shuffle each large group to a single task. Instead, the sums are
    aggregated and joined back, and adaptive query execution broadcasts them based on runtime size.
    """
    sums = [expr(f"sum({value}) AS {name}") for name, value in values.items()]
    totals = rows.groupBy(*keys).agg(*sums)
    key_aliases = {key: f"_total_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(totals.withColumnsRenamed(key_aliases), condition).drop(
        *key_aliases.values()
    )
