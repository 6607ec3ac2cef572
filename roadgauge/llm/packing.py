"""Bin packing of document pieces into as few training sequences as possible.

Pieces are hash-partitioned into groups of a target size, so each group follows the corpus's length
distribution and is packed by one task. Partitioning adds about one sequence per several thousand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.llm.batches import MAX_TASKS
from roadgauge.llm.bins import pack_best_fit_decreasing, improve_packing
from roadgauge.operators.joins import shuffle_join
from roadgauge.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 16_384


class Packing:
    """An assignment of pieces from ``tokenize_into_pieces`` to positions in training sequences.

    Pieces are materialized once. Planning shuffles their lengths and checksums, not their tokens.
    Every piece is placed exactly once, including duplicates and those with a null ``doc_id``.
    Pieces of equal length are processed in id order. Empty input produces no sequences.
    """

    def __init__(
        self,
        pieces: DataFrame,
        capacity: int = SEQUENCE_TOKENS,
        group_pieces: int = GROUP_PIECES,
    ):
        self._capacity = capacity
        self._pieces = materialize(
            pieces.selectExpr(
                "doc_id",
                "piece",
                "start",
                "length",
                "crc32(ids) AS ids_crc32",
                "monotonically_increasing_id() AS row",
                "ids",
            )
        )
        n_pieces, max_length = self._pieces.selectExpr(
            "count(*)", "coalesce(max(length), 0)"
        ).first()
        if max_length > capacity:
            raise ValueError(
                f"a piece of {max_length} tokens fits no sequence of {capacity}"
            )
        self._groups = n_pieces // group_pieces + 1

    def placements(self) -> DataFrame:
        """Return pieces with ``ids_crc32``, ``sequence_id`` and ``offset``, without token ids."""
        return self._placed().drop("row")

    def sequences(self) -> DataFrame:
        """Return each ``sequence_id`` with its ``ids`` and per-piece ``offsets`` and ``doc_ids``."""
        placed_pieces = shuffle_join(
            self._placed(), self._pieces.select("row", "ids"), ["row"]
        )
        sorted_parts = expr(
            "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
        )
        return (
            placed_pieces.groupBy("sequence_id")
            .agg(sorted_parts)
            .selectExpr(
                "sequence_id",
                "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
                "parts.offset AS offsets",
                "parts.doc_id AS doc_ids",
            )
        )

    def _placed(self) -> DataFrame:
        capacity, n_groups = self._capacity, self._groups
        sort_keys = [
            (name, "ascending") for name in ("doc_id", "piece", "ids_crc32", "row")
        ]

        def pack_group(pieces: pa.Table) -> pa.Table:
            pieces = pieces.sort_by(sort_keys)
            sizes = pieces["length"].to_numpy()
            bins = improve_packing(
                sizes, pack_best_fit_decreasing(sizes, capacity), capacity
            )
            bin_order = np.argsort(bins, kind="stable")
            pieces = pieces.take(bin_order)
            sizes = sizes[bin_order]
            bins = bins[bin_order]
            prefix_sums = np.cumsum(sizes) - sizes
            sequence_ids = bins * n_groups + pieces["group"].to_numpy()
            offsets = prefix_sums - prefix_sums[np.searchsorted(bins, bins)]
            pieces = pieces.append_column("sequence_id", [sequence_ids])
            return pieces.append_column("offset", [offsets])

        metadata = self._pieces.drop("ids").selectExpr(
            "*", f"pmod(xxhash64(row), {n_groups}) AS group"
        )
        schema = metadata.selectExpr(
            "*", "length AS sequence_id", "length AS offset"
        ).schema
        # Rows are small but expensive to process, so AQE must not coalesce the partitions.
        by_group = metadata.repartition(min(n_groups, MAX_TASKS), "group").groupBy(
            "group"
        )
        return by_group.applyInArrow(pack_group, schema).drop("group")
