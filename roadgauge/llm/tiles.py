"""Tiled comparison of near-duplicate candidates without materializing all pairs.

Some members of a candidate cluster (the ``crowd`` column) are *probes*, which must be compared with
all members of other groups. Each cluster is partitioned into a grid of *tiles*, each pairing a
block of probes with a block of members, so a task holds at most two blocks regardless of cluster
size. Packed signatures first identify the members that have a candidate match in their tile. Only
their texts are read again, and a tile emits fewer edges than it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr
from pyspark.sql.types import StructType

from roadgauge.llm.batches import slice_batches
from roadgauge.llm.documents import ROW_KEY_SQL, TEXT_BYTES_SQL
from roadgauge.llm.minhash import MinHash
from roadgauge.operators.joins import dimension_join, salted_join, shuffle_join
from roadgauge.sources.scratch import materialize

# Target block size in members. Blocks are smaller if they would exceed the target shingle count.
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 2_000_000
_ROWS_PER_CHUNK = 512


def link_candidate_groups(
    docs: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return (``node``, ``group``) edges connecting groups with similar full shingle sets.

    ``members`` must be materialized and have ``crowd``, ``node``, ``group``, the ``probes`` flag,
    ``n_shingles``, ``signature`` and ``row_key``, the join key to the member's text in ``docs``.
    """
    tiles = _assign_tiles(members)
    candidates = materialize(
        _per_tile(
            tiles, partial(_filter_members_with_candidates, minhash), tiles.schema
        )
    )
    candidates_with_text = _with_texts(candidates, docs)
    return materialize(
        _per_tile(
            candidates_with_text,
            partial(_verify_candidates, minhash),
            "node long, group long",
        )
    )


def prune_unlinkable_members(
    docs: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members of large candidate clusters that cannot reach the similarity threshold.

    A member can only match if the fraction of its shingles found in another group meets the
    threshold. Documents that merely share a passage fall below it, so counting shared shingles
    rules them out without any pairwise comparison.
    """
    probe_counts = members.groupBy("crowd").agg(
        count_if("probes").alias("crowd_probes")
    )
    large_clusters = probe_counts.filter(f"crowd_probes > {BLOCK_MEMBERS}")
    if large_clusters.isEmpty():
        return members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                minhash.shingles(text) for text in batch["text"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(shingle_sets)),
                [len(shingles) for shingles in shingle_sets],
            )
            exploded = batch.select(["node", "group"]).take(row_indices)
            yield exploded.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    flagged_members = dimension_join(members, large_clusters, ["crowd"], "left")
    large_cluster_members = (
        flagged_members.filter("crowd_probes > 0")
        .select("node", "group", "row_key")
        .distinct()
    )
    shingles = materialize(
        _with_texts(large_cluster_members, docs).mapInArrow(
            explode_shingles, "node long, group long, shingle long"
        )
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(group) < max(group) AS shared")
    )
    shared_shingles = salted_join(
        shingles.drop("group"), shingle_flags.filter("shared"), ["shingle"]
    )
    members_with_counts = shuffle_join(
        flagged_members, shared_shingles.groupBy("node").count(), ["node"], "left"
    )
    linkable_sql = (
        f"crowd_probes IS NULL OR 100 * count >= {minhash.percent} * n_shingles"
    )
    return materialize(
        members_with_counts.filter(linkable_sql).select(*members.columns)
    )


def _with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document text on ``row_key``, shuffling only the texts that ``df`` references."""
    keys = df.select("row_key").distinct()
    texts = dimension_join(
        docs.selectExpr(ROW_KEY_SQL, TEXT_BYTES_SQL), keys, ["row_key"]
    )
    return shuffle_join(df, texts.dropDuplicates(["row_key"]), ["row_key"])


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to each ``tile`` where they are a probe (``asks``) or target (``answers``)."""

    def block_count_sql(condition: str) -> str:
        shingle_blocks_sql = f"sum(if({condition}, n_shingles, 0)) / {BLOCK_SHINGLES}"
        return f"ceil(greatest(count_if({condition}) / {BLOCK_MEMBERS}, {shingle_blocks_sql}, 1))"

    grid_sizes = members.groupBy("crowd").agg(
        expr(f"{block_count_sql('probes')} AS height"),
        expr(f"{block_count_sql('true')} AS width"),
    )
    members_with_coords = (
        dimension_join(members, grid_sizes.filter("width > 1"), ["crowd"], "left")
        .fillna(1, ["height", "width"])
        .selectExpr(
            "*", "pmod(hash(node), height) AS y", "pmod(hash(node), width) AS x"
        )
    )
    column_cells_sql = "sequence(x, height * width - 1, width)"
    row_cells_sql = "if(probes, sequence(y * width, (y + 1) * width - 1), array())"
    cells = members_with_coords.selectExpr(
        "*", f"explode(array_union({column_cells_sql}, {row_cells_sql})) AS cell"
    )
    return cells.selectExpr(
        *members.columns,
        "xxhash64(crowd, cell) AS tile",
        "probes AND cell div width = y AS asks",
        "cell % width = x AS answers",
    ).drop("crowd")


def _per_tile(
    tiles: DataFrame, work: Callable[[list[dict]], list[dict]], schema: StructType | str
) -> DataFrame:
    """Apply ``work`` to each tile's rows. Most tiles are tiny, so many share an Arrow batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_CHUNK)
            for row in batch.slice(start, _ROWS_PER_CHUNK).to_pylist()
        )
        results = (
            row
            for _, tile in groupby(rows, itemgetter("tile"))
            for row in work(list(tile))
        )
        while chunk := list(islice(results, _ROWS_PER_CHUNK)):
            yield pa.RecordBatch.from_pylist(chunk)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(process_partition, schema)
    )


def _find_candidates(
    minhash: MinHash, tile: list[dict]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index and the indices of members passing the size and signature checks."""
    columns = "group", "n_shingles", "signature", "probes", "asks", "answers"
    groups, sizes, signatures, is_probe, is_tile_probe, is_tile_target = (
        np.array([member[column] for member in tile]) for column in columns
    )
    for probe in np.flatnonzero(is_tile_probe):
        # Compare each pair of probes only once, from the earlier to the later.
        is_eligible = is_tile_target & (groups != groups[probe])
        is_eligible[:probe] &= ~is_probe[:probe]
        candidates = np.flatnonzero(
            is_eligible & minhash.sizes_allow(sizes[probe], sizes)
        )
        estimates = minhash.estimate(signatures[probe], signatures[candidates])
        yield int(probe), candidates[estimates >= minhash.least_estimate()]


def _filter_members_with_candidates(minhash: MinHash, tile: list[dict]) -> list[dict]:
    """Return the members that belong to at least one candidate pair."""
    has_candidate = np.zeros(len(tile), bool)
    for probe, candidates in _find_candidates(minhash, tile):
        has_candidate[candidates] = True
        has_candidate[probe] |= len(candidates) > 0
    return [tile[index] for index in np.flatnonzero(has_candidate)]


def _verify_candidates(minhash: MinHash, tile: list[dict]) -> list[dict]:
    """Verify candidate pairs and map each merged group to the smallest group in its component.

    Uses union-find to skip pairs that are already connected.
    """
    get_shingles = cache(lambda index: minhash.shingles(tile[index]["text"]))
    parents: dict[int, int] = {}

    def find_root(group: int) -> int:
        while (parent := parents.get(group, group)) != group:
            parents[group] = parents.get(parent, parent)
            group = parent
        return group

    for probe, candidates in _find_candidates(minhash, tile):
        for candidate in candidates.tolist():
            min_root, max_root = sorted(
                (find_root(tile[probe]["group"]), find_root(tile[candidate]["group"]))
            )
            if min_root != max_root and minhash.similar(
                get_shingles(probe), get_shingles(candidate)
            ):
                parents[max_root] = min_root
    return [{"node": group, "group": find_root(group)} for group in parents]
