"""Distributed k-nearest-neighbour search that avoids a cross join.

Points are partitioned into the leaves of a k-d tree, built level by level with aggregations. Each
point first searches its own leaf to get a search radius. It then traverses the tree, using joins,
and searches the other leaves whose bounding box could contain a closer neighbour.
Leaves hold at most ``LEAF_SIZE`` points, and a search emits k rows per point, not all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.operators.joins import dimension_join, shuffle_join, salt_hot_keys
from roadgauge.sources import scratch

LEAF_SIZE = 2048
_FAN_OUT = 4
_QUERIES_PER_STEP = 128


def nearest_neighbours(
    points: DataFrame, axes: Sequence[str], k: int, reach: float = 1.0
) -> DataFrame:
    """Return ``position``, ``neighbour`` and Euclidean ``distance`` for each point's k neighbours.

    Points must have a unique ``id``. Other leaves are searched within ``reach`` times a point's
    search radius. At 1 the result is exact; below 1 it is approximate, with each neighbour at most
    ``1 / reach`` times as far away as the true one.
    """
    leaf_points, levels = _build_tree(points, axes)
    unbounded_queries = leaf_points.selectExpr("*", "double('Infinity') AS radius")
    pairs = _search_leaves(unbounded_queries, leaf_points, ["cell"], axes, k)
    if len(levels) > 1:
        pairs = scratch.materialize(pairs)
        radii = pairs.groupBy("id").agg(
            expr(f"if(count(*) < {k}, double('Infinity'), max(distance)) AS radius")
        )
        queries = shuffle_join(leaf_points, radii.filter("radius > 0"), ["id"])
        candidates = _find_candidate_leaves(queries, levels[1:], axes, reach)
        # Salt to handle skew: a wide leaf next to a dense region can receive any number of queries.
        candidates, leaves = salt_hot_keys(candidates, leaf_points, ["cell"])
        pairs = pairs.union(
            _search_leaves(candidates, leaves, ["cell", "_slice"], axes, k)
        )
    rank_expr = (
        "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS position"
    )
    return pairs.selectExpr("id", rank_expr, "neighbour", "distance").filter(
        f"position <= {k}"
    )


def _build_tree(
    points: DataFrame, axes: Sequence[str]
) -> tuple[DataFrame, list[DataFrame]]:
    """Build the k-d tree by splitting oversized cells at the quartiles of their widest axis.

    Returns the points with their leaf in ``cell``, and each level's cells and bounding boxes.
    """
    assigned_points = scratch.materialize(points.selectExpr("id", *axes, "0L AS cell"))
    levels: list[DataFrame] = []
    bbox = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in axes
        for agg in ("min", "max")
    ]
    cuts_expr = f"""CASE
        WHEN size > {2 * LEAF_SIZE} THEN quartiles[axis]
        WHEN size > {LEAF_SIZE} THEN array(quartiles[axis][1])
        ELSE array()
    END AS cuts"""
    while True:
        # Jitter by id so that even identical points split evenly, keeping leaf sizes bounded.
        jittered = [
            f"{x} + (abs({x}) + 1) * hash(id, {len(levels)}) * 1e-20" for x in axes
        ]
        quartiles = ", ".join(
            f"percentile_approx({x}, array(.25, .5, .75), 100)" for x in jittered
        )
        cells = scratch.materialize(
            assigned_points.groupBy("cell")
            .agg(
                expr("count(*) AS size"),
                expr(f"array({quartiles}) AS quartiles"),
                *bbox,
            )
            .selectExpr("*", "transform(quartiles, q -> q[2] - q[0]) AS widths")
            .selectExpr(
                "*", "int(array_position(widths, array_max(widths))) - 1 AS axis"
            )
        )
        levels.append(cells)
        if cells.filter(f"size > {LEAF_SIZE}").isEmpty():
            return assigned_points, levels
        child_index = (
            f"size(filter(cuts, cut -> array({', '.join(jittered)})[axis] > cut))"
        )
        joined_df = dimension_join(
            assigned_points, cells.selectExpr("cell", "axis", cuts_expr), ["cell"]
        )
        assigned_points = scratch.materialize(
            joined_df.selectExpr(
                "id", *axes, f"cell * {_FAN_OUT} + {child_index} AS cell"
            )
        )


def _find_candidate_leaves(
    queries: DataFrame, levels: list[DataFrame], axes: Sequence[str], reach: float
) -> DataFrame:
    """Pair each query with the other leaves whose bounding box is within ``reach * radius``."""
    squared_distance = " + ".join(
        f"pow(greatest(min_{x} - {x}, {x} - max_{x}, 0D), 2)" for x in axes
    )
    bbox_columns = [f"{agg}_{axis}" for axis in axes for agg in ("min", "max")]
    query_columns = ("id", *axes, "radius")
    frontier = queries.selectExpr(*query_columns, "cell AS home", "0L AS parent")
    for cells in levels:
        boxes = cells.selectExpr(
            f"cell div {_FAN_OUT} AS parent", "cell", *bbox_columns
        )
        candidates = dimension_join(frontier, boxes, ["parent"]).filter(
            f"sqrt({squared_distance}) < {reach}D * radius"
        )
        frontier = candidates.selectExpr(*query_columns, "home", "cell AS parent")
    return frontier.filter("parent <> home").selectExpr(
        *query_columns, "parent AS cell"
    )


def _search_leaves(
    queries: DataFrame,
    leaf_points: DataFrame,
    keys: list[str],
    axes: Sequence[str],
    k: int,
) -> DataFrame:
    """Find each query's k nearest points within its ``cell`` and ``radius``, excluding itself."""
    batch_size = _QUERIES_PER_STEP

    # Nested so that it is pickled by value and executors do not need this package installed.
    def search_leaf(query_table, leaf_table):
        leaf_vectors = np.column_stack([leaf_table[axis].to_numpy() for axis in axes])
        query_vectors = np.column_stack([query_table[axis].to_numpy() for axis in axes])
        point_ids = leaf_table["id"].to_numpy()
        query_ids = query_table["id"].to_numpy()
        radii = query_table["radius"].to_numpy()
        centroid = leaf_vectors.mean(axis=0)
        weights = -2 * (leaf_vectors - centroid).T
        sq_norms = ((leaf_vectors - centroid) ** 2).sum(axis=1)
        top_n = min(k + 1, len(leaf_vectors))
        results = [(query_ids[:0], query_ids[:0], radii[:0])]
        for start in range(0, len(query_ids), batch_size):
            centred_batch = query_vectors[start : start + batch_size] - centroid
            scores = centred_batch @ weights
            scores += sq_norms
            min_sq_distances = scores.min(axis=1) + (centred_batch**2).sum(axis=1)
            active_idx = np.flatnonzero(
                min_sq_distances <= radii[start : start + batch_size] ** 2
            )
            nearest_idx = np.argpartition(scores[active_idx], top_n - 1, axis=1)[
                :, :top_n
            ].ravel()
            query_idx = np.repeat(start + active_idx, top_n)
            distances = np.linalg.norm(
                leaf_vectors[nearest_idx] - query_vectors[query_idx], axis=1
            )
            mask = (distances < radii[query_idx]) & (
                point_ids[nearest_idx] != query_ids[query_idx]
            )
            results.append(
                (
                    query_ids[query_idx][mask],
                    point_ids[nearest_idx][mask],
                    distances[mask],
                )
            )
        return pa.table(
            [np.concatenate(c) for c in zip(*results)], ["id", "neighbour", "distance"]
        )

    leaves = leaf_points.toDF(*leaf_points.columns).groupBy(keys)
    schema = "id BIGINT, neighbour BIGINT, distance DOUBLE"
    return queries.groupBy(keys).cogroup(leaves).applyInArrow(search_leaf, schema)
