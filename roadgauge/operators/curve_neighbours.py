"""Approximate nearest-neighbour search with a per-point cost independent of table size.

Points are sorted along several Z-order curves, each over a randomly rotated and shifted copy of
the space, and compared within a sliding window. The probability that one curve finds a given
neighbour depends on the dimension but not on the number of points, and misses are independent
across curves (Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling
Curves", 2001). The defaults give about 95% recall for k = 5 in twelve dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.sources import scratch

CURVES = 32
# Number of points on each side that a point is compared with, per curve.
WINDOW = 48
_BITS = 16


def approximate_neighbours(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    curves: int = CURVES,
    window: int = WINDOW,
) -> DataFrame:
    """Return each point's approximate neighbours: ``position``, ``neighbour``, exact ``distance``.

    Points must have a unique ``id``. At most ``curves * window`` distances are computed per point.
    Every point gets k neighbours, or all other points if there are fewer. Ties between identical
    points are broken by id, so duplicates are also distributed across tasks.
    """
    materialized = scratch.materialize(points.select("id", *axes))
    norm = f"sqrt({' + '.join(f'pow({axis}, 2)' for axis in axes)})"
    radius = materialized.selectExpr(f"max({norm})").first()[0] or 1.0
    projected = _project_onto_curves(materialized, axes, radius, curves)
    sorted_points = projected.repartitionByRange("place", "id").sortWithinPartitions(
        "place", "id"
    )
    candidates = _find_neighbours_along_curves(
        sorted_points.drop("place"), axes, k, max(window, k)
    )
    top_k = f"slice(sort_array(array_distinct(flatten(collect_list(found)))), 1, {k}) AS nearest"
    ranked = (
        candidates.groupBy("id")
        .agg(expr(top_k))
        .selectExpr("id", "posexplode(nearest)")
    )
    return ranked.selectExpr(
        "id", "pos + 1 AS position", "col.neighbour", "col.distance"
    )


def _project_onto_curves(
    points: DataFrame, axes: Sequence[str], radius: float, curves: int
) -> DataFrame:
    """Emit each point once per ``curve``, with a sort key ``place`` of curve and Z-order value."""
    bits = _BITS

    # Nested so that it is pickled by value and executors do not need this package installed.
    def add_sort_keys(batches):
        for batch in batches:
            vectors = (
                np.column_stack([batch[axis].to_numpy() for axis in axes]) / radius
            )
            for curve in range(curves):
                rng = np.random.default_rng(curve)
                rotation, _ = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))
                unit_coords = (vectors @ rotation + 1 + 2 * rng.random(len(axes))) / 4
                grid_coords = (unit_coords * (1 << bits)).astype(np.uint16)
                interleaved = np.hstack(
                    [grid_coords >> bit & 1 for bit in reversed(range(bits))]
                )
                prefix = curve.to_bytes(2, "big")
                sort_keys = [
                    prefix + key.tobytes() for key in np.packbits(interleaved, axis=1)
                ]
                curve_batch = batch.append_column("curve", pa.repeat(curve, len(batch)))
                yield curve_batch.append_column(
                    "place", pa.array(sort_keys, pa.binary())
                )

    schema = points.selectExpr(
        "*", "bigint(NULL) AS curve", "binary(NULL) AS place"
    ).schema
    return points.mapInArrow(add_sort_keys, schema)


def _find_neighbours_along_curves(
    sorted_points: DataFrame, axes: Sequence[str], k: int, window: int
) -> DataFrame:
    """Return the k nearest candidates within the window as ``found``, per point and curve."""

    def find_candidates(batches):
        steps = np.concatenate([np.arange(1, window + 1), -np.arange(1, window + 1)])
        for batch in batches:
            vectors = np.stack([batch[axis].to_numpy() for axis in axes])
            ids = batch["id"].to_numpy()
            curve_ids = batch["curve"].to_numpy()
            sq_dists = np.full((2 * window, len(ids)), np.inf)
            for step in range(1, window + 1):
                step_sq_dists = sum((vectors[:, step:] - vectors[:, :-step]) ** 2)
                step_sq_dists[curve_ids[step:] != curve_ids[:-step]] = np.inf
                sq_dists[step - 1, :-step] = sq_dists[window + step - 1, step:] = (
                    step_sq_dists
                )
            top_k = np.argpartition(sq_dists.T, k - 1, axis=1)[:, :k].ravel()
            point_idx = np.repeat(np.arange(len(ids)), k)
            is_valid = np.isfinite(sq_dists[top_k, point_idx])
            top_k = top_k[is_valid]
            point_idx = point_idx[is_valid]
            candidates = pa.StructArray.from_arrays(
                [np.sqrt(sq_dists[top_k, point_idx]), ids[point_idx + steps[top_k]]],
                ["distance", "neighbour"],
            )
            offsets = np.searchsorted(point_idx, np.arange(len(ids) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {"id": ids, "found": pa.ListArray.from_arrays(offsets, candidates)}
            )

    schema = "id BIGINT, found ARRAY<STRUCT<distance: DOUBLE, neighbour: BIGINT>>"
    return sorted_points.mapInArrow(find_candidates, schema)
