"""Lloyd's k-means, starting from a given initial cluster assignment.

MLlib's k-means cannot start from an assignment, and its random initialisation depends on
partitioning. This implementation is deterministic, and its final cost never exceeds the initial one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roadgauge.functions.numeric import repeatable_mean

Centres = dict[int, list[float]]


def refine_clusters(
    points: DataFrame,
    axes: Sequence[str],
    tolerance: float = 0.001,
    max_iterations: int = 300,
) -> tuple[DataFrame, Centres]:
    """Refine the ``cluster`` assignment of materialized points with ``axes`` values in [-1, 1].

    Each iteration is one aggregation to k rows. Converges once the fraction of points closer to
    another cluster's centre is at most ``tolerance``. Returns the points with their final
    ``cluster`` and ``distance`` to its centre, along with the centres. Empty clusters are dropped.
    Raises ``RuntimeError`` if it does not converge within ``max_iterations``.
    """
    assignment = "cluster"
    centres, _ = _update_centres(points, axes, assignment, assignment)
    if not centres:
        return points.withColumn("distance", lit(0.0)), centres
    for _ in range(max_iterations):
        new_assignment = _nearest_centre_sql(axes, centres)
        new_centres, reassigned_fraction = _update_centres(
            points, axes, new_assignment, assignment
        )
        if reassigned_fraction <= tolerance:
            break
        assignment, centres = new_assignment, new_centres
    else:
        raise RuntimeError(
            f"the clusters have not settled after {max_iterations} iterations"
        )
    cases = " ".join(
        f"WHEN {cluster} THEN {_squared_distance_sql(axes, centre)}"
        for cluster, centre in centres.items()
    )
    assigned = points.withColumn("cluster", expr(assignment))
    return (
        assigned.withColumn("distance", expr(f"sqrt(CASE cluster {cases} END)")),
        centres,
    )


def _squared_distance_sql(axes: Sequence[str], centre: list[float]) -> str:
    return " + ".join(
        f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(axes, centre)
    )


def _nearest_centre_sql(axes: Sequence[str], centres: Centres) -> str:
    costs = [
        f"struct({_squared_distance_sql(axes, centre)} AS cost, {cluster} AS key)"
        for cluster, centre in centres.items()
    ]
    return f"array_min(array({', '.join(costs)})).key"


def _update_centres(
    points: DataFrame, axes: Sequence[str], new_assignment: str, old_assignment: str
) -> tuple[Centres, float]:
    """Return the centres under the new assignment and the fraction of points reassigned."""
    cluster_stats = (
        points.selectExpr(*axes, f"{new_assignment} AS new", f"{old_assignment} AS old")
        .groupBy("new")
        .agg(
            expr(f"array({', '.join(map(repeatable_mean, axes))}) AS mean"),
            expr("count(*) AS size"),
            expr("count_if(new <> old) AS moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.size for row in cluster_stats)
    )
    return {row.new: row.mean for row in sorted(cluster_stats)}, reassigned_fraction
