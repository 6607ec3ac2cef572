"""Daily traffic profiles per site, with similarity search and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.operators.curve_neighbours import approximate_neighbours
from roadgauge.operators.kmeans import refine_clusters
from roadgauge.operators.nearest_neighbours import nearest_neighbours
from roadgauge.operators.numbering import with_global_row_number
from roadgauge.plans.counts import DAYTIME_HOURS
from roadgauge.sources import scratch
from roadgauge.sources.catalog import Database
from roadgauge.sources.tables import literal_table

SHARE_COLUMNS = tuple(f"h{hour}" for hour in DAYTIME_HOURS)
MORNING_PEAK_SHARE = "h8"


def build_site_profiles(flows: DataFrame) -> DataFrame:
    """Compute each site's mean flow per daytime hour, normalised so ``SHARE_COLUMNS`` sum to 1.

    Sites that are missing any of the twelve hours, or have no traffic at all, are dropped.
    """
    hourly_means = [
        expr(f"avg(if(hour = {hour}, flow, NULL)) AS h{hour}") for hour in DAYTIME_HOURS
    ]
    return (
        flows.groupBy("count_point_id")
        .agg(*hourly_means)
        .selectExpr("*", f"{' + '.join(SHARE_COLUMNS)} AS total")
        .filter("total > 0")
        .selectExpr(
            "count_point_id AS id",
            *(f"{name} / total AS {name}" for name in SHARE_COLUMNS),
        )
    )


def find_similar_sites(
    profiles: DataFrame, k: int = 5, exact: bool = False
) -> DataFrame:
    """Find each site's ``k`` nearest neighbours by profile.

    The default approximate search misses a few neighbours but has a fixed cost per site. The
    per-site cost of the ``exact`` search grows with the number of sites.
    """
    search = nearest_neighbours if exact else approximate_neighbours
    neighbours = search(profiles, SHARE_COLUMNS, k)
    return neighbours.toDF("count_point_id", "position", "neighbour_id", "distance")


def site_types(
    model_db: Database, profiles: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster the profiles, store each cluster's mean profile, and return every site's cluster.

    Clusters are initialised as quantiles of the morning peak share, which already separates
    commuter roads from others. This is deterministic, so the same counts give the same clusters.
    """
    materialized = scratch.materialize(profiles)
    ranked = with_global_row_number(materialized, [MORNING_PEAK_SHARE, "id"], "rank")
    initial_cluster = f"int({num_clusters} * (rank - 1) div {max(1, materialized.count())}) AS cluster"
    clustered, centres = refine_clusters(
        ranked.selectExpr("*", initial_cluster), SHARE_COLUMNS
    )
    mean_profiles = literal_table(
        model_db.spark, centres.items(), "cluster INT, profile ARRAY<DOUBLE>"
    )
    model_db.store("site_types", mean_profiles.coalesce(1))
    return clustered.selectExpr("id AS count_point_id", "cluster", "distance")
