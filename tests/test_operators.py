"""Test the generic operators against brute-force results, using tiny block and slice sizes."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from roadgauge.functions.numeric import repeatable_mean
from roadgauge.operators import joins, nearest_neighbours, sequences
from roadgauge.operators.components import connected_components
from roadgauge.operators.numbering import with_global_row_number
from roadgauge.operators.sampling import stratified_sample
from roadgauge.operators.temporal import interval_join, nearest_join
from roadgauge.sources.tables import literal_table
from tests.builders import row_multiset

SERIES_SCHEMA = "key STRING, time BIGINT, value INT"


@pytest.fixture(autouse=True)
def tiny_pieces(monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_LENGTH", 8)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(nearest_neighbours, "LEAF_SIZE", 32)


@pytest.fixture
def series() -> list[tuple]:
    """Return dense, sparse and single-row series with times around zero, sorted by key and time."""
    rng = Random(0)
    return [
        (key, time, rng.choice([1, 1, 1, 1, 2, None]))
        for key, size in (("dense", 200), ("lone", 1), ("sparse", 25))
        for time in sorted(rng.sample(range(-150, 150), size))
    ]


def neighbours_by_brute_force(series, max_distance):
    for key, time, value in series:
        nearby_times = [
            t for k, t, _ in series if k == key and 0 < abs(t - time) <= max_distance
        ]
        prev_time = max((t for t in nearby_times if t < time), default=None)
        yield key, time, value, prev_time, min(
            (t for t in nearby_times if t > time), default=None
        )


def test_neighbours_at_any_distance(spark, series):
    result_df = sequences.with_neighbours(
        literal_table(spark, series, SERIES_SCHEMA), ["key"], "time"
    )
    assert row_multiset(result_df) == Counter(neighbours_by_brute_force(series, 1000))


@pytest.mark.parametrize("reach", [1, 3])
def test_neighbours_within_max_distance(spark, series, reach):
    series_df = literal_table(spark, series, SERIES_SCHEMA)
    result_df = sequences.with_near_neighbours(series_df, ["key"], "time", reach)
    assert row_multiset(result_df) == Counter(neighbours_by_brute_force(series, reach))


@pytest.mark.parametrize(("max_step", "min_length"), [(None, 1), (1, 3), (20, 2)])
def test_collapse_runs_matches_brute_force(spark, series, max_step, min_length):
    runs = [[series[0]]]
    for prev_row, row in pairwise(series):
        exceeds_max_step = max_step is not None and row[1] - prev_row[1] > max_step
        if exceeds_max_step or (prev_row[0], prev_row[2]) != (row[0], row[2]):
            runs.append([])
        runs[-1].append(row)
    expected = [
        (r[0][0], r[0][2], r[0][1], r[-1][1], len(r))
        for r in runs
        if len(r) >= min_length
    ]
    series_df = literal_table(spark, series, SERIES_SCHEMA)
    result_df = sequences.collapse_runs(
        series_df, ["key"], "time", ["value"], max_step, min_length
    )
    assert row_multiset(result_df) == Counter(expected)


@pytest.mark.parametrize("salted", [False, True])
def test_interval_join_keeps_overlaps_duplicates_and_unmatched_rows(
    spark, series, salted
):
    rng = Random(1)
    points = (
        [(key, time) for key, time, _ in series]
        + [("dense", 0)] * 100
        + [(None, 0)] * 20
    )
    starts = rng.choices(range(-150, 150), k=40)
    intervals = [("dense", s, s + rng.randint(-3, 20), i) for i, s in enumerate(starts)]
    expected = Counter()
    for key, time in points:
        matches = [
            tag for k, start, end, tag in intervals if k == key and start <= time <= end
        ]
        expected.update((key, time, tag) for tag in matches or [None])
    joined_df = interval_join(
        literal_table(spark, points, "key STRING, time INT"),
        literal_table(spark, intervals, "key STRING, first INT, last INT, tag INT"),
        *("key", "time", ("first", "last"), 7, "left", salted),
    )
    assert row_multiset(joined_df.drop("slot")) == expected


def test_nearest_join_matches_across_empty_blocks_and_prefers_later_on_ties(
    spark, series
):
    points = [
        (key, t)
        for key in ("dense", "lone", "sparse", "none")
        for t in range(-170, 170, 3)
    ]

    def find_nearest_time(key, time):
        times = [t for k, t, _ in series if k == key]
        return min(times, key=lambda t: (abs(t - time), -t), default=None)

    joined_df = nearest_join(
        literal_table(spark, points, "key STRING, time BIGINT"),
        literal_table(spark, series, SERIES_SCHEMA),
        "key",
        "time",
    )
    result_df = joined_df.selectExpr("key", "time", "nearest.time AS found")
    assert row_multiset(result_df) == Counter(
        (*point, find_nearest_time(*point)) for point in points
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(1600, numPartitions=16).selectExpr("int(id < 1590) AS key")
    lookup_df = literal_table(
        spark, [(1, "hot"), (0, "cold")], "key BIGINT, name STRING"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"])
        row_counts = row_multiset(joined_df.selectExpr("name", "spark_partition_id()"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert row_counts.total() == 1600
    assert max(row_counts.values()) <= 800


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1000, "BroadcastHash"), (10, "SortMerge")]
)
def test_dimension_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    facts_df = literal_table(spark, [(1,)] * 30 + [(2,), (None,)], "key INT")
    dimension_df = literal_table(
        spark, [(1, "a"), (1, "b"), (None, "c")], "key INT, name STRING"
    )
    joined_df = joins.dimension_join(facts_df, dimension_df, ["key"], "left")
    assert (
        f"{strategy}Join [key"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert row_multiset(joined_df) == {
        (1, "a"): 30,
        (1, "b"): 30,
        (2, None): 1,
        (None, None): 1,
    }


def test_group_totals_include_the_null_group(spark):
    df = literal_table(
        spark, [("a", 1), ("a", 2), (None, 4), (None, 8)], "key STRING, n INT"
    )
    totals_df = joins.with_group_total(df, ["key"], total="n")
    assert row_multiset(totals_df.drop("n")) == {("a", 3): 2, (None, 12): 2}


def test_global_row_number_follows_sort_order(spark, series):
    unsorted_df = literal_table(
        spark, Random(0).sample(series, len(series)), SERIES_SCHEMA
    )
    numbered_rows = with_global_row_number(unsorted_df, ["key", "time"], "n").collect()
    assert numbered_rows == [(n, *row) for n, row in enumerate(series, start=1)]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path_nodes),
        *((130, leaf) for leaf in range(100, 130)),
        (5, 5),
        (300, 300),
    ]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200)]
    components_df = connected_components(literal_table(spark, edges, "a INT, b INT"))
    nodes = {node for edge in edges for node in edge if node % 100}
    assert row_multiset(components_df) == Counter(
        (node, node - node % 100) for node in nodes
    )


def test_stratified_sample_is_exact_size_unbiased_on_duplicates_and_order_independent(
    spark,
):
    rows = (
        [("big", 0)] * 500 + [("big", n) for n in range(1, 501)] + [("small", None)] * 3
    )

    def draw_sample(input_rows, seed):
        df = literal_table(spark, input_rows, "stratum STRING, value INT")
        return row_multiset(
            stratified_sample(df, ["stratum"], "greatest(population div 5, 4)", seed)
        )

    sample = draw_sample(rows, 1)
    assert sample["small", None, 3, 1.0] == 3
    assert sample.total() == 203
    assert 75 <= sample["big", 0, 1000, 5.0] <= 125
    assert draw_sample(rows[::-1], 1) == sample != draw_sample(rows, 2)


def test_unbounded_nearest_neighbour_search_is_exact_with_duplicate_points(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(200, 3)), np.ones((100, 3)), [[1e3, 0, 0]]])
    rows = [(point_id, *vector) for point_id, vector in enumerate(vectors)]
    points_df = literal_table(spark, rows, "id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE")
    result = nearest_neighbours.nearest_neighbours(
        points_df, ["x", "y", "z"], k=4
    ).toPandas()
    result = result.sort_values(["id", "position"])

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    assert not result.duplicated(["id", "neighbour"]).any()
    np.testing.assert_allclose(result.distance, distances[result.id, result.neighbour])
    np.testing.assert_allclose(result.distance, np.sort(distances)[:, :4].ravel())


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_neighbours_returns_all_pairs_for_fewer_than_k_points(spark, size):
    points_df = spark.range(size).selectExpr("id", "double(id) AS x")
    assert nearest_neighbours.nearest_neighbours(
        points_df, ["x"], k=5
    ).count() == size * (size - 1)


def test_repeatable_mean_ignores_row_order(spark):
    values = np.random.default_rng(0).uniform(-1, 1, 500)
    means = {
        literal_table(spark, zip(ordering), "x DOUBLE")
        .selectExpr(repeatable_mean("x"))
        .first()[0]
        for ordering in (values, np.sort(values), values[::-1])
    }
    assert list(means) == [pytest.approx(values.mean(), abs=1e-15)]
