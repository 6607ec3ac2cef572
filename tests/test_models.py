"""Test models against brute-force results, or on held-out years if no exact result exists."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from roadgauge.models import forecast, jobs
from roadgauge.operators import nearest_neighbours
from roadgauge.operators.curve_neighbours import approximate_neighbours
from roadgauge.operators.kmeans import refine_clusters
from roadgauge.plans.counts import current_counts
from roadgauge.schemas import VEHICLE_CLASSES
from roadgauge.sources.catalog import Database
from roadgauge.sources.tables import literal_table, read_counts
from roadgauge.sql import build_query
from tests.builders import (
    row_multiset,
    car_only_values,
    count,
    log,
    report,
    write_tables,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def larger_sample(samples) -> str:
    return str(samples / "sf0.01")


def current(input_dir: str, matched: bool = False) -> pd.DataFrame:
    source = f"({build_query('current_counts')})"
    if matched:
        source += f" JOIN ({build_query('matches')}) USING (authority, count_time)"
    return run_sql(
        f"SELECT *, isodow(count_day) AS weekday FROM {source}", input_dir
    ).to_pandas()


def reference_profiles(input_dir: str) -> pd.DataFrame:
    daytime = current(input_dir).query("flow >= 0 and 7 <= hour <= 18")
    means = daytime.pivot_table("flow", "count_point_id", "hour").dropna()
    return means.div(means.sum(axis=1), axis=0).dropna()


@pytest.mark.parametrize("exact", [False, True])
def test_similar_sites_has_high_recall(spark, larger_sample, monkeypatch, exact):
    monkeypatch.setattr(nearest_neighbours, "LEAF_SIZE", 64)
    profiles = reference_profiles(larger_sample)
    distances = np.linalg.norm(profiles.values[:, None] - profiles.values, axis=2)
    np.fill_diagonal(distances, np.inf)

    result = jobs.similar_sites(spark, larger_sample, exact=exact).toPandas()
    site_idx, neighbour_idx = (
        profiles.index.get_indexer(result[c])
        for c in ("count_point_id", "neighbour_id")
    )
    assert len(result) == 5 * len(profiles)
    np.testing.assert_allclose(result.distance, distances[site_idx, neighbour_idx])
    assert (
        distances[site_idx, neighbour_idx] <= np.sort(distances)[site_idx, 4]
    ).mean() >= 0.97


def test_site_clusters_converge_and_beat_quartile_baseline(spark, data_dir, tmp_path):
    profiles = reference_profiles(data_dir)
    result = jobs.cluster_site_profiles(spark, data_dir, str(tmp_path)).toPandas()
    result = result.set_index("count_point_id").loc[profiles.index]
    centroids = profiles.groupby(result.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-12)

    quartile = (profiles[8].rank(method="first") - 1) * 4 // len(profiles)
    baseline_sse = (
        (profiles - profiles.groupby(quartile).transform("mean")) ** 2
    ).values.sum()
    assert (result.distance**2).sum() < baseline_sse
    stored_centroids = dict(Database(spark, str(tmp_path)).read("site_types").collect())
    np.testing.assert_allclose(
        [stored_centroids[cluster] for cluster in range(4)], centroids
    )


def test_balanced_index_matches_row_level_iterative_fit(spark, data_dir):
    counts = current(data_dir).query("flow > 0 and 7 <= hour <= 18")
    flow = counts.flow.astype(float)
    site = counts.count_point_id
    year = counts.year
    index = pd.Series(1.0, counts.index)
    for _ in range(20):
        site_level = flow.groupby(site).transform("sum") / index.groupby(
            site
        ).transform("sum")
        index = flow.groupby(year).transform("sum") / site_level.groupby(
            year
        ).transform("sum")
    expected = index.groupby(year).first()

    result = jobs.balanced_traffic_index(spark, data_dir).toPandas().set_index("year")
    assert result.sites.to_dict() == site.groupby(year).nunique().to_dict()
    np.testing.assert_allclose(
        result.traffic_index, expected / expected.mean(), rtol=1e-9
    )


def test_weather_response_matches_ridge_regression_on_demeaned_rows(spark, data_dir):
    counts = current(data_dir, matched=True)
    counts = counts[counts[list(VEHICLE_CLASSES)].min(axis=1) >= 0]
    terms = {
        "rain": counts.is_rainy,
        "weekend": counts.weekday >= 6,
        "rush": counts.hour.isin([7, 8, 9, 16, 17, 18]),
        "trend": counts.year,
    }
    x, y = (
        (columns - columns.groupby(counts.count_point_id).transform("mean")).to_numpy()
        for columns in (
            pd.DataFrame(terms).astype(float),
            np.log1p(counts[list(VEHICLE_CLASSES)]),
        )
    )
    result = jobs.fit_weather_response(spark, data_dir).toPandas()
    coefficients = result.pivot(index="term", columns="type_name", values="coefficient")
    expected = np.linalg.solve(x.T @ x + np.eye(4), x.T @ y)
    np.testing.assert_allclose(
        coefficients.loc[list(terms), list(VEHICLE_CLASSES)], expected, rtol=1e-8
    )
    assert set(result.counts) == {len(counts)}


def test_term_constant_within_site_has_zero_coefficient(spark, tmp_path):
    rows = [count(hour=hour, values=car_only_values(hour**2)) for hour in (8, 11, 12)]
    input_dir = write_tables(tmp_path, traffic_counts=rows, weather_log=log(report()))
    nonzero_df = jobs.fit_weather_response(spark, input_dir).where("coefficient <> 0")
    assert row_multiset(nonzero_df.select("term")) == {("rush",): 2}


def test_predicted_flows_beat_site_mean_baseline_on_held_out_years(
    spark, larger_sample
):
    flows = current(larger_sample).query("flow >= 0")
    site_means = flows.query("year < 2015").groupby("count_point_id").flow.mean()
    result = jobs.predict_hourly_flow(spark, larger_sample).toPandas()
    assert len(result) == (flows.year >= 2015).sum()
    with_baseline = result.assign(
        baseline=result.count_point_id.map(site_means)
    ).dropna()
    mae = (
        with_baseline[["predicted", "baseline"]]
        .sub(with_baseline.flow, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted <= 0.75 * mae.baseline


def test_flow_predictions_have_no_target_leakage(spark, tmp_path):
    def get_predictions(held_out_flow: int):
        rows = [
            count(day=f"200{n}-05-0{n}", values=car_only_values(10 * n))
            for n in range(1, 8)
        ]
        rows += [
            count(site, day="2016-05-01", values=car_only_values(held_out_flow))
            for site in (1, 2)
        ]
        input_dir = write_tables(tmp_path / str(held_out_flow), traffic_counts=rows)
        return row_multiset(jobs.predict_hourly_flow(spark, input_dir).drop("flow"))

    assert get_predictions(5) == get_predictions(5000)


def test_rain_classifier_meets_auc_threshold_on_held_out_years(spark, larger_sample):
    result = jobs.infer_rain_from_traffic(spark, larger_sample).toPandas()
    assert len(result) == (current(larger_sample).year >= 2015).sum()

    matched = current(larger_sample, matched=True).query("year >= 2015")
    ground_truth = matched[
        (matched.observed_at - matched.count_time).abs() <= pd.Timedelta(hours=1)
    ]
    labelled = result.dropna()
    key_cols = ["count_point_id", "count_time"]
    assert (
        labelled.set_index(key_cols).is_rainy.to_dict()
        == ground_truth.set_index(key_cols).is_rainy.to_dict()
    )

    is_rainy = labelled.is_rainy.astype(bool)
    auc = (labelled.score.rank()[is_rainy].mean() - (is_rainy.sum() + 1) / 2) / (
        ~is_rainy
    ).sum()
    assert auc >= 0.75


def test_model_outputs_stay_in_range_for_edge_case_rows(spark, data_dir):
    predicted = (
        jobs.predict_hourly_flow(spark, data_dir).toArrow()["predicted"].to_numpy()
    )
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    scores = jobs.infer_rain_from_traffic(spark, data_dir).toArrow()["score"].to_numpy()
    assert ((scores >= 0) & (scores <= 1)).all()
    intervals = jobs.forecast_authority_flow(spark, data_dir).toPandas()
    assert intervals.eval("0 <= lower <= forecast <= upper < 3e9").all()


def test_rain_score_defaults_to_half_without_training_labels(spark, tmp_path):
    input_dir = write_tables(tmp_path, traffic_counts=[count(day="2016-05-01")])
    assert row_multiset(
        jobs.infer_rain_from_traffic(spark, input_dir)["is_rainy", "score"]
    ) == {(None, 0.5): 1}


@pytest.mark.parametrize(("sample", "widest"), [("sf0.01", 4), ("sf0.1", 2)])
def test_forecast_intervals_cover_held_out_years(spark, samples, sample, widest):
    """The smaller sample has only a day or two per authority and year, so intervals are wider."""
    means_df = forecast.estimate_yearly_means(
        current_counts(read_counts(spark, str(samples / sample)))
    )
    result = forecast.forecast(means_df.where("year <= 2013")).toPandas()
    history = means_df.toPandas().sort_values("year")
    history["type_name"] = [
        VEHICLE_CLASSES[type_id - 1] for type_id in history.vehicle_type_id
    ]
    last_observed = (
        history.query("year <= 2013").groupby(["authority", "type_name"])["mean"].last()
    )
    held_out = result.merge(history).join(
        last_observed.rename("naive"), on=["authority", "type_name"]
    )

    assert set(result.year) == set(range(2014, 2019))
    assert (
        0.85 <= held_out["mean"].between(held_out.lower, held_out.upper).mean() <= 0.95
    )
    motor_forecasts = result.query("type_name == 'all_motor_vehicles'")
    assert (motor_forecasts.upper / motor_forecasts.lower).median() < widest
    errors = np.log1p(held_out[["forecast", "naive"]]).sub(
        np.log1p(held_out["mean"]), axis=0
    )
    assert (errors.forecast**2).mean() < (errors.naive**2).mean()


def test_forecast_extrapolates_constant_growth_rate(spark):
    rows = [(code, 2000 + n, 3, 1000 * 1.03**n) for code in "ABC" for n in range(20)]
    schema = "authority STRING, year INT, vehicle_type_id INT, mean DOUBLE"
    for row in forecast.forecast(literal_table(spark, rows, schema)).collect():
        assert row.forecast == pytest.approx(1000 * 1.03 ** (row.year - 2000), rel=0.01)


def test_stale_series_forecast_keeps_trend_with_widening_intervals(spark):
    rows = [("A", 1970 + n, 3, 1000 * 1.03**n) for n in range(10)]
    schema = "authority STRING, year INT, vehicle_type_id INT, mean DOUBLE"
    result = forecast.forecast(
        literal_table(spark, rows, schema), last_year=2019
    ).toPandas()
    np.testing.assert_allclose(
        result.forecast, 1000 * 1.03 ** (result.year - 1970), rtol=0.01
    )
    assert (np.diff(result.sort_values("year").eval("upper / lower")) > 0).all()


def test_forecast_is_robust_to_outliers_and_site_sampling_bias(spark, tmp_path):
    def make_count(site: int, year: int, hour: int, factor: int = 1) -> dict:
        flow = round(factor * (300 if site % 2 else 100) * 1.02 ** (year - 2000))
        return count(site, "A", f"{year}-06-01", hour, car_only_values(flow))

    def forecast_cars(name: str, rows: list[dict]) -> dict[int, float]:
        input_dir = write_tables(tmp_path / name, traffic_counts=rows)
        forecast_df = jobs.forecast_authority_flow(spark, input_dir)
        return dict(
            forecast_df.where("type_name = 'cars_and_taxis'")[
                "year", "forecast"
            ].collect()
        )

    # High-traffic sites are counted in odd years and low-traffic sites in even years.
    site_years = [
        (site, year) for year in range(2000, 2012) for site in range(year % 2, 20, 2)
    ]
    clean_rows = [
        make_count(*site_year, hour)
        for site_year in site_years
        for hour in range(7, 19)
    ]
    # Synthetic outliers: an error code, a flow inflated tenfold and a mistyped year.
    outliers = [
        count(1, "A", "2011-06-01", 8, car_only_values(9999)),
        make_count(3, 2011, 9, 10),
        make_count(5, 2091, 9),
    ]
    expected = {year: 200 * 1.02 ** (year - 2000) for year in range(2012, 2017)}
    assert forecast_cars("clean", clean_rows) == pytest.approx(expected, rel=0.01)
    assert forecast_cars("dirty", clean_rows + outliers) == pytest.approx(
        expected, rel=0.01
    )


@pytest.mark.parametrize("size", [4_000, 40_000])
def test_approximate_neighbours_maintains_recall_at_10x_scale(spark, size):
    vectors = np.random.default_rng(0).dirichlet([30] * 12, size)
    feature_cols = [f"x{n}" for n in range(12)]
    points_df = spark.createDataFrame(
        pa.table([np.arange(size), *vectors.T], ["id", *feature_cols])
    )
    result = approximate_neighbours(points_df, feature_cols, 5).toPandas()
    assert len(result) == 5 * size
    is_true_neighbour = [
        rows.distance.values
        <= np.sort(np.linalg.norm(vectors - vectors[site], axis=1))[5] + 1e-12
        for site, rows in result[result.id < 400].groupby("id")
    ]
    assert np.mean(is_true_neighbour) >= 0.9


def test_approximate_neighbours_handles_duplicates_and_small_inputs(spark):
    for size, num_neighbours in [(1, 0), (3, 2), (300, 5)]:
        result_df = approximate_neighbours(
            spark.range(size).selectExpr("id", "0D AS x"), ["x"], 5
        )
        assert (
            result_df.where("id <> neighbour AND distance = 0").count()
            == size * num_neighbours
        )


def test_refine_clusters_raises_if_not_converged(spark):
    points_df = spark.range(100).selectExpr("id / 100 AS x", "int(id > 1) AS cluster")
    with pytest.raises(RuntimeError, match="not settled"):
        refine_clusters(points_df, ["x"], max_iterations=2)
