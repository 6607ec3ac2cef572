"""Entry points for the model jobs. Each reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgauge.functions.clock import with_calendar_columns
from roadgauge.models import (
    flow,
    forecast,
    profiles,
    rain,
    traffic_index,
    weather_response,
)
from roadgauge.operators.joins import salted_join
from roadgauge.plans.counts import (
    AUTHORITY_HOUR_KEY,
    SITE_HOUR_KEY,
    current_counts,
    get_current_flows,
)
from roadgauge.plans.observations import observations, build_timeline
from roadgauge.sources import scratch
from roadgauge.sources.catalog import Database
from roadgauge.sources.tables import read_counts, read_weather_log


def similar_sites(
    spark: SparkSession, data_dir: str, size: int = 5, exact: bool = False
) -> DataFrame:
    """Find the sites with the most similar daily profiles, for use as proxies for one another."""
    site_profiles = profiles.build_site_profiles(
        get_current_flows(read_counts(spark, data_dir))
    )
    return profiles.find_similar_sites(site_profiles, size, exact)


def cluster_site_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, types: int = 4
) -> DataFrame:
    """Cluster sites by daily traffic profile into types such as commuter or midday roads."""
    site_profiles = profiles.build_site_profiles(
        get_current_flows(read_counts(spark, data_dir))
    )
    return profiles.site_types(Database(spark, output_dir), site_profiles, types)


def balanced_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly traffic index adjusted for changes in the sampled sites."""
    return traffic_index.fit_balanced_index(
        current_counts(read_counts(spark, data_dir))
    )


def fit_weather_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rain, weekend, rush-hour and yearly trend effects on each class's traffic."""
    timeline = build_timeline(observations(read_weather_log(spark, data_dir)))
    return weather_response.fit_response(
        current_counts(read_counts(spark, data_dir)), timeline
    )


def predict_hourly_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predict_from: int = 2015,
) -> DataFrame:
    """Train on the years before ``predict_from`` and predict hourly motor traffic for the rest."""
    matched = flow.with_weather_id(
        get_current_flows(read_counts(spark, data_dir)),
        observations(read_weather_log(spark, data_dir)),
    )
    flows = with_calendar_columns(
        scratch.materialize(matched.select(*SITE_HOUR_KEY, "flow", "weather_id"))
    )
    model_db = Database(spark, output_dir)
    flow.train(model_db, flows.filter(f"year < {predict_from}"))
    predictions = flow.predict(model_db, flows.filter(f"year >= {predict_from}"))
    return predictions.select("count_point_id", "count_time", "flow", "predicted")


def infer_rain_from_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: int = 2015,
) -> DataFrame:
    """Train a rain classifier on traffic before ``score_from`` and score the remaining counts."""
    required_columns = (
        *SITE_HOUR_KEY,
        "authority",
        "pedal_cycles",
        "two_wheeled_motor_vehicles",
        "flow",
    )
    counts = current_counts(read_counts(spark, data_dir)).select(*required_columns)
    counts = with_calendar_columns(scratch.materialize(counts))
    timeline = build_timeline(observations(read_weather_log(spark, data_dir)))
    features = with_calendar_columns(
        scratch.materialize(
            rain.with_label(rain.build_traffic_features(counts), timeline)
        )
    )
    model_db = Database(spark, output_dir)
    rain.train(model_db, features.filter(f"year < {score_from}"))
    scoring_filter = f"year >= {score_from}"
    scores = rain.score(model_db, features.filter(scoring_filter)).select(
        *AUTHORITY_HOUR_KEY, "is_rainy", "score"
    )
    return salted_join(
        counts.filter(scoring_filter), scores, AUTHORITY_HOUR_KEY
    ).select("count_point_id", "count_time", "is_rainy", "score")


def forecast_authority_flow(
    spark: SparkSession, data_dir: str, horizon: int = 5, last_year: int | None = None
) -> DataFrame:
    """Forecast each authority's mean hourly traffic per class, with 90% prediction intervals."""
    means = forecast.estimate_yearly_means(current_counts(read_counts(spark, data_dir)))
    return forecast.forecast(means, horizon, last_year=last_year)
