"""Forecast each authority's mean hourly traffic per vehicle class."""

from __future__ import annotations

from math import exp
from statistics import NormalDist, fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, log1p

from roadgauge.functions.classes import type_name, unpivot_classes
from roadgauge.functions.numeric import count_from_log, is_outlier
from roadgauge.plans.counts import DAYTIME_HOURS, IS_DAYTIME, filter_consistent_counts
from roadgauge.schemas import VEHICLE_CLASSES
from roadgauge.sources import scratch

# Prior standard deviation of an authority's yearly growth around the national rate (log scale).
_GROWTH_PRIOR_STDDEV = 0.01
# Prior weight of the national residual variance, in years of an authority's own data.
_PRIOR_YEARS = 4
# Residual variance (log scale) assumed when there is too little data to estimate it.
_DEFAULT_RESIDUAL_SCALE = 0.25
# Weight of each year relative to the next. Older years are discounted as the sampled sites change.
_DISCOUNT_FACTOR = 0.8
# Prior weight of the model's own error estimate in interval calibration, in backtest forecasts.
_PRIOR_CHECKS = 20
# Pseudo-count of survey days that shrinks each (month, weekday) seasonal effect towards zero.
_PRIOR_VISITS = 5
# Years below this fraction of a typical year's row count are mistyped dates or have barely begun.
_MIN_YEAR_SHARE = 0.1

_SERIES_KEYS = ("authority", "vehicle_type_id")
_SITE_SERIES_KEYS = ("count_point_id", *_SERIES_KEYS)


def estimate_yearly_means(counts: DataFrame) -> DataFrame:
    """Estimate the ``mean`` daytime hourly flow over all sites, per authority, year and class.

    The sampled sites change every year, so raw means mostly reflect site selection. Year effects
    are instead estimated from within-site differences, adjusted for month and weekday, and the
    baseline level is the mean over all the authority's sites.
    """
    site_window = f"OVER (PARTITION BY {', '.join(_SITE_SERIES_KEYS)})"
    site_years = scratch.materialize(
        _compute_site_year_levels(counts)
        .selectExpr("*", f"count(*) {site_window} AS n")
        .selectExpr(
            "*",
            f"year - avg(year) {site_window} AS x",
            f"level - avg(level) {site_window} AS y",
        )
    )
    class_trends = site_years.groupBy("vehicle_type_id").agg(
        expr("nvl(try_divide(sum(x * y), sum(x * x)), 0) AS growth"),
        F.max("year").alias("end"),
    )
    with_trends = site_years.join(broadcast(class_trends), "vehicle_type_id")
    # Safe to broadcast: at most 84 rows per class, one for each month and weekday.
    seasonal_effects = with_trends.groupBy("vehicle_type_id", "season").agg(
        expr(f"sum(y - growth * x) / (sum(1 - 1 / n) + {_PRIOR_VISITS}) AS usual")
    )
    residual = f"y - growth * x - usual + avg(usual) {site_window} AS residual"
    site_level = "exp(level - y + growth * (end - year + x))"
    yearly = (
        with_trends.join(broadcast(seasonal_effects), ["vehicle_type_id", "season"])
        .selectExpr("*", residual)
        .groupBy(*_SERIES_KEYS, "year")
        .agg(
            expr(f"sum({site_level} / n) AS levels"),
            expr("sum(1 / n) AS sites"),
            expr("max(growth * (year - end)) AS trend"),
            expr("nvl(try_divide(sum(residual), sum(1 - 1 / n)), 0) AS departure"),
        )
    )
    series_window = f"OVER (PARTITION BY {', '.join(_SERIES_KEYS)})"
    level = f"ln(sum(levels) {series_window} / sum(sites) {series_window}) + trend + departure"
    return yearly.selectExpr(*_SERIES_KEYS, "year", f"{count_from_log(level)} AS mean")


def _compute_site_year_levels(current_counts: DataFrame) -> DataFrame:
    """Compute ``level`` per site, year and class: log mean hourly flow, adjusted for hour of day."""
    counts = filter_consistent_counts(current_counts).filter(IS_DAYTIME)
    counts = scratch.materialize(
        counts.select(
            "count_point_id", "authority", "count_day", "year", "hour", *VEHICLE_CLASSES
        )
    )
    counts = counts.filter(col("year").isin(_find_well_sampled_years(counts)))
    log_means = [avg(log1p(name)) for name in VEHICLE_CLASSES]
    hourly_levels = counts.groupBy("hour").agg(*log_means).collect()
    agg_exprs = []
    for column_index, name in enumerate(VEHICLE_CLASSES, start=1):
        mean_level = (
            fmean(row[column_index] for row in hourly_levels) if hourly_levels else 0
        )
        hour_factors = {
            row.hour: exp(row[column_index] - mean_level) for row in hourly_levels
        }
        map_entries = ", ".join(
            f"{hour}, {hour_factors.get(hour, 1)}D" for hour in DAYTIME_HOURS
        )
        adjusted = f"{name} / map({map_entries})[hour]"
        agg_exprs += expr(f"sum({adjusted}) AS sum_{name}"), expr(
            f"max({adjusted}) AS max_{name}"
        )
    keys = ["count_point_id", "authority", "year"]
    season = expr("month(min(count_day)) * 7 + weekday(min(count_day)) AS season")
    site_year_stats = counts.groupBy(*keys).agg(
        expr("count(*) AS hours"), season, *agg_exprs
    )
    mean_without_max = "try_divide(sum_{0} - max_{0}, hours - 1)"
    mean = f"if({is_outlier('max_{0}', mean_without_max)}, {mean_without_max}, sum_{{0}} / hours)"
    return unpivot_classes(site_year_stats, [*keys, "season"], level=f"log1p({mean})")


def _find_well_sampled_years(counts: DataFrame) -> list[int]:
    """Return the years with at least ``_MIN_YEAR_SHARE`` of the row-weighted mean rows per year."""
    year_sizes = dict(counts.groupBy("year").count().collect())
    typical_size = sum(size**2 for size in year_sizes.values()) / max(
        sum(year_sizes.values()), 1
    )
    return [
        year
        for year, size in year_sizes.items()
        if size >= _MIN_YEAR_SHARE * typical_size
    ]


def forecast(
    means: DataFrame,
    horizon: int = 5,
    coverage: float = 0.9,
    last_year: int | None = None,
) -> DataFrame:
    """Forecast yearly means for ``horizon`` years after ``last_year`` (default: latest observed).

    ``lower`` and ``upper`` form a prediction interval for a year's observed mean, with nominal
    probability ``coverage``. Its width is calibrated by backtesting on the last ``horizon`` years.
    """
    levels = scratch.materialize(
        means.selectExpr(*_SERIES_KEYS, "year", "log1p(mean) AS level")
    )
    cutoff_year = last_year or levels.agg(F.max("year")).first()[0] or 0
    backtest = _forecast_levels(levels, cutoff_year - horizon, horizon).join(
        levels, [*_SERIES_KEYS, "year"]
    )
    backtest_size, empirical_z = backtest.selectExpr(
        "count(*)",
        f"nvl(percentile(round(abs(level - expected) / spread, 2), {coverage}), 0)",
    ).first()
    normal_z = NormalDist().inv_cdf(0.5 + coverage / 2)
    calibrated_z = (backtest_size * empirical_z + _PRIOR_CHECKS * normal_z) / (
        backtest_size + _PRIOR_CHECKS
    )

    def level_to_flow(level: str, alias: str) -> Column:
        return expr(f"{count_from_log(level)} AS {alias}")

    return _forecast_levels(levels, cutoff_year, horizon).select(
        "authority",
        type_name(),
        "year",
        level_to_flow("expected", "forecast"),
        level_to_flow(f"expected - {calibrated_z}D * spread", "lower"),
        level_to_flow(f"expected + {calibrated_z}D * spread", "upper"),
        expr("int(years) AS years_observed"),
    )


def _forecast_levels(levels: DataFrame, cutoff_year: int, horizon: int) -> DataFrame:
    """Forecast the ``expected`` level and its standard error, ``spread``, after ``cutoff_year``.

    Each series gets a linear trend in ``log(1 + mean)``, fitted with more weight on recent years.
    An authority samples different sites each year, so its slope and residual variance are noisy.
    Both are shrunk towards the pooled estimates, more strongly for shorter and noisier series.
    """
    moments = _compute_weighted_moments(levels.filter(f"year <= {cutoff_year}"))
    slope = "nvl(try_divide(sum(sxy), sum(sxx)), 0)"
    class_priors = moments.groupBy("vehicle_type_id").agg(
        expr(f"{slope} AS common_growth"),
        expr(
            f"(sum(syy) - {slope} * sum(sxy) + {_DEFAULT_RESIDUAL_SCALE}) / (sum(freedom) + 1)"
            " AS common_scatter"
        ),
    )
    residual_ss = (
        "greatest(syy - 2 * common_growth * sxy + pow(common_growth, 2) * sxx, 0)"
    )
    variance = f"({residual_ss} + {_PRIOR_YEARS} * common_scatter) / (freedom + {_PRIOR_YEARS})"
    prior_precision = f"{_GROWTH_PRIOR_STDDEV**-2}D"
    growth = f"(sxy / scatter + common_growth * {prior_precision}) / precision"
    return (
        moments.join(broadcast(class_priors), "vehicle_type_id")
        .selectExpr(
            "*",
            f"explode(sequence({cutoff_year + 1}, {cutoff_year + horizon})) AS year",
        )
        .selectExpr("*", f"{variance} AS scatter", "year - last_year - mean_x AS ahead")
        .selectExpr("*", f"sxx / scatter + {prior_precision} AS precision")
        .selectExpr(
            *_SERIES_KEYS,
            "year",
            "years",
            f"mean_y + {growth} * ahead AS expected",
            "sqrt(scatter * (1 + 1 / effective_years) + pow(ahead, 2) / precision) AS spread",
        )
    )


def _compute_weighted_moments(levels: DataFrame) -> DataFrame:
    """Compute each series' discounted means and sums of squares for x (year) and y (level)."""
    last_year = f"max(year) OVER (PARTITION BY {', '.join(_SERIES_KEYS)}) AS last_year"
    cross_products = [
        f"sum(w * {a} * {b}) - sum(w * {a}) * sum(w * {b}) / sum(w) AS s{a}{b}"
        for a, b in ("xx", "xy", "yy")
    ]
    moments = [
        "count(*) AS years",
        "pow(sum(w), 2) / sum(w * w) AS effective_years",
        "sum(w) - sum(w * w) / sum(w) AS freedom",
        "sum(w * x) / sum(w) AS mean_x",
        "sum(w * y) / sum(w) AS mean_y",
    ]
    return (
        levels.selectExpr("*", last_year)
        .selectExpr("*", "year - last_year AS x", "level AS y")
        .selectExpr("*", f"pow({_DISCOUNT_FACTOR}D, -x) AS w")
        .groupBy(*_SERIES_KEYS, "last_year")
        .agg(*map(expr, moments + cross_products))
    )
