"""Infer rain from traffic: cycle and motorcycle counts drop in rain, while car counts do not.

Weather is recorded per authority and hour, so that is the grain of the model. Features aggregate
all sites at that grain, so the training table grows with the date range, not the number of sites.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.clock import date_sql
from roadgauge.functions.text import mentions_rain
from roadgauge.plans.counts import AUTHORITY_HOUR_KEY
from roadgauge.plans.matching import (
    SPAN_BOUNDS,
    MatchRule,
    join_spans,
    build_nearest_spans,
)
from roadgauge.sources.catalog import Database
from roadgauge.sources.tables import literal_table

LABEL_RULE = MatchRule(limit_hours=1, limit_inclusive=True)

_SIGNALS = ("cycles", "motorcycles", "motor")
_AUTHORITY_DAY_WINDOW = (
    "PARTITION BY floor(epoch_hour / 24), authority ORDER BY epoch_hour"
)
# Time windows over which each signal is aggregated, as SQL templates that take the column name.
_SCOPES = {
    "hour": "{0}",
    "around": f"sum({{0}}) OVER ({_AUTHORITY_DAY_WINDOW} RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)",
    "day": f"sum({{0}}) OVER ({_AUTHORITY_DAY_WINDOW} RANGE BETWEEN 23 PRECEDING AND 23 FOLLOWING)",
}
_SEASONAL_FEATURES = {
    f"season_{trig_fn}": f"{trig_fn}(2 * pi() * dayofyear({date_sql()}) / 365.25)"
    for trig_fn in ("sin", "cos")
}
FEATURES = (
    *(f"{signal}_{scope}" for signal in _SIGNALS for scope in _SCOPES),
    "weekend",
    *_SEASONAL_FEATURES,
)

# Additive smoothing for observed and expected counts, so that low volumes give a weak signal.
_PRIOR_VEHICLES = 5
_DECIMALS = 6


def build_traffic_features(counts: DataFrame) -> DataFrame:
    """Build ``FEATURES`` for each counted authority and hour, using only the current counts.

    Each signal is the log ratio of observed vehicles to the expected number for the same sites.
    Windowing by site is safe from skew because a site has at most one current count per hour.
    """
    site_window, site_hour_window = (
        f"OVER (PARTITION BY count_point_id{suffix})" for suffix in ("", ", hour")
    )
    # Clip error codes such as -1 and 9999, which would otherwise dominate a site's vehicle mix.
    clipped = counts.selectExpr("*", "greatest(flow, 0) AS motor").selectExpr(
        *AUTHORITY_HOUR_KEY,
        "count_point_id",
        "hour",
        "motor",
        "least(greatest(pedal_cycles, 0), motor) AS cycles",
        "least(greatest(two_wheeled_motor_vehicles, 0), motor) AS motorcycles",
    )
    baseline = "nvl(try_divide(sum({0}) {1}, sum(motor) {1}), 0) * motor AS usual_{0}"
    hourly = (
        clipped.selectExpr(
            "*",
            baseline.format("cycles", site_window),
            baseline.format("motorcycles", site_window),
        )
        .selectExpr("*", f"avg(motor) {site_hour_window} AS usual_motor")
        .groupBy(*AUTHORITY_HOUR_KEY)
        .agg(
            expr("count(*) AS counts"),
            *(
                expr(f"sum({prefix}{signal}) AS {prefix}{signal}")
                for signal in _SIGNALS
                for prefix in ("", "usual_")
            ),
        )
    )

    def log_ratio_sql(signal: str, scope: str) -> str:
        observed, expected = map(_SCOPES[scope].format, (signal, f"usual_{signal}"))
        ratio = f"({observed} + {_PRIOR_VEHICLES}) / ({expected} + {_PRIOR_VEHICLES})"
        return f"round(tanh(ln({ratio})), {_DECIMALS}) AS {signal}_{scope}"

    return hourly.selectExpr(
        *AUTHORITY_HOUR_KEY,
        "counts",
        *(log_ratio_sql(signal, scope) for signal in _SIGNALS for scope in _SCOPES),
        f"double(weekday({date_sql()}) >= 5) AS weekend",
        *(f"{sql} AS {name}" for name, sql in _SEASONAL_FEATURES.items()),
    )


def with_label(features: DataFrame, timeline: DataFrame) -> DataFrame:
    """Add the ``is_rainy`` label, which is null if no observation matches within one hour."""
    spans = build_nearest_spans(timeline, LABEL_RULE).selectExpr(
        "authority", *SPAN_BOUNDS, f"{mentions_rain('weather')} AS is_rainy"
    )
    return join_spans(features, spans, "left").drop("slot")


def train(model_db: Database, features: DataFrame) -> None:
    """Fit a logistic regression to the labelled hours and store its coefficients."""
    examples = features.filter("is_rainy IS NOT NULL").selectExpr(
        f"array({', '.join(FEATURES)}) AS features",
        "double(is_rainy) AS label",
        "counts",
    )
    # One all-zero example per class keeps the fit finite when a label never occurs.
    prior_rows = [([0.0] * len(FEATURES), label, 1) for label in (0.0, 1.0)]
    prior = literal_table(
        model_db.spark, prior_rows, "x ARRAY<DOUBLE>, label DOUBLE, counts BIGINT"
    )
    model = LogisticRegression(weightCol="counts", regParam=1e-3, tol=1e-4).fit(
        examples.union(prior.coalesce(1)).withColumn(
            "features", array_to_vector("features")
        )
    )
    parameters = zip(("intercept", *FEATURES), (model.intercept, *model.coefficients))
    rows = [(name, round(float(value), _DECIMALS)) for name, value in parameters]
    coefficients = literal_table(
        model_db.spark, rows, "feature STRING, coefficient DOUBLE"
    )
    model_db.store("rain_model", coefficients.coalesce(1))


def score(model_db: Database, features: DataFrame) -> DataFrame:
    """Add ``score``, the probability of rain predicted by the stored model."""
    weights = dict(model_db.read("rain_model").collect())
    logit_terms = [
        f"{weights['intercept']!r}D",
        *(f"{weights[name]!r}D * {name}" for name in FEATURES),
    ]
    return features.selectExpr(
        "*", f"1 / (1 + exp(-({' + '.join(logit_terms)}))) AS score"
    )
