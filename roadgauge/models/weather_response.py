"""Estimate the within-site effects of rain, weekends, rush hours and yearly trend on traffic."""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.functions.text import mentions_rain
from roadgauge.plans.counts import NO_NEGATIVE_CLASS
from roadgauge.plans.matching import join_spans, build_nearest_spans
from roadgauge.schemas import VEHICLE_CLASSES
from roadgauge.sources.tables import literal_table

TERMS = {
    "rain": "int(rainy)",
    "weekend": "int(weekday(count_day) >= 5)",
    "rush": "int(hour IN (7, 8, 9, 16, 17, 18))",
    # Centring the year keeps the cross-product sums small without changing any coefficient.
    "trend": "year - 2010",
}


def fit_response(
    counts: DataFrame, timeline: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of ``log(1 + value)`` on ``TERMS`` per class, with site fixed effects.

    The normal equations only need within-site sums of cross products. One aggregation computes
    them for all seven classes, leaving a 4 x 4 system to solve on the driver.
    """
    spans = build_nearest_spans(timeline).selectExpr(
        "*", f"{mentions_rain('weather')} AS rainy"
    )
    design = join_spans(
        counts.filter(NO_NEGATIVE_CLASS), spans, salted=True
    ).selectExpr(
        "count_point_id",
        *(f"double({sql}) AS {term}" for term, sql in TERMS.items()),
        *(f"log1p({name}) AS {name}" for name in VEHICLE_CLASSES),
    )
    pairs = [*combinations_with_replacement(TERMS, 2), *product(TERMS, VEHICLE_CLASSES)]
    site_sums = design.groupBy("count_point_id").agg(
        expr("count(*) AS counts"),
        *(expr(f"sum({name}) AS {name}") for name in (*TERMS, *VEHICLE_CLASSES)),
        *(expr(f"sum({a} * {b}) AS {a}_{b}") for a, b in pairs),
    )
    demeaned_sums = site_sums.selectExpr(
        "coalesce(sum(counts), 0) AS counts",
        *(
            f"coalesce(sum({a}_{b} - {a} / counts * {b}), 0D) AS {a}_{b}"
            for a, b in pairs
        ),
    ).first()
    moments = {frozenset((a, b)): demeaned_sums[f"{a}_{b}"] for a, b in pairs}

    xtx = np.array([[moments[frozenset((a, b))] for b in TERMS] for a in TERMS])
    xty = np.array(
        [[moments[frozenset((a, b))] for b in VEHICLE_CLASSES] for a in TERMS]
    )
    coefficients = np.linalg.solve(xtx + penalty * np.eye(len(TERMS)), xty)
    # Zero out terms with no within-site variance, which would otherwise carry floating-point noise.
    coefficients[xtx.diagonal() == 0] = 0.0
    rows = [
        (name, term, float(coefficients[i, j]), demeaned_sums.counts)
        for j, name in enumerate(VEHICLE_CLASSES)
        for i, term in enumerate(TERMS)
    ]
    schema = "type_name STRING, term STRING, coefficient DOUBLE, counts BIGINT"
    return literal_table(counts.sparkSession, rows, schema)
