"""Weather as a Markov chain per authority: transition probabilities and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.operators.joins import with_group_total
from roadgauge.operators.sequences import with_near_neighbours
from roadgauge.plans.matching import OUTAGE_THRESHOLD_MINUTES
from roadgauge.sources import scratch


def transitions(timeline: DataFrame) -> DataFrame:
    """Compute the count, mean gap and probability of each weather transition, excluding outages."""
    pairs = with_near_neighbours(
        timeline,
        ["authority"],
        "epoch_minute",
        OUTAGE_THRESHOLD_MINUTES - 1,
        ["weather"],
    )
    transition_counts = (
        pairs.filter("next_weather IS NOT NULL")
        .withColumnsRenamed({"weather": "from_weather", "next_weather": "to_weather"})
        .groupBy("authority", "from_weather", "to_weather")
        .agg(
            expr("count(*) AS transitions"),
            expr("sum(next_epoch_minute - epoch_minute) / count(*) AS mean_minutes"),
        )
    )
    with_totals = with_group_total(
        transition_counts, ["authority", "from_weather"], total="transitions"
    )
    return with_totals.selectExpr("*", "transitions / total AS probability").drop(
        "total"
    )


def outlook(timeline: DataFrame, steps: int = 6) -> DataFrame:
    """Forecast condition probabilities 1 to ``steps`` observations after each authority's latest.

    Free-text remarks make the set of conditions unbounded, so the transition matrix is stored as
    a sparse table and each step is a join. A condition with no outgoing transitions is treated as
    an absorbing state.
    """
    timeline = scratch.materialize(timeline)
    transition_matrix = scratch.materialize(
        transitions(timeline).selectExpr(
            "authority",
            "from_weather AS weather",
            "true AS moves",
            "to_weather",
            "probability AS chance",
        )
    )
    state_probs = timeline.groupBy("authority").agg(
        expr("0 AS step"),
        expr("max_by(weather, epoch_minute) AS weather"),
        expr("1D AS probability"),
    )
    for step in range(steps):
        # Explode the latest step's rows into a retained and an advanced copy to keep the plan linear.
        moves_expr = (
            f"explode(if(step = {step}, array(false, true), array(false))) AS moves"
        )
        state_probs = (
            state_probs.selectExpr("*", moves_expr)
            .join(transition_matrix, ["authority", "weather", "moves"], "left")
            .groupBy(
                "authority",
                expr("step + int(moves) AS step"),
                expr("coalesce(to_weather, weather) AS weather"),
            )
            .agg(expr("sum(probability * coalesce(chance, 1D)) AS probability"))
        )
    return state_probs.filter("step > 0")
