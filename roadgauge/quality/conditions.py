"""Data quality audits for the conditions in the weather log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pandas_udf, regexp_replace, translate, trim

from roadgauge.functions.clock import minute_to_timestamp
from roadgauge.functions.keys import hash_text
from roadgauge.operators.joins import dimension_join
from roadgauge.sources import scratch


def conflicts(observations_df: DataFrame) -> DataFrame:
    """Return the minutes for which an authority reported conflicting conditions.

    ``kept`` is the condition that loads use, and ``last_received`` is the latest to arrive.
    """
    per_condition_df = observations_df.groupBy(
        "epoch_minute", "authority", "weather"
    ).agg(
        expr("count(*) AS lines"), expr("max(struct(received_at, line_no)) AS arrival")
    )
    return (
        per_condition_df.groupBy(
            minute_to_timestamp().alias("observed_at"), "authority"
        )
        .agg(
            expr("sum(lines) AS observations"),
            expr("count(*) AS conditions"),
            expr("min(weather) AS kept"),
            expr("max_by(weather, arrival) AS last_received"),
        )
        .where("conditions > 1")
        .select(
            "authority",
            "observed_at",
            "observations",
            "conditions",
            "kept",
            "last_received",
        )
    )


def _normalize_text(column: str) -> Column:
    """Normalize a column to Unicode NFC, collapse and trim spaces, and lowercase ASCII letters."""
    # Spark has no built-in Unicode normalization. The UDF only runs on distinct conditions.
    nfc_text = pandas_udf(lambda series: series.str.normalize("NFC"), "string")(column)
    trimmed_text = trim(regexp_replace(nfc_text, "[ \t\u00a0]+", " "))
    return translate(
        trimmed_text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def spelling_map(observations_df: DataFrame) -> DataFrame:
    """Map each spelling to its most frequent variant, ignoring case, spacing and Unicode form."""
    frequencies_df = observations_df.groupBy("weather").agg(
        expr("count(*) AS observations")
    )
    spellings_df = scratch.materialize(
        frequencies_df.withColumn("normal_form", _normalize_text("weather"))
    )
    canonical_df = spellings_df.groupBy("normal_form").agg(
        expr("min(struct(-observations, weather)).weather AS canonical")
    )
    lookup_df = canonical_df.withColumn("canonical_id", hash_text("canonical"))
    return dimension_join(spellings_df, lookup_df, ["normal_form"]).select(
        "weather", "observations", "normal_form", "canonical", "canonical_id"
    )
