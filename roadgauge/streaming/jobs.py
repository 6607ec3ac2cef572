"""Entry points that backfill the streaming jobs from the input tables in ``data_dir``.

Each replays the archive one delivery at a time, restarting the stream between deliveries, and
returns the stored result. The deliveries span years, so days are grouped into one directory per
year by default (``period``). To consume a live input directory, create the job and call ``start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgauge.plans.observations import materialize_observations
from roadgauge.sources.scratch import resolve_output_folder
from roadgauge.sources.tables import read_table, read_weather_log
from roadgauge.streaming.counts import DeliveryMonitor, FactLoad, HourlyTotals
from roadgauge.streaming.counts_with_weather import CountsWithWeather
from roadgauge.streaming.job import StreamJob
from roadgauge.streaming.sessions import CountSessions
from roadgauge.streaming.weather import LatestWeather, WeatherDimension, WeatherOutages


def _backfill(
    job_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    period: str = "year",
    **job_kwargs: DataFrame,
) -> DataFrame:
    job = job_cls(
        spark, resolve_output_folder(spark, output_dir), period=period, **job_kwargs
    )
    return job.replay(*(read_table(spark, data_dir, table) for table in job.inputs))


def stream_weather_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the weather dimension, inserting new conditions with stable keys."""
    return _backfill(WeatherDimension, spark, data_dir, output_dir)


def stream_latest_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each authority's most recent weather."""
    return _backfill(LatestWeather, spark, data_dir, output_dir)


def stream_weather_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect gaps in the weather log long enough to leave counts without a weather match."""
    return _backfill(WeatherOutages, spark, data_dir, output_dir)


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Load facts as count files arrive, matching them to the stored weather log."""
    observations = materialize_observations(read_weather_log(spark, data_dir))
    return _backfill(
        FactLoad, spark, data_dir, output_dir, period, observed=observations
    )


def stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Maintain traffic totals per authority and hour, applying corrections as they arrive."""
    return _backfill(HourlyTotals, spark, data_dir, output_dir, period)


def stream_counts_with_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Join the count stream to hourly summaries of the weather stream."""
    return _backfill(CountsWithWeather, spark, data_dir, output_dir, period)


def stream_count_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "year",
) -> DataFrame:
    """Sessionize each site's counts to show how complete each counting session is."""
    return _backfill(CountSessions, spark, data_dir, output_dir, period)


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each area's volume, invalid rows and lateness over sliding four-week windows."""
    return _backfill(DeliveryMonitor, spark, data_dir, output_dir)
