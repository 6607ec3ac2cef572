"""A road-traffic and weather data warehouse built on PySpark."""

__version__ = "0.1.0"
