"""Weather and air-quality observations on Spark, from raw API responses to daily reports."""

__version__ = "0.1.0"
