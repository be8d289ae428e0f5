"""Queries for exact and sketch-based statistics on the distribution of readings."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import distributions, sketches
from airstrata.sources.tables import read_silver


def city_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's exact PM2.5 percentiles and number of days with dangerous levels."""
    return distributions.compute_pm25_percentiles(read_silver(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers within each city."""
    return distributions.find_temperature_outliers(read_silver(spark, data_dir))


def clipped_pm25_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's baseline PM2.5, excluding outliers by sigma clipping."""
    return distributions.compute_sigma_clipped_baseline(read_silver(spark, data_dir))


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each pollutant per country."""
    return sketches.estimate_pollutant_quantiles(read_silver(spark, data_dir))


def approx_cities_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct city counts per label."""
    return sketches.estimate_city_counts_by_label(read_silver(spark, data_dir))


def approx_frequent_danger_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cities have the most dangerous-level readings each day."""
    return sketches.find_frequent_danger_cities(read_silver(spark, data_dir))
