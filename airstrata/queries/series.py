"""Queries on each city's hourly time series."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import series
from airstrata.sources.tables import read_silver


def rolling_pm25_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour rolling mean of PM2.5."""
    return series.compute_rolling_pm25(read_silver(spark, data_dir))


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily maximum of the 8-hour rolling mean of ozone."""
    return series.compute_daily_ozone_peaks(read_silver(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive hours with dangerous PM2.5 levels."""
    return series.find_dangerous_episodes(read_silver(spark, data_dir))


def pm25_label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 label history as validity periods (SCD Type 2)."""
    return series.build_label_periods(read_silver(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample PM2.5 to an hourly series and interpolate short gaps."""
    return series.fill_gaps(read_silver(spark, data_dir))


def pm25_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's count and longest streak of days with mean PM2.5 over the limit."""
    return series.count_limit_exceedances(read_silver(spark, data_dir))


def city_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative heating and cooling degree days per city."""
    return series.compute_degree_days(read_silver(spark, data_dir))
