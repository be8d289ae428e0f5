"""Summary and ranking queries over the full silver table."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import rankings, summaries
from airstrata.sources.tables import read_silver


def whole_day_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country means across all batches of each day, with subtotals."""
    return summaries.build_daily_rollup(read_silver(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each label per date and country."""
    return summaries.compute_label_distribution(read_silver(spark, data_dir))


def worst_pollutant_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall air-quality label and worst pollutant per city and day."""
    return summaries.find_worst_pollutant(read_silver(spark, data_dir))


def city_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather observations to one row per city and day."""
    return summaries.summarize_daily_weather(read_silver(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean readings per country and hour of day."""
    return summaries.compute_diurnal_profile(read_silver(spark, data_dir))


def aqi_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the API's air quality index against the PM2.5 label per country."""
    return summaries.crosstab_aqi_labels(read_silver(spark, data_dir))


def city_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by daily mean PM2.5, with the day-over-day change in rank."""
    return rankings.rank_cities_daily(read_silver(spark, data_dir))


def country_batch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five observations per country and batch."""
    return rankings.rank_observations_by_country(read_silver(spark, data_dir))


def ranking_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's appearances in the hourly top five."""
    return rankings.count_top_five_appearances(read_silver(spark, data_dir))
