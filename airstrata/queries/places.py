"""Queries on the locations table."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import duplicates, names, neighbours
from airstrata.sources.tables import read_table


def nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's nearest neighbour within 50 km."""
    return neighbours.find_nearest_neighbours(read_table(spark, data_dir, "locations"))


def duplicate_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate locations by distance."""
    return duplicates.find_duplicate_groups(read_table(spark, data_dir, "locations"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that differ only in case, accents or surrounding whitespace."""
    return names.find_name_variants(read_table(spark, data_dir, "locations"))
