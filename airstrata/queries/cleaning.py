"""Queries on flattened observations: the full cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.clock import to_wall_time
from airstrata.functions.text import capitalize, country_or_unknown, strip
from airstrata.operators import cleaning
from airstrata.plans.transform import clean_flat
from airstrata.sources.lake import Lake
from airstrata.sources.tables import read_table

CHECKED_COLUMNS = (
    "record_id",
    "batch_id",
    "city",
    "processed_timestamp",
    "temperature_c",
)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows. Batches with an unparseable timestamp are reported and excluded."""
    return clean_flat(
        _read_flat_observations(spark, data_dir), Lake.scratch(spark).quarantine
    )


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows rejected during cleaning, with their rejection reasons."""
    return cleaning.get_rejected_rows(_read_flat_observations(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three string-typed measures to numbers."""
    typed_df = cleaning.coerce_measures(_read_flat_observations(spark, data_dir))
    return typed_df.select("record_id", *cleaning.TEXT_MEASURES)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from the three text columns."""
    stripped_columns = (
        strip(name).alias(name) for name in ("city", "country", "weather_desc")
    )
    return _read_flat_observations(spark, data_dir).select(
        "record_id", *stripped_columns
    )


def default_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's country, defaulting to `Unknown` when null."""
    country = country_or_unknown("country").alias("country")
    return _read_flat_observations(spark, data_dir).select("record_id", country)


def capitalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each weather description to sentence case."""
    description = capitalize(strip("weather_desc")).alias("weather_desc")
    return _read_flat_observations(spark, data_dir).select("record_id", description)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each processing timestamp, returning null if it is missing or unparseable."""
    timestamp = to_wall_time("processed_timestamp").alias("processed_timestamp")
    return _read_flat_observations(spark, data_dir).select("record_id", timestamp)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by batch, city and timestamp, keeping the first row even if it is invalid."""
    return cleaning.deduplicate(_read_normalized(spark, data_dir))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing city or temperature."""
    return cleaning.drop_missing_required(_read_normalized(spark, data_dir))


def temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows whose temperature is within the valid range."""
    return cleaning.filter_temperature_range(_read_normalized(spark, data_dir))


def _read_flat_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_observations")


def _read_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize(_read_flat_observations(spark, data_dir)).select(
        *CHECKED_COLUMNS
    )
