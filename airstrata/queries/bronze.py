"""Queries on raw bronze envelopes and bronze-to-silver transform jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.analytics import maps, payloads
from airstrata.functions.clock import ISO_FORMAT, format_wall_time
from airstrata.functions.documents import extract_value
from airstrata.functions.numbers import to_number
from airstrata.operators import cleaning, flatten
from airstrata.operators.rows import parse_valid_json
from airstrata.plans import transform
from airstrata.schemas import OBSERVATION_FIELDS, POLLUTANTS
from airstrata.sources.lake import Lake
from airstrata.sources.tables import read_silver, read_table

POLLUTION_COLUMNS = ("aqi", *POLLUTANTS)
WEATHER_COLUMNS = tuple(OBSERVATION_FIELDS)[: tuple(OBSERVATION_FIELDS).index("aqi")]


def flatten_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed envelopes into typed columns without cleaning them."""
    return flatten.flatten(_read_bronze_records(spark, data_dir).drop("run_utc"))


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location and weather columns from well-formed envelopes."""
    return flatten.flatten(
        _read_bronze_records(spark, data_dir).drop("run_utc"), WEATHER_COLUMNS
    )


def flatten_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first pollution reading from each well-formed envelope."""
    return flatten.flatten(
        _read_bronze_records(spark, data_dir).drop("run_utc"), POLLUTION_COLUMNS
    )


def nested_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract optional weather fields not stored in silver, returning null for missing paths."""
    return parse_valid_json(_read_bronze_records(spark, data_dir), "envelope").select(
        "record_id",
        to_number(extract_value("document", "weather_raw_data.main.dew_point")).alias(
            "dew_point_c"
        ),
        to_number(extract_value("document", "weather_raw_data.wind.gust")).alias(
            "wind_gust_ms"
        ),
        to_number(extract_value("document", "weather_raw_data.rain.1h")).alias(
            "rain_mm"
        ),
    )


def first_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first weather condition of each valid envelope, or null if there is none."""
    return parse_valid_json(_read_bronze_records(spark, data_dir), "envelope").select(
        "record_id",
        extract_value("document", "weather_raw_data.weather[0].id", "bigint").alias(
            "condition_id"
        ),
        extract_value("document", "weather_raw_data.weather[0].description").alias(
            "description"
        ),
    )


def stamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's local processing time from its run, as a timestamp and an ISO string."""
    return cleaning.add_processing_time(_read_bronze_records(spark, data_dir)).select(
        "record_id",
        "batch_date",
        "processed_timestamp",
        format_wall_time("processed_timestamp", ISO_FORMAT).alias("processed_text"),
    )


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records and return them with their rejection reasons."""
    quarantine = Lake.scratch(spark).quarantine
    parsed_df = flatten.parse_envelopes(
        _read_bronze_records(spark, data_dir), columns=()
    )
    quarantine.write_batches(
        "malformed_records", flatten.malformed(parsed_df), parsed_df
    )
    return quarantine.read("malformed_records")


def batch_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept by the transform and rejected by each rule, per batch."""
    validation_columns = ("city", "lat", "lon", "temperature_c")
    return cleaning.count_outcomes(
        flatten.parse_envelopes(
            _read_bronze_records(spark, data_dir), validation_columns
        )
    )


def transform_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the latest bronze batch and read back the silver CSV output."""
    lake = Lake.scratch(spark)
    transform.transform_newest_batch(_read_bronze_records(spark, data_dir), lake)
    return lake.silver.read()


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all bronze batches into a copy of silver and return the result."""
    lake = Lake.scratch(spark, silver_format="parquet")
    lake.silver.copy_from(read_silver(spark, data_dir))
    rebuilt_batch_ids = [
        batch_id
        for _, batch_id in transform.backfill(
            _read_bronze_records(spark, data_dir), lake
        )
    ]
    return lake.silver.read().withColumn(
        "rebuilt", F.col("batch_id").isin(rebuilt_batch_ids)
    )


def observation_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of API observations at fetch time, per batch."""
    return payloads.compute_observation_ages(_read_bronze_records(spark, data_dir))


def all_pollution_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per component of each pollution reading."""
    return payloads.extract_pollution_readings(_read_bronze_records(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each JSON path and type with the range of batches in which it appears."""
    return payloads.build_schema_inventory(_read_bronze_records(spark, data_dir))


def bronze_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 envelopes per batch."""
    return payloads.sample_for_audit(_read_bronze_records(spark, data_dir))


def pollution_by_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PM2.5 by city and wind sector."""
    return payloads.aggregate_pm25_by_wind_direction(
        _read_bronze_records(spark, data_dir)
    )


def pollution_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily PM2.5 on a half-degree grid."""
    return maps.grid(_read_bronze_records(spark, data_dir))


def pollution_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions with harmful PM2.5 levels for each day."""
    return maps.find_hotspot_regions(pollution_grid(spark, data_dir))


def _read_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_records")
