"""Streaming queries that process a table to completion and return the sink's contents."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.operators.reports import with_country_mean
from airstrata.queries.history import copy_history_table
from airstrata.queries.ingestion import PAIR_COLUMNS
from airstrata.session import new_scratch_path
from airstrata.sources.lake import Lake
from airstrata.sources.tables import read_table, stream_table
from airstrata.streaming import layers
from airstrata.streaming.monitors import DangerAlerts, LatestConditions, MovingMeans


def stream_pair_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API responses and return the complete pairs."""
    output_path = new_scratch_path(spark)
    locations_df = read_table(spark, data_dir, "locations")
    response_stream = stream_table(spark, data_dir, "api_responses")
    layers.pair_responses(
        response_stream, locations_df, output_path, new_scratch_path(spark)
    ).awaitTermination()
    return layers.read_pairs(spark, output_path).select(*PAIR_COLUMNS)


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze batches into silver and return the silver rows."""
    lake = Lake.scratch(spark)
    bronze_stream = stream_table(spark, data_dir, "bronze_records")
    layers.bronze_to_silver(
        bronze_stream, lake, new_scratch_path(spark)
    ).awaitTermination()
    return lake.silver.read()


def stream_gold_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's ranking joined with the country means from its summary."""
    gold = Lake.scratch(spark).gold
    layers.silver_to_gold(
        _stream_silver(spark, data_dir), gold, new_scratch_path(spark)
    ).awaitTermination()
    return with_country_mean(gold.read_rankings(), gold.read_summaries())


def stream_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing silver rows into a copy of the history table and return its contents."""
    history_table = copy_history_table(spark, data_dir)
    silver_stream = _stream_silver(spark, data_dir)
    layers.silver_to_history(
        silver_stream, history_table, new_scratch_path(spark)
    ).awaitTermination()
    return history_table.read()


def stream_sliding_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country means over a six-hour window that slides hourly."""
    means = MovingMeans(spark, new_scratch_path(spark))
    means.follow(_stream_silver(spark, data_dir)).awaitTermination()
    return means.read()


def stream_danger_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open and cleared alerts for dangerous PM2.5 levels."""
    alerts = DangerAlerts(spark, new_scratch_path(spark))
    alerts.follow(_stream_silver(spark, data_dir)).awaitTermination()
    return alerts.read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather and air quality for each city."""
    conditions = LatestConditions(spark, new_scratch_path(spark))
    conditions.follow(_stream_silver(spark, data_dir)).awaitTermination()
    return conditions.read()


def _stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "silver_observations")
