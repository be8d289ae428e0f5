"""Data quality queries on the output of pipeline runs."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import quality
from airstrata.sources.tables import read_silver, read_table


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's date partition path, file timestamps and row count per layer."""
    return quality.audit_runs(
        read_table(spark, data_dir, "ingest_runs"),
        bronze=read_table(spark, data_dir, "bronze_records"),
        silver=read_silver(spark, data_dir),
        history=read_table(spark, data_dir, "weather_history"),
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive runs in which a city has no observations."""
    silver_df = read_silver(spark, data_dir)
    return quality.find_coverage_gaps(
        silver_df, read_table(spark, data_dir, "ingest_runs")
    )


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that duplicate the previous batch."""
    return quality.detect_replayed_batches(read_silver(spark, data_dir))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are unchanged for several consecutive hours."""
    return quality.find_stuck_readings(read_silver(spark, data_dir))


def silver_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily completeness and value range of each numeric column."""
    return quality.profile_numeric_columns(read_silver(spark, data_dir))
