"""Readers for the Parquet input tables, stored by name in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `silver_observations`, the source table for most queries."""
    return read_table(spark, data_dir, "silver_observations")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 2**38
) -> DataFrame:
    """Read an input table as a stream that processes each file once.

    The path is passed as a glob pattern because a plain path would have to be a directory.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
