"""Queries that load, upsert, deduplicate and reconcile the history table. Writes go to a copy."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from airstrata.functions.numbers import finite_or_null
from airstrata.operators.history import reconcile
from airstrata.plans import load
from airstrata.schemas import LONG, SILVER_SCHEMA, STRING, schema
from airstrata.session import is_local_mode, new_scratch_path
from airstrata.sources.database import open_table
from airstrata.sources.lake import Lake
from airstrata.sources.stored import Table
from airstrata.sources.tables import read_silver, read_table

# Config key for the JDBC URL of a database where queries can create scratch tables.
SCRATCH_DATABASE_CONF = "spark.airstrata.scratchDatabase"


def copy_history_table(
    spark: SparkSession, data_dir: str, **extra_columns: DataType
) -> Table:
    """Copy `weather_history` into a new target table, filling any extra columns with null."""
    target = spark.conf.get(SCRATCH_DATABASE_CONF, None) or new_scratch_path(spark)
    table = _create_history_table(
        spark, target, StructType([*SILVER_SCHEMA, *schema(**extra_columns)])
    )
    null_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in extra_columns.items()
    }
    load.append(
        read_table(spark, data_dir, "weather_history").withColumns(null_columns), table
    )
    return table


def load_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest batch of the most recent date and return the history table."""
    return _load_latest(
        read_silver(spark, data_dir), copy_history_table(spark, data_dir)
    )


def jdbc_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest batch of the most recent date to a new JDBC table and return its rows.

    If no scratch database is configured, local mode falls back to Spark's bundled Derby. Cluster
    executors cannot access that in-memory database, so clusters must configure a scratch database.
    """
    url = spark.conf.get(SCRATCH_DATABASE_CONF, None)
    if not (url or is_local_mode(spark)):
        raise RuntimeError(
            f"Set {SCRATCH_DATABASE_CONF} to a JDBC URL that all executors can reach."
        )
    table = _create_history_table(
        spark, url or "jdbc:derby:memory:airstrata;create=true"
    )
    return _load_latest(read_silver(spark, data_dir), table)


def load_missing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches missing from history and return the load outcome of every batch."""
    silver_df = read_silver(spark, data_dir)
    table = copy_history_table(spark, data_dir)
    original_history_df = read_table(spark, data_dir, "weather_history")
    load.load_missing_batches(silver_df, table)

    post_load_stats_df = (
        table.read()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("rows_after"),
            F.avg(finite_or_null("pm2_5_level")).alias("mean_pm2_5"),
        )
    )
    outcome = (
        F.when(F.col("in_silver").isNull(), "history_only")
        .when(F.col("count").isNull(), "loaded")
        .otherwise("skipped")
    )
    return (
        post_load_stats_df.join(
            original_history_df.groupBy("batch_id").count(), "batch_id", "left"
        )
        .join(
            silver_df.select("batch_id", F.lit(1).alias("in_silver")).distinct(),
            "batch_id",
            "left",
        )
        .withColumns({"outcome": outcome, "rows_before": F.zeroifnull("count")})
        .select("batch_id", "outcome", "rows_before", "rows_after", "mean_pm2_5")
    )


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver into history, keyed on city and processing timestamp, and return the result."""
    table = copy_history_table(spark, data_dir, outcome=STRING)
    load.upsert(read_silver(spark, data_dir), table)
    return table.read().fillna("kept", "outcome")


def deduplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history table and return each row with its original occurrence count."""
    table = copy_history_table(spark, data_dir, copies=LONG)
    load.remove_copies(table, Lake.scratch(spark).quarantine)
    return table.read()


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history table against silver and return the differences per batch."""
    return reconcile(
        read_silver(spark, data_dir), read_table(spark, data_dir, "weather_history")
    )


def _load_latest(silver_df: DataFrame, table: Table) -> DataFrame:
    (latest_date,) = silver_df.agg(F.max("batch_date")).first()
    load.load_newest_batch(silver_df, latest_date, table)
    return table.read()


def _create_history_table(
    spark: SparkSession, target: str, table_schema: StructType = SILVER_SCHEMA
) -> Table:
    return open_table(spark, target, table_schema, name=f"history_{uuid.uuid4().hex}")
