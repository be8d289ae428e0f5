"""Queries that select, label and export silver rows."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions import clock
from airstrata.operators import reports
from airstrata.operators.batches import get_latest_daily_snapshots
from airstrata.operators.rows import without_nan
from airstrata.plans.transform import export_csv
from airstrata.schemas import OBSERVATION_FIELDS
from airstrata.session import new_scratch_path
from airstrata.sources.lake import Lake
from airstrata.sources.silver import PARTITION_FIELDS
from airstrata.sources.tables import read_silver


def export_silver_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver table as date-partitioned CSV and read it back."""
    store = export_csv(read_silver(spark, data_dir), new_scratch_path(spark))
    return store.read_stored().select(
        *PARTITION_FIELDS, "record_id", *OBSERVATION_FIELDS
    )


def silver_day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table as CSV and read back only the latest date's partitions."""
    store = Lake.scratch(spark).silver
    store.write(read_silver(spark, data_dir))
    partitions = store.partitions()
    return store.read_day(partitions[-1][0]) if partitions else store.read()


def latest_silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest batch for each date."""
    return without_nan(get_latest_daily_snapshots(read_silver(spark, data_dir)))


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive partition keys from the batch date and file timestamps from the processing time."""
    key_columns = clock.date_partition_keys(
        "batch_date"
    ) | clock.format_file_timestamps("processed_timestamp")
    return (
        read_silver(spark, data_dir)
        .withColumns(key_columns)
        .select("record_id", *key_columns)
    )


def label_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row's temperature and four pollutant levels."""
    labelled_df = reports.with_labels(read_silver(spark, data_dir))
    return labelled_df.select("record_id", "batch_id", *reports.RANKING_COLUMNS)


def label_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's PM2.5 level and label."""
    return _label_measure(spark, data_dir, "pm2_5_level")


def label_co(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's carbon monoxide level and label."""
    return _label_measure(spark, data_dir, "co_level")


def label_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's nitrogen dioxide level and label."""
    return _label_measure(spark, data_dir, "no2_level")


def label_o3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ozone level and label."""
    return _label_measure(spark, data_dir, "o3_level")


def label_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's temperature and label."""
    return _label_measure(spark, data_dir, "temperature_c")


def _label_measure(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return reports.with_labels(
        read_silver(spark, data_dir).select("record_id", measure), [measure]
    )
