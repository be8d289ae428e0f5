"""Batch selection. Each run is one batch, so `batch_id` has low cardinality at any data volume."""

from collections.abc import Collection, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A (batch_date, batch_id) pair: the unit in which silver is stored and reported.
Partition = tuple[date, int]

# Enough for over a century of hourly runs.
MAX_BATCHES = 1_000_000


def collect_batch_ids(df: DataFrame) -> list[int]:
    """Collect the distinct batch ids, oldest first."""
    return sorted(
        batch_id for (batch_id,) in _collect_as_set(df.select("batch_id").distinct())
    )


def collect_dates(df: DataFrame, date_col: str = "batch_date") -> list[date]:
    """Collect the distinct dates, oldest first."""
    return sorted(day for (day,) in _collect_as_set(df.select(date_col).distinct()))


def collect_partitions(df: DataFrame) -> set[Partition]:
    """Collect the distinct (batch_date, batch_id) partitions."""
    return _collect_as_set(df.select("batch_date", "batch_id").distinct())


def newest_partitions(silver_df: DataFrame) -> set[Partition]:
    """Collect the partition with the highest `batch_id` for each date."""
    return _collect_as_set(silver_df.groupBy("batch_date").max("batch_id"))


def filter_by_batches(df: DataFrame, batch_ids: Collection[int]) -> DataFrame:
    """Filter to the given batches. The predicate is pushed down, so the scan skips the others."""
    return df.filter(F.col("batch_id").isin(sorted(set(batch_ids))))


def filter_by_partitions(
    silver_df: DataFrame, partitions: Collection[Partition]
) -> DataFrame:
    """Filter to the given partitions."""
    filtered_df = filter_by_batches(silver_df, [batch_id for _, batch_id in partitions])
    values_sql = ", ".join(
        f"(DATE '{day}', {batch_id}L)" for day, batch_id in sorted(partitions)
    )
    return (
        filtered_df.filter(f"(batch_date, batch_id) IN ({values_sql})")
        if partitions
        else filtered_df
    )


def get_latest_batch(df: DataFrame) -> DataFrame:
    """Return the rows of the latest batch, or raise `FileNotFoundError` if there is none."""
    (batch_id,) = df.agg(F.max("batch_id")).first()
    if batch_id is None:
        raise FileNotFoundError("There is no batch to process.")
    return filter_by_batches(df, [batch_id])


def get_latest_daily_snapshots(silver_df: DataFrame) -> DataFrame:
    """Return the rows of the latest batch for each date."""
    return filter_by_partitions(silver_df, newest_partitions(silver_df))


def build_batch_sequence(spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
    """Build a DataFrame from sorted batch ids, adding a sequence `number` and previous/next ids.

    The result has a broadcast hint, since batch id lists are checked against `MAX_BATCHES`.
    """
    columns = {
        "batch_id": batch_ids,
        "number": range(len(batch_ids)),
        "previous_batch_id": [None, *batch_ids][:-1],
        "next_batch_id": [*batch_ids, None][1:],
    }
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    return F.broadcast(spark.createDataFrame(table))


def _collect_as_set(batches_df: DataFrame) -> set[tuple]:
    rows = batches_df.take(MAX_BATCHES + 1)
    if len(rows) > MAX_BATCHES:
        raise ValueError(
            f"Found over {MAX_BATCHES} batches; batch_id must name a whole run."
        )
    return set(map(tuple, rows))
