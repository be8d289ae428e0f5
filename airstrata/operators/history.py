"""Reconcile, upsert and repair the history table, which has no key and may contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.operators.joins import filter_by_ids, salted_join
from airstrata.operators.rows import first_per_key, without_nan
from airstrata.schemas import OBSERVATION_FIELDS

ROW_KEY = ["batch_id", "record_id"]
MERGE_KEY = ["city", "processed_timestamp"]
DIFFERENCE_TYPES = ("missing", "unmatched", "surplus", "changed")


def find_unloaded_rows(silver_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return deduplicated silver rows missing from history, checking only the matching batches."""
    loaded_keys_df = (
        filter_by_ids(history_df, silver_df.select("batch_id"))
        .select(*ROW_KEY)
        .distinct()
    )
    unloaded_df = silver_df.join(loaded_keys_df.hint("merge"), ROW_KEY, "left_anti")
    return first_per_key(unloaded_df, ROW_KEY, "processed_timestamp").select(
        silver_df.columns
    )


def deduplicate_with_counts(history_df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return (
        without_nan(history_df)
        .groupBy(history_df.columns)
        .agg(F.count("*").alias("copies"))
    )


def upsert(history_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Upsert silver into history on city and processing time, adding each row's `outcome`.

    The first silver row per key is marked `inserted` if the key is new, or `replaced` if it
    overwrites all existing rows with that key. History rows with no match in silver are `kept`.
    """
    source_df = first_per_key(
        silver_df.dropna(subset=MERGE_KEY), MERGE_KEY, "record_id"
    )
    history_keys_df = history_df.select(
        *MERGE_KEY, F.lit("replaced").alias("outcome")
    ).distinct()
    upserts_df = source_df.join(
        history_keys_df.hint("merge"), MERGE_KEY, "left"
    ).fillna("inserted", "outcome")

    # Duplicates are identical in every column, so salt hot keys by input partition id.
    silver_keys_df = silver_df.select(*MERGE_KEY).dropna().distinct()
    unchanged_df = salted_join(
        history_df, silver_keys_df, MERGE_KEY, "left_anti", F.spark_partition_id()
    )
    return unchanged_df.withColumn("outcome", F.lit("kept")).unionByName(upserts_df)


def reconcile(silver_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count missing, unmatched, duplicate and changed history rows relative to silver, per batch.

    History duplicates are aggregated before the join. Only the minimum and maximum per key are
    kept, since some duplicate differs from silver if and only if one of those two does.
    """
    values = F.struct(*OBSERVATION_FIELDS)
    expected_df = without_nan(silver_df).select(*ROW_KEY, values.alias("expected"))
    actual_df = (
        without_nan(history_df)
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min(values).alias("low"),
            F.max(values).alias("high"),
        )
    )
    expected = F.col("expected")
    history_count = F.coalesce("copies", F.lit(0))
    return (
        expected_df.join(actual_df, ROW_KEY, "full")
        .groupBy("batch_id")
        .agg(
            F.count(expected).alias("silver_rows"),
            F.sum(history_count).alias("history_rows"),
            F.count_if(history_count == 0).alias("missing"),
            F.sum(F.when(expected.isNull(), history_count).otherwise(0)).alias(
                "unmatched"
            ),
            F.sum(F.greatest(history_count - 1, F.lit(0))).alias("surplus"),
            F.count_if((expected != F.col("low")) | (expected != F.col("high"))).alias(
                "changed"
            ),
        )
        .withColumn("in_sync", F.greatest(*DIFFERENCE_TYPES) == 0)
    )
