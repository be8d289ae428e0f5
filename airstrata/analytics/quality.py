"""Data quality checks on the completeness and validity of pipeline output."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.clock import (
    DEFAULT_ZONE,
    date_partition_path,
    format_file_timestamps,
    to_epoch_hour,
    hour_start,
    to_local_time,
)
from airstrata.functions.numbers import finite_or_null
from airstrata.operators.batches import collect_batch_ids, build_batch_sequence
from airstrata.operators.joins import MIN_ROWS_PER_SLICE
from airstrata.operators.rows import without_nan
from airstrata.schemas import DOUBLE, LONG, OBSERVATION_FIELDS
from airstrata.session import materialize

NUMERIC_COLUMNS = [
    name
    for name, data_type in OBSERVATION_FIELDS.items()
    if data_type in (DOUBLE, LONG)
]
CONTENT_COLUMNS = [name for name in OBSERVATION_FIELDS if name != "processed_timestamp"]
READING_MEASURES = ("temperature_c", "humidity_pct", "pm2_5_level")
BUCKETS_PER_PARTITION = 8


def count_rows(key: str, **layers: DataFrame) -> DataFrame:
    """Count rows per key in each layer, returning one `<layer>_rows` column per layer."""
    tagged = (df.select(key, F.lit(name).alias("layer")) for name, df in layers.items())
    return (
        reduce(lambda acc, df: acc.unionByName(df), tagged)
        .groupBy(key)
        .agg(
            *(
                F.count_if(F.col("layer") == name).alias(f"{name}_rows")
                for name in layers
            )
        )
    )


def audit_runs(
    runs: DataFrame, zone: str = DEFAULT_ZONE, **layers: DataFrame
) -> DataFrame:
    """Return each run's local time, partition path, file timestamps and row count per layer."""
    return (
        runs.withColumn("run_local", to_local_time("run_utc", zone))
        .select(
            "batch_id",
            "run_local",
            date_partition_path("run_local").alias("partition_path"),
            *(
                timestamp.alias(name)
                for name, timestamp in format_file_timestamps("run_local").items()
            ),
            F.col("ended_utc").isNotNull().alias("finished"),
        )
        .join(count_rows("batch_id", **layers), "batch_id", "left")
        .fillna(0, [f"{name}_rows" for name in layers])
    )


def find_coverage_gaps(silver: DataFrame, runs: DataFrame) -> DataFrame:
    """Find ranges of consecutive runs in which a city is missing after its first appearance."""
    (latest_batch_id,) = silver.agg(F.max("batch_id")).first()
    batch_ids = collect_batch_ids(runs.filter(F.col("batch_id") <= latest_batch_id))
    city_window = Window.partitionBy("city").orderBy("number")
    next_seen = F.lead("number").over(city_window)
    last_missed = F.lead("previous_batch_id", 1, max(batch_ids, default=None)).over(
        city_window
    )
    return (
        silver.select("city", "batch_id")
        .distinct()
        .join(build_batch_sequence(silver.sparkSession, batch_ids), "batch_id")
        .select(
            "city",
            F.col("next_batch_id").alias("first_batch_id"),
            last_missed.alias("last_batch_id"),
            (F.coalesce(next_seen, F.lit(len(batch_ids))) - F.col("number") - 1).alias(
                "runs_missed"
            ),
            next_seen.isNull().alias("still_open"),
        )
        .filter(F.col("runs_missed") > 0)
    )


def detect_replayed_batches(silver: DataFrame) -> DataFrame:
    """Count the rows each batch shares with the previous batch and flag exact replays.

    Rows are compared on their full content, not by hash, after a single shuffle. The first row of
    each set of duplicates in a batch compares their count with the count in the previous batch.
    """
    # Adding zero normalizes -0.0 to 0.0, so both fall in the same window partition.
    normalized = {
        name: F.col(name) + 0.0
        for name in CONTENT_COLUMNS
        if OBSERVATION_FIELDS[name] == DOUBLE
    }
    contents = (
        without_nan(silver).withColumns(normalized).select("batch_id", *CONTENT_COLUMNS)
    )
    contents, batch_ids = _preaggregate_frequent_rows(contents)
    runs = build_batch_sequence(silver.sparkSession, batch_ids)

    content_window = Window.partitionBy(*CONTENT_COLUMNS).orderBy("number")
    current_copies = F.sum("copies").over(content_window.rangeBetween(0, 0))
    previous_copies = F.sum("copies").over(content_window.rangeBetween(-1, -1))
    follows_previous = F.lag("number").over(content_window) == F.col("number") - 1
    batches = materialize(
        contents.join(runs, "batch_id")
        .withColumn(
            "common", F.when(follows_previous, F.least(current_copies, previous_copies))
        )
        .groupBy("number")
        .agg(
            F.sum("copies").alias("row_count"),
            F.zeroifnull(F.sum("common")).alias("shared_rows"),
        )
        .join(runs, "number")
        .select("batch_id", "previous_batch_id", "row_count", "shared_rows")
    )
    previous_counts = batches.select("batch_id", "row_count").toDF(
        "previous_batch_id", "previous_count"
    )
    is_replay = F.col("shared_rows") == F.greatest("row_count", "previous_count")
    joined = batches.join(previous_counts, "previous_batch_id", "left")
    return joined.select(*batches.columns, is_replay.alias("is_replay"))


def find_stuck_readings(silver: DataFrame, min_hours: int = 4) -> DataFrame:
    """Find periods of at least `min_hours` consecutive hours with an identical reading in a city.

    Session windows need only one shuffle, and each hour's rows are pre-aggregated before it.
    """
    group_keys = ["city", *READING_MEASURES]
    readings = silver.select(
        "record_id",
        "city",
        *(finite_or_null(measure).alias(measure) for measure in READING_MEASURES),
        hour_start(to_epoch_hour("processed_timestamp")).alias("hour"),
    )
    return (
        readings.dropna()
        .groupBy(*group_keys, F.session_window("hour", "90 minutes"))
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("row_count"),
        )
        .withColumn(
            "hours",
            (to_epoch_hour("last_hour") - to_epoch_hour("first_hour") + 1).cast("int"),
        )
        .filter(F.col("hours") >= min_hours)
        .select(
            "first_record_id",
            *group_keys,
            "first_hour",
            "last_hour",
            "hours",
            "row_count",
        )
    )


def profile_numeric_columns(silver: DataFrame) -> DataFrame:
    """Profile each numeric column by date.

    Reports null, non-finite, negative and distinct counts, along with the minimum and maximum.
    """
    value = F.col("value")
    finite_value = finite_or_null("value")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        silver.unpivot("batch_date", NUMERIC_COLUMNS, "column_name", "value")
        .groupBy("batch_date", "column_name", "value")
        .count()
        .groupBy("batch_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value.isNotNull() & finite_value.isNull()).alias(
                "non_finite_count"
            ),
            count_where(finite_value < 0).alias("negative_count"),
            F.count(finite_value).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def _preaggregate_frequent_rows(contents: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the rows, weighted by a `copies` column, and their batch ids.

    Aggregating duplicates costs an extra shuffle, which is only worthwhile for skewed data. The
    pass that collects batch ids therefore also counts rows per hash bucket, and duplicates are
    aggregated only in buckets that would fill more than a quarter of a shuffle partition.
    """
    num_partitions = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(
        F.xxhash64(*CONTENT_COLUMNS), BUCKETS_PER_PARTITION * num_partitions
    )
    keys = contents.select("batch_id", bucket.alias("bucket"))
    counts = materialize(
        keys.groupingSets([["batch_id"], ["bucket"]], *keys.columns).count()
    )
    batch_ids = collect_batch_ids(counts.filter(F.col("bucket").isNull()))
    bucket_sizes = dict(counts.select("bucket", "count").dropna().collect())
    skew_threshold = max(
        sum(bucket_sizes.values()) / num_partitions / 4, MIN_ROWS_PER_SLICE
    )

    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    skewed = contents.filter(is_skewed)
    non_skewed = contents.filter(~is_skewed)
    aggregated = skewed.groupBy(contents.columns).agg(F.count("*").alias("copies"))
    return non_skewed.withColumn("copies", F.lit(1)).unionByName(aggregated), batch_ids
