"""Stratified sharding: proportional interleaving gives every shard the corpus's source mix.

The rows of each source are ranked by a seeded hash key. Row r of n gets the fractional rank
(r + phase) / n, where the phase is a per-source offset between 0 and 1. Sorting all rows by
fractional rank spaces every source evenly, so any contiguous range has the corpus's source mix.
Shards are contiguous ranges of that order.

Neither ranking sorts a whole source, or the corpus, in one task. Both the hash keys and the
fractional ranks are uniformly distributed, so they are split into equal-width buckets that are
counted first and then sorted independently. The keys are ranked without the document payload to
find each row's fractional rank bucket, so each text is shuffled only once. If there are too many
sources to broadcast that mapping, each text is shuffled twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.operators.joins import is_broadcastable, adaptive_skew_join
from airstrata.session import materialize


def assign_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Assign each document a zero-based `shard` and a zero-based, gapless `slot` within it.

    Shard sizes differ by at most one row. The result depends on the seed, ids, texts and sources,
    not on how the input is partitioned.

    A null source is its own stratum. Null ids and null, empty or long texts get no special
    handling. Duplicate rows each get a slot; the order of rows with equal id, text and source is
    unspecified. Existing `shard` and `slot` columns are replaced and all others are preserved.
    Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_df = documents.drop("shard", "slot").select(
        F.struct("*").alias("document"),
        F.xxhash64(F.lit(seed), source_col).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    keyed_df = keyed_df.withColumn(
        "cell", _range_index(_to_unit_interval("draw"), num_buckets)
    )
    runs_df = materialize(_runs(materialize(keyed_df.drop("document")), num_buckets))

    # Safe to broadcast: there are at most `num_buckets` rows.
    offsets_df = runs_df.groupBy("stretch").agg(F.sum("count").alias("count"))
    offsets_df = F.broadcast(_with_offsets(offsets_df, [], "stretch"))

    rank_in_run = F.rank().over(
        Window.partitionBy("stretch", "stratum", "cell").orderBy("draw")
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy("stretch").orderBy("fraction", "stratum")
    )
    return (
        keyed_df.join(
            runs_df.hint("broadcast" if is_broadcastable(runs_df) else "merge"),
            ["stratum", "cell"],
        )
        .filter(F.col("draw").between(F.col("first_draw"), F.col("last_draw")))
        .repartitionById(num_buckets, "stretch")
        .withColumn("fraction", _fractional_rank(F.col("first_rank") + rank_in_run - 1))
        .join(offsets_df, "stretch")
        .withColumn("position", F.col("before") + row_in_bucket - 1)
        .withColumn("shard", F.expr(f"int(position * {num_shards} div total)"))
        .withColumn(
            "slot",
            F.expr(f"position - (shard * total + {num_shards - 1}) div {num_shards}"),
        )
        .select("document.*", "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory and read it back.

    Each shard is a `shard=N` partition whose Parquet files, sorted by name, are in slot order.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _runs(keys_df: DataFrame, num_buckets: int) -> DataFrame:
    """Group each source's key buckets into runs that share a fractional rank bucket (`stretch`)."""
    offsets_df = _with_offsets(
        keys_df.groupBy("stratum", "cell").count(), ["stratum"], "cell"
    )
    rank_in_bucket = F.rank().over(
        Window.partitionBy("stratum", "cell").orderBy("draw")
    )
    return (
        adaptive_skew_join(
            keys_df,
            offsets_df.withColumnRenamed("total", "stratum_size"),
            ["stratum", "cell"],
        )
        .withColumn("rank", F.col("before") + rank_in_bucket - 1)
        .withColumn(
            "stretch", _range_index(_fractional_rank(F.col("rank")), num_buckets)
        )
        .groupBy("stratum", "cell", "stretch", "stratum_size")
        .agg(
            F.min("draw").alias("first_draw"),
            F.max("draw").alias("last_draw"),
            F.min("rank").alias("first_rank"),
            F.count("*").alias("count"),
        )
    )


def _fractional_rank(rank: Column) -> Column:
    return (rank + _to_unit_interval("stratum")) / F.col("stratum_size")


def _to_unit_interval(hash_col: str) -> Column:
    return F.col(hash_col) / 2.0**64 + 0.5


def _range_index(fraction: Column, num_buckets: int) -> Column:
    return F.least(F.floor(fraction * num_buckets), F.lit(num_buckets - 1)).cast("int")


def _with_offsets(
    counts_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Add the exclusive running sum (`before`) and `total` of `count` per window partition."""
    running_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.col("count")
    return counts_df.withColumns(
        {
            "before": F.sum(count).over(running_window) - count,
            "total": F.sum(count).over(full_window),
        }
    )
