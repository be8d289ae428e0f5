"""Compute exact ranks and quantiles without sorting an entire group in one task.

Values are counted, then range-partitioned into buckets of roughly equal size, even when tightly
clustered. A window over a group's bucket totals, at most one per partition, gives each bucket's
starting offset. Each bucket is then sorted independently.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.session import materialize


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the occurrences of each non-null `value` per key, as `weight`."""
    values_df = df.select(*keys, value.alias("value")).filter(
        F.col("value").isNotNull()
    )
    return values_df.groupBy(*keys, "value").agg(F.count("*").alias("weight"))


def with_cumulative_weight(
    counts_df: DataFrame, keys: Sequence[str], positions: Sequence[Column] = ()
) -> DataFrame:
    """Add each key's `total` weight and the cumulative weight `before` each row in value order.

    If `positions` are given, as zero-based expressions over `total`, only the buckets that
    contain one of them are sorted and returned.
    """
    value = F.col("value")
    bucket = F.struct(*keys, F.spark_partition_id().alias("number")).alias("bucket")
    bucketed_df = materialize(
        counts_df.repartitionByRange(*keys, value).select(bucket, value, "weight")
    )

    group_window = Window.partitionBy(*(f"bucket.{key}" for key in keys)).orderBy(
        "least"
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size, start = F.col("size"), F.col("start")
    offsets_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.sum("weight").alias("size"), F.min(value).alias("least"))
        .withColumns(
            {
                "start": F.sum(size).over(group_window) - size,
                "total": F.sum(size).over(full_window),
            }
        )
    )
    if positions:
        offsets_df = offsets_df.filter(
            reduce(or_, ((start <= p) & (p < start + size) for p in positions))
        )

    bucket_window = (
        Window.partitionBy("bucket")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_before = start + F.sum("weight").over(bucket_window) - F.col("weight")
    return bucketed_df.join(offsets_df.hint("merge"), "bucket").select(
        *(f"bucket.{key}" for key in keys),
        "value",
        "weight",
        "total",
        weight_before.alias("before"),
    )


def get_values_at_positions(
    counts_df: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return each key's `total` and the value at each named position in ascending order."""
    cumulative_df = with_cumulative_weight(counts_df, keys, list(positions.values()))
    agg_exprs = (
        F.max(F.when(F.col("before") <= position, F.col("value"))).alias(name)
        for name, position in positions.items()
    )
    return cumulative_df.groupBy(*keys, "total").agg(*agg_exprs)


def discrete_percentiles(
    counts_df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each named percentile per key using the nearest-rank method (no interpolation)."""
    positions = {
        name: F.expr(f"(total * {p} + 99) div 100 - 1")
        for name, p in percentiles.items()
    }
    return get_values_at_positions(counts_df, keys, positions)


def quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each key's `total` and named quantiles using linear interpolation."""
    fractional_ranks = {
        name: (F.col("total") - 1) * p for name, p in probabilities.items()
    }
    positions = {
        f"{name}_low": F.floor(rank) for name, rank in fractional_ranks.items()
    }
    positions |= {
        f"{name}_high": F.ceil(rank) for name, rank in fractional_ranks.items()
    }

    def interpolate(name: str) -> Column:
        low = F.col(f"{name}_low").cast("double")
        high = F.col(f"{name}_high")
        return (low + (high - low) * (fractional_ranks[name] % 1)).alias(name)

    return get_values_at_positions(counts_df, keys, positions).select(
        *keys, "total", *map(interpolate, probabilities)
    )
