"""Join helpers that check sizes before broadcasting and handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName
from airstrata.operators.batches import MAX_BATCHES
from airstrata.operators.rows import repartition_if_needed
from airstrata.session import get_broadcast_threshold, materialize

MAX_LISTED_KEYS = 2_000
MIN_ROWS_PER_SLICE = 10_000


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether a DataFrame of numbers and strings fits the session's broadcast threshold.

    Spark would otherwise estimate the size, or learn it only after shuffling the other side.
    """
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    (size_bytes,) = rows.agg(
        F.sum(sum(string_sizes, F.lit(16 + 8 * len(rows.columns))))
    ).first()
    return (size_bytes or 0) <= get_broadcast_threshold(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise the join will shuffle."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def filter_by_ids(
    rows: DataFrame, ids_df: DataFrame, max_keys: int = MAX_LISTED_KEYS
) -> DataFrame:
    """Return the rows whose id is in `ids_df`, which must have a single non-null id column.

    Up to `max_keys` ids become a literal filter, which prunes partitions and row groups. Larger
    sets use a join.
    """
    return _apply_id_filter(rows, ids_df, max_keys, keep=True)


def exclude_by_ids(
    rows: DataFrame, ids_df: DataFrame, max_keys: int = MAX_LISTED_KEYS
) -> DataFrame:
    """Return the rows whose id is not in `ids_df`. See `filter_by_ids`."""
    return _apply_id_filter(rows, ids_df, max_keys, keep=False)


def _apply_id_filter(
    rows: DataFrame, ids_df: DataFrame, max_keys: int, keep: bool
) -> DataFrame:
    (key,) = ids_df.columns
    ids_df = ids_df.distinct()
    ids = [row[0] for row in ids_df.take(max_keys + 1)]
    if len(ids) > max_keys:
        return salted_join(rows, ids_df, [key], "left_semi" if keep else "left_anti")
    is_match = F.col(key).isin(ids)
    return rows.filter(is_match if keep else ~is_match)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `salted_join`, but broadcast the lookup if it is small to avoid shuffling `rows`."""
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return _join(rows, lookup_df, keys, how, "broadcast")
    return salted_join(rows, lookup_df, keys, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: ColumnOrName | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup_df` with few rows per key, salting hot keys.

    Hot keys are detected by exact counts. Their rows are assigned to salt buckets by hashing
    `spread_by` (all columns by default), and only their lookup rows are replicated per bucket.
    The join is null-safe. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    key_hash = F.xxhash64(*keys)
    salt_buckets = compute_salt_buckets(rows, key_hash)
    if not salt_buckets:
        return _join(rows, lookup_df, keys, how, "merge")

    values_sql = ", ".join(f"({key}L, {count})" for key, count in salt_buckets.items())
    hot_keys_df = F.broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS hot(_hash, _slices)")
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(hot_keys_df, key_hash == F.col("_hash"), "left")
        return df.withColumn("_slice", salt).drop("_hash", "_slices")

    row_hash = F.xxhash64(*(rows.columns if spread_by is None else [spread_by]))
    key_casts = {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    rows = add_salt(rows, (F.pmod(row_hash, num_buckets) + 1).cast("int"))
    lookup_df = add_salt(
        lookup_df.withColumns(key_casts), F.explode(F.sequence(F.lit(1), num_buckets))
    )
    return _join(rows, lookup_df, [*keys, "_slice"], how, "merge").drop("_slice")


def adaptive_skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using adaptive query execution (AQE) for skew, avoiding `salted_join`'s extra pass.

    AQE splits skewed partitions only if both sides are shuffled for this join, so neither may come
    directly from an aggregate or a window on the same keys. Null keys do not match.
    """
    return rows.join(lookup_df.hint("merge"), list(keys), how)


def _join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases).hint(strategy), conditions, how
    )
    return joined_df.drop(*key_aliases.values())


def compute_salt_buckets(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the salt bucket count per hot key hash, targeting a quarter partition per bucket.

    This threshold limits the result to at most four hot keys per shuffle partition.
    """
    total_rows = rows.count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = max(total_rows / num_partitions / 4, MIN_ROWS_PER_SLICE)
    if total_rows <= rows_per_bucket:
        return {}
    hot_keys_df = (
        rows.groupBy(key_hash).count().filter(F.col("count") > rows_per_bucket)
    )
    return {
        key: math.ceil(count / rows_per_bucket) for key, count in hot_keys_df.collect()
    }


def cross_join_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Cross join `rows` with `runs`, repeating each row once per run.

    `runs` has one narrow row per run. It grows by under 10,000 rows a year, regardless of the
    number of locations. Its size is checked because it is sent to every task.
    """
    runs_array = F.collect_list(F.struct(*runs.columns))
    limit_error = F.raise_error(
        f"Found over {MAX_BATCHES} runs; batch_id must name a whole run."
    )
    checked_runs = F.when(F.count("*") <= MAX_BATCHES, runs_array).otherwise(
        limit_error
    )
    runs_subquery = runs.limit(MAX_BATCHES + 1).agg(checked_runs).scalar()
    return (
        repartition_if_needed(rows)
        .withColumn("_runs", runs_subquery)
        .select(*rows.columns, F.inline("_runs"))
    )
