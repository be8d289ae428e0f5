"""General-purpose DataFrame operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName
from airstrata.functions.documents import is_valid, parse_document
from airstrata.functions.numbers import nan_to_null
from airstrata.session import ALLOW_DUPLICATE_KEYS_CONF, materialize


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `place`. Null keys are grouped together.

    Spark also applies the limit before the shuffle, so even a heavily skewed key shuffles at most
    `n` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the first row in order (`dropDuplicates` keeps an arbitrary one)."""
    return top_n_per_key(rows, keys, order_by, 1).drop("place")


def add_row_index(rows: DataFrame, name: str, *order_by: ColumnOrName) -> DataFrame:
    """Add a consecutive, zero-based row index. The `order_by` columns should have few ties.

    Rows are range-partitioned, sorted in parallel and materialized. Only the partition sizes, one
    row per partition, go through a global window.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    partitioned = materialize(partitioned.withColumns(id_columns))
    sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.min(name).alias("first")
    )
    offset = (
        F.sum("size").over(Window.orderBy("_range")) - F.col("size") - F.col("first")
    )
    with_offsets = partitioned.join(
        F.broadcast(sizes.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets.withColumn(name, F.col(name) + F.col("_shift")).drop(
        "_range", "_shift"
    )


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [name for name, data_type in rows.dtypes if data_type == "double"]
    return rows.withColumns({name: nan_to_null(name) for name in double_columns})


def drop_missing_country(rows: DataFrame) -> DataFrame:
    """Drop rows whose country is null or empty."""
    return rows.filter(F.col("country") != "")


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan would use at most half of the cores.

    JSON and CSV text compresses so well that a file too small to split can take minutes to
    parse. Large inputs already have enough splits and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 2 > parallelism:
        return rows
    return rows.repartition(parallelism)


def is_clustered(rows: DataFrame, key: str) -> bool:
    """Check whether the scan uses most cores and each partition holds only a few keys.

    If so, a write partitioned by `key` can skip the shuffle without producing many small files.
    """
    partition_keys = rows.select(
        F.spark_partition_id().alias("partition"), key
    ).distinct()
    counts = partition_keys.agg(
        F.count("*"), F.count_distinct("partition"), F.count_distinct(key)
    )
    num_files, num_partitions, num_keys = counts.first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return num_partitions * 2 > parallelism and num_files <= 4 * (
        num_partitions + num_keys
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter condition that references
    it. Wrapping the expression in a generator blocks the pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def prepare_for_json_parsing(rows: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys in the session and repartition for parallel parsing if needed."""
    rows.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    return repartition_if_needed(rows)


def parse_valid_json(rows: DataFrame, json_column: str) -> DataFrame:
    """Parse `json_column` into a `document` column, dropping rows with invalid JSON."""
    parsed = with_column_evaluated_once(
        prepare_for_json_parsing(rows), "document", parse_document(json_column)
    )
    return parsed.filter(is_valid("document"))
