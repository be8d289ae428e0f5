"""File and partition I/O helpers for any file system Spark is configured to use."""

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Lossless CSV that other tools can read: doubled quotes, preserved whitespace, quoted line
# breaks, and microsecond timestamps.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = CSV_DIALECT | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only
# if `nullValue` is a sentinel that never appears in the data.
CSV_NULL_SENTINEL = f"null_{uuid.uuid4().hex}"
CSV_READ_OPTIONS = CSV_DIALECT | {"multiLine": "true", "nullValue": CSV_NULL_SENTINEL}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def count_matching_paths(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def list_partition_values(spark: SparkSession, folder: str, key: str) -> list[int]:
    """List the integer values of the `<key>=<number>` entries in `folder`, in ascending order."""
    return sorted(
        int(path.rpartition("=")[2]) for path in glob_paths(spark, f"{folder}/{key}=*")
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so no tasks run."""
    return spark.createDataFrame([], schema).limit(0)


def read_partitioned(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    subfolders: Sequence[str] | None = None,
) -> DataFrame:
    """Read a partitioned dataset, or only the given `subfolders`. Missing paths yield no rows."""
    requested_paths = (
        [folder] if subfolders is None else [f"{folder}/{name}" for name in subfolders]
    )
    paths = [path for path in requested_paths if exists(spark, path)]
    if not paths:
        return create_empty_df(spark, schema)
    options = CSV_READ_OPTIONS if file_format == "csv" else {}
    df = spark.read.load(paths, file_format, schema, basePath=folder, **options)
    return df.select(schema.names)


def stream_partitioned(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keys: Sequence[str],
    file_format: str,
) -> DataFrame:
    """Read a dataset partitioned by `keys` as a stream, which may start before any file exists.

    Spark fixes the column order when a stream starts but puts partition columns last in every
    micro-batch, so the read schema declares them last.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    read_schema = StructType(
        [*(f for f in schema if f.name not in keys), *(schema[k] for k in keys)]
    )
    options = CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.readStream.load(folder, file_format, read_schema, **options).select(
        schema.names
    )


def overwrite_partitions(
    rows: DataFrame, folder: str, keys: Sequence[str], file_format: str = "parquet"
) -> None:
    """Write rows partitioned by `keys`, overwriting only the partitions that receive rows.

    Rebalancing splits large partitions across tasks and coalesces each small one into one file.
    """
    write_prepartitioned(rows.hint("rebalance", *keys), folder, keys, file_format)


def extend_partitions(
    rows: DataFrame, folder: str, keys: Sequence[str], file_format: str = "parquet"
) -> None:
    """Append rows partitioned by `keys`, rebalancing as in `overwrite_partitions`."""
    options = CSV_WRITE_OPTIONS if file_format == "csv" else {}
    writer = rows.hint("rebalance", *keys).write.partitionBy(*keys)
    writer.save(folder, file_format, "append", **options)


def write_prepartitioned(
    rows: DataFrame, folder: str, keys: Sequence[str], file_format: str, **options: str
) -> None:
    """Dynamically overwrite partitions with rows that are already distributed and sorted."""
    if file_format == "csv":
        options = CSV_WRITE_OPTIONS | options
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.partitionBy(*keys).save(folder, file_format)


def clear_partition(
    spark: SparkSession, folder: str, schema: StructType, file_format: str
) -> None:
    """Overwrite one partition with a zero-row file (header-only for CSV)."""
    options = CSV_WRITE_OPTIONS | {"emptyValue": ""} if file_format == "csv" else {}
    create_empty_df(spark, schema).write.save(
        folder, file_format, "overwrite", **options
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
