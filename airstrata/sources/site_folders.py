"""List, read and write per-site directories (`<root>/<site>/<layer>/...`) from Spark tasks.

Spark's file sources would list every file on the driver, skip empty files, and generate their own
output file names. These functions use Arrow's file systems instead, which support mounted
directories, S3, Google Cloud Storage, Azure and HDFS.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airstrata.schemas import STRING, TIMESTAMP_NTZ, schema

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = schema(
    path=STRING, site=STRING, modified_utc=TIMESTAMP_NTZ, root=STRING
)

# Slashes and a leading dot in a directory name are percent-encoded to prevent path traversal.
SLASH, DOT = "%2F", "%2E"


def list_files(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """List all files under `<root>/<site>/<layer>`, including empty ones, relative to `root`."""
    root = root if ":" in root else posixpath.abspath(root)
    file_system, base_path = _resolve_filesystem(root)
    entries = file_system.get_file_info(
        fs.FileSelector(base_path, allow_not_found=True)
    )
    folders = [entry.base_name for entry in entries if not entry.is_file]

    def iter_file_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, base_path = _resolve_filesystem(root)
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            site = re.sub(f"^{DOT}", ".", folder).replace(SLASH, "/")
            layer_path = f"{base_path}/{folder}/{layer}"
            selector = fs.FileSelector(layer_path, allow_not_found=True, recursive=True)
            for file in file_system.get_file_info(selector):
                if file.is_file:
                    path = file.path.removeprefix(f"{base_path}/")
                    yield dict(
                        zip(
                            LISTING_SCHEMA.names,
                            (path, site, file.mtime_ns // 1000, root),
                        )
                    )

    def list_site_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_file_metadata(batches), 10_000):
            yield pa.RecordBatch.from_pylist(
                list(rows), to_arrow_schema(LISTING_SCHEMA)
            )

    sites = spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))
    return sites.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        list_site_files, LISTING_SCHEMA
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Read each listed file into a `content` column. No-op if the column already exists."""
    if "content" in files_df.columns:
        return files_df

    @F.arrow_udf("binary")
    def read_contents(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for roots, paths in batches:
            file_systems = {
                root: _resolve_filesystem(root) for root in roots.unique().to_pylist()
            }
            for root, path in zip(roots.to_pylist(), paths.to_pylist()):
                file_system, base_path = file_systems[root]
                with file_system.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    yield pa.array([file.read()], pa.binary())

    partitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return partitioned_df.withColumn(
        "content", read_contents("root", "path").cast("string")
    ).drop("root")


def site_path(*segments: Column) -> Column:
    """Build a path under the directory of the row's `site`, relative to the root."""
    folder = F.regexp_replace(F.replace("site", F.lit("/"), F.lit(SLASH)), r"^\.", DOT)
    return F.concat_ws("/", folder, *segments)


def write_files_if_absent(files_df: DataFrame, root: str) -> None:
    """Write each row's `content` to its `path`, skipping files that already exist.

    Each file is written to a temporary path and then renamed, so tasks can safely fail or rerun.
    """
    root = root if ":" in root else posixpath.abspath(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _resolve_filesystem(root)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                target_path = f"{base_path}/{path.as_py()}"
                if file_system.get_file_info(target_path).type == fs.FileType.NotFound:
                    temp_path = f"{target_path}.{uuid.uuid4().hex}.tmp"
                    file_system.create_dir(posixpath.dirname(target_path))
                    with file_system.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    file_system.move(temp_path, target_path)
            yield batch.select(["path"])

    paths_df = files_df.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    paths_df.write.save(format="noop", mode="append")


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    file_system, base_path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))
    return file_system, base_path.rstrip("/")
