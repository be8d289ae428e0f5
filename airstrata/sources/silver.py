"""The silver layer: cleaned observations in `year=/month=/day=/batch_id=` partitions."""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstrata.functions.clock import date_from_partition_keys, date_partition_keys
from airstrata.operators.batches import Partition
from airstrata.operators.rows import is_clustered, without_nan
from airstrata.schemas import LONG, OBSERVATION_FIELDS, SILVER_SCHEMA, STRING, schema
from airstrata.sources import files

PARTITION_FIELDS = {"year": STRING, "month": STRING, "day": STRING, "batch_id": LONG}
FILE_SCHEMA = schema(**OBSERVATION_FIELDS, record_id=LONG)
STORAGE_SCHEMA = schema(**OBSERVATION_FIELDS, record_id=LONG, **PARTITION_FIELDS)
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
BATCH_PARTITION_PATTERN = re.compile(
    r"year=(\d+)/month=(\d+)/day=(\d+)/batch_id=(-?\d+)$"
)


@dataclass(frozen=True)
class SilverStore:
    """Silver storage as `csv`, for other tools to read, or as `parquet`, for faster scans."""

    spark: SparkSession
    folder: str
    file_format: str = "csv"

    def write(
        self,
        rows: DataFrame,
        emptied: Collection[Partition] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite complete batches. An empty DataFrame writes no files.

        `emptied` lists existing partitions that no longer have rows; each is overwritten with an
        empty file. Set `clustered` to skip the shuffle when rows are already clustered by batch,
        as is always true of a single batch.
        """
        write_fn = (
            files.write_prepartitioned if clustered else files.overwrite_partitions
        )
        write_fn(
            _to_storage_schema(rows),
            self.folder,
            list(PARTITION_FIELDS),
            self.file_format,
        )
        for day, batch_id in emptied:
            folder = f"{self.folder}/{_date_partition_path(day)}/batch_id={batch_id}"
            files.clear_partition(self.spark, folder, FILE_SCHEMA, self.file_format)

    def extend(self, rows: DataFrame) -> None:
        """Append rows to their batch partitions."""
        files.extend_partitions(
            _to_storage_schema(rows), self.folder, PARTITION_FIELDS, self.file_format
        )

    def copy_from(self, source_df: DataFrame) -> None:
        """Write another table's rows, which are usually clustered by batch and need no shuffle."""
        self.write(source_df, clustered=is_clustered(source_df, "batch_id"))

    def partitions(self, day: date | None = None) -> list[Partition]:
        """List partitions for one date (all by default), oldest first, using directory names."""
        date_pattern = (
            "year=*/month=*/day=*" if day is None else _date_partition_path(day)
        )
        folders = files.glob_paths(
            self.spark, f"{self.folder}/{date_pattern}/batch_id=*"
        )
        partition_values = (
            map(int, BATCH_PARTITION_PATTERN.search(folder).groups())
            for folder in folders
        )
        return sorted(
            (date(year, month, day), batch_id)
            for year, month, day, batch_id in partition_values
        )

    def existing(self, partitions: Collection[Partition]) -> set[Partition]:
        """Return the given partitions that exist, listing only their date directories."""
        days = {day for day, _ in partitions}
        return {
            partition
            for day in days
            for partition in self.partitions(day)
            if partition in partitions
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        return _to_silver_schema(self.read_stored(partitions))

    def read_stored(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Like `read`, but keep the raw `year`, `month` and `day` partition columns."""
        subfolders = None
        if partitions is not None:
            subfolders = [
                f"{_date_partition_path(day)}/batch_id={batch_id}"
                for day, batch_id in partitions
            ]
        return files.read_partitioned(
            self.spark, self.folder, STORAGE_SCHEMA, self.file_format, subfolders
        )

    def read_day(self, day: date) -> DataFrame:
        """Read one date without listing the partitions of other dates."""
        return self.read(self.partitions(day))

    def newest_partitions(self, days: Iterable[date]) -> list[Partition]:
        """Return each date's latest non-empty partition, if any, without reading older ones."""
        latest_partitions = []
        for day in sorted(set(days)):
            non_empty = (
                p
                for p in reversed(self.partitions(day))
                if not self.read([p]).isEmpty()
            )
            latest_partitions += islice(non_empty, 1)
        return latest_partitions

    def stream(self) -> DataFrame:
        """Read the rows as a stream that picks up each new file."""
        keys = list(PARTITION_FIELDS)
        df = files.stream_partitioned(
            self.spark, self.folder, STORAGE_SCHEMA, keys, self.file_format
        )
        return _to_silver_schema(df)

    def stream_changes(self) -> DataFrame:
        """Stream the `batch_date` and `batch_id` of each new file, including empty files."""
        listing_schema = StructType(
            [*StructType.fromDDL(BINARY_FILE_SCHEMA), *schema(**PARTITION_FIELDS)]
        )
        new_files_df = files.stream_partitioned(
            self.spark,
            self.folder,
            listing_schema,
            list(PARTITION_FIELDS),
            "binaryFile",
        )
        return new_files_df.select(
            date_from_partition_keys().alias("batch_date"), "batch_id"
        )


def _date_partition_path(day: date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def _to_storage_schema(rows: DataFrame) -> DataFrame:
    storage_df = without_nan(rows.select(SILVER_SCHEMA.names)).withColumns(
        date_partition_keys("batch_date")
    )
    return storage_df.select(STORAGE_SCHEMA.names)


def _to_silver_schema(storage_df: DataFrame) -> DataFrame:
    return storage_df.withColumn("batch_date", date_from_partition_keys()).select(
        SILVER_SCHEMA.names
    )
