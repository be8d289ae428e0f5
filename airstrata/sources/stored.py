"""A Parquet table with atomic writes, for use without a database."""

import uuid
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from posixpath import basename, dirname
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airstrata.sources import files

# The `batch_date` values to select, or None for the whole table.
DateFilter = Collection[date] | None


class Table(Protocol):
    """Interface for a job's target table. A table that was never written reads as empty."""

    schema: StructType

    def read(self, days: DateFilter = None) -> DataFrame:
        """Read the given dates (all by default)."""

    def append(self, rows: DataFrame) -> int:
        """Append rows atomically and return the row count."""

    def replace(self, rows: DataFrame, days: DateFilter = None) -> int:
        """Atomically overwrite the given dates (all by default). `rows` may derive from them."""


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write adds a numbered part per affected date, then a commit marker.

    A date consists of its last committed full write and the committed appends after it, so
    processing one date reads no others. A date with more than `max_parts` parts is compacted.
    Files are never modified or deleted, so readers are isolated. Only one job may write at a time.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    max_parts: int = 24

    def read(self, days: DateFilter = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self.parts(days))

    def append(self, rows: DataFrame) -> int:
        """Append rows atomically and return the row count."""
        row_count, folders = self._write(rows, "append", [])
        part_counts = Counter(map(dirname, self._parts_in(folders)))
        if folders_to_compact := [
            folder for folder, count in part_counts.items() if count > self.max_parts
        ]:
            self._write(
                self._read(self._parts_in(folders_to_compact)).hint("rebalance"),
                "full",
                folders_to_compact,
            )
        return row_count

    def replace(self, rows: DataFrame, days: DateFilter = None) -> int:
        """Overwrite the given dates (all by default) with their new rows and return the row count."""
        return self._write(rows, "full", set(map(dirname, self.parts(days))))[0]

    def parts(self, days: DateFilter = None) -> list[str]:
        """List the active `part=` directories. A retention job may delete the others."""
        if days is None:
            return self._parts_in([self._any_date])
        return self._parts_in([f"{self.folder}/batch_date={day}" for day in set(days)])

    @property
    def _keys(self) -> list[str]:
        return ["batch_date", "part"] if "batch_date" in self.schema.names else ["part"]

    @property
    def _any_date(self) -> str:
        return "/".join([self.folder, *(f"{key}=*" for key in self._keys[:-1])])

    def _parts_in(self, folders: Collection[str]) -> list[str]:
        patterns = (f"{folder}/part=*" for folder in folders)
        part_paths = (
            path
            for pattern in patterns
            for path in files.glob_paths(self.spark, pattern)
        )
        committed_paths = (
            path for path in part_paths if files.exists(self.spark, self._marker(path))
        )
        active_parts = []
        for _, (*parts,) in groupby(committed_paths, dirname):
            full_write_indices = (
                i for i, part in enumerate(parts) if part.endswith("-full")
            )
            active_parts += parts[max(full_write_indices, default=0) :]
        return active_parts

    def _marker(self, part: str) -> str:
        return f"{self.folder}/_committed/{basename(part)}"

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return files.create_empty_df(self.spark, self.schema)
        df = self.spark.read.load(parts, "parquet", self.schema, basePath=self.folder)
        return df.select(self.schema.names)

    def _write(
        self, rows: DataFrame, write_mode: str, replaced_folders: Collection[str]
    ) -> tuple[int, list[str]]:
        """Write one part and return its row count and parent directories."""
        version = files.count_matching_paths(self.spark, self._marker("*"))
        part = f"{version:010d}-{uuid.uuid4().hex}-{write_mode}"
        rows = (
            rows.select(self.schema.names)
            .to(self.schema)
            .withColumn("part", F.lit(part))
        )
        files.write_prepartitioned(rows, self.folder, self._keys, "parquet")

        paths = files.glob_paths(self.spark, f"{self._any_date}/part={part}")
        row_count = self._read(paths).count() if paths else 0
        for folder in replaced_folders:
            files.touch(self.spark, f"{folder}/part={part}/_REPLACES")
        if row_count or replaced_folders:
            files.touch(self.spark, self._marker(f"part={part}"))
        return row_count, list(map(dirname, paths))
