"""The data lake layout for a single deployment."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from airstrata.schemas import RUN_LOG_SCHEMA
from airstrata.session import new_scratch_path
from airstrata.sources import files
from airstrata.sources.bronze import BronzeStore
from airstrata.sources.gold import GoldStore
from airstrata.sources.quarantine import Quarantine
from airstrata.sources.silver import SilverStore


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks completed batches with one empty marker file per stage and batch."""

    spark: SparkSession
    folder: str

    def unfinished(self, stage: str, batch_ids: Iterable[int]) -> list[int]:
        """Return the given batch IDs that the stage has not completed."""
        return [
            b for b in batch_ids if not files.exists(self.spark, self._marker(stage, b))
        ]

    def finish(self, stage: str, batch_ids: Iterable[int]) -> None:
        """Mark the stage's output for these batches as fully written."""
        for batch_id in batch_ids:
            files.touch(self.spark, self._marker(stage, batch_id))

    def remember(self, metric: str, batch_id: int, count: int) -> int:
        """Record a count for a batch if none exists yet, and return the stored value."""
        folder = self._marker(metric, batch_id)
        if existing_counts := files.list_partition_values(self.spark, folder, "count"):
            return existing_counts[0]
        files.touch(self.spark, f"{folder}/count={count}")
        return count

    def _marker(self, stage: str, batch_id: int) -> str:
        return f"{self.folder}/{stage}/{batch_id}"


@dataclass(frozen=True)
class RunLog:
    """Records each run's location outcomes, with a warning if the run produced no output."""

    spark: SparkSession
    folder: str

    def write(self, entries: list[dict]) -> None:
        """Write log entries, overwriting earlier entries for the same runs."""
        df = self.spark.createDataFrame(
            pa.Table.from_pylist(entries, to_arrow_schema(RUN_LOG_SCHEMA))
        )
        files.write_prepartitioned(df.coalesce(1), self.folder, ["batch_id"], "parquet")

    def read(self) -> DataFrame:
        """Read the log, with one row per run."""
        return files.read_partitioned(self.spark, self.folder, RUN_LOG_SCHEMA)


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers, plus the quarantine, progress tracker and run log."""

    bronze: BronzeStore
    silver: SilverStore
    gold: GoldStore
    quarantine: Quarantine
    progress: ProgressTracker
    runs: RunLog

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        silver_format: str = "csv",
        **folder_overrides: str | None,
    ) -> Self:
        """Create a lake with each component at `<root>/<component>` unless overridden by name."""

        def resolve_folder(component: str) -> str:
            return folder_overrides.get(component) or f"{root}/{component}"

        return cls(
            BronzeStore(spark, resolve_folder("bronze")),
            SilverStore(spark, resolve_folder("silver"), silver_format),
            GoldStore(spark, resolve_folder("gold")),
            Quarantine(spark, resolve_folder("quarantine")),
            ProgressTracker(spark, resolve_folder("progress")),
            RunLog(spark, resolve_folder("runs")),
        )

    @classmethod
    def scratch(cls, spark: SparkSession, silver_format: str = "csv") -> Self:
        """Create an empty lake at a new path in the shared scratch directory."""
        return cls.under(spark, new_scratch_path(spark), silver_format)
