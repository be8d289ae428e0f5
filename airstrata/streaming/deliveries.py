"""Shared streaming utilities: query startup and on-disk state across micro-batches."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from airstrata.operators.batches import collect_batch_ids, filter_by_batches
from airstrata.operators.rows import first_per_key
from airstrata.schemas import LONG
from airstrata.sources import files
from airstrata.sources.stored import VersionedTable

MICRO_BATCH_FIELD = StructField("delivery", LONG)

# Batch IDs from the same day share the same `batch_id // IDS_PER_DAY`.
IDS_PER_DAY = 1_000_000


def start(
    stream: DataFrame,
    process_micro_batch: Callable[[DataFrame, int], None],
    state_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `process_micro_batch` with each micro-batch's new or updated rows and its ID.

    With a trigger interval such as `5 minutes`, the query keeps running. Without one, it processes
    the available data and stops. Either way, it resumes from the checkpoint in `state_folder`.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_micro_batch)
        .option("checkpointLocation", f"{state_folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class MicroBatchStore:
    """Received rows, partitioned by micro-batch and indexed by day and batch ID range.

    Without a watermark, Spark's state store would have to retain every batch indefinitely.
    This store keeps rows on disk and reads only micro-batches that may contain a requested batch.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def add(
        self, df: DataFrame, micro_batch_id: int, batch_ids_df: DataFrame | None = None
    ) -> list[int]:
        """Write a micro-batch, overwriting any previous attempt, and return its batch IDs.

        Pass `batch_ids_df` to avoid a scan if the batch IDs of `df` are already available.
        """
        tagged_df = df.select(
            *self.schema.names, F.lit(micro_batch_id).alias(MICRO_BATCH_FIELD.name)
        )
        files.write_prepartitioned(
            tagged_df, f"{self.folder}/rows", [MICRO_BATCH_FIELD.name], "parquet"
        )
        batch_ids = collect_batch_ids(
            self._read([micro_batch_id]) if batch_ids_df is None else batch_ids_df
        )
        for day, (*ids,) in groupby(
            batch_ids, lambda batch_id: batch_id // IDS_PER_DAY
        ):
            files.touch(
                self.spark,
                f"{self.folder}/index/day={day}/{micro_batch_id}_{ids[0]}_{ids[-1]}",
            )
        return batch_ids

    def read(self, batch_ids: Collection[int]) -> DataFrame:
        """Read all rows received for the given batches, with the micro-batch ID in `delivery`."""
        return filter_by_batches(self._read(self.deliveries_with(batch_ids)), batch_ids)

    def read_records(self, batch_ids: Collection[int]) -> DataFrame:
        """Like `read`, but deduplicate on `batch_id` and `record_id`, keeping the latest version.

        Duplicates occur because a batch that is rewritten upstream is redelivered.
        """
        received_df = self.read(batch_ids)
        if len(self.deliveries_with(batch_ids)) == 1:
            return received_df
        return first_per_key(
            received_df, ["batch_id", "record_id"], F.desc(MICRO_BATCH_FIELD.name)
        )

    def read_from(self, batch_id: int) -> DataFrame:
        """Read all rows received for `batch_id` and later batches."""
        days = files.list_partition_values(self.spark, f"{self.folder}/index", "day")
        entries = self._index(day for day in days if day >= batch_id // IDS_PER_DAY)
        micro_batch_ids = {
            micro_batch_id
            for micro_batch_id, _, max_id in entries
            if max_id >= batch_id
        }
        return self._read(micro_batch_ids).filter(F.col("batch_id") >= batch_id)

    def deliveries_with(self, batch_ids: Collection[int]) -> set[int]:
        """Return the IDs of the micro-batches that may contain rows from the given batches."""
        return {
            micro_batch_id
            for micro_batch_id, min_id, max_id in self._index(
                {b // IDS_PER_DAY for b in batch_ids}
            )
            if any(min_id <= batch_id <= max_id for batch_id in batch_ids)
        }

    def _index(self, days: Iterable[int]) -> Iterator[tuple[int, ...]]:
        for day in days:
            for path in files.glob_paths(
                self.spark, f"{self.folder}/index/day={day}/*"
            ):
                yield tuple(map(int, path.rpartition("/")[2].split("_")))

    def _read(self, micro_batch_ids: Iterable[int]) -> DataFrame:
        stored_schema = StructType([*self.schema, MICRO_BATCH_FIELD])
        subfolders = [
            f"{MICRO_BATCH_FIELD.name}={micro_batch_id}"
            for micro_batch_id in micro_batch_ids
        ]
        return files.read_partitioned(
            self.spark, f"{self.folder}/rows", stored_schema, subfolders=subfolders
        )


class UpsertTable:
    """A merge-on-read table with one row per key. Each micro-batch appends only its changed rows.

    Reads select the latest version of each key. Versions are compacted once the table reaches
    `max_parts` parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        max_parts: int = 24,
    ) -> None:
        self._versions = VersionedTable(
            spark, folder, StructType([*schema.toNullable(), MICRO_BATCH_FIELD])
        )
        self._keys = keys
        self._max_parts = max_parts

    def upsert(self, df: DataFrame, micro_batch_id: int) -> None:
        """Insert or update rows by key."""
        self._versions.append(
            df.withColumn(MICRO_BATCH_FIELD.name, F.lit(micro_batch_id))
        )
        if len(self._versions.parts()) >= self._max_parts:
            self._versions.replace(self._latest())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop(MICRO_BATCH_FIELD.name)

    def _latest(self) -> DataFrame:
        return first_per_key(
            self._versions.read(), self._keys, F.desc(MICRO_BATCH_FIELD.name)
        )
