"""Quarantine storage for rejected and skipped data, so that nothing is silently dropped."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstrata.operators.batches import collect_dates, filter_by_batches
from airstrata.schemas import DATE, INT, LONG, STRING, TIMESTAMP_NTZ, schema
from airstrata.sources import files
from airstrata.sources.stored import VersionedTable

log = logging.getLogger(__name__)

# Batch-level reports: rerunning a batch overwrites its partition.
BATCH_REPORT_SCHEMAS = {
    "skipped_locations": schema(
        batch_id=LONG,
        location_id=LONG,
        name=STRING,
        weather_outcome=STRING,
        pollution_outcome=STRING,
    ),
    "malformed_records": schema(
        record_id=LONG, batch_id=LONG, reason=STRING, envelope=STRING
    ),
}
# Job-level reports covering the entire input: each run overwrites the previous one.
JOB_REPORT_SCHEMAS = {
    "faulty_sites": schema(site=STRING, problem=STRING),
    "failed_batches": schema(batch_id=LONG, unreadable=LONG, first_record_id=LONG),
    "unreadable_files": schema(site=STRING, path=STRING, modified_utc=TIMESTAMP_NTZ),
    "stray_files": schema(site=STRING, path=STRING, modified_utc=TIMESTAMP_NTZ),
    "files_without_survivors": schema(
        site=STRING, path=STRING, modified_utc=TIMESTAMP_NTZ
    ),
    "sites_without_envelopes": schema(site=STRING),
    "removed_copies": schema(batch_id=LONG, rows_removed=LONG),
}
# Append-only reports: each run adds only new entries.
PERSISTENT_REPORT_SCHEMAS = {
    "malformed_elements": schema(
        site=STRING, path=STRING, record_pos=INT, reason=STRING, envelope=STRING
    ),
    "skipped_entries": schema(
        batch_id=LONG,
        site=STRING,
        entry_pos=INT,
        name=STRING,
        weather_outcome=STRING,
        pollution_outcome=STRING,
    ),
}


@dataclass(frozen=True)
class Quarantine:
    """Quarantine storage with one Parquet table per report type."""

    spark: SparkSession
    folder: str

    def write(self, report: str, rows: DataFrame) -> None:
        """Overwrite a job-level report."""
        if row_count := self._table(report).replace(rows):
            log.warning("The report %s has %d entries", self._folder(report), row_count)

    def add(self, report: str, rows: DataFrame) -> None:
        """Append to a persistent report, deduplicating against only the incoming `batch_date`s."""
        table = self._table(report)
        rows = rows.select(table.schema.names)
        if files.exists(self.spark, table.folder):
            rows = rows.subtract(table.read(collect_dates(rows)))
        if row_count := table.append(rows):
            log.warning("The report %s has %d new entries", table.folder, row_count)

    def write_batches(
        self, report: str, rows: DataFrame, checked_df: DataFrame
    ) -> None:
        """Write a batch-level report for the batches present in `checked_df`.

        Previously reported batches also get a null placeholder row, which is filtered out on read.
        This overwrites their stale entries even when they have no new ones.
        """
        folder = self._folder(report)
        rows = rows.select(BATCH_REPORT_SCHEMAS[report].names)
        if existing_batch_ids := files.list_partition_values(
            self.spark, folder, "batch_id"
        ):
            placeholders_df = (
                filter_by_batches(checked_df, existing_batch_ids)
                .select("batch_id")
                .distinct()
            )
            rows = rows.unionByName(placeholders_df, allowMissingColumns=True)
        files.overwrite_partitions(rows, folder, ["batch_id"])
        log.info("Stored the %s in %s", report.replace("_", " "), folder)

    def read(self, report: str, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read a report (empty if never written). `batch_ids` filters batch-level reports only."""
        if report not in BATCH_REPORT_SCHEMAS:
            return self._table(report).read().drop("batch_date")
        subfolders = (
            None
            if batch_ids is None
            else [f"batch_id={batch_id}" for batch_id in batch_ids]
        )
        folder = self._folder(report)
        report_schema = BATCH_REPORT_SCHEMAS[report]
        df = files.read_partitioned(
            self.spark, folder, report_schema, subfolders=subfolders
        )
        return df.dropna("all", subset=df.drop("batch_id").columns)

    def _folder(self, report: str) -> str:
        return f"{self.folder}/{report}"

    def _table(self, report: str) -> VersionedTable:
        if report in JOB_REPORT_SCHEMAS:
            return VersionedTable(
                self.spark, self._folder(report), JOB_REPORT_SCHEMAS[report]
            )
        schema_with_date = StructType(
            [*PERSISTENT_REPORT_SCHEMAS[report], *schema(batch_date=DATE)]
        )
        return VersionedTable(self.spark, self._folder(report), schema_with_date)
