"""Transform bronze records into the silver layer."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import DEFAULT_ZONE
from airstrata.operators import cleaning, flatten
from airstrata.operators.batches import Partition, get_latest_batch, collect_partitions
from airstrata.plans import report
from airstrata.schemas import SILVER_SCHEMA, STRING
from airstrata.session import cached
from airstrata.sources.lake import Lake
from airstrata.sources.quarantine import Quarantine
from airstrata.sources.silver import SilverStore


@contextmanager
def quarantine_and_clean(
    records: DataFrame, quarantine: Quarantine, zone: str = DEFAULT_ZONE
) -> Iterator[DataFrame]:
    """Quarantine malformed records and yield the rest as silver rows, parsing each record once."""
    with cached(flatten.parse_envelopes(records)) as parsed:
        quarantine.write_batches("malformed_records", flatten.malformed(parsed), parsed)
        yield cleaning.to_silver(flatten.filter_well_formed(parsed), zone).select(
            SILVER_SCHEMA.names
        )


def transform(
    records: DataFrame, lake: Lake, zone: str = DEFAULT_ZONE, one_batch: bool = False
) -> None:
    """Transform complete bronze batches to silver. For a single batch, `one_batch` avoids a shuffle."""
    with quarantine_and_clean(records, lake.quarantine, zone) as rows:
        lake.silver.write(rows, clustered=one_batch)


def transform_newest_batch(
    records: DataFrame, lake: Lake, zone: str = DEFAULT_ZONE
) -> None:
    """Transform only the latest bronze batch to silver, with no fallback. Fails if bronze is empty."""
    transform(get_latest_batch(records), lake, zone, one_batch=True)


def backfill(
    records: DataFrame, lake: Lake, zone: str = DEFAULT_ZONE
) -> set[Partition]:
    """Reprocess every bronze batch into silver, and return the partitions written.

    A batch with valid rows replaces its previous version, even one in a different date partition.
    A batch with no valid rows leaves silver unchanged.
    """
    with quarantine_and_clean(records, lake.quarantine, zone) as valid_rows, cached(
        valid_rows
    ) as rows:
        rebuilt_partitions = collect_partitions(rows)
        batch_ids = {batch_id for _, batch_id in rebuilt_partitions}
        existing_partitions = {
            partition
            for partition in lake.silver.partitions()
            if partition[1] in batch_ids
        }
        lake.silver.write(rows, emptied=existing_partitions - rebuilt_partitions)
    return rebuilt_partitions


def backfill_and_report(
    records: DataFrame, lake: Lake, zone: str = DEFAULT_ZONE
) -> list[date]:
    """Backfill silver, refresh the affected reports, and return their dates."""
    batch_ids = {batch_id for _, batch_id in backfill(records, lake, zone)}
    changed_partitions = [
        partition for partition in lake.silver.partitions() if partition[1] in batch_ids
    ]
    return report.refresh_stale_reports(lake, changed_partitions)


def clean_flat(flat_rows: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Clean rows that were flattened upstream, quarantining failed batches."""
    quarantine.write("failed_batches", cleaning.failed_batches(flat_rows))
    return cleaning.clean(flat_rows, quarantine.read("failed_batches"))


def export_csv(silver: DataFrame, output_dir: str) -> SilverStore:
    """Export silver as CSV. Empty strings become null, as downstream tools treat them as missing."""
    string_columns = {
        f.name: F.nullif(f.name, F.lit(""))
        for f in SILVER_SCHEMA
        if f.dataType == STRING
    }
    store = SilverStore(silver.sparkSession, output_dir, "csv")
    store.copy_from(silver.withColumns(string_columns))
    return store
