"""The bronze layer: raw envelopes stored as JSON Lines, partitioned by batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.documents import (
    extract_json,
    json_object,
    parse_document,
    split_json_object,
)
from airstrata.operators.rows import with_column_evaluated_once
from airstrata.schemas import BRONZE_SCHEMA, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, schema
from airstrata.sources import files

LINES_SCHEMA = schema(line=STRING, batch_id=LONG)
ENVELOPE_SCHEMA = schema(
    city_metadata=schema(name=STRING, lat=DOUBLE, lon=DOUBLE),
    ingestion_timestamp=STRING,
    weather_raw_data=STRING,
    pollution_raw_data=STRING,
)


@dataclass(frozen=True)
class BronzeStore:
    """Splittable JSON Lines storage with `record_id`, `run_utc` and `envelope` on each line."""

    spark: SparkSession
    folder: str

    def write(self, records: DataFrame) -> None:
        """Overwrite complete batches of records. Envelopes must be valid JSON."""
        files.overwrite_partitions(
            _serialize_records(records), self.folder, ["batch_id"], "text"
        )

    def extend(self, records: DataFrame) -> None:
        """Append records to their batch partitions."""
        files.extend_partitions(
            _serialize_records(records), self.folder, ["batch_id"], "text"
        )

    def batch_ids(self) -> list[int]:
        """List the stored batch IDs, oldest first, using only partition directory names."""
        return files.list_partition_values(self.spark, self.folder, "batch_id")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with each envelope as a JSON string."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        subfolders = [f"batch_id={batch_id}" for batch_id in selected_ids]
        return _parse_lines(
            files.read_partitioned(
                self.spark, self.folder, LINES_SCHEMA, "text", subfolders
            )
        )

    def stream(self) -> DataFrame:
        """Read the records as a stream that picks up each new file."""
        return _parse_lines(
            files.stream_partitioned(
                self.spark, self.folder, LINES_SCHEMA, ["batch_id"], "text"
            )
        )

    def read_envelopes(self) -> DataFrame:
        """Parse every stored envelope into its location, timestamp and two JSON payload strings."""

        def extract_payload(name: str) -> Column:
            # A payload that is a JSON string would lose its quotes if parsed as a string field.
            may_be_string = F.col("envelope").contains(f'"{name}":"')
            payload_json = F.when(
                may_be_string, extract_json(parse_document("envelope"), name)
            )
            return F.coalesce(payload_json, name).alias(name)

        parsed_df = self.read().select(
            "*", F.inline(F.array(F.from_json("envelope", ENVELOPE_SCHEMA)))
        )
        return parsed_df.select(
            "batch_id",
            F.col("record_id").alias("location_id"),
            "city_metadata.*",
            "ingestion_timestamp",
            extract_payload("weather_raw_data"),
            extract_payload("pollution_raw_data"),
        )


def _serialize_records(records: DataFrame) -> DataFrame:
    line = json_object(F.struct("record_id", "run_utc"), envelope="envelope")
    return records.select("batch_id", line.alias("line"))


def _parse_lines(lines: DataFrame) -> DataFrame:
    record = split_json_object(
        "line", schema(record_id=LONG, run_utc=TIMESTAMP_NTZ), "envelope"
    )
    parsed_df = with_column_evaluated_once(lines, "record", record).select(
        "batch_id", "record.*"
    )
    return parsed_df.select(BRONZE_SCHEMA.names)
