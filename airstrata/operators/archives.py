"""Select and parse small files from multi-site archives: bronze JSON arrays and silver CSVs.

An archive is a table with one row per file, so files are filtered and parsed in parallel. It either
holds each file's `content` or is a directory listing from which selected files are read later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions import documents
from airstrata.functions.clock import to_wall_time
from airstrata.functions.numbers import to_number, to_exact_long
from airstrata.operators.joins import is_broadcastable
from airstrata.operators.rows import (
    first_per_key,
    repartition_if_needed,
    with_column_evaluated_once,
)
from airstrata.schemas import DOUBLE, LONG, OBSERVATION_FIELDS, STRING, TIMESTAMP_NTZ
from airstrata.session import materialize

SILVER_PATH_PATTERN = (
    r"year=(\d{4})/month=(\d\d)/day=(\d\d)/clean_weather_data_[^/]*\.csv\z"
)

# A CSV record ends at the first LF or CRLF outside double quotes. Blank lines are not matched.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
CSV_RECORD_PATTERN = rf"(?!\r?\n|\z){CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+"

CSV_FIELD_PARSERS = {
    STRING: lambda text: F.nullif(text, F.lit("")),
    DOUBLE: to_number,
    LONG: lambda text: to_exact_long(to_number(text)),
    TIMESTAMP_NTZ: lambda text: to_wall_time(text, separators=" "),
}


def get_latest_files(
    files_df: DataFrame, keys: Sequence[str], *priority_order: Column
) -> DataFrame:
    """Return the latest file per key by modification time; `priority_order` takes precedence.

    Avoids shuffling the contents of discarded files. The selected paths are broadcast if small
    enough; otherwise each task emits only its own latest file per key.
    """
    order_by = [*priority_order, F.desc("modified_utc"), F.desc("path")]
    if "content" in files_df.columns:
        paths_df = materialize(
            first_per_key(files_df.drop("content"), keys, *order_by).select("path")
        )
        if is_broadcastable(paths_df):
            return repartition_if_needed(files_df).join(
                F.broadcast(paths_df), "path", "left_semi"
            )
    return first_per_key(files_df, keys, *order_by)


def bronze_files(files_df: DataFrame) -> DataFrame:
    """Return the fully written JSON files in an archive."""
    return files_df.filter(F.col("path").endswith(".json"))


def parse_arrays(files_df: DataFrame) -> DataFrame:
    """Replace `content` with its `elements` as JSON strings, or null if not a single JSON array.

    Each file is one batch, and its modification time becomes the batch's `run_utc`.
    """
    parsed_df = with_column_evaluated_once(
        files_df, "elements", documents.split_json_array("content")
    )
    return parsed_df.withColumn("run_utc", F.col("modified_utc")).drop("content")


def find_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that could not be parsed as a single JSON array."""
    return parsed_df.filter(F.col("elements").isNull()).drop("elements")


def explode_array_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one `envelope` row per element, with a zero-based `record_pos`."""
    elements = F.posexplode("elements").alias("record_pos", "envelope")
    return parsed_df.select("*", elements).drop("elements")


def with_batch_date(files_df: DataFrame) -> DataFrame:
    """Add `batch_date` from each silver file's partition path, or null if the path is invalid."""
    date_parts = (
        F.regexp_extract("path", SILVER_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    batch_date = F.concat_ws("-", *date_parts).try_cast("date")
    return files_df.withColumn("batch_date", F.when(F.year(batch_date) > 0, batch_date))


def silver_files(files_df: DataFrame) -> DataFrame:
    """Return the fully written CSV files in valid date partitions, with their `batch_date`."""
    return with_batch_date(files_df).filter(F.col("batch_date").isNotNull())


def find_unmatched_files(files_df: DataFrame) -> DataFrame:
    """Return the files excluded by `silver_files`, without their contents."""
    unmatched_df = with_batch_date(files_df).filter(F.col("batch_date").isNull())
    return unmatched_df.drop("batch_date", "content")


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse CSV files into typed rows with a zero-based `record_pos`, skipping each header.

    Fields are read by position as strings and then cast, so an invalid value affects only its field.
    """
    metadata_cols = [name for name in files_df.columns if name != "content"]
    records = F.regexp_extract_all("content", F.lit(CSV_RECORD_PATTERN), 0)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({CSV_FIELD_PATTERN})"), 1
    )
    typed_cols = (
        CSV_FIELD_PARSERS[data_type](F.get("fields", position)).alias(name)
        for position, (name, data_type) in enumerate(OBSERVATION_FIELDS.items())
    )
    return (
        files_df.select(*metadata_cols, F.posexplode(records).alias("line", "record"))
        .filter(F.col("line") > 0)
        .transform(with_column_evaluated_once, "fields", F.transform(fields, _unquote))
        .select(*metadata_cols, (F.col("line") - 1).alias("record_pos"), *typed_cols)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'^"({QUOTED_CONTENT_PATTERN})"?\z', "$1")
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
