"""Cast, normalise, deduplicate and range-check flattened observations.

Deduplication runs before the quality checks, so if the first row for a key is invalid, its
duplicates are dropped too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import DEFAULT_ZONE, to_local_time, to_wall_time
from airstrata.functions.numbers import to_number
from airstrata.functions.text import capitalize, country_or_unknown, strip
from airstrata.operators.joins import exclude_by_ids, lookup_join
from airstrata.operators.rows import first_per_key, without_nan

TEXT_MEASURES = ("temperature_c", "humidity_pct", "wind_speed_ms")
REQUIRED_COLUMNS = ("city", "temperature_c")
DEDUP_KEY = ("batch_id", "city", "processed_timestamp")

# Exclusive bounds for a plausible temperature, in degrees Celsius.
TEMPERATURE_RANGE = (-90, 60)


def coerce_measures(df: DataFrame, columns: Sequence[str] = TEXT_MEASURES) -> DataFrame:
    """Cast string columns to numbers, replacing invalid values with null."""
    return df.withColumns({name: to_number(name) for name in columns})


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim the text columns, fill in a default for missing countries and capitalise descriptions."""
    return df.withColumns(
        {
            "city": strip("city"),
            "country": strip(country_or_unknown("country")),
            "weather_desc": capitalize(strip("weather_desc")),
        }
    )


def normalize(flat_df: DataFrame) -> DataFrame:
    """Cast values and normalise text without dropping any rows."""
    typed_df = normalize_text(coerce_measures(without_nan(flat_df)))
    return typed_df.withColumn(
        "processed_timestamp", to_wall_time("processed_timestamp")
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str] = DEDUP_KEY, order_by: str = "record_id"
) -> DataFrame:
    """Keep the first row per key according to `order_by`, treating null keys as equal."""
    return first_per_key(df, keys, order_by)


def drop_missing_required(
    df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a missing value in any required column."""
    return df.dropna(subset=list(required_cols))


def filter_temperature_range(
    df: DataFrame, bounds: tuple[float, float] = TEMPERATURE_RANGE
) -> DataFrame:
    """Drop rows whose temperature is not strictly between the bounds."""
    return df.filter(_is_temperature_in_range(bounds))


def failed_batches(flat_df: DataFrame) -> DataFrame:
    """Return batches with unparseable timestamps, with the count and first affected record id."""
    raw_timestamp = F.col("processed_timestamp")
    return (
        flat_df.filter(raw_timestamp.isNotNull() & to_wall_time(raw_timestamp).isNull())
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("unreadable"),
            F.min("record_id").alias("first_record_id"),
        )
    )


def clean(flat_df: DataFrame, failed_df: DataFrame | None = None) -> DataFrame:
    """Clean flattened rows, dropping any batch that contains an unparseable timestamp.

    Pass a precomputed `failed_batches(flat_df)` as `failed_df` to avoid an extra scan.
    """
    failed_df = failed_batches(flat_df) if failed_df is None else failed_df
    parseable_df = exclude_by_ids(flat_df, failed_df.select("batch_id"))
    return filter_temperature_range(
        drop_missing_required(deduplicate(normalize(parseable_df)))
    )


def get_rejected_rows(flat_df: DataFrame) -> DataFrame:
    """Return every row that `clean` drops, with the first matching rejection reason."""
    failed_df = failed_batches(flat_df).select("batch_id", F.lit(True).alias("failed"))
    normalized_df = normalize(
        flat_df.withColumn("raw_temperature", F.col("temperature_c"))
    )
    duplicate_keys_df = (
        normalized_df.groupBy(*DEDUP_KEY)
        .agg(F.min("record_id").alias("first_record_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    reason = (
        F.when(F.col("failed"), "failed_batch")
        .when(F.col("record_id") > F.col("first_record_id"), "duplicate")
        .otherwise(_quality_reject_reason())
    )
    is_duplicate = F.col("reason") == "duplicate"
    return (
        lookup_join(normalized_df, duplicate_keys_df, DEDUP_KEY, "left")
        .transform(lookup_join, failed_df, ["batch_id"], "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .withColumn("first_record_id", F.when(is_duplicate, F.col("first_record_id")))
        .select("record_id", "batch_id", "reason", "first_record_id", "raw_temperature")
    )


def add_processing_time(df: DataFrame, timezone: str = DEFAULT_ZONE) -> DataFrame:
    """Derive the timestamp and batch date from the run's local start time, so reruns match."""
    processed_at = to_local_time("run_utc", timezone)
    return df.withColumns(
        {"processed_timestamp": processed_at, "batch_date": processed_at.cast("date")}
    )


def to_silver(
    flat_df: DataFrame,
    timezone: str = DEFAULT_ZONE,
    batch_col: str = "batch_id",
    order_by: str = "record_id",
) -> DataFrame:
    """Clean flattened envelopes into silver rows, processing each batch independently.

    All rows in a run share one timestamp, so coordinates distinguish cities with the same name.
    """
    deduped_df = deduplicate(
        normalize_text(flat_df), [batch_col, "city", "lat", "lon"], order_by
    )
    return add_processing_time(
        filter_temperature_range(drop_missing_required(deduped_df)), timezone
    )


def count_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Count the parsed records that reach silver and those rejected by each rule, per batch."""
    malformed_flag = F.col("reason").isNotNull().alias("is_malformed")
    city = strip("city").alias("city")
    locations_df = parsed_df.groupBy(
        "batch_id", malformed_flag, city, "lat", "lon"
    ).agg(
        F.count("*").alias("copies"),
        F.min_by("temperature_c", "record_id").alias("temperature_c"),
    )
    reject_reason = F.col("fault")
    row_count = F.col("copies")
    is_malformed = F.col("is_malformed")
    return (
        locations_df.withColumn(
            "fault",
            F.when(is_malformed, "malformed").otherwise(_quality_reject_reason()),
        )
        .groupBy("batch_id")
        .agg(
            F.sum(row_count).alias("records"),
            F.sum(F.when(is_malformed, row_count).otherwise(0)).alias("malformed"),
            F.sum(F.when(is_malformed, 0).otherwise(row_count - 1)).alias("duplicates"),
            F.count_if(reject_reason.isin("no_city", "no_temperature")).alias(
                "incomplete"
            ),
            F.count_if(reject_reason == "out_of_range").alias("out_of_range"),
            F.count_if(reject_reason.isNull()).alias("kept"),
        )
        .withColumn("fully_filtered", F.col("kept") == 0)
    )


def _is_temperature_in_range(bounds: tuple[float, float] = TEMPERATURE_RANGE) -> Column:
    temperature = F.col("temperature_c")
    return (temperature > bounds[0]) & (temperature < bounds[1])


def _quality_reject_reason() -> Column:
    return (
        F.when(F.col("city").isNull(), "no_city")
        .when(F.col("temperature_c").isNull(), "no_temperature")
        .when(~_is_temperature_in_range(), "out_of_range")
    )
