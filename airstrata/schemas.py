"""Explicit schemas for all tables. The library never uses schema inference.

Timestamps are timezone-naive: columns ending in `_utc` hold UTC and all others hold local time.
A batch is the output of one run, and a higher `batch_id` means a more recent run.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


OBSERVATION_FIELDS = {
    "city": STRING,
    "country": STRING,
    "temperature_c": DOUBLE,
    "feels_like_c": DOUBLE,
    "humidity_pct": DOUBLE,
    "pressure_hpa": DOUBLE,
    "wind_speed_ms": DOUBLE,
    "weather_desc": STRING,
    "aqi": LONG,
    "co_level": DOUBLE,
    "no2_level": DOUBLE,
    "o3_level": DOUBLE,
    "pm2_5_level": DOUBLE,
    "pm10_level": DOUBLE,
    "processed_timestamp": TIMESTAMP_NTZ,
}
POLLUTANTS = ("co_level", "no2_level", "o3_level", "pm2_5_level", "pm10_level")

RUNS_SCHEMA = schema(
    batch_id=LONG, run_utc=TIMESTAMP_NTZ, run_kind=STRING, ended_utc=TIMESTAMP_NTZ
)
LOCATIONS_SCHEMA = schema(location_id=LONG, name=STRING, lat=DOUBLE, lon=DOUBLE)
LOCATION_CONFIGS_SCHEMA = schema(site=STRING, content=STRING)
RESPONSES_SCHEMA = schema(
    response_id=LONG,
    batch_id=LONG,
    run_utc=TIMESTAMP_NTZ,
    location_id=LONG,
    endpoint=STRING,
    received_at=TIMESTAMP_NTZ,
    elapsed_ms=INT,
    status=INT,
    body=STRING,
    error=STRING,
)
BRONZE_SCHEMA = schema(
    record_id=LONG, batch_id=LONG, run_utc=TIMESTAMP_NTZ, envelope=STRING
)
SITE_FILES_SCHEMA = schema(
    path=STRING, site=STRING, modified_utc=TIMESTAMP_NTZ, content=STRING
)

# In flattened rows, these four columns remain strings until the cleaning step.
UNTYPED_COLUMNS = (
    "temperature_c",
    "humidity_pct",
    "wind_speed_ms",
    "processed_timestamp",
)
FLATTENED_SCHEMA = schema(
    record_id=LONG,
    batch_id=LONG,
    **OBSERVATION_FIELDS | dict.fromkeys(UNTYPED_COLUMNS, STRING)
)

SILVER_SCHEMA = schema(
    record_id=LONG, batch_id=LONG, batch_date=DATE, **OBSERVATION_FIELDS
)
SITE_SILVER_SCHEMA = schema(
    site=STRING, path=STRING, record_pos=INT, batch_date=DATE, **OBSERVATION_FIELDS
)

RUN_COUNT_COLUMNS = ("listed", "skipped", "malformed", "filtered", "kept", "loaded")
RUN_LOG_SCHEMA = schema(
    batch_id=LONG, **dict.fromkeys(RUN_COUNT_COLUMNS, LONG), warning=STRING
)

TABLE_SCHEMAS = {
    "ingest_runs": RUNS_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "location_configs": LOCATION_CONFIGS_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "bronze_records": BRONZE_SCHEMA,
    "bronze_files": SITE_FILES_SCHEMA,
    "flat_observations": FLATTENED_SCHEMA,
    "silver_files": SITE_FILES_SCHEMA,
    "silver_observations": SILVER_SCHEMA,
    "weather_history": SILVER_SCHEMA,
}
