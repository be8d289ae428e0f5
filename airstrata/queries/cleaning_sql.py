"""DuckDB reference SQL for the cleaning queries on flattened observations."""

from airstrata.queries.sql_parts import (
    IS_VALID,
    NORMALIZED_TEXT_SELECT_LIST,
    parse_number,
    strip_whitespace,
    parse_local_timestamp,
    nan_to_null,
)

_TYPED = f"""(
SELECT * REPLACE ({NORMALIZED_TEXT_SELECT_LIST},
        {parse_number("temperature_c")} AS temperature_c,
        {parse_number("humidity_pct")} AS humidity_pct,
        {parse_number("wind_speed_ms")} AS wind_speed_ms,
        {parse_local_timestamp("processed_timestamp", " T")} AS processed_timestamp),
    temperature_c AS raw_temperature, processed_timestamp AS raw_time
FROM flat_observations)"""

_WITH_REJECT_REASON = f"""(
SELECT *, min(record_id) OVER (PARTITION BY batch_id, city, processed_timestamp) AS first_id, CASE
    WHEN bool_or(raw_time IS NOT NULL AND processed_timestamp IS NULL)
        OVER (PARTITION BY batch_id) THEN 'failed_batch'
    WHEN record_id > first_id THEN 'duplicate'
    WHEN city IS NULL THEN 'no_city'
    WHEN temperature_c IS NULL THEN 'no_temperature'
    WHEN NOT ({IS_VALID}) THEN 'out_of_range' END AS reason
FROM {nan_to_null(_TYPED)})"""

_SELECT_CHECKED_COLUMNS = f"SELECT record_id, batch_id, city, processed_timestamp, temperature_c FROM {_WITH_REJECT_REASON}"

CLEAN_OBSERVATIONS = f"""
SELECT * EXCLUDE (raw_temperature, raw_time, first_id, reason) FROM {_WITH_REJECT_REASON}
WHERE reason IS NULL"""

CLEANING_REJECTS = f"""
SELECT record_id, batch_id, reason, if(reason = 'duplicate', first_id, NULL) AS first_record_id,
    raw_temperature
FROM {_WITH_REJECT_REASON} WHERE reason IS NOT NULL"""

COERCE_NUMERIC = (
    f"SELECT record_id, temperature_c, humidity_pct, wind_speed_ms FROM {_TYPED}"
)

STRIP_TEXT = f"""
SELECT record_id, {strip_whitespace("city")} AS city, {strip_whitespace("country")} AS country,
    {strip_whitespace("weather_desc")} AS weather_desc
FROM flat_observations"""

DEFAULT_COUNTRY = (
    "SELECT record_id, coalesce(country, 'Unknown') AS country FROM flat_observations"
)

CAPITALIZE_TEXT = f"SELECT record_id, weather_desc FROM {_TYPED}"

PARSE_TIMESTAMP = f"SELECT record_id, processed_timestamp FROM {_TYPED}"

DEDUP_KEEP_FIRST = f"{_SELECT_CHECKED_COLUMNS} WHERE record_id = first_id"

REQUIRE_FIELDS = (
    f"{_SELECT_CHECKED_COLUMNS} WHERE city IS NOT NULL AND temperature_c IS NOT NULL"
)

TEMPERATURE_RANGE = (
    f"{_SELECT_CHECKED_COLUMNS} WHERE temperature_c > -90 AND temperature_c < 60"
)
