"""DuckDB reference SQL for the queries on raw bronze envelopes."""

from airstrata.queries.sql_parts import (
    IS_VALID,
    OBSERVATION_SELECT_LIST,
    POLLUTANTS,
    SILVER,
    NORMALIZED_TEXT_SELECT_LIST,
    WEATHER_MEASURES,
    air_label,
    document,
    json_kind,
    to_local_time,
    parse_number,
    strip_whitespace,
    to_exact_int,
)


def _json_text(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _json_number(path: str, json_column: str = "doc") -> str:
    return parse_number(f"json_extract({json_column}, '$.{path}')::VARCHAR")


def _malformed_when_clause(path: str, element: str = "") -> str:
    return f"""WHEN json_type(doc, '$.{path}') IS NOT NULL
        AND json_type(doc, '$.{path}{element}') IS DISTINCT FROM 'OBJECT' THEN '{path}'"""


def parsed_envelopes_sql(relation: str) -> str:
    """Build SQL that flattens envelopes and adds a rejection reason to malformed records."""
    return f"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_json' WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        {_malformed_when_clause("city_metadata")} {_malformed_when_clause("weather_raw_data")} {_malformed_when_clause("pollution_raw_data")}
        {_malformed_when_clause("weather_raw_data.sys")} {_malformed_when_clause("weather_raw_data.main")}
        {_malformed_when_clause("weather_raw_data.wind")} {_malformed_when_clause("weather_raw_data.weather", "[0]")}
        {_malformed_when_clause("pollution_raw_data.list", "[0]")} {_malformed_when_clause("pollution_raw_data.list[0].main")}
        {_malformed_when_clause("pollution_raw_data.list[0].components")} END AS reason,
        {parse_number(_json_text("city_metadata.lat"))} AS lat,
        {parse_number(_json_text("city_metadata.lon"))} AS lon,
        {_json_text("city_metadata.name")} AS city,
        {_json_text("weather_raw_data.sys.country")} AS country,
        {parse_number(_json_text("weather_raw_data.main.temp"))} AS temperature_c,
        {parse_number(_json_text("weather_raw_data.main.feels_like"))} AS feels_like_c,
        {parse_number(_json_text("weather_raw_data.main.humidity"))} AS humidity_pct,
        {parse_number(_json_text("weather_raw_data.main.pressure"))} AS pressure_hpa,
        {parse_number(_json_text("weather_raw_data.wind.speed"))} AS wind_speed_ms,
        {_json_text("weather_raw_data.weather[0].description")} AS weather_desc,
        {to_exact_int(parse_number(_json_text("pollution_raw_data.list[0].main.aqi")))} AS aqi,
        {parse_number(_json_text("pollution_raw_data.list[0].components.co"))} AS co_level,
        {parse_number(_json_text("pollution_raw_data.list[0].components.no2"))} AS no2_level,
        {parse_number(_json_text("pollution_raw_data.list[0].components.o3"))} AS o3_level,
        {parse_number(_json_text("pollution_raw_data.list[0].components.pm2_5"))} AS pm2_5_level,
        {parse_number(_json_text("pollution_raw_data.list[0].components.pm10"))} AS pm10_level
    FROM (SELECT *, {document("envelope")} AS doc FROM {relation}))"""


def silver_rows_sql(relation: str) -> str:
    """Build SQL that transforms bronze records into silver rows."""
    return f"""
    SELECT record_id, batch_id, processed_timestamp::DATE AS batch_date, {OBSERVATION_SELECT_LIST} FROM (
        SELECT *, {to_local_time("run_utc")} AS processed_timestamp
        FROM (SELECT * REPLACE ({NORMALIZED_TEXT_SELECT_LIST}) FROM {parsed_envelopes_sql(relation)} WHERE reason IS NULL)
        QUALIFY row_number() OVER (PARTITION BY batch_id, city, lat, lon ORDER BY record_id) = 1)
    WHERE {IS_VALID}"""


_VALIDATED = parsed_envelopes_sql("bronze_records")
_FLAT = f"(FROM {_VALIDATED} WHERE reason IS NULL)"
_PARSED = f"(SELECT *, {document('envelope')} AS doc FROM bronze_records)"
_WEATHER_COLUMNS = f"city, country, {', '.join(WEATHER_MEASURES)}, weather_desc"
_POLLUTION_COLUMNS = f"aqi, {', '.join(POLLUTANTS)}"

FLATTEN_BRONZE = f"""
SELECT record_id, batch_id, lat, lon, {_WEATHER_COLUMNS}, {_POLLUTION_COLUMNS} FROM {_FLAT}"""

FLATTEN_WEATHER = f"SELECT record_id, batch_id, {_WEATHER_COLUMNS} FROM {_FLAT}"

FLATTEN_POLLUTION = f"SELECT record_id, batch_id, {_POLLUTION_COLUMNS} FROM {_FLAT}"

NESTED_LOOKUP = f"""
SELECT record_id, {parse_number(_json_text("weather_raw_data.main.dew_point"))} AS dew_point_c,
    {parse_number(_json_text("weather_raw_data.wind.gust"))} AS wind_gust_ms,
    {parse_number(_json_text("weather_raw_data.rain.1h"))} AS rain_mm
FROM {_PARSED} WHERE doc IS NOT NULL"""

FIRST_ELEMENT = f"""
SELECT record_id, TRY_CAST({_json_text("weather_raw_data.weather[0].id")} AS BIGINT) AS condition_id,
    {_json_text("weather_raw_data.weather[0].description")} AS description
FROM {_PARSED} WHERE doc IS NOT NULL"""

STAMP_TIME = f"""
SELECT record_id, processed::DATE AS batch_date, processed AS processed_timestamp,
    strftime(processed, '%Y-%m-%dT%H:%M:%S.%f') AS processed_text
FROM (SELECT record_id, {to_local_time("run_utc")} AS processed FROM bronze_records)"""

BRONZE_REJECTS = f"""
SELECT record_id, batch_id, reason, envelope FROM {_VALIDATED} WHERE reason IS NOT NULL"""

BATCH_OUTCOME_COUNTS = f"""
SELECT batch_id, count(*) AS records,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'incomplete') AS incomplete,
    count(*) FILTER (outcome = 'out_of_range') AS out_of_range,
    count(*) FILTER (outcome = 'kept') AS kept, kept = 0 AS fully_filtered
FROM (
    SELECT batch_id, CASE
        WHEN reason IS NOT NULL THEN 'malformed'
        WHEN row_number() OVER (
            PARTITION BY batch_id, reason, {strip_whitespace("city")}, lat, lon ORDER BY record_id) > 1
            THEN 'duplicate'
        WHEN city IS NULL OR temperature_c IS NULL THEN 'incomplete'
        WHEN {IS_VALID} THEN 'kept' ELSE 'out_of_range' END AS outcome
    FROM {_VALIDATED})
GROUP BY 1"""

REBUILT_SILVER = silver_rows_sql("bronze_records")

TRANSFORM_LATEST_BATCH = silver_rows_sql(
    "(FROM bronze_records WHERE batch_id = (SELECT max(batch_id) FROM bronze_records))"
)

BACKFILL_SILVER = f"""
WITH fresh AS ({REBUILT_SILVER})
SELECT *, true AS rebuilt FROM fresh
UNION ALL SELECT *, false FROM {SILVER} WHERE batch_id NOT IN (SELECT batch_id FROM fresh)"""

OBSERVATION_AGE = f"""
SELECT batch_id, count(*) AS records, count(age) AS dated, count(*) FILTER (age > 3600) AS stale,
    median(age::DOUBLE) AS median_age_seconds, max(age) AS max_age_seconds
FROM (
    SELECT batch_id,
        floor(epoch(run_utc))::BIGINT - {to_exact_int(_json_number("weather_raw_data.dt"))} AS age
    FROM {_PARSED})
GROUP BY 1"""

ALL_POLLUTION_READINGS = f"""
WITH lists AS (
    SELECT record_id, batch_id, json_extract(doc, '$.pollution_raw_data.list[*]') AS items
    FROM {_PARSED} WHERE json_type(doc, '$.pollution_raw_data.list') = 'ARRAY'),
readings AS (
    SELECT record_id, batch_id, unnest(items) AS reading, generate_subscripts(items, 1) AS place
    FROM lists),
components AS (
    SELECT *, unnest(json_keys(reading, '$.components')) AS component,
        unnest(json_extract_string(reading, '$.components.*')) AS level
    FROM readings WHERE json_type(reading, '$.components') = 'OBJECT')
SELECT record_id, batch_id, (place - 1)::INT AS reading_pos, component,
    {parse_number("level")} AS concentration,
    make_timestamp({to_exact_int(_json_number("dt", "reading"))} * 1000000) AS measured_utc
FROM components"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE nodes AS (
    SELECT record_id, batch_id, '$' AS json_path, doc AS node, 'OBJECT' AS node_type
    FROM {_PARSED} WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT record_id, batch_id, json_path || if(node_type = 'ARRAY', '[]', '.' || child.key),
        child.value, child.type
    FROM (FROM nodes WHERE node_type IN ('OBJECT', 'ARRAY')), json_each(node) child)
SELECT json_path, {json_kind("node_type")} AS json_kind, count(DISTINCT record_id) AS records,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM nodes WHERE json_path <> '$' GROUP BY 1, 2"""

POLLUTION_BY_WIND_DIRECTION = f"""
SELECT {strip_whitespace("city")} AS city,
    ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][floor(bearing / 45 + 1.5)::INT] AS sector,
    count(*) AS readings, avg(pm2_5_level) AS mean_pm2_5,
    avg((pm2_5_level > 55)::INT) AS danger_share
FROM (SELECT *, {_json_number("weather_raw_data.wind.deg")} AS bearing FROM {_FLAT})
WHERE city IS NOT NULL AND pm2_5_level IS NOT NULL AND bearing BETWEEN 0 AND 360
GROUP BY 1, 2"""

POLLUTION_GRID = f"""
SELECT {to_local_time("run_utc")}::DATE AS report_date, floor(lat * 2)::INT AS cell_y,
    floor(if(lon = 180, -180, lon) * 2)::INT AS cell_x, count(*) AS readings,
    avg(pm2_5_level) AS mean_pm2_5, max(pm2_5_level) AS peak_pm2_5,
    {air_label("mean_pm2_5")} AS pm25_label
FROM {_FLAT}
WHERE pm2_5_level IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY 1, 2, 3"""

POLLUTION_HOTSPOT_REGIONS = f"""
WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY report_date, cell_y, cell_x) AS id
    FROM ({POLLUTION_GRID}) WHERE mean_pm2_5 > 35),
touching AS (
    SELECT a.id, b.id AS other FROM hot a JOIN hot b USING (report_date)
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 719)),
reached AS (
    SELECT id, id AS other FROM hot
    UNION SELECT r.id, t.other FROM reached r JOIN touching t ON r.other = t.id)
SELECT report_date, arg_min(cell_y, id) AS anchor_y, arg_min(cell_x, id) AS anchor_x,
    count(*) AS cells, sum(readings)::BIGINT AS readings,
    sum(mean_pm2_5 * readings) / sum(readings) AS mean_pm2_5, max(peak_pm2_5) AS peak_pm2_5
FROM hot JOIN (SELECT id, min(other) AS region FROM reached GROUP BY 1) USING (id)
GROUP BY report_date, region"""
