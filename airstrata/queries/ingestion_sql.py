"""DuckDB reference SQL for the queries on API responses."""

from airstrata.queries.places_sql import NEAREST_LOCATION
from airstrata.queries.sql_parts import document

_CLASSIFIED = f"""(
SELECT * EXCLUDE (doc), CASE
    WHEN status IS NULL THEN 'no_answer'
    WHEN status <> 200 THEN 'bad_status'
    WHEN doc IS NULL THEN 'invalid_body'
    WHEN json(doc)::VARCHAR IN ('null', 'false', '""', '[]', '{{}}')
        OR TRY_CAST(json(doc)::VARCHAR AS DOUBLE) = 0 THEN 'empty_body'
    ELSE 'accepted' END AS outcome
FROM (SELECT *, {document("body")} AS doc FROM api_responses))"""

RUNS = "(SELECT batch_id, min(run_utc) AS run_utc FROM api_responses GROUP BY ALL)"

_PAIRS = f"""(
WITH firsts AS (
    SELECT * FROM {_CLASSIFIED} WHERE outcome = 'accepted'
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, location_id, endpoint ORDER BY response_id) = 1)
SELECT batch_id, location_id, name, lat, lon,
    w.response_id AS weather_response_id, p.response_id AS pollution_response_id,
    greatest(w.received_at, p.received_at) AS completed_at,
    w.body AS weather_raw_data, p.body AS pollution_raw_data
FROM firsts w JOIN firsts p USING (batch_id, location_id) JOIN locations USING (location_id)
WHERE w.endpoint = 'weather' AND p.endpoint = 'air_pollution')"""

CLASSIFY_RESPONSES = f"""
SELECT DISTINCT response_id, batch_id, location_id, endpoint, status, outcome FROM {_CLASSIFIED}"""

SUCCESSFUL_RESPONSES = f"""
SELECT response_id, batch_id, location_id, endpoint, body FROM {_CLASSIFIED}
WHERE outcome = 'accepted'"""

PAIR_COMPLETE_RESPONSES = f"""
SELECT batch_id, location_id, name, weather_response_id, pollution_response_id, completed_at
FROM {_PAIRS}"""

INGEST_TO_BRONZE = f"""
SELECT batch_id, location_id, name, lat, lon,
    strftime(completed_at, '%Y-%m-%dT%H:%M:%S.%f') AS ingestion_timestamp,
    weather_raw_data, pollution_raw_data
FROM {_PAIRS}"""

BRONZE_ENVELOPE = f"""
SELECT location_id AS record_id, batch_id, run_utc, json_object(
    'city_metadata', json_object('name', name, 'lat', lat, 'lon', lon),
    'ingestion_timestamp', ingestion_timestamp,
    'weather_raw_data', weather_raw_data::JSON,
    'pollution_raw_data', pollution_raw_data::JSON)::VARCHAR AS envelope
FROM ({INGEST_TO_BRONZE}) JOIN {RUNS} USING (batch_id)"""

SKIPPED_LOCATIONS = f"""
WITH ended AS (
    SELECT batch_id, location_id, endpoint,
        if(bool_or(outcome = 'accepted'), 'accepted', arg_max(outcome, response_id)) AS outcome
    FROM {_CLASSIFIED} GROUP BY 1, 2, 3)
SELECT batch_id, location_id, name,
    coalesce(w.outcome, 'no_call') AS weather_outcome,
    coalesce(p.outcome, 'no_call') AS pollution_outcome
FROM (SELECT * FROM {RUNS}, locations)
LEFT JOIN (FROM ended WHERE endpoint = 'weather') w USING (batch_id, location_id)
LEFT JOIN (FROM ended WHERE endpoint = 'air_pollution') p USING (batch_id, location_id)
WHERE weather_outcome <> 'accepted' OR pollution_outcome <> 'accepted'"""

ENDPOINT_HEALTH = f"""
SELECT batch_id, endpoint, count(*) AS calls, count(DISTINCT location_id) AS locations_called,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS unanswered,
    accepted / calls AS success_rate,
    list_sort(list(elapsed_ms))[(calls * 50 + 99) // 100] AS p50_ms,
    list_sort(list(elapsed_ms))[(calls * 95 + 99) // 100] AS p95_ms
FROM (SELECT DISTINCT * FROM {_CLASSIFIED}) GROUP BY 1, 2"""

LAST_GOOD_WEATHER = f"""
WITH usable AS (
    SELECT batch_id, location_id, min(response_id) AS response_id FROM {_CLASSIFIED}
    WHERE endpoint = 'weather' AND outcome = 'accepted' GROUP BY 1, 2)
SELECT asked.batch_id, asked.location_id, found.batch_id AS source_batch_id, response_id,
    floor((epoch_us(asked.run_utc) - epoch_us(found.run_utc)) / 1e6)::BIGINT AS age_seconds
FROM (SELECT * FROM {RUNS}, locations) asked
ASOF LEFT JOIN (SELECT * FROM usable JOIN {RUNS} USING (batch_id)) found
    ON asked.location_id = found.location_id AND asked.batch_id >= found.batch_id"""

NEIGHBOUR_STAND_INS = f"""
SELECT s.batch_id, s.location_id, nearest_id, distance_km, weather_response_id,
    pollution_response_id
FROM ({SKIPPED_LOCATIONS}) s LEFT JOIN ({NEAREST_LOCATION}) USING (location_id)
LEFT JOIN {_PAIRS} p ON p.batch_id = s.batch_id AND p.location_id = nearest_id"""
