"""DuckDB SQL that defines the expected results of the history table queries."""

from airstrata.queries.sql_parts import (
    CONTENT_COLUMNS,
    HISTORY,
    SILVER,
    format_each,
    finite_or_null,
)

JDBC_APPEND_SINK = f"""
SELECT * FROM {SILVER} QUALIFY rank() OVER (ORDER BY batch_date DESC, batch_id DESC) = 1"""

LOAD_LATEST_BATCH = f"SELECT * FROM {HISTORY} UNION ALL ({JDBC_APPEND_SINK})"

LOAD_MISSING_BATCHES = f"""
SELECT batch_id,
    CASE WHEN sum(was_there) = 0 THEN 'loaded'
        WHEN batch_id IN (SELECT batch_id FROM silver_observations) THEN 'skipped'
        ELSE 'history_only' END AS outcome,
    sum(was_there)::BIGINT AS rows_before, count(*) AS rows_after,
    avg({finite_or_null("pm2_5_level")}) AS mean_pm2_5
FROM (
    SELECT *, 1 AS was_there FROM weather_history
    UNION ALL SELECT *, 0 FROM silver_observations ANTI JOIN weather_history USING (batch_id))
GROUP BY 1"""

UPSERT_HISTORY = f"""
SELECT *, if(EXISTS (
        FROM weather_history h
        WHERE h.city = s.city AND h.processed_timestamp = s.processed_timestamp),
    'replaced', 'inserted') AS outcome
FROM (
    SELECT * FROM {SILVER}
    QUALIFY row_number() OVER (PARTITION BY city, processed_timestamp ORDER BY record_id) = 1) s
UNION ALL
SELECT *, 'kept' FROM {HISTORY} ANTI JOIN silver_observations USING (city, processed_timestamp)"""

DEDUPLICATE_HISTORY = f"SELECT *, count(*) AS copies FROM {HISTORY} GROUP BY ALL"

_CONTENT_DIFFERS = format_each(
    "s.{0} IS DISTINCT FROM h.{0}", (*CONTENT_COLUMNS, "processed_timestamp"), " OR "
)

RECONCILE_HISTORY = f"""
SELECT batch_id, count(DISTINCT s.record_id) AS silver_rows, count(h.record_id) AS history_rows,
    count(*) FILTER (h.record_id IS NULL) AS missing,
    count(*) FILTER (s.record_id IS NULL) AS unmatched,
    history_rows - count(DISTINCT h.record_id) AS surplus,
    count(DISTINCT s.record_id) FILTER (h.record_id IS NOT NULL AND ({_CONTENT_DIFFERS})) AS changed,
    missing + unmatched + surplus + changed = 0 AS in_sync
FROM {SILVER} s FULL JOIN {HISTORY} h USING (batch_id, record_id)
GROUP BY 1"""
