"""DuckDB reference SQL for the data quality queries."""

from airstrata.queries.sql_parts import (
    CONTENT_COLUMNS,
    POLLUTANTS,
    SILVER,
    WEATHER_MEASURES,
    format_each,
    finite_or_null,
    to_local_time,
)

RUN_AUDIT = f"""
SELECT batch_id, run_local, strftime(run_local, 'year=%Y/month=%m/day=%d') AS partition_path,
    strftime(run_local, '%Y_%m_%d_%H%M%S') AS bronze_stamp,
    strftime(run_local, '%H_%M_%S') AS silver_stamp,
    strftime(run_local, '%Y_%m_%d') AS report_stamp, ended_utc IS NOT NULL AS finished,
    (SELECT count(*) FROM bronze_records WHERE batch_id = run.batch_id) AS bronze_rows,
    (SELECT count(*) FROM silver_observations WHERE batch_id = run.batch_id) AS silver_rows,
    (SELECT count(*) FROM weather_history WHERE batch_id = run.batch_id) AS history_rows
FROM (SELECT *, {to_local_time("run_utc")} AS run_local FROM ingest_runs) run"""

COVERAGE_GAPS = """
WITH runs AS (
    SELECT batch_id FROM ingest_runs
    WHERE batch_id <= (SELECT max(batch_id) FROM silver_observations)),
seen AS (SELECT DISTINCT city, batch_id, 1 AS present FROM silver_observations),
attendance AS (
    SELECT *, count(present) OVER (PARTITION BY city ORDER BY batch_id) AS times_seen
    FROM (SELECT * FROM (SELECT DISTINCT city FROM seen), runs)
    LEFT JOIN seen USING (city, batch_id))
SELECT city, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
    count(*) AS runs_missed, max(batch_id) = (SELECT max(batch_id) FROM runs) AS still_open
FROM attendance WHERE present IS NULL AND times_seen > 0 GROUP BY city, times_seen"""

REPLAYED_BATCHES = f"""
WITH batches AS (
    SELECT batch_id, lag(batch_id) OVER w AS previous_batch_id, count(*) AS row_count,
        lag(count(*)) OVER w AS previous_count
    FROM silver_observations GROUP BY 1 WINDOW w AS (ORDER BY batch_id)),
shared AS (
    SELECT batch_id, {", ".join(CONTENT_COLUMNS)} FROM {SILVER}
    INTERSECT ALL
    SELECT b.batch_id, {", ".join(CONTENT_COLUMNS)}
    FROM {SILVER} s JOIN batches b ON s.batch_id = b.previous_batch_id)
SELECT batch_id, previous_batch_id, row_count, count(shared.batch_id) AS shared_rows,
    (shared_rows = row_count AND shared_rows = previous_count) IS TRUE AS is_replay
FROM batches LEFT JOIN shared USING (batch_id)
GROUP BY batch_id, previous_batch_id, row_count, previous_count"""

STUCK_READINGS = """
SELECT min(record_id) AS first_record_id, city, temperature_c, humidity_pct, pm2_5_level,
    min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    count(DISTINCT hour_start)::INT AS hours, count(*) AS row_count
FROM (
    SELECT *, date_trunc('hour', processed_timestamp) AS hour_start,
        hour_start - to_hours(dense_rank() OVER (
            PARTITION BY city, temperature_c, humidity_pct, pm2_5_level
            ORDER BY hour_start)) AS stretch
    FROM silver_observations
    WHERE isfinite(temperature_c) AND isfinite(humidity_pct) AND isfinite(pm2_5_level))
GROUP BY city, temperature_c, humidity_pct, pm2_5_level, stretch HAVING hours >= 4"""

_NUMERIC_COLUMNS = (*WEATHER_MEASURES, "aqi", *POLLUTANTS)

SILVER_QUALITY_PROFILE = f"""
SELECT batch_date, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
    count(*) FILTER (NOT isfinite(v)) AS non_finite_count,
    count(*) FILTER ({finite_or_null("v")} < 0) AS negative_count,
    count(DISTINCT {finite_or_null("v")}) AS distinct_count,
    min({finite_or_null("v")}) AS min_value, max({finite_or_null("v")}) AS max_value
FROM (
    SELECT batch_date, unnest([{format_each("'{0}'", _NUMERIC_COLUMNS)}]) AS column_name,
        unnest([{format_each("{0}::DOUBLE", _NUMERIC_COLUMNS)}]) AS v
    FROM silver_observations)
GROUP BY 1, 2"""
