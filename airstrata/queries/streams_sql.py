"""DuckDB reference SQL for each streaming query's output after all input is processed."""

from airstrata.queries.bronze_sql import REBUILT_SILVER
from airstrata.queries.gold_sql import ranking_with_means_sql, daily_snapshots_sql
from airstrata.queries.ingestion_sql import PAIR_COMPLETE_RESPONSES
from airstrata.queries.sql_parts import (
    HISTORY,
    SILVER,
    WEATHER_LABEL,
    air_label,
    finite_or_null,
)

STREAM_PAIR_RESPONSES = PAIR_COMPLETE_RESPONSES

STREAM_BRONZE_TO_SILVER = REBUILT_SILVER

STREAM_GOLD_REPORTS = ranking_with_means_sql(daily_snapshots_sql(SILVER))

STREAM_HISTORY_LOAD = f"""
SELECT * FROM {HISTORY}
UNION ALL SELECT * FROM {SILVER} ANTI JOIN weather_history USING (batch_id, record_id)"""

STREAM_SLIDING_COUNTRY_MEANS = f"""
SELECT country, period_start, period_start + INTERVAL 6 HOUR AS period_end, count(*) AS row_count,
    avg({finite_or_null("pm2_5_level")}) AS mean_pm2_5, max({finite_or_null("pm2_5_level")}) AS peak_pm2_5,
    avg({finite_or_null("temperature_c")}) AS mean_temperature_c
FROM (
    SELECT *, date_trunc('hour', processed_timestamp) - to_hours(unnest(range(6))) AS period_start
    FROM silver_observations WHERE country <> '')
GROUP BY 1, 2"""

STREAM_DANGER_ALERTS = """
WITH levels AS (
    SELECT city, batch_id, max(pm2_5_level) AS level
    FROM silver_observations WHERE isfinite(pm2_5_level) GROUP BY 1, 2),
states AS (
    SELECT *, lead(batch_id) OVER w AS next_batch_id,
        last_value(CASE WHEN level > 55 THEN true WHEN level <= 35 THEN false END IGNORE NULLS)
            OVER w AS is_raised,
        count(*) FILTER (level <= 35) OVER w AS clearings
    FROM levels WINDOW w AS (PARTITION BY city ORDER BY batch_id))
SELECT city, min(batch_id) AS raised_batch_id,
    last(next_batch_id ORDER BY batch_id) AS cleared_batch_id, count(*) AS batches,
    max(level) AS peak_pm2_5
FROM states WHERE is_raised GROUP BY city, clearings"""

STREAM_LATEST_CONDITIONS = f"""
SELECT *, {air_label("pm2_5_level")} AS pm25_label, {WEATHER_LABEL} AS weather_label FROM {SILVER}
QUALIFY row_number() OVER (PARTITION BY city ORDER BY batch_id DESC, record_id) = 1"""
