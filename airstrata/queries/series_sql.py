"""DuckDB reference SQL for the hourly time series queries."""

from airstrata.queries.sql_parts import air_label

_HOURLY_CTE = """hourly AS (
    SELECT city, date_trunc('hour', processed_timestamp) AS hour_start, avg(pm2_5_level) AS level
    FROM silver_observations WHERE isfinite(pm2_5_level) GROUP BY 1, 2)"""
_CITY_HOUR_WINDOW = "PARTITION BY city ORDER BY hour_start"

ROLLING_PM25_24H = f"""
WITH {_HOURLY_CTE}
SELECT city, hour_start, level AS hourly_pm2_5, (count(*) OVER w)::INT AS hours_present,
    avg(level) OVER w AS mean_24h
FROM hourly WINDOW w AS ({_CITY_HOUR_WINDOW} RANGE INTERVAL 23 HOUR PRECEDING)"""

OZONE_8H_DAILY_MAX = f"""
WITH hourly AS (
    SELECT city, date_trunc('hour', processed_timestamp) AS hour_start, avg(o3_level) AS level
    FROM silver_observations WHERE isfinite(o3_level) AND o3_level >= 0 GROUP BY 1, 2),
clock AS (
    SELECT city, unnest(generate_series(
        min(hour_start), max(hour_start) + INTERVAL 7 HOUR, INTERVAL 1 HOUR)) AS hour_start
    FROM hourly GROUP BY city),
periods AS (
    SELECT city, hour_start, count(level) OVER w AS hours, avg(level) OVER w AS mean
    FROM clock LEFT JOIN hourly USING (city, hour_start)
    WINDOW w AS ({_CITY_HOUR_WINDOW} ROWS 7 PRECEDING))
SELECT city, hour_start::DATE AS report_date, count(*)::INT AS valid_periods,
    max(mean) AS max_8h_o3, {air_label("max_8h_o3", "o3_level")} AS o3_label
FROM periods WHERE hours >= 6 GROUP BY 1, 2"""

POLLUTION_EPISODES = f"""
WITH {_HOURLY_CTE}
SELECT city, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*)::INT AS hours,
    max(level) AS peak_pm2_5, avg(level) AS mean_pm2_5
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER ({_CITY_HOUR_WINDOW})) AS episode
    FROM hourly WHERE level > 55)
GROUP BY city, episode"""

PM25_LABEL_PERIODS = f"""
WITH {_HOURLY_CTE}, changes AS (
    SELECT *, lag(pm25_label) OVER ({_CITY_HOUR_WINDOW}) AS previous_label,
        row_number() OVER ({_CITY_HOUR_WINDOW} DESC) AS hours_left
    FROM (SELECT *, {air_label("level")} AS pm25_label FROM hourly)
    QUALIFY pm25_label IS DISTINCT FROM previous_label)
SELECT city, hour_start AS valid_from, lead(hour_start) OVER w AS valid_to, pm25_label,
    previous_label, (hours_left - lead(hours_left, 1, 0) OVER w)::INT AS hours_observed
FROM changes WINDOW w AS ({_CITY_HOUR_WINDOW})"""

HOURLY_GAP_FILL = f"""
WITH {_HOURLY_CTE}, clock AS (
    SELECT city,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly GROUP BY city),
framed AS (
    SELECT c.*, a.level AS earlier, b.level AS later,
        date_diff('hour', a.hour_start, c.hour_start) AS step,
        date_diff('hour', a.hour_start, b.hour_start) AS span
    FROM clock c
    ASOF JOIN hourly a ON c.city = a.city AND c.hour_start >= a.hour_start
    ASOF JOIN hourly b ON c.city = b.city AND c.hour_start <= b.hour_start)
SELECT city, hour_start,
    CASE WHEN span = 0 THEN earlier
        WHEN span <= 7 THEN earlier + (later - earlier) * step / span END AS pm2_5_level,
    CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 THEN 'interpolated'
        ELSE 'missing' END AS origin
FROM framed"""


def _daily_mean_cte(measure: str, condition: str = "true") -> str:
    return f"""daily AS (
    SELECT city, hour_start::DATE AS report_date, avg(level) AS mean FROM (
        SELECT city, date_trunc('hour', processed_timestamp) AS hour_start, avg({measure}) AS level
        FROM silver_observations WHERE isfinite({measure}) AND {condition} GROUP BY 1, 2)
    GROUP BY 1, 2 HAVING count(*) >= 18)"""


PM25_LIMIT_EXCEEDANCES = f"""
WITH RECURSIVE {_daily_mean_cte("pm2_5_level", "pm2_5_level >= 0")}, streaks AS (
    SELECT city, report_date, 1::BIGINT AS days FROM daily WHERE mean > 35
    UNION ALL
    SELECT d.city, d.report_date, days + 1 FROM streaks s JOIN daily d
        ON d.city = s.city AND d.report_date = s.report_date + 1 AND mean > 35)
SELECT city, count(*) AS valid_days, count(*) FILTER (mean > 35) AS days_over_limit,
    (SELECT coalesce(max(days), 0) FROM streaks WHERE city = daily.city) AS longest_streak,
    max(mean) AS highest_daily_pm2_5
FROM daily GROUP BY city"""

CITY_DEGREE_DAYS = f"""
WITH {_daily_mean_cte("temperature_c")}
SELECT city, report_date, mean AS mean_temperature_c, greatest(18 - mean, 0) AS heating_degrees,
    greatest(mean - 18, 0) AS cooling_degrees, sum(heating_degrees) OVER w AS heating_so_far,
    sum(cooling_degrees) OVER w AS cooling_so_far
FROM daily WINDOW w AS (PARTITION BY city ORDER BY report_date)"""
