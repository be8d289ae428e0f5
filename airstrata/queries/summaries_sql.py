"""DuckDB reference SQL for the silver summary and ranking queries."""

from airstrata.queries.gold_sql import top_five_sql
from airstrata.queries.sql_parts import (
    POLLUTANT_THRESHOLDS,
    LABELLED_SELECT_LIST,
    SILVER,
    SUMMARY_MEASURES,
    air_label,
    format_each,
    finite_or_null,
    round_half_even,
)

_MEAN_TEMPLATE = f"avg({finite_or_null('{0}')}) AS {{0}}"

WHOLE_DAY_SUMMARY_ROLLUP = f"""
SELECT ['date_country', 'date', 'country', 'total'][grouping(batch_date, country) + 1] AS grain,
    batch_date AS report_date, country, count(*) AS row_count, {format_each(_MEAN_TEMPLATE, SUMMARY_MEASURES)}
FROM silver_observations WHERE country <> ''
GROUP BY CUBE (batch_date, country) HAVING count(*) > 0"""

LABEL_DISTRIBUTION = f"""
SELECT report_date, country, measure, label, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY report_date, country, measure) AS share
FROM (
    SELECT batch_date AS report_date, country,
        unnest(['pm25', 'co', 'no2', 'o3', 'temperature']) AS measure,
        unnest([pm25_label, co_label, no2_label, o3_label, weather_label]) AS label
    FROM (SELECT batch_date, {LABELLED_SELECT_LIST} FROM silver_observations WHERE country <> ''))
GROUP BY 1, 2, 3, 4"""

_POLLUTANT_PEAKS = " UNION ALL ".join(
    f"""SELECT batch_date, city, {position} AS position, '{pollutant.removesuffix("_level")}' AS name,
        max({finite_or_null(pollutant)}) AS peak, {air_label("peak", pollutant)} AS label
    FROM silver_observations GROUP BY 1, 2"""
    for position, pollutant in enumerate(POLLUTANT_THRESHOLDS)
)

WORST_POLLUTANT_BY_CITY = f"""
SELECT batch_date AS report_date, city, label AS air_label,
    if(peak IS NULL, NULL, name) AS pollutant, peak AS peak_level
FROM ({_POLLUTANT_PEAKS})
QUALIFY row_number() OVER (
    PARTITION BY batch_date, city
    ORDER BY list_position(['Peligrosa', 'Dañina', 'Moderada', 'Buena', 'Desconocido'], label),
        position) = 1"""

CITY_DAILY_WEATHER = f"""
SELECT batch_date AS report_date, city, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
    min(degrees) AS min_temperature_c, max(degrees) AS max_temperature_c,
    avg(degrees) AS mean_temperature_c, avg({finite_or_null("humidity_pct")}) AS mean_humidity_pct,
    max({finite_or_null("wind_speed_ms")}) AS max_wind_speed_ms,
    first(processed_timestamp ORDER BY degrees DESC, processed_timestamp)
        FILTER (degrees IS NOT NULL) AS warmest_at,
    first(weather_desc ORDER BY mentions DESC, weather_desc)
        FILTER (weather_desc <> '') AS usual_desc
FROM (
    SELECT *, {finite_or_null("temperature_c")} AS degrees,
        count(*) OVER (PARTITION BY batch_date, city, weather_desc) AS mentions
    FROM silver_observations)
GROUP BY 1, 2"""

DIURNAL_PROFILE = f"""
SELECT * EXCLUDE (overall), pm2_5_level / nullif(overall, 0) AS pm2_5_ratio FROM (
    SELECT country, hour(processed_timestamp)::INT AS hour_of_day, count(*) AS row_count,
        {format_each(_MEAN_TEMPLATE, ("temperature_c", "pm2_5_level", "no2_level", "o3_level"))},
        any_value(overall) AS overall
    FROM (
        SELECT *, avg({finite_or_null("pm2_5_level")}) OVER (PARTITION BY country) AS overall
        FROM silver_observations WHERE country <> '')
    GROUP BY 1, 2)"""

AQI_LABEL_AGREEMENT = f"""
SELECT country, aqi, count(*) FILTER (pm2_5_level < 12) AS buena,
    count(*) FILTER (pm2_5_level BETWEEN 12 AND 35) AS moderada,
    count(*) FILTER (pm2_5_level > 35 AND pm2_5_level <= 55) AS danina,
    count(*) FILTER (pm2_5_level > 55) AS peligrosa,
    count(*) FILTER (pm2_5_level IS NULL) AS desconocido, count(*) AS row_count
FROM {SILVER} WHERE country <> '' AND aqi IS NOT NULL GROUP BY 1, 2"""

CITY_DAILY_RANKING = f"""
WITH placed AS (
    SELECT *, {air_label("mean_pm2_5")} AS pm25_label,
        rank() OVER (PARTITION BY report_date ORDER BY mean_pm2_5 DESC) AS place
    FROM (
        SELECT batch_date AS report_date, city, {round_half_even("avg(pm2_5_level)")} AS mean_pm2_5
        FROM silver_observations WHERE isfinite(pm2_5_level) GROUP BY 1, 2))
SELECT today.*, yesterday.place AS previous_place, yesterday.place - today.place AS places_risen
FROM placed today LEFT JOIN placed yesterday
    ON yesterday.city = today.city AND yesterday.report_date = today.report_date - 1"""

COUNTRY_BATCH_RANKING = f"""
SELECT batch_id, country, place, record_id, city, pm2_5_level,
    {air_label("pm2_5_level")} AS pm25_label
FROM {top_five_sql(SILVER, "batch_id, country")} WHERE country <> ''"""

RANKING_APPEARANCES = f"""
SELECT city, count(*) AS places_taken, count(DISTINCT batch_id) AS batches_ranked,
    count(*) FILTER (place = 1) AS first_places, max(pm2_5_level) AS peak_pm2_5,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM {top_five_sql(SILVER, "batch_id")} GROUP BY 1"""
