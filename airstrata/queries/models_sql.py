"""DuckDB reference SQL for the model queries that can be expressed in SQL."""

from airstrata.queries.sql_parts import POLLUTANTS

WEATHER_POLLUTION_CORRELATION = " UNION ALL ".join(
    f"""
    SELECT country, '{measure}' AS weather_measure, '{pollutant}' AS pollutant, count(x) AS pairs,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (
        SELECT country, isfinite({measure}) AND isfinite({pollutant}) AND {pollutant} >= 0 AS usable,
            if(usable, {measure}, NULL) AS x, if(usable, {pollutant}, NULL) AS y
        FROM silver_observations WHERE country <> '')
    GROUP BY 1"""
    for measure in ("temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms")
    for pollutant in POLLUTANTS
)
