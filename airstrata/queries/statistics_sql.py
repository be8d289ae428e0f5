"""DuckDB reference SQL for the exact statistics queries."""

CITY_PM25_PERCENTILES = """
SELECT city, count(*) AS readings, quantile_cont(pm2_5_level, 0.5) AS p50,
    quantile_cont(pm2_5_level, 0.9) AS p90, quantile_cont(pm2_5_level, 0.98) AS p98,
    max(pm2_5_level) AS peak, count(DISTINCT batch_date) FILTER (pm2_5_level > 55) AS danger_days
FROM silver_observations WHERE isfinite(pm2_5_level) GROUP BY 1"""

TEMPERATURE_OUTLIERS = """
WITH centred AS (
    SELECT *, median(temperature_c) OVER (PARTITION BY city) AS city_median
    FROM silver_observations WHERE isfinite(temperature_c))
SELECT record_id, city, processed_timestamp, temperature_c, city_median,
    median(abs(temperature_c - city_median)) OVER (PARTITION BY city) AS city_mad,
    (temperature_c - city_median) / city_mad AS score
FROM centred QUALIFY city_mad > 0 AND abs(temperature_c - city_median) > 5 * city_mad"""

CLIPPED_PM25_BASELINE = """
WITH RECURSIVE passes AS (
    SELECT city, count(*) AS readings, 0 AS rounds, list(pm2_5_level) AS levels
    FROM silver_observations WHERE isfinite(pm2_5_level) GROUP BY 1
    UNION ALL
    SELECT city, readings, rounds + 1, rest FROM (
        SELECT *, list_filter(levels, lambda v: abs(v - mean) <= 3 * spread) AS rest
        FROM (SELECT *, list_avg(levels) AS mean, list_stddev_samp(levels) AS spread FROM passes))
    WHERE spread > 0 AND len(rest) < len(levels) AND rounds < 10)
SELECT city, readings, len(levels) AS kept, rounds, list_avg(levels) AS baseline,
    list_stddev_samp(levels) AS spread
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY city)"""
