"""DuckDB reference SQL for the location queries. Uses brute force, so only suits small inputs."""

_DISTANCE_CTES = """placed AS (FROM locations WHERE abs(lat) <= 90 AND abs(lon) <= 180),
distances AS (
    SELECT a.location_id, b.location_id AS other_id, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS km
    FROM placed a JOIN placed b ON a.location_id <> b.location_id)"""

NEAREST_LOCATION = f"""
WITH {_DISTANCE_CTES}, ties AS (
    SELECT * FROM distances WHERE km <= 50
    QUALIFY km <= min(km) OVER (PARTITION BY location_id) + 1e-9)
SELECT location_id, min(other_id) AS nearest_id, arg_min(km, other_id) AS distance_km
FROM placed LEFT JOIN ties USING (location_id) GROUP BY 1"""

DUPLICATE_LOCATION_GROUPS = f"""
WITH RECURSIVE {_DISTANCE_CTES}, reached AS (
    SELECT location_id, location_id AS other_id FROM locations
    UNION
    SELECT r.location_id, d.other_id
    FROM reached r JOIN distances d ON r.other_id = d.location_id AND km <= 0.5)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size, location_id = group_id AS is_first
FROM (SELECT location_id, min(other_id) AS group_id FROM reached GROUP BY 1)"""
