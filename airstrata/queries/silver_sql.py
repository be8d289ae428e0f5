"""DuckDB reference SQL for the queries that select and label silver rows."""

from airstrata.queries.sql_parts import (
    LABELLED_SELECT_LIST,
    OBSERVATION_SELECT_LIST,
    SILVER,
    format_each,
)

_DATE_KEYS = """strftime(batch_date, '%Y') AS year, strftime(batch_date, '%m') AS month,
    strftime(batch_date, '%d') AS day"""

EXPORT_SILVER_CSV = f"""
SELECT {_DATE_KEYS}, batch_id, record_id, {OBSERVATION_SELECT_LIST}
FROM (
    SELECT * REPLACE ({format_each("nullif({0}, '') AS {0}", ("city", "country", "weather_desc"))})
    FROM {SILVER})"""

SILVER_DAY_SCAN = f"SELECT * FROM {SILVER} QUALIFY batch_date = max(batch_date) OVER ()"

LATEST_SILVER_BATCH = f"""
SELECT * FROM {SILVER} QUALIFY batch_id = max(batch_id) OVER (PARTITION BY batch_date)"""

DATE_KEYS = f"""
SELECT record_id, {_DATE_KEYS}, strftime(processed_timestamp, '%Y_%m_%d_%H%M%S') AS bronze_stamp,
    strftime(processed_timestamp, '%H_%M_%S') AS silver_stamp,
    strftime(processed_timestamp, '%Y_%m_%d') AS report_stamp
FROM silver_observations"""

LABEL_OBSERVATIONS = f"SELECT record_id, batch_id, {LABELLED_SELECT_LIST} FROM {SILVER}"

LABEL_PM25 = f"SELECT record_id, pm2_5_level, pm25_label FROM ({LABEL_OBSERVATIONS})"

LABEL_CO = f"SELECT record_id, co_level, co_label FROM ({LABEL_OBSERVATIONS})"

LABEL_NO2 = f"SELECT record_id, no2_level, no2_label FROM ({LABEL_OBSERVATIONS})"

LABEL_O3 = f"SELECT record_id, o3_level, o3_label FROM ({LABEL_OBSERVATIONS})"

LABEL_TEMPERATURE = (
    f"SELECT record_id, temperature_c, weather_label FROM ({LABEL_OBSERVATIONS})"
)
