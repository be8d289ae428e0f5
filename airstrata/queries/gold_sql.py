"""DuckDB reference SQL for the queries on the daily gold reports."""

from airstrata.queries.bronze_sql import (
    BACKFILL_SILVER,
    parsed_envelopes_sql,
    silver_rows_sql,
)
from airstrata.queries.ingestion_sql import BRONZE_ENVELOPE, RUNS
from airstrata.queries.sql_parts import (
    HISTORY,
    LABELLED_SELECT_LIST,
    OBSERVATION_SELECT_LIST,
    SILVER,
    SUMMARY_MEASURES,
    format_each,
    to_local_time,
    round_half_even,
)


def daily_snapshots_sql(relation: str) -> str:
    """Build SQL that selects the rows of the latest silver batch for each date."""
    return f"""(
    SELECT *, batch_date AS report_date FROM {relation}
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY batch_date))"""


def top_five_sql(relation: str, keys: str) -> str:
    """Build SQL that ranks rows by descending PM2.5 and keeps the top five per key."""
    return f"""(
    SELECT *, (row_number() OVER (
        PARTITION BY {keys}
        ORDER BY pm2_5_level DESC NULLS LAST, city NULLS LAST, record_id))::INT AS place
    FROM {relation} QUALIFY place <= 5)"""


def ranking_sql(relation: str, keys: str = "report_date") -> str:
    """Build SQL for each report's labelled ranking."""
    return f"SELECT {keys}, place, {LABELLED_SELECT_LIST} FROM {top_five_sql(relation, keys)}"


def summary_sql(relation: str, keys: str = "report_date") -> str:
    """Build SQL for each report's country summary."""
    return f"""
    SELECT {keys}, (row_number() OVER (PARTITION BY {keys} ORDER BY country) - 1)::INT AS row_index,
        country, {format_each(round_half_even("avg({0})") + " AS {0}", SUMMARY_MEASURES)}
    FROM {relation} WHERE country <> '' GROUP BY {keys}, country"""


def ranking_with_means_sql(relation: str, keys: str = "report_date") -> str:
    """Build SQL that joins each ranking row to its country's mean PM2.5."""
    return f"""
    WITH reported AS {relation}
    SELECT r.*, s.pm2_5_level AS country_pm2_5
    FROM ({ranking_sql("reported", keys)}) r
    LEFT JOIN ({summary_sql("reported", keys)}) s USING ({keys}, country)"""


TOP_POLLUTED = f"""
SELECT batch_id, place, record_id, city, pm2_5_level FROM {top_five_sql(SILVER, "batch_id")}"""

COUNTRY_MEANS = f"""
SELECT batch_id, country, {format_each("avg({0}) AS {0}", SUMMARY_MEASURES)}
FROM {SILVER} WHERE country <> '' GROUP BY 1, 2"""

ROUND_MEASURES = f"""
SELECT * REPLACE ({format_each(round_half_even("{0}") + " AS {0}", SUMMARY_MEASURES)}) FROM ({COUNTRY_MEANS})"""

GOLD_POLLUTION_RANKING = RANKING_PROJECTION = ranking_sql(daily_snapshots_sql(SILVER))

GOLD_COUNTRY_SUMMARY = SUMMARY_ORDERED = summary_sql(daily_snapshots_sql(SILVER))

SUMMARY_PREVIEW = f"SELECT * FROM ({SUMMARY_ORDERED}) WHERE row_index < 5"

SKIP_EMPTY_BATCH = f"""
SELECT report_date, least(count(record_id), 5) AS ranking_rows,
    count(DISTINCT nullif(country, '')) AS summary_rows
FROM (SELECT DISTINCT {to_local_time("run_utc")}::DATE AS report_date FROM ingest_runs)
LEFT JOIN {daily_snapshots_sql(SILVER)} USING (report_date) GROUP BY 1"""

REFRESH_GOLD_AFTER_BACKFILL = f"""
WITH changed AS ({BACKFILL_SILVER}),
stale AS (
    FROM {daily_snapshots_sql("changed")} WHERE rebuilt OR report_date IN (
        SELECT report_date FROM {daily_snapshots_sql(SILVER)}
        WHERE batch_id IN (SELECT batch_id FROM changed WHERE rebuilt)))
SELECT renewed.*, earlier.pm2_5_level AS previous_pm2_5_level
FROM ({summary_sql("stale")}) renewed
LEFT JOIN ({GOLD_COUNTRY_SUMMARY}) earlier USING (report_date, country)"""

_LAYER_CTES = f"""bronze AS ({BRONZE_ENVELOPE}), silver AS ({silver_rows_sql("bronze")}),
    shown AS {daily_snapshots_sql("silver")}"""

HOURLY_RUN = f"""
WITH {_LAYER_CTES}
SELECT s.*, count(place) AS ranked_rows
FROM ({summary_sql("shown")}) s LEFT JOIN ({ranking_sql("shown")}) USING (report_date, country)
GROUP BY ALL"""

RESUME_STOPPED_RUNS = f"""
WITH {_LAYER_CTES}
SELECT batch_id, {to_local_time("run_utc")}::DATE AS report_date,
    (SELECT count(*) FROM bronze WHERE batch_id = run.batch_id) AS bronze_rows,
    (SELECT count(*) FROM silver WHERE batch_id = run.batch_id) AS silver_rows,
    (SELECT count(*) FROM silver WHERE batch_id = run.batch_id) AS history_rows,
    least((SELECT count(*) FROM shown WHERE batch_id = run.batch_id), 5) AS ranking_rows,
    (SELECT count(DISTINCT country) FROM shown WHERE batch_id = run.batch_id AND country <> '')
        AS summary_rows
FROM {RUNS} run"""

RUN_INTO_EXISTING_HISTORY = f"""
WITH {_LAYER_CTES} SELECT {OBSERVATION_SELECT_LIST} FROM {HISTORY} UNION ALL SELECT {OBSERVATION_SELECT_LIST} FROM silver"""

RUN_WARNING_LOG = f"""
WITH {_LAYER_CTES}, judged AS {parsed_envelopes_sql("bronze")},
counted AS (
    SELECT batch_id, (SELECT count(*) FROM locations) AS listed,
        (SELECT count(*) FROM judged WHERE batch_id = run.batch_id) AS envelopes,
        (SELECT count(reason) FROM judged WHERE batch_id = run.batch_id) AS malformed,
        (SELECT count(*) FROM silver WHERE batch_id = run.batch_id) AS kept
    FROM (
        SELECT batch_id FROM api_responses
        UNION SELECT batch_id FROM ingest_runs WHERE ended_utc IS NULL) run)
SELECT batch_id, listed, listed - envelopes AS skipped, malformed,
    envelopes - malformed - kept AS filtered, kept, kept AS loaded,
    CASE WHEN envelopes = 0 THEN 'no_envelopes' WHEN envelopes = malformed THEN 'no_valid_records'
        WHEN kept = 0 THEN 'all_filtered' END AS warning
FROM counted"""
