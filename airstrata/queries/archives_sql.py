"""DuckDB SQL equivalents of the queries on the sites' file archives."""

from airstrata.queries.bronze_sql import silver_rows_sql
from airstrata.queries.gold_sql import ranking_sql, ranking_with_means_sql, summary_sql
from airstrata.queries.sql_parts import (
    CONTENT_COLUMNS,
    OBSERVATION_SELECT_LIST,
    POLLUTANTS,
    WEATHER_MEASURES,
    document,
    json_kind,
    parse_number,
    parse_local_timestamp,
    to_exact_int,
)


def _latest_files(files: str, partition_by: str, order_by_prefix: str = "") -> str:
    return f"""(
    SELECT * FROM {files} QUALIFY row_number() OVER (
        PARTITION BY {partition_by} ORDER BY {order_by_prefix} modified_utc DESC, path DESC) = 1)"""


def _explode_json_arrays(files: str) -> str:
    return f"""(
    SELECT site, path, modified_utc, (generate_subscripts(items, 1) - 1)::INT AS record_pos,
        unnest(list_transform(items, lambda item: coalesce(item::VARCHAR, 'null'))) AS envelope
    FROM (
        SELECT *, json_extract(doc, '$[*]') AS items
        FROM (SELECT *, {document("content")} AS doc FROM {files})
        WHERE json_type(doc) = 'ARRAY'))"""


def _typed_field(position: int, name: str) -> str:
    field = f"fields[{position}]"
    if name in WEATHER_MEASURES + POLLUTANTS:
        return f"{parse_number(field)} AS {name}"
    return (
        f"{to_exact_int(parse_number(field))} AS aqi"
        if name == "aqi"
        else f"nullif({field}, '') AS {name}"
    )


def _parse_csv_records(files: str) -> str:
    return rf"""
    SELECT site, path, (line - 2)::INT AS record_pos, batch_date,
        {", ".join(_typed_field(*indexed_column) for indexed_column in enumerate(CONTENT_COLUMNS, 1))},
        {parse_local_timestamp("fields[15]", " ")} AS processed_timestamp
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || record, ',((?:"[^"]*"|[^,])*)', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM (
            SELECT site, path, batch_date, unnest(records) AS record,
                generate_subscripts(records, 1) AS line
            FROM (
                SELECT *, regexp_extract_all(content, '(?:\r*(?:"[^"]*"|[^\r\n])|\r+$)+') AS records
                FROM {files})))
    WHERE line > 1"""


_BRONZE_FILES = "(FROM bronze_files WHERE suffix(path, '.json'))"
_SILVER_FILES = r"""(
SELECT *, try_strptime(
    regexp_extract(path, '(year=\d{4}/month=\d\d/day=\d\d)/clean_weather_data_[^/]*\.csv$', 1),
    'year=%Y/month=%m/day=%d')::DATE AS batch_date
FROM silver_files WHERE batch_date IS NOT NULL)"""

LATEST_BRONZE_BATCH = (
    f"SELECT site, path, modified_utc FROM {_latest_files(_BRONZE_FILES, 'site')}"
)

BRONZE_JSON_SCAN = f"SELECT site, path, record_pos, envelope FROM {_explode_json_arrays(_BRONZE_FILES)}"

MIGRATE_BRONZE_FILES = f"""
SELECT site, path, record_pos, {json_kind("json_type(envelope)")} AS json_kind,
    if(json_type(envelope, '$.city_metadata.name') = 'VARCHAR',
        json_extract_string(envelope, '$.city_metadata.name'), NULL) AS city_name,
    envelope
FROM {_explode_json_arrays(_BRONZE_FILES)}"""

TRANSFORM_LATEST_FILES = f"""
WITH records AS (
    SELECT record_pos AS record_id, path AS batch_id, modified_utc AS run_utc, envelope
    FROM {_explode_json_arrays(_latest_files(_BRONZE_FILES, "site"))})
SELECT site, path, record_id AS record_pos, batch_date, {OBSERVATION_SELECT_LIST}
FROM ({silver_rows_sql("records")}) JOIN bronze_files ON path = batch_id"""

MIGRATE_SILVER_FILES = _parse_csv_records(_SILVER_FILES)

LOAD_LATEST_FILES = _parse_csv_records(
    _latest_files(_SILVER_FILES, "site", "batch_date DESC,")
)

GOLD_REPORTS_FROM_FILES = ranking_with_means_sql(
    f"""(
    SELECT *, record_pos AS record_id, batch_date AS report_date
    FROM ({_parse_csv_records(_latest_files(_SILVER_FILES, "site, batch_date"))}))""",
    "site, report_date",
)

SITES_BRONZE_TO_GOLD = f"""
WITH shown AS (
    SELECT * REPLACE (nullif(city, '') AS city), record_pos AS record_id, batch_date AS report_date
    FROM ({TRANSFORM_LATEST_FILES}))
SELECT s.*,
    (SELECT count(*) FROM shown WHERE site = s.site AND country = s.country) AS history_rows,
    (SELECT count(*) FROM ({ranking_sql("shown", "site")}) WHERE site = s.site AND country = s.country)
        AS ranked_rows
FROM ({summary_sql("shown", "site, report_date")}) s"""
