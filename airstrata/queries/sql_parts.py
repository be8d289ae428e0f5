"""DuckDB SQL fragments and expression builders shared by the `_sql` modules."""

from collections.abc import Iterable

POLLUTANTS = ("co_level", "no2_level", "o3_level", "pm2_5_level", "pm10_level")
WEATHER_MEASURES = (
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
)
CONTENT_COLUMNS = (
    "city",
    "country",
    *WEATHER_MEASURES,
    "weather_desc",
    "aqi",
    *POLLUTANTS,
)
OBSERVATION_SELECT_LIST = ", ".join((*CONTENT_COLUMNS, "processed_timestamp"))
SUMMARY_MEASURES = (
    "temperature_c",
    "pm2_5_level",
    "pm10_level",
    "humidity_pct",
    *POLLUTANTS[:3],
)

# Upper bounds of the good, moderate and harmful air-quality labels for each pollutant.
POLLUTANT_THRESHOLDS = {
    "pm2_5_level": (12, 35, 55),
    "co_level": (4400, 9400, 12400),
    "no2_level": (40, 90, 120),
    "o3_level": (60, 120, 180),
}


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    pattern = r"[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*"
    parsed = finite_or_null(f"TRY_CAST({expr} AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END)"


def to_exact_int(expr: str) -> str:
    """Return SQL that casts a double to BIGINT, or null if it has a fractional part."""
    return f"(CASE WHEN {expr} % 1 = 0 THEN TRY_CAST({expr} AS BIGINT) END)"


def parse_local_timestamp(expr: str, separators: str) -> str:
    """Return SQL that parses a full date-time string as a timestamp, or null if invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\d[{separators}]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    parsed = f"TRY_CAST({expr} AS TIMESTAMP)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END)"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def sentence_case(expr: str) -> str:
    """Return SQL that trims a string, uppercases its first character and lowercases the rest."""
    return f"(upper(left({strip_whitespace(expr)}, 1)) || lower(substr({strip_whitespace(expr)}, 2)))"


def to_local_time(utc_timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to America/Santiago local time."""
    return f"timezone('America/Santiago', timezone('UTC', {utc_timestamp}))"


def round_half_even(expr: str) -> str:
    """Return SQL that rounds to two decimal places using half-even rounding."""
    return f"(round_even({expr} * 100, 0) / 100)"


def air_label(expr: str, pollutant: str = "pm2_5_level") -> str:
    """Return SQL that maps a pollutant level to its air-quality label."""
    good, moderate, harmful = POLLUTANT_THRESHOLDS[pollutant]
    return f"""(CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 'Desconocido'
        WHEN {expr} < {good} THEN 'Buena' WHEN {expr} <= {moderate} THEN 'Moderada'
        WHEN {expr} <= {harmful} THEN 'Dañina' ELSE 'Peligrosa' END)"""


def document(expr: str) -> str:
    """Return SQL that parses strict JSON, or null if invalid. DuckDB alone accepts NaN and trailing commas."""
    outside_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return (
        f"(CASE WHEN json_valid({expr}) AND NOT {is_nonstandard} THEN {expr} END)::JSON"
    )


def json_kind(json_type: str) -> str:
    """Return SQL that maps a DuckDB JSON type name to the standard JSON type name."""
    return f"""(CASE WHEN {json_type} = 'VARCHAR' THEN 'string'
        WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower({json_type}) END)"""


def nan_to_null(table: str) -> str:
    """Return a subquery that replaces NaN with null in an observations table."""
    replacements = format_each(
        "nullif({0}, 'NaN'::DOUBLE) AS {0}", WEATHER_MEASURES + POLLUTANTS
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


SILVER = nan_to_null("silver_observations")
HISTORY = nan_to_null("weather_history")

WEATHER_LABEL = """(CASE WHEN temperature_c IS NULL OR isnan(temperature_c) THEN 'Desconocido'
    WHEN temperature_c < 10 THEN 'Frío' WHEN temperature_c < 20 THEN 'Fresco'
    WHEN temperature_c < 30 THEN 'Agradable' ELSE 'Caluroso' END)"""

LABELLED_SELECT_LIST = f"""city, country,
    pm2_5_level, {air_label("pm2_5_level")} AS pm25_label,
    co_level, {air_label("co_level", "co_level")} AS co_label,
    no2_level, {air_label("no2_level", "no2_level")} AS no2_label,
    o3_level, {air_label("o3_level", "o3_level")} AS o3_label,
    temperature_c, {WEATHER_LABEL} AS weather_label"""

NORMALIZED_TEXT_SELECT_LIST = f"""{strip_whitespace("city")} AS city,
    {strip_whitespace("coalesce(country, 'Unknown')")} AS country,
    {sentence_case("weather_desc")} AS weather_desc"""

IS_VALID = "city IS NOT NULL AND temperature_c > -90 AND temperature_c < 60"
