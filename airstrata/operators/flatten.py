"""Flatten bronze JSON envelopes into typed columns.

A missing section just produces nulls. A section that is present but null, empty or of the wrong
type makes the whole record malformed. Typed (schema-based) parsing cannot distinguish these cases.
Variant parsing can, but takes over twice as long, so it is used only as a fallback for envelopes
that do not match the schema exactly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from airstrata.functions import documents, let
from airstrata.functions.numbers import finite_or_null, to_number, to_exact_long
from airstrata.operators.rows import (
    prepare_for_json_parsing,
    with_column_evaluated_once,
)
from airstrata.schemas import DOUBLE, LONG, STRING, schema

W = "weather_raw_data"
POLLUTION_ROOT = "pollution_raw_data"

# Paths that must be JSON objects when present, in error reporting order.
SECTIONS = (
    "city_metadata",
    W,
    POLLUTION_ROOT,
    f"{W}.sys",
    f"{W}.main",
    f"{W}.wind",
    f"{W}.weather[0]",
    f"{POLLUTION_ROOT}.list[0]",
    f"{POLLUTION_ROOT}.list[0].main",
    f"{POLLUTION_ROOT}.list[0].components",
)


@dataclass(frozen=True)
class Field:
    """A field directly under one of the sections. Numeric strings are accepted unless `strict`."""

    path: str
    data_type: DataType = DOUBLE
    strict: bool = False


FIELDS = {
    "lat": Field("city_metadata.lat"),
    "lon": Field("city_metadata.lon"),
    "city": Field("city_metadata.name", STRING),
    "country": Field(f"{W}.sys.country", STRING),
    "temperature_c": Field(f"{W}.main.temp"),
    "feels_like_c": Field(f"{W}.main.feels_like"),
    "humidity_pct": Field(f"{W}.main.humidity"),
    "pressure_hpa": Field(f"{W}.main.pressure"),
    "wind_speed_ms": Field(f"{W}.wind.speed"),
    "weather_desc": Field(f"{W}.weather[0].description", STRING),
    "aqi": Field(f"{POLLUTION_ROOT}.list[0].main.aqi", LONG),
    "co_level": Field(f"{POLLUTION_ROOT}.list[0].components.co"),
    "no2_level": Field(f"{POLLUTION_ROOT}.list[0].components.no2"),
    "o3_level": Field(f"{POLLUTION_ROOT}.list[0].components.o3"),
    "pm2_5_level": Field(f"{POLLUTION_ROOT}.list[0].components.pm2_5"),
    "pm10_level": Field(f"{POLLUTION_ROOT}.list[0].components.pm10"),
}
# Fields that are not stored in silver and are extracted only on request.
EXTRA_FIELDS = {"wind_deg": Field(f"{W}.wind.deg", strict=True)}


def parse_envelopes(
    records_df: DataFrame, columns: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Extract `columns` from each record's `envelope` and add a `reason` for malformed records.

    Both `reason` and `envelope` are null in the output for well-formed records.
    """
    fields = {name: (FIELDS | EXTRA_FIELDS)[name] for name in columns}
    envelope = F.col("envelope")
    typed_result = F.when(_fits_exactly(), _from_typed_parse(fields))
    variant_fallback = let(
        documents.parse_document(envelope), lambda doc: _from_document(doc, fields)
    )
    return (
        with_column_evaluated_once(
            prepare_for_json_parsing(records_df),
            "parsed",
            _parse_with_schema(envelope, fields),
        )
        .withColumn("regular", typed_result)
        .select(
            *records_df.columns,
            F.inline(F.array(F.coalesce("regular", variant_fallback))),
        )
        .withColumn("envelope", F.when(F.col("reason").isNotNull(), envelope))
    )


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records, without the `reason` and `envelope` columns."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "envelope")


def malformed(
    parsed_df: DataFrame, ids: Sequence[str] = ("record_id", "batch_id")
) -> DataFrame:
    """Return the ids, reason and raw envelope of each malformed record."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *ids, "reason", "envelope"
    )


def flatten(records_df: DataFrame, columns: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    """Replace `envelope` with the extracted `columns`, dropping malformed records."""
    return filter_well_formed(parse_envelopes(records_df, columns))


def _parse_with_schema(envelope: Column, fields: Mapping[str, Field]) -> Column:
    """Wrap the envelope and parse it with a schema of only the sections and requested fields."""
    root = StructType().add(documents.END_MARKER, BooleanType())
    structs = {"": root}
    for section in SECTIONS:
        parent, _, segment = section.rpartition(".")
        structs[section] = StructType()
        nested_type = (
            ArrayType(structs[section]) if segment.endswith("[0]") else structs[section]
        )
        structs[parent].add(segment.removesuffix("[0]"), nested_type)
    for field in fields.values():
        parent, _, key = field.path.rpartition(".")
        structs[parent].add(key, STRING if field.data_type == STRING else DOUBLE)
    wrapped_json = F.concat(
        F.lit('{"items":'), documents.wrap_with_end_marker(envelope), F.lit("}")
    )
    options = {**documents.STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return F.from_json(
        wrapped_json, schema(items=ArrayType(root), misfit=STRING), options
    )


def _typed_field_sql(path: str) -> str:
    """Build the SQL expression that reads `path` from the typed parse result."""
    expression = "parsed"
    for segment in f"items[0].{path}".split("."):
        expression += "." + segment.removesuffix("[0]")
        if segment.endswith("[0]"):
            expression = f"get({expression}, 0)"
    return expression


def _fits_exactly() -> Column:
    required = [
        f"get(parsed.items, 1).{documents.END_MARKER}",
        *map(_typed_field_sql, SECTIONS),
    ]
    return F.expr(
        " AND ".join(["parsed.misfit IS NULL", *(f"{r} IS NOT NULL" for r in required)])
    )


def _from_typed_parse(fields: Mapping[str, Field]) -> Column:
    values = {
        name: F.expr(_typed_field_sql(field.path)) for name, field in fields.items()
    }
    numeric_values = {
        name: finite_or_null(values[name]) for name in _numeric_field_names(fields)
    }
    return _build_flat_struct(fields, values | numeric_values, F.lit(None).cast(STRING))


def _from_document(document: Column, fields: Mapping[str, Field]) -> Column:
    raw_values = {
        name: (documents.extract_json if field.strict else documents.extract_value)(
            document, field.path
        )
        for name, field in fields.items()
    }
    numeric_cols = _numeric_field_names(fields)

    def build_row(numeric_values: Column) -> Column:
        values = raw_values | {
            name: numeric_values[i] for i, name in enumerate(numeric_cols)
        }
        return _build_flat_struct(fields, values, _malformed_reason(document))

    return let(
        F.transform(F.array(*(raw_values[name] for name in numeric_cols)), to_number),
        build_row,
    )


def _numeric_field_names(fields: Mapping[str, Field]) -> list[str]:
    return [name for name, field in fields.items() if field.data_type != STRING]


def _build_flat_struct(
    fields: Mapping[str, Field], values: Mapping[str, Column], reason: Column
) -> Column:
    columns = (
        (
            to_exact_long(values[name]) if field.data_type == LONG else values[name]
        ).alias(name)
        for name, field in fields.items()
    )
    return F.struct(*columns, reason.alias("reason"))


def _malformed_reason(document: Column) -> Column:
    def is_not_object(path: str) -> Column:
        return F.isnull(documents.extract_value(document, path, "struct<>"))

    parser_limit_reason = F.when(
        documents.matches_json_grammar("envelope"), "beyond_parser_limits"
    )
    reasons = [
        F.when(~documents.is_valid(document), parser_limit_reason.otherwise("not_json"))
    ]
    reasons.append(F.when(is_not_object(""), "not_object"))
    for section in SECTIONS:
        key = section.removesuffix("[0]")
        is_present = F.isnotnull(documents.extract_value(document, key, "variant"))
        reasons.append(F.when(is_not_object(section) & is_present, key))
    return F.coalesce(*reasons)
