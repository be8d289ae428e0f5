"""Analytics that require the raw JSON envelopes in the bronze layer."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import to_epoch_seconds, from_epoch_seconds
from airstrata.functions.documents import (
    is_valid,
    json_number,
    extract_value,
    parse_document,
)
from airstrata.functions.labels import DANGEROUS_PM25
from airstrata.functions.numbers import to_number, to_exact_long
from airstrata.functions.text import strip
from airstrata.operators.flatten import flatten
from airstrata.operators.joins import broadcast_if_small
from airstrata.operators.ordered import quantiles
from airstrata.operators.rows import (
    prepare_for_json_parsing,
    top_n_per_key,
    with_column_evaluated_once,
    parse_valid_json,
)
from airstrata.session import materialize

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# Matches the next string or number value, along with everything since the previous match.
# Matching does not resume after a malformed token, so invalid JSON stays invalid.
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
NEXT_SCALAR_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+)(?:("){_STRING_BODY_PATTERN}"|{_NUMBER_PATTERN})(?=\s*+[,\]}}])'


def compute_observation_ages(
    records: DataFrame, stale_after_seconds: int = 3600
) -> DataFrame:
    """Summarize, per batch, the age of the weather observations at the start of the run."""
    observed = F.when(
        is_valid("document"),
        extract_value("document", "weather_raw_data.dt", "variant"),
    )
    parsed = with_column_evaluated_once(
        prepare_for_json_parsing(records), "document", parse_document("envelope")
    )
    age = to_epoch_seconds("run_utc") - to_exact_long("observed")
    counts = materialize(
        with_column_evaluated_once(parsed, "observed", json_number(observed))
        .groupBy("batch_id", age.alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    value, weight = F.col("value"), F.col("weight")
    totals = counts.groupBy("batch_id").agg(
        F.sum(weight).alias("records"),
        F.sum(F.when(value.isNotNull(), weight).otherwise(0)).alias("dated"),
        F.sum(F.when(value > stale_after_seconds, weight).otherwise(0)).alias("stale"),
        F.max(value).alias("max_age_seconds"),
    )
    medians = quantiles(counts.dropna(), ["batch_id"], {"median_age_seconds": 0.5})
    return totals.join(medians, "batch_id", "left").select(
        "batch_id", "records", "dated", "stale", "median_age_seconds", "max_age_seconds"
    )


def extract_pollution_readings(records: DataFrame) -> DataFrame:
    """Return one row per pollution reading and component, including those omitted from silver."""
    readings_schema = "array<struct<dt: variant, components: map<string, string>>>"
    readings = extract_value("document", "pollution_raw_data.list", readings_schema)
    exploded = parse_valid_json(records, "envelope").select(
        "record_id", "batch_id", F.posexplode(readings).alias("reading_pos", "reading")
    )
    return (
        with_column_evaluated_once(exploded, "seconds", json_number("reading.dt"))
        .select("*", F.explode("reading.components").alias("component", "text"))
        .select(
            "record_id",
            "batch_id",
            "reading_pos",
            "component",
            to_number("text").alias("concentration"),
            from_epoch_seconds(to_exact_long("seconds")).alias("measured_utc"),
        )
    )


def build_schema_inventory(records: DataFrame) -> DataFrame:
    """List every JSON path and type in the envelopes, with its record count and batch range.

    Masking string and number values reduces the envelopes to a few distinct shapes. These are
    counted in the JVM, so Python only traverses the distinct shapes, to any depth.
    """
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return_type = pa.list_(
        pa.struct({"json_path": pa.string(), "json_kind": pa.string()})
    )

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def walk(root: dict) -> Iterator[tuple[str, str]]:
        stack = [(f"$.{key}", value) for key, value in root.items()]
        while stack:
            path, value = stack.pop()
            yield path.encode(errors="replace").decode(), json_types.get(
                type(value), "number"
            )
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]

    def extract_paths(shape: str | None) -> list[tuple[str, str]]:
        try:
            root = json.loads(shape or "", parse_constant=reject_constant)
        except (ValueError, RecursionError):
            return []
        return sorted(set(walk(root))) if isinstance(root, dict) else []

    @F.arrow_udf("array<struct<json_path: string, json_kind: string>>")
    def extract_paths_udf(shapes: pa.Array) -> pa.Array:
        return pa.array(map(extract_paths, shapes.to_pylist()), return_type)

    return (
        prepare_for_json_parsing(records)
        .groupBy(
            F.regexp_replace("envelope", NEXT_SCALAR_PATTERN, r"$1$2\0$2").alias(
                "shape"
            )
        )
        .agg(
            F.count("*").alias("records"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .select(
            F.inline(extract_paths_udf("shape")),
            "records",
            "first_batch_id",
            "last_batch_id",
        )
        .groupBy("json_path", "json_kind")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_batch_id").alias("first_batch_id"),
            F.max("last_batch_id").alias("last_batch_id"),
        )
    )


def sample_for_audit(records: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of each batch: the records with the lowest id hashes.

    Sampling uses only the ids, so only the sampled envelopes leave the scan stage.
    """
    sort_keys = [F.xxhash64(F.lit(seed), "record_id"), "record_id"]
    batch_sizes = records.groupBy("batch_id").agg(F.count("*").alias("batch_records"))
    sampled_ids = materialize(
        top_n_per_key(
            records.select("record_id", "batch_id"), ["batch_id"], sort_keys, size
        ).join(batch_sizes, "batch_id")
    )
    return records.join(
        broadcast_if_small(sampled_ids), ["record_id", "batch_id"]
    ).select("record_id", "batch_id", "batch_records", "envelope")


def aggregate_pm25_by_wind_direction(records: DataFrame) -> DataFrame:
    """Aggregate PM2.5 by city and the compass sector that the wind blows from."""
    degrees = F.col("wind_deg")
    level = F.col("pm2_5_level")
    width = 360 / len(COMPASS_SECTORS)
    sector = F.lit(list(COMPASS_SECTORS))[
        F.floor((degrees + width / 2) / width) % len(COMPASS_SECTORS)
    ]
    return (
        flatten(records, ["city", "pm2_5_level", "wind_deg"])
        .dropna(subset=["city", "pm2_5_level"])
        .filter(degrees.between(0, 360))
        .groupBy(strip("city").alias("city"), sector.alias("sector"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(level).alias("mean_pm2_5"),
            (F.count_if(level > DANGEROUS_PM25) / F.count("*")).alias("danger_share"),
        )
    )
