"""Load the monitored locations from each site's YAML config."""

import json
import math
import sys

import pyarrow as pa
import yaml
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from airstrata.operators.rows import repartition_if_needed, with_column_evaluated_once
from airstrata.schemas import DOUBLE, INT, STRING, schema
from airstrata.sources import files

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = schema(
    entry_pos=INT, name=STRING, lat=DOUBLE, lon=DOUBLE, metadata=STRING
)
PARSED_CONFIG_SCHEMA = schema(problem=STRING, entries=ArrayType(ENTRY_SCHEMA))


def read_configs(spark: SparkSession, pattern: str) -> DataFrame:
    """Read YAML files into `site` and `content` columns, using the file path as the site.

    If no file matches, return one row with null content to represent a missing config.
    """
    if not files.count_matching_paths(spark, pattern):
        return spark.sql(
            "SELECT :site AS site, string(NULL) AS content", {"site": pattern}
        )
    documents = spark.read.text(pattern, wholetext=True)
    return documents.select("_metadata.file_path", "value").toDF("site", "content")


def parse_configs(configs: DataFrame) -> DataFrame:
    """Parse each site's `cities` list into `entries`, or record the failure reason in `problem`."""

    @F.arrow_udf(PARSED_CONFIG_SCHEMA)
    def parse_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_config, contents.to_pylist()),
            to_arrow_type(PARSED_CONFIG_SCHEMA),
        )

    parsed_df = with_column_evaluated_once(
        repartition_if_needed(configs), "parsed", parse_batch("content")
    )
    return parsed_df.select("site", "parsed.*")


def explode_locations(parsed_df: DataFrame) -> DataFrame:
    """Return one row per list entry, with the full entry as a JSON string in `metadata`.

    Each ID is a 63-bit hash of the site plus the entry's position, so IDs are stable across
    reruns and unaffected by changes to other sites' lists.
    """
    entries = parsed_df.select("site", F.inline("entries"))
    location_id = (F.shiftright(F.xxhash64("site"), 1) + F.col("entry_pos")).alias(
        "location_id"
    )
    return entries.select(
        "site", "entry_pos", location_id, "name", "lat", "lon", "metadata"
    )


def faulty_sites(parsed_df: DataFrame) -> DataFrame:
    """Return the sites whose config is flagged as `missing`, `invalid` or `no_cities_list`."""
    return parsed_df.where(F.col("problem").isNotNull()).select("site", "problem")


def _parse_config(content: str | None) -> dict:
    # The C loader is faster, but deeply nested input crashes the whole process.
    try:
        document = yaml.load(content or "", yaml.SafeLoader)
        cities = document.get("cities") if isinstance(document, dict) else None
        if not isinstance(cities, list):
            return {"problem": "missing" if document is None else "no_cities_list"}
        mappings = (
            (i, item) for i, item in enumerate(cities) if isinstance(item, dict)
        )
        return {
            "entries": [
                _parse_entry(position, item, len(content))
                for position, item in mappings
            ]
        }
    except (
        yaml.YAMLError,
        ValueError,
        LookupError,
        AttributeError,
        OverflowError,
        RecursionError,
    ):
        # Invalid scalars, such as the date 2026-13-45, raise built-in exceptions, not YAMLError.
        return {"problem": "invalid"}


def _parse_entry(position: int, item: dict, document_size: int) -> dict:
    def to_float(value: object) -> float | None:
        return float(value) if type(value) in (int, float) else None

    # Cap alias expansion, the only way an entry can have more values than its document has characters.
    node_budget = iter(range(document_size))

    def to_json_safe(value: object, ancestor_ids: tuple[int, ...]) -> object:
        if id(value) in ancestor_ids or next(node_budget, None) is None:
            return "(alias)"
        if isinstance(value, dict):
            return {
                str(key): to_json_safe(member, (*ancestor_ids, id(value)))
                for key, member in value.items()
            }
        if isinstance(value, list | tuple):
            return [
                to_json_safe(element, (*ancestor_ids, id(value))) for element in value
            ]
        is_json_scalar = (
            math.isfinite(value)
            if type(value) is float
            else isinstance(value, str | int | None)
        )
        return value if is_json_scalar else str(value)

    name = item.get("name")
    return {
        "entry_pos": position,
        "name": (
            name.encode(errors="replace").decode() if isinstance(name, str) else None
        ),
        "lat": to_float(item.get("lat")),
        "lon": to_float(item.get("lon")),
        "metadata": json.dumps(to_json_safe(item, ())),
    }
