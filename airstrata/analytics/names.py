"""Detection of location name variants that exact matching treats as different places."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName
from airstrata.functions.text import strip
from airstrata.operators.joins import lookup_join
from airstrata.session import materialize


def normalize_name(name: ColumnOrName) -> Column:
    """Trim a name, remove its accents and convert it to lowercase.

    Uses a UDF because Spark has no built-in Unicode decomposition.
    """

    def normalize_text(text: str | None) -> str | None:
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(c for c in decomposed if unicodedata.category(c) != "Mn").lower()

    @F.arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(normalize_text, texts.to_pylist()), pa.string())

    return normalize_udf(strip(name))


def find_name_variants(locations: DataFrame) -> DataFrame:
    """Return locations whose name has several spellings, the most common as `preferred_name`."""
    location_names = locations.select("location_id", "name").dropna()
    spellings = materialize(
        location_names.groupBy("name")
        .agg(F.struct(-F.count("*"), F.min("location_id")).alias("preference"))
        .withColumn("folded_name", normalize_name("name"))
    )
    variant_groups = (
        spellings.filter(F.col("folded_name") != "")
        .groupBy("folded_name")
        .agg(
            F.count("*").alias("spellings"),
            F.min_by("name", "preference").alias("preferred_name"),
        )
        .filter(F.col("spellings") > 1)
    )
    variants = lookup_join(
        spellings.drop("preference"), variant_groups, ["folded_name"]
    )
    return lookup_join(location_names, variants, ["name"])
