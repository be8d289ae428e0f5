"""Queries on the sites' archives of bronze and silver files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions import let
from airstrata.operators import archives
from airstrata.operators.reports import with_country_mean, with_ranked_row_count
from airstrata.operators.rows import prepare_for_json_parsing, repartition_if_needed
from airstrata.plans import sites
from airstrata.schemas import SITE_SILVER_SCHEMA
from airstrata.session import new_scratch_path
from airstrata.sources.database import open_table
from airstrata.sources.lake import Lake
from airstrata.sources.tables import read_table


def latest_bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's most recently modified bronze file."""
    files = archives.bronze_files(read_table(spark, data_dir, "bronze_files"))
    return archives.get_latest_files(files, ["site"]).select(
        "site", "path", "modified_utc"
    )


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every readable bronze file into one row per array element, with its position."""
    files = repartition_if_needed(
        archives.bronze_files(read_table(spark, data_dir, "bronze_files"))
    )
    return archives.explode_array_records(archives.parse_arrays(files)).select(
        *sites.SOURCE_COLUMNS, "envelope"
    )


def transform_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each site's latest bronze file, and return the rows written to silver CSV."""
    root = new_scratch_path(spark)
    archive = read_table(spark, data_dir, "bronze_files")
    return sites.transform_newest_files(archive, root, Lake.scratch(spark).quarantine)


def load_latest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each site's latest silver file into a new history table, and return its rows."""
    table = open_table(spark, new_scratch_path(spark), SITE_SILVER_SCHEMA)
    sites.load_newest_files(read_table(spark, data_dir, "silver_files"), table)
    return table.read()


def gold_reports_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every site's daily reports, and return the rankings joined with their country means."""
    archive = read_table(spark, data_dir, "silver_files")
    gold = sites.report_from_files(archive, new_scratch_path(spark))
    return with_country_mean(gold.read_rankings(), gold.read_summaries(), gold.keys)


def sites_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every site from bronze to gold, and return summaries with history and ranking counts."""
    lake = Lake.scratch(spark)
    root = new_scratch_path(spark)
    history = open_table(spark, new_scratch_path(spark), SITE_SILVER_SCHEMA)
    archive = read_table(spark, data_dir, "bronze_files")
    gold = sites.bronze_to_gold(
        archive, root, history, lake.gold.folder, lake.quarantine
    )

    summaries = gold.read_summaries()
    history_counts = (
        history.read()
        .groupBy("site", "country")
        .agg(F.count("*").alias("history_rows"))
    )
    with_counts = summaries.join(history_counts, ["site", "country"], "left").fillna(
        0, "history_rows"
    )
    with_counts = with_counts.select(*summaries.columns, "history_rows")
    return with_ranked_row_count(with_counts, gold.read_rankings(), gold.keys)


def migrate_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all bronze files to JSON Lines, and return each record's JSON type, city and raw text."""
    archive = read_table(spark, data_dir, "bronze_files")
    records = sites.migrate_bronze(
        archive, new_scratch_path(spark), Lake.scratch(spark).quarantine
    )
    name_variant = F.try_variant_get(
        F.try_parse_json("envelope"), "$.city_metadata.name", "variant"
    )
    city_name = let(
        name_variant,
        lambda v: F.when(F.schema_of_variant(v) == "STRING", v.cast("string")),
    )
    columns = (
        *sites.SOURCE_COLUMNS,
        "json_kind",
        city_name.alias("city_name"),
        "envelope",
    )
    return prepare_for_json_parsing(records).select(*columns)


def migrate_silver_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all silver files into one typed table, and return it."""
    archive = read_table(spark, data_dir, "silver_files")
    return sites.migrate_silver(
        archive, new_scratch_path(spark), Lake.scratch(spark).quarantine
    )
