"""Queries on locations and API responses."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.analytics import calls
from airstrata.operators import responses
from airstrata.plans import ingest
from airstrata.sources.lake import Lake
from airstrata.sources.tables import read_table

PAIR_COLUMNS = (
    "batch_id",
    "location_id",
    "name",
    "weather_response_id",
    "pollution_response_id",
    "completed_at",
)


def locations_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the locations from each site's YAML config."""
    configs_df = read_table(spark, data_dir, "location_configs")
    return ingest.build_locations(configs_df, Lake.scratch(spark).quarantine).drop(
        "metadata"
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each response as accepted for ingestion or with its rejection reason."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return responses.classify(
        responses_df, "batch_id", "location_id", "endpoint", "status"
    )


def successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged responses accepted for ingestion, including their bodies."""
    accepted_df = responses.filter_accepted(
        read_table(spark, data_dir, "api_responses")
    )
    return accepted_df.select(
        "response_id", "batch_id", "location_id", "endpoint", "body"
    )


def pair_complete_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the accepted weather and pollution responses for each run and location."""
    return _read_complete_pairs(spark, data_dir).select(*PAIR_COLUMNS)


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bronze record from each complete response pair without writing it."""
    runs_df = responses.get_run_times(read_table(spark, data_dir, "api_responses"))
    return responses.to_bronze_records(_read_complete_pairs(spark, data_dir), runs_df)


def skipped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with no envelope in each run, with the outcomes of both API calls."""
    responses_df = read_table(spark, data_dir, "api_responses")
    resolved_calls_df = responses.resolve_calls(
        responses.with_outcome(responses_df), keep=()
    )
    locations_df = read_table(spark, data_dir, "locations")
    return responses.skipped_locations(
        resolved_calls_df, locations_df, responses.get_run_times(responses_df)
    )


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all logged runs, and return the envelopes stored in bronze."""
    lake = Lake.scratch(spark)
    responses_df = read_table(spark, data_dir, "api_responses")
    ingest.ingest(responses_df, read_table(spark, data_dir, "locations"), lake)
    return lake.bronze.read_envelopes()


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize success rate, throttling and latency per run and endpoint."""
    return calls.summarize_endpoint_health(read_table(spark, data_dir, "api_responses"))


def last_good_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid weather response per location as of each run, for use as a fallback."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return calls.get_latest_valid_weather(
        responses_df, read_table(spark, data_dir, "locations")
    )


def neighbour_stand_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fallback responses for skipped locations from their nearest neighbour in the same run."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return calls.find_fallback_responses(
        responses_df, read_table(spark, data_dir, "locations")
    )


def _read_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted_df = responses.filter_accepted(
        read_table(spark, data_dir, "api_responses")
    )
    locations_df = read_table(spark, data_dir, "locations")
    return responses.get_complete_pairs(
        responses.resolve_calls(accepted_df), locations_df
    )
