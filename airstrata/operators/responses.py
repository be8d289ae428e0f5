"""Transform logged API responses into bronze envelopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.documents import is_empty_value, is_json, json_object
from airstrata.operators.joins import broadcast_if_small, cross_join_runs
from airstrata.operators.rows import repartition_if_needed, with_column_evaluated_once

WEATHER = "weather"
POLLUTION = "air_pollution"
ACCEPTED = "accepted"

# Maps each response column to its endpoint after pivoting to one row per batch and location.
ENDPOINTS_BY_PREFIX = {"weather": WEATHER, "pollution": POLLUTION}


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add an `outcome` column: `accepted`, or the first validation check the response fails."""
    outcome = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "bad_status")
        .when(~is_json("body"), "invalid_body")
        .when(is_empty_value("body"), "empty_body")
        .otherwise(ACCEPTED)
    )
    return with_column_evaluated_once(
        repartition_if_needed(responses), "outcome", outcome
    )


def classify(responses: DataFrame, *columns: str) -> DataFrame:
    """Return distinct responses with `columns` and `outcome`, dropping bodies before deduplication."""
    return with_outcome(responses).select("response_id", *columns, "outcome").distinct()


def filter_accepted(responses: DataFrame) -> DataFrame:
    """Return responses with status 200 and a valid, non-empty JSON body."""
    ok_responses = responses.filter(F.col("status") == 200)
    return with_outcome(ok_responses).filter(F.col("outcome") == ACCEPTED)


def get_run_times(responses: DataFrame) -> DataFrame:
    """Return one row per batch with its run start time."""
    return responses.groupBy("batch_id").agg(F.min("run_utc").alias("run_utc"))


def resolve_calls(
    responses: DataFrame, keep: Sequence[str] = ("response_id", "received_at", "body")
) -> DataFrame:
    """Deduplicate responses and pivot by endpoint to one row per batch and location.

    `responses` must have an `outcome` column. Selects the first accepted response, falling back to
    the last attempt. The columns in `keep` are null unless the response was accepted. A single
    aggregation replaces two deduplications and a join.
    """
    is_accepted = F.col("outcome") == ACCEPTED
    sort_key = F.when(is_accepted, F.col("response_id")).otherwise(
        F.bitwise_not("response_id")
    )
    payload_columns = (F.when(is_accepted, F.col(name)).alias(name) for name in keep)
    response = F.struct(
        (~is_accepted).alias("failed"),
        sort_key.alias("turn"),
        "outcome",
        *payload_columns,
    )
    return responses.groupBy("batch_id", "location_id").agg(
        *(
            F.min(F.when(F.col("endpoint") == endpoint, response)).alias(prefix)
            for prefix, endpoint in ENDPOINTS_BY_PREFIX.items()
        )
    )


def get_complete_pairs(calls: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the resolved calls where both endpoints succeeded, joined to their locations.

    `city_metadata` is the location's `metadata` column if present, otherwise its name and coordinates.
    """
    default_metadata = F.to_json(
        F.struct("name", "lat", "lon"), {"ignoreNullFields": "false"}
    )
    metadata = (
        F.col("metadata") if "metadata" in locations.columns else default_metadata
    )
    return (
        calls.filter(both_accepted())
        .join(locations, "location_id")
        .select(
            "batch_id",
            "location_id",
            "name",
            "lat",
            "lon",
            metadata.alias("city_metadata"),
            *(
                F.col(f"{prefix}.response_id").alias(f"{prefix}_response_id")
                for prefix in ENDPOINTS_BY_PREFIX
            ),
            F.greatest("weather.received_at", "pollution.received_at").alias(
                "completed_at"
            ),
            *(
                F.col(f"{prefix}.body").alias(f"{prefix}_raw_data")
                for prefix in ENDPOINTS_BY_PREFIX
            ),
        )
    )


def skipped_locations(
    calls: DataFrame, locations: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each run and location without a complete response pair, with both call outcomes."""
    outcomes = calls.select(
        "batch_id",
        "location_id",
        *(
            F.struct(F.col(f"{prefix}.outcome")).alias(prefix)
            for prefix in ENDPOINTS_BY_PREFIX
        ),
    )
    return (
        cross_join_runs(
            locations.select("location_id", "name"), runs.select("batch_id")
        )
        .join(outcomes, ["batch_id", "location_id"], "left")
        .filter(~both_accepted())
        .select(
            "batch_id",
            "location_id",
            "name",
            *(
                F.coalesce(f"{p}.outcome", F.lit("no_call")).alias(f"{p}_outcome")
                for p in ENDPOINTS_BY_PREFIX
            ),
        )
    )


def build_envelope() -> Column:
    """Build the JSON envelope for a row returned by `get_complete_pairs`."""
    json_columns = (
        "city_metadata",
        *(f"{prefix}_raw_data" for prefix in ENDPOINTS_BY_PREFIX),
    )
    header = F.struct(F.col("completed_at").alias("ingestion_timestamp"))
    return json_object(header, **{name: name for name in json_columns})


def to_bronze_records(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Wrap each response pair in an envelope, using `location_id` as its position in the batch."""
    envelope = build_envelope()
    return pairs.join(broadcast_if_small(runs), "batch_id").select(
        F.col("location_id").alias("record_id"),
        "batch_id",
        "run_utc",
        envelope.alias("envelope"),
    )


def both_accepted() -> Column:
    """Return a predicate that is true when both resolved calls succeeded. Never null."""
    weather, pollution = (
        F.col(f"{prefix}.outcome").eqNullSafe(ACCEPTED)
        for prefix in ENDPOINTS_BY_PREFIX
    )
    return weather & pollution
