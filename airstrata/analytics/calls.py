"""Endpoint health metrics and fallback responses derived from the API call log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.analytics.neighbours import find_nearest_neighbours
from airstrata.functions.clock import seconds_between
from airstrata.operators.joins import cross_join_runs, lookup_join
from airstrata.operators.ordered import discrete_percentiles, value_counts
from airstrata.operators.responses import (
    ACCEPTED,
    WEATHER,
    filter_accepted,
    both_accepted,
    classify,
    get_run_times,
    resolve_calls,
    skipped_locations,
    with_outcome,
)
from airstrata.session import materialize

TOO_MANY_REQUESTS = 429


def summarize_endpoint_health(responses: DataFrame) -> DataFrame:
    """Compute success rate, throttled calls and exact latency percentiles per run and endpoint."""
    keys = ["batch_id", "endpoint"]
    calls = materialize(
        classify(responses, *keys, "location_id", "status", "elapsed_ms")
    )
    counts = calls.groupBy(*keys).agg(
        F.count("*").alias("calls"),
        F.count_distinct("location_id").alias("locations_called"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") == TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(F.col("status").isNull()).alias("unanswered"),
    )
    latencies = value_counts(calls, keys, F.col("elapsed_ms"))
    percentiles = discrete_percentiles(latencies, keys, {"p50_ms": 50, "p95_ms": 95})
    metrics = counts.withColumn("success_rate", F.col("accepted") / F.col("calls"))
    return metrics.join(percentiles.drop("total"), keys)


def get_latest_valid_weather(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each location's latest accepted weather response as of each run, with its age."""
    accepted = (
        filter_accepted(responses.filter(F.col("endpoint") == WEATHER))
        .groupBy("batch_id", "location_id")
        .agg(F.min("response_id").alias("response_id"))
    )
    source = F.struct("batch_id", "response_id", "run_utc")
    accepted_source = F.when(F.col("response_id").isNotNull(), source)
    location_window = Window.partitionBy("location_id").orderBy("batch_id")
    return (
        cross_join_runs(locations.select("location_id"), get_run_times(responses))
        .join(accepted, ["batch_id", "location_id"], "left")
        .withColumn(
            "source", F.last(accepted_source, ignorenulls=True).over(location_window)
        )
        .select(
            "batch_id",
            "location_id",
            F.col("source.batch_id").alias("source_batch_id"),
            "source.response_id",
            seconds_between("source.run_utc", "run_utc").alias("age_seconds"),
        )
    )


def find_fallback_responses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Match each skipped location to its nearest neighbour's responses from the same run.

    The response ids are null if no neighbour is in range or the neighbour was also skipped.
    """
    calls = materialize(resolve_calls(with_outcome(responses), keep=["response_id"]))
    accepted = calls.filter(both_accepted()).select(
        "batch_id",
        F.col("location_id").alias("nearest_id"),
        F.col("weather.response_id").alias("weather_response_id"),
        F.col("pollution.response_id").alias("pollution_response_id"),
    )
    skipped = (
        skipped_locations(calls, locations, get_run_times(responses))
        .join(find_nearest_neighbours(locations), "location_id", "left")
        .select("batch_id", "location_id", "nearest_id", "distance_km")
    )
    return lookup_join(skipped, accepted, ["batch_id", "nearest_id"], "left")
