"""Ingestion jobs: build the location list, call the API and write the bronze layer."""

from datetime import datetime

from pyspark.sql import DataFrame

from airstrata.functions.clock import DEFAULT_ZONE, to_batch_id
from airstrata.operators.responses import (
    get_complete_pairs,
    get_run_times,
    resolve_calls,
    skipped_locations,
    to_bronze_records,
    with_outcome,
)
from airstrata.schemas import RESPONSES_SCHEMA
from airstrata.session import cached, materialize
from airstrata.sources import files
from airstrata.sources.lake import Lake
from airstrata.sources.locations import faulty_sites, explode_locations, parse_configs
from airstrata.sources.quarantine import Quarantine
from airstrata.sources.service import ServiceConfig, fetch_responses


def build_locations(configs: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return the locations from all site configs, quarantining sites without a valid list."""
    parsed = materialize(parse_configs(configs))
    quarantine.write("faulty_sites", faulty_sites(parsed))
    return explode_locations(parsed)


def fetch(
    locations: DataFrame,
    service: ServiceConfig,
    output_dir: str,
    run_utc: datetime,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Call both endpoints for every location, write the responses to `output_dir` and return them."""
    responses = fetch_responses(locations, service, run_utc, zone)
    files.write_prepartitioned(responses, output_dir, ["batch_id"], "parquet")
    partition_dirs = [f"batch_id={to_batch_id(run_utc)}"]
    return files.read_partitioned(
        locations.sparkSession, output_dir, RESPONSES_SCHEMA, subfolders=partition_dirs
    )


def ingest(
    responses: DataFrame,
    locations: DataFrame,
    lake: Lake,
    runs: DataFrame | None = None,
) -> None:
    """Write a bronze envelope per run and location where both calls succeeded; quarantine the rest.

    `runs` holds each run's `batch_id` and `run_utc`, and defaults to the runs in `responses`.
    """
    runs = materialize(get_run_times(responses)) if runs is None else runs
    with cached(resolve_calls(with_outcome(responses))) as calls:
        lake.bronze.write(to_bronze_records(get_complete_pairs(calls, locations), runs))
        skipped = skipped_locations(calls, locations, runs)
        lake.quarantine.write_batches("skipped_locations", skipped, runs)
