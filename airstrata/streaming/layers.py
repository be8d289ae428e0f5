"""Streaming queries that move data between lake layers."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airstrata.functions.clock import DEFAULT_ZONE
from airstrata.operators import cleaning, flatten, responses
from airstrata.operators.batches import (
    Partition,
    collect_batch_ids,
    filter_by_batches,
    filter_by_partitions,
    newest_partitions,
    collect_partitions,
)
from airstrata.operators.joins import lookup_join
from airstrata.operators.rows import first_per_key
from airstrata.plans import load, report
from airstrata.schemas import DOUBLE, LONG, SILVER_SCHEMA, STRING, TIMESTAMP_NTZ, schema
from airstrata.session import cached
from airstrata.sources import files
from airstrata.sources.bronze import BronzeStore
from airstrata.sources.gold import GoldStore
from airstrata.sources.lake import Lake
from airstrata.sources.stored import Table
from airstrata.streaming.deliveries import MICRO_BATCH_FIELD, MicroBatchStore, start
from airstrata.streaming.monitors import MovingMeans

PAIRS_SCHEMA = schema(
    batch_id=LONG,
    location_id=LONG,
    name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    weather_response_id=LONG,
    pollution_response_id=LONG,
    completed_at=TIMESTAMP_NTZ,
    weather_raw_data=STRING,
    pollution_raw_data=STRING,
)


def pair_responses(
    stream: DataFrame,
    locations: DataFrame,
    pairs_folder: str,
    state_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write both response bodies for a run and location as soon as both endpoints succeed.

    Each micro-batch appends the pairs it completes. A batch is overwritten only when a late
    response supersedes a stored one.
    """
    write_options = {"folder": pairs_folder, "keys": ["batch_id"]}
    process_micro_batch = partial(
        _write_completed_pairs,
        build=lambda calls_df, _: responses.get_complete_pairs(calls_df, locations),
        replace=partial(files.overwrite_partitions, **write_options),
        extend=partial(files.extend_partitions, **write_options),
        state_folder=state_folder,
    )
    return start(stream, process_micro_batch, state_folder, trigger_interval)


def read_pairs(spark: SparkSession, pairs_folder: str) -> DataFrame:
    """Read the response pairs written by `pair_responses`."""
    return files.read_partitioned(spark, pairs_folder, PAIRS_SCHEMA)


def responses_to_bronze(
    stream: DataFrame,
    locations: DataFrame,
    bronze: BronzeStore,
    state_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like `pair_responses`, but write each pair as a bronze envelope for the downstream query."""

    def build_bronze_records(calls_df: DataFrame, runs_df: DataFrame) -> DataFrame:
        return responses.to_bronze_records(
            responses.get_complete_pairs(calls_df, locations), runs_df
        )

    process_micro_batch = partial(
        _write_completed_pairs,
        build=build_bronze_records,
        replace=bronze.write,
        extend=bronze.extend,
        state_folder=state_folder,
    )
    return start(stream, process_micro_batch, state_folder, trigger_interval)


def bronze_to_silver(
    stream: DataFrame,
    lake: Lake,
    state_folder: str,
    trigger_interval: str | None = None,
    time_zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Merge incoming bronze records into their silver batches, parsing each envelope only once.

    A late record can supersede a stored duplicate and then fail validation itself, so a batch may
    shrink or become empty. Only such batches are overwritten.
    """
    return start(
        stream,
        partial(_merge_into_silver, lake, state_folder, time_zone),
        state_folder,
        trigger_interval,
    )


def bronze_to_gold(
    stream: DataFrame,
    lake: Lake,
    means: MovingMeans,
    state_folder: str,
    trigger_interval: str | None = None,
    time_zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Like `bronze_to_silver`, but also refresh reports and moving means after each micro-batch."""

    def process_micro_batch(rows: DataFrame, delivery: int) -> None:
        affected_partitions, nonempty_partitions = _merge_into_silver(
            lake, state_folder, time_zone, rows, delivery
        )
        report.refresh_stale_reports(lake, affected_partitions, nonempty_partitions)
        means.revise(
            lake.silver.read(affected_partitions),
            {batch_id for _, batch_id in affected_partitions},
            delivery,
        )

    return start(stream, process_micro_batch, state_folder, trigger_interval)


def silver_to_gold(
    stream: DataFrame,
    gold: GoldStore,
    state_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Overwrite a date's reports whenever its latest known batch receives rows.

    Rows from older batches can never appear in a report, so they are discarded.
    """
    spark = stream.sparkSession
    store = MicroBatchStore(spark, f"{state_folder}/inbox", SILVER_SCHEMA)

    def mark_seen_and_check_latest(day: date, batch_id: int) -> bool:
        seen_folder = f"{state_folder}/seen/{day}"
        files.touch(spark, f"{seen_folder}/batch_id={batch_id}")
        return (
            batch_id == files.list_partition_values(spark, seen_folder, "batch_id")[-1]
        )

    def process_micro_batch(rows: DataFrame, delivery: int) -> None:
        latest_partitions = [
            p for p in newest_partitions(rows) if mark_seen_and_check_latest(*p)
        ]
        if latest_partitions:
            received_df = store.read(
                store.add(filter_by_partitions(rows, latest_partitions), delivery)
            )
            latest_df = first_per_key(
                received_df, ["batch_id", "record_id"], F.desc(MICRO_BATCH_FIELD.name)
            )
            report.publish(filter_by_partitions(latest_df, latest_partitions), gold)

    return start(stream, process_micro_batch, state_folder, trigger_interval)


def silver_to_history(
    stream: DataFrame,
    table: Table,
    state_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append incoming rows that are missing from the table, one whole micro-batch at a time."""
    return start(
        stream,
        lambda rows, _: load.load_missing_rows(rows, table),
        state_folder,
        trigger_interval,
    )


def _write_completed_pairs(
    rows: DataFrame,
    delivery: int,
    *,
    build: Callable[[DataFrame, DataFrame], DataFrame],
    replace: Callable[[DataFrame], None],
    extend: Callable[[DataFrame], None],
    state_folder: str,
) -> None:
    """Store a micro-batch of responses and write `build`'s output for resolved calls and run times.

    Only locations present in the micro-batch are resolved again. On a retry, some of its pairs
    may already have been written, so its batches are overwritten.
    """
    spark = rows.sparkSession
    marker_path = f"{state_folder}/tried/{delivery}"
    is_retry = files.exists(spark, marker_path)
    files.touch(spark, marker_path)

    accepted_df = responses.filter_accepted(rows).drop("elapsed_ms", "status", "error")
    store = MicroBatchStore(spark, f"{state_folder}/inbox", accepted_df.schema)
    batch_ids = set(store.add(accepted_df, delivery))
    received_df = store.read(batch_ids)
    runs_df = responses.get_run_times(received_df)
    if is_retry or store.deliveries_with(batch_ids) <= {delivery}:
        replace(build(responses.resolve_calls(received_df), runs_df))
        return

    join_keys = ["batch_id", "location_id"]
    is_new = F.col(MICRO_BATCH_FIELD.name) == delivery
    incoming_keys_df = received_df.filter(is_new).select(join_keys).distinct()
    with cached(
        lookup_join(received_df, incoming_keys_df, join_keys, "left_semi")
    ) as affected_df:
        previous_df = responses.resolve_calls(affected_df.filter(~is_new)).filter(
            responses.both_accepted()
        )
        current_df = responses.resolve_calls(affected_df)
        stale_batch_ids = set(collect_batch_ids(previous_df.subtract(current_df)))
        if stale_batch_ids:
            replace(
                build(
                    responses.resolve_calls(
                        filter_by_batches(received_df, stale_batch_ids)
                    ),
                    runs_df,
                )
            )
        if append_batch_ids := batch_ids - stale_batch_ids:
            completed_df = current_df.join(
                previous_df.select(join_keys), join_keys, "left_anti"
            )
            extend(build(filter_by_batches(completed_df, append_batch_ids), runs_df))


def _merge_into_silver(
    lake: Lake, state_folder: str, time_zone: str, rows: DataFrame, delivery: int
) -> tuple[set[Partition], set[Partition]]:
    """Merge a micro-batch of bronze records into silver.

    New rows are appended if a partition holds exactly the earlier rows that remain after cleaning.
    Otherwise (a row was superseded, or this is a retry), the partition is overwritten.

    Returns the affected partitions that exist in storage, and the subset that is non-empty.
    """
    parsed_df = flatten.parse_envelopes(rows)
    store = MicroBatchStore(
        lake.silver.spark, f"{state_folder}/inbox", parsed_df.schema
    )
    partition_keys_df = cleaning.add_processing_time(rows, time_zone).select(
        "batch_date", "batch_id"
    )
    with cached(partition_keys_df.distinct()) as partitions_df:
        # There is one row per run and date, so a single task can read them without another shuffle.
        batch_ids_df = partitions_df.coalesce(1)
        affected_partitions = collect_partitions(batch_ids_df)
        records_df = store.read_records(store.add(parsed_df, delivery, batch_ids_df))
        malformed_df = flatten.malformed(records_df).distinct()
        lake.quarantine.write_batches("malformed_records", malformed_df, batch_ids_df)

    cleaned_df = cleaning.to_silver(flatten.filter_well_formed(records_df), time_zone)
    existing_partitions = lake.silver.existing(affected_partitions)
    if not existing_partitions:
        lake.silver.write(cleaned_df)
        written_partitions = lake.silver.existing(affected_partitions)
        return written_partitions, written_partitions

    with cached(cleaned_df):
        is_new = F.col(MICRO_BATCH_FIELD.name) == delivery
        nonempty_partitions = collect_partitions(cleaned_df)
        stored_keys_df = lake.silver.read(existing_partitions).select(
            "batch_date", "batch_id", "record_id"
        )
        expected_keys_df = cleaned_df.filter(~is_new).select(stored_keys_df.columns)
        stale_partitions = collect_partitions(
            _symmetric_difference(expected_keys_df, stored_keys_df)
        )
        if stale_partitions:
            lake.silver.write(
                filter_by_partitions(cleaned_df, stale_partitions),
                emptied=stale_partitions - nonempty_partitions,
            )
        lake.silver.extend(
            filter_by_partitions(
                cleaned_df.filter(is_new), affected_partitions - stale_partitions
            )
        )
    return (
        lake.silver.existing(affected_partitions),
        affected_partitions & nonempty_partitions,
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows found in exactly one input, scanning each once. Nulls compare equal."""
    tagged_df = left.withColumn("side", F.lit(0)).unionByName(
        right.withColumn("side", F.lit(1))
    )
    grouped_df = tagged_df.groupBy(left.columns).agg(
        (F.min("side") == F.max("side")).alias("alone")
    )
    return grouped_df.filter("alone").drop("alone")
