"""Test that streams match batch results despite out-of-order rows and one failure per micro-batch."""

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from airstrata.operators.reports import with_country_mean
from airstrata.queries import streams_sql
from airstrata.queries.bronze_sql import BRONZE_REJECTS
from airstrata.queries.history import copy_history_table
from airstrata.queries.ingestion import PAIR_COLUMNS
from airstrata.sources.lake import Lake
from airstrata.sources.tables import read_table
from airstrata.streaming import layers
from airstrata.streaming.monitors import DangerAlerts, LatestConditions, MovingMeans
from tests.compare import assert_matches_sql
from tests.samples import StreamFeeder
from tests.together import run_checks_concurrently


def feed_out_of_order(feeder, data_dir, start_query):
    """Feed older rows, newer rows, then a withheld random 10% as late data, restarting on failure."""
    table = pq.read_table(f"{data_dir}/{feeder.table}.parquet").sort_by("batch_id")
    chunk_ids = np.arange(len(table)) * 2 // len(table)
    chunk_ids[np.random.default_rng(4).random(len(table)) < 0.1] = 2
    for chunk_id in range(3):
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            feeder.deliver(table.filter(chunk_ids == chunk_id), start_query)
        start_query().awaitTermination()


def check_pairs_recovery(spark, data_dir, folder):
    feeder = StreamFeeder(spark, folder, "api_responses")
    pairs_dir = str(folder / "pairs")
    locations = read_table(spark, data_dir, "locations")
    start_query = partial(
        layers.pair_responses, feeder.stream, locations, pairs_dir, feeder.state
    )
    feed_out_of_order(feeder, data_dir, start_query)
    payload_columns = ["weather_raw_data", "pollution_raw_data"]
    complete_pairs_df = layers.read_pairs(spark, pairs_dir).dropna(
        subset=payload_columns
    )
    assert_matches_sql(
        complete_pairs_df.select(*PAIR_COLUMNS),
        streams_sql.STREAM_PAIR_RESPONSES,
        data_dir,
    )


def silver(spark, data_dir, folder):
    feeder = StreamFeeder(spark, folder, "bronze_records")
    lake = Lake.under(spark, str(folder))
    start_query = partial(layers.bronze_to_silver, feeder.stream, lake, feeder.state)
    feed_out_of_order(feeder, data_dir, start_query)
    assert_matches_sql(
        lake.silver.read(), streams_sql.STREAM_BRONZE_TO_SILVER, data_dir
    )
    assert_matches_sql(
        lake.quarantine.read("malformed_records"), BRONZE_REJECTS, data_dir
    )


def gold(spark, data_dir, folder):
    feeder = StreamFeeder(spark, folder, "silver_observations")
    store = Lake.under(spark, str(folder)).gold
    start_query = partial(layers.silver_to_gold, feeder.stream, store, feeder.state)
    feed_out_of_order(feeder, data_dir, start_query)
    report_df = with_country_mean(store.read_rankings(), store.read_summaries())
    assert_matches_sql(report_df, streams_sql.STREAM_GOLD_REPORTS, data_dir)


def history(spark, data_dir, folder):
    feeder = StreamFeeder(spark, folder, "silver_observations")
    table = copy_history_table(spark, data_dir)
    start_query = partial(layers.silver_to_history, feeder.stream, table, feeder.state)
    feed_out_of_order(feeder, data_dir, start_query)
    assert_matches_sql(table.read(), streams_sql.STREAM_HISTORY_LOAD, data_dir)


def check_monitor_recovery(kind, expected_sql, spark, data_dir, folder):
    feeder = StreamFeeder(spark, folder, "silver_observations")
    monitor = kind(spark, feeder.state)
    feed_out_of_order(feeder, data_dir, partial(monitor.follow, feeder.stream))
    assert_matches_sql(monitor.read(), expected_sql, data_dir)


RECOVERY_CHECKS = {
    "pairs": check_pairs_recovery,
    "silver": silver,
    "gold": gold,
    "history": history,
    "alerts": partial(
        check_monitor_recovery, DangerAlerts, streams_sql.STREAM_DANGER_ALERTS
    ),
    "conditions": partial(
        check_monitor_recovery, LatestConditions, streams_sql.STREAM_LATEST_CONDITIONS
    ),
    "means": partial(
        check_monitor_recovery, MovingMeans, streams_sql.STREAM_SLIDING_COUNTRY_MEANS
    ),
}


@pytest.fixture(scope="module")
def failing_once():
    """Fail each micro-batch's first attempt after it writes output but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batches = set()

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail_once(batch_df, micro_batch_id):
            process_batch(batch_df, micro_batch_id)
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if (query_id, micro_batch_id) not in failed_batches:
                failed_batches.add((query_id, micro_batch_id))
                raise OSError("stopped before the commit")

        return original_foreach_batch(writer, process_and_fail_once)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, tmp_path_factory, failing_once):
    tmp_dirs = {name: tmp_path_factory.mktemp(name) for name in RECOVERY_CHECKS}
    yield from run_checks_concurrently(
        request, lambda name: RECOVERY_CHECKS[name](spark, data_dir, tmp_dirs[name])
    )


@pytest.mark.parametrize("name", RECOVERY_CHECKS)
def test_stream_matches_batch_result_after_recovery(checks, name):
    checks(name=name).result()
