"""Test how individual late, duplicate and new rows affect persisted streaming output."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from airstrata.schemas import LOCATIONS_SCHEMA, LONG, schema
from airstrata.sources import files
from airstrata.streaming import layers
from airstrata.streaming.deliveries import UpsertTable
from airstrata.streaming.monitors import DangerAlerts, LatestConditions, MovingMeans
from tests.compare import assert_same_rows
from tests.reads import capture_file_scans
from tests.samples import (
    DAY,
    NOON_UTC,
    StreamFeeder,
    make_endpoint_overrides,
    bronze,
    make_responses,
    read_data_files,
    envelope,
    make_df,
    make_observations,
    make_bronze_records,
)


@pytest.fixture
def silver_feed(spark, tmp_path):
    return StreamFeeder(spark, tmp_path, "silver_observations")


@pytest.fixture
def locations(spark):
    return make_df(
        spark, [(1, "Alba", 1.5, 2.0), (2, "Cima", 5.0, 6.0)], LOCATIONS_SCHEMA
    )


def test_bronze_is_rewritten_only_when_response_is_superseded(
    spark, tmp_path, lake, locations
):
    feeder = StreamFeeder(spark, tmp_path, "api_responses")
    start_query = partial(
        layers.responses_to_bronze, feeder.stream, locations, lake.bronze, feeder.state
    )
    late_response, *responses = make_responses(
        {"body": '{"called":"first"}'},
        *make_endpoint_overrides(),
        *make_endpoint_overrides(location_id=2),
    )

    def read_late_flags():
        is_late = F.col("envelope").contains(late_response["body"])
        return lake.bronze.read().select("record_id", is_late)

    feeder.deliver(responses[:3], start_query)
    initial_files = read_data_files(lake.bronze.folder)
    feeder.deliver([responses[0], responses[3]], start_query)
    assert initial_files.items() < read_data_files(lake.bronze.folder).items()
    assert_same_rows(read_late_flags(), [(1, False), (2, False)])
    feeder.deliver([late_response], start_query)
    assert_same_rows(read_late_flags(), [(1, True), (2, False)])


def test_pairs_written_before_crash_are_not_duplicated(
    spark, tmp_path, locations, monkeypatch
):
    feeder = StreamFeeder(spark, tmp_path, "api_responses")
    pairs_dir = str(tmp_path / "pairs")
    start_query = partial(
        layers.pair_responses, feeder.stream, locations, pairs_dir, feeder.state
    )
    responses = make_responses(
        *make_endpoint_overrides(), *make_endpoint_overrides(location_id=2)
    )
    original_extend = files.extend_partitions

    def extend_and_crash(*args, **kwargs):
        original_extend(*args, **kwargs)
        raise OSError("stopped after the write")

    feeder.deliver(responses[:3], start_query)
    with monkeypatch.context() as patch:
        patch.setattr(files, "extend_partitions", extend_and_crash)
        with pytest.raises(StreamingQueryException, match="stopped after the write"):
            feeder.deliver(responses[3:], start_query)
    start_query().awaitTermination()
    assert_same_rows(
        layers.read_pairs(spark, pairs_dir).select("location_id"), [(1,), (2,)]
    )


def test_late_invalid_record_can_empty_its_batch(spark, tmp_path, lake):
    feeder = StreamFeeder(spark, tmp_path, "bronze_records")
    start_query = partial(layers.bronze_to_silver, feeder.stream, lake, feeder.state)
    feeder.deliver(make_bronze_records(envelope(), first_id=2), start_query)
    assert lake.silver.read().count() == 1
    feeder.deliver(make_bronze_records(envelope(temp=99), first_id=1), start_query)
    assert lake.silver.read().count() == 0
    assert [
        len(text.splitlines()) for text in read_data_files(lake.silver.folder).values()
    ] == [1]


@pytest.mark.parametrize("follower", ["rows", "store", "chain"])
def test_batch_split_across_micro_batches_counts_once_in_moving_means(
    spark, tmp_path, lake, follower
):
    feeder = StreamFeeder(spark, tmp_path, "bronze_records")
    means = MovingMeans(spark, f"{tmp_path}/means")

    def start_query():
        if follower == "chain":
            return layers.bronze_to_gold(feeder.stream, lake, means, feeder.state)
        layers.bronze_to_silver(feeder.stream, lake, feeder.state).awaitTermination()
        if follower == "store":
            return means.follow_store(lake.silver)
        return means.follow(lake.silver.stream())

    def read_aggregates():
        return means.read().select("row_count", "mean_temperature_c")

    feeder.deliver(make_bronze_records(envelope(temp=10), first_id=5), start_query)
    initial_files = read_data_files(lake.silver.folder)
    feeder.deliver(
        make_bronze_records(envelope(city="Cima", temp=20), first_id=6), start_query
    )
    assert initial_files.items() < read_data_files(lake.silver.folder).items()
    if follower == "rows":
        feeder.deliver(
            make_bronze_records(envelope(city="Cima", temp=30), first_id=6), start_query
        )
        assert_same_rows(read_aggregates(), [(2, 20.0)] * 6)
    else:
        assert_same_rows(read_aggregates(), [(2, 15.0)] * 6)
        assert lake.gold.read_rankings().count() == (2 if follower == "chain" else 0)
        feeder.deliver(
            make_bronze_records(envelope(temp=99), envelope(city="Cima", temp=99)),
            start_query,
        )
        assert read_aggregates().isEmpty() and lake.gold.read_rankings().isEmpty()


def test_appending_to_batch_avoids_redundant_scans(spark, tmp_path, lake):
    """Expect two inbox scans (quarantine, silver) and three silver scans (its check, reports, means)."""
    feeder = StreamFeeder(spark, tmp_path, "bronze_records")
    means = MovingMeans(spark, f"{tmp_path}/means")
    start_query = partial(
        layers.bronze_to_gold, feeder.stream, lake, means, feeder.state
    )
    feeder.deliver(make_bronze_records(envelope(), None), start_query)
    with capture_file_scans(spark) as scans:
        feeder.deliver(
            make_bronze_records(envelope(city="Cima"), first_id=3), start_query
        )
    paths = (f"{feeder.state}/inbox", lake.silver.folder)
    assert [sum(path in scan for scan in scans) for path in paths] == [2, 3]


def test_null_duplicate_and_corrected_records_count_once(spark, tmp_path, lake):
    feeder = StreamFeeder(spark, tmp_path, "bronze_records")
    means = MovingMeans(spark, f"{tmp_path}/means")
    start_query = partial(
        layers.bronze_to_gold, feeder.stream, lake, means, feeder.state
    )
    null_id_record = (None, 1, NOON_UTC, envelope())
    initial_records = make_bronze_records(
        None, envelope(city=None)
    ) * 2 + make_bronze_records(envelope(), batch_id=2, first_id=8)
    feeder.deliver([null_id_record, *initial_records], start_query)
    assert lake.quarantine.read("malformed_records").count() == 1
    older_batch_paths = {
        path for path in read_data_files(lake.silver.folder) if "batch_id=1" in path
    }

    feeder.deliver([], start_query)
    superseding_records = make_bronze_records(envelope(temp=99), batch_id=2, first_id=7)
    feeder.deliver(
        make_bronze_records(envelope(city="Cima")) * 2 + superseding_records,
        start_query,
    )
    assert older_batch_paths < read_data_files(lake.silver.folder).keys()
    assert_same_rows(
        lake.silver.read().select("record_id", "city"), [(None, "Alba"), (1, "Cima")]
    )
    assert_same_rows(lake.gold.read_rankings().select("city"), [("Alba",), ("Cima",)])
    assert_same_rows(means.read().select("row_count"), [(2,)] * 6)
    assert lake.quarantine.read("malformed_records").isEmpty()


def test_gold_ignores_older_batches_and_deduplicates_rows(silver_feed, lake):
    start_query = partial(
        layers.silver_to_gold, silver_feed.stream, lake.gold, silver_feed.state
    )
    for _ in range(2):
        silver_feed.deliver(make_observations({"batch_id": 2}), start_query)
    initial_files = read_data_files(lake.gold.folder)
    silver_feed.deliver(
        make_observations({"record_id": 5, "pm2_5_level": 99.0}), start_query
    )
    assert read_data_files(lake.gold.folder) == initial_files
    assert lake.gold.read_rankings().count() == 1


def test_late_batch_splits_open_alert(spark, silver_feed):
    alerts = DangerAlerts(spark, silver_feed.state)

    def feed_levels(levels_by_batch):
        rows = (
            {"batch_id": batch_id, "pm2_5_level": level}
            for batch_id, level in levels_by_batch.items()
        )
        silver_feed.deliver(
            make_observations(*rows), partial(alerts.follow, silver_feed.stream)
        )

    feed_levels({1: 50.0, 2: 60.0, 3: 40.0, 5: 70.0})
    assert_same_rows(alerts.read(), [("Alba", 2, None, 3, 70.0)])
    feed_levels({4: 35.0})
    assert_same_rows(
        alerts.read(), [("Alba", 2, 4, 2, 60.0), ("Alba", 5, None, 1, 70.0)]
    )


def test_in_order_batches_extend_alert_without_rescanning_older_readings(
    spark, silver_feed, tmp_path
):
    alerts = DangerAlerts(spark, silver_feed.state)
    for batch_id, level in enumerate((70.0, 40.0, 20.0)):
        rows = make_observations({"batch_id": batch_id, "pm2_5_level": level})
        silver_feed.deliver(rows, partial(alerts.follow, silver_feed.stream))
        for file in (tmp_path / "state/levels").rglob("*.parquet"):
            file.write_text("Made up for the test: reading this file would fail.")
    assert_same_rows(alerts.read(), [("Alba", 0, 2, 2, 70.0)])


def test_running_streams_process_batches_written_after_startup(spark, lake, tmp_path):
    conditions = LatestConditions(spark, str(tmp_path / "conditions"))
    trigger_interval = "200 milliseconds"
    queries = [
        layers.bronze_to_silver(
            lake.bronze.stream(), lake, str(tmp_path / "state"), trigger_interval
        ),
        conditions.follow(lake.silver.stream(), trigger_interval),
    ]
    try:
        for batch_id in (1, 2):
            lake.bronze.write(bronze(spark, envelope(), batch_id=batch_id))
            for query in queries:
                query.processAllAvailable()
            assert_same_rows(
                conditions.read().select("batch_date", "batch_id"), [(DAY, batch_id)]
            )
    finally:
        for query in queries:
            query.stop()


def test_upsert_table_compacts_without_data_loss(spark, tmp_path):
    table_schema = schema(key=LONG, value=LONG)
    table = UpsertTable(spark, str(tmp_path), table_schema, ["key"], max_parts=3)
    for micro_batch_id in range(4):
        table.upsert(
            make_df(
                spark,
                [(micro_batch_id, micro_batch_id), (9, micro_batch_id)],
                table_schema,
            ),
            micro_batch_id,
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (9, 3)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
