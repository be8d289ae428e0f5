import csv
import io
import random
from datetime import date

import pytest

from airstrata.operators.batches import get_latest_batch
from airstrata.plans import transform
from airstrata.schemas import OBSERVATION_FIELDS
from airstrata.sources.lake import Lake
from tests.compare import assert_same_rows
from tests.samples import DAY, NOON, bronze, read_data_files, envelope, silver


def test_writes_csv_to_zero_padded_partitions_and_quarantines_malformed_records(
    spark, lake
):
    other_location_envelope = envelope({"city_metadata.lat": 1.0})
    transform.transform(
        bronze(spark, envelope(), "3", envelope(temp=1), other_location_envelope), lake
    )
    ((path, text),) = read_data_files(lake.silver.folder).items()
    assert path.startswith("year=2026/month=01/day=05/batch_id=1/")
    assert text.splitlines()[0] == ",".join([*OBSERVATION_FIELDS, "record_id"])
    stored_df = lake.silver.read().select("record_id", "processed_timestamp")
    assert_same_rows(stored_df, [(1, NOON), (4, NOON)])
    assert lake.quarantine.read("malformed_records").collect() == [
        (2, 1, "not_object", "3")
    ]


def test_timezone_determines_partition_date(spark, lake):
    transform.transform(bronze(spark, envelope()), lake, "Pacific/Auckland")
    assert lake.silver.partitions() == [(date(2026, 1, 6), 1)]


def test_rerun_overwrites_only_its_batch_partition(spark, lake):
    lake.silver.write(silver(spark, {}, {}, {"batch_id": 2}))
    transform.transform(bronze(spark, envelope(city="New")), lake)
    assert_same_rows(
        lake.silver.read().select("batch_id", "city"), [(1, "New"), (2, "Alba")]
    )


def test_rerun_without_malformed_records_clears_batch_quarantine(spark, lake):
    transform.transform(bronze(spark, "3").union(bronze(spark, "3", batch_id=2)), lake)
    transform.transform(bronze(spark, envelope()), lake)
    assert [
        row.batch_id for row in lake.quarantine.read("malformed_records").collect()
    ] == [2]


def test_skips_silver_write_when_all_rows_are_invalid(spark, lake):
    transform.transform(bronze(spark, envelope(temp=99)), lake)
    assert read_data_files(lake.silver.folder) == {}


def test_get_latest_batch_raises_on_empty_bronze(lake):
    with pytest.raises(FileNotFoundError):
        get_latest_batch(lake.bronze.read())


@pytest.mark.parametrize("silver_format", ["csv", "parquet"])
def test_backfill_replaces_entire_batches_across_date_partitions(
    spark, tmp_path, silver_format
):
    lake = Lake.under(spark, str(tmp_path), silver_format)
    other_day = date(2026, 1, 4)
    misdated_rows = [
        {"batch_date": other_day},
        {"batch_date": other_day, "batch_id": 0},
    ]
    lake.silver.write(silver(spark, {}, *misdated_rows, {"batch_id": 2}))
    bronze_df = bronze(spark, envelope(city="New")).union(
        bronze(spark, "3", batch_id=2, first_id=9)
    )
    for _ in range(2):
        assert transform.backfill(bronze_df, lake) == {(DAY, 1)}
        stored_df = lake.silver.read().select("batch_id", "city")
        assert_same_rows(stored_df, [(0, "Alba"), (1, "New"), (2, "Alba")])
    assert lake.silver.newest_partitions([other_day, DAY]) == [(other_day, 0), (DAY, 2)]


def test_arbitrary_text_round_trips_with_spark_and_python_csv_readers(spark, lake):
    rng = random.Random(3)
    alphabet = [
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "ñ",
        "NA",
        "\U0001f326",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(600)]
    texts += ["\ufdd0", "\uffff"]
    overrides = (
        {"city": text, "weather_desc": text or None, "co_level": 1 / 3}
        for text in texts
    )
    silver_df = silver(spark, *overrides)
    lake.silver.write(silver_df)
    assert_same_rows(lake.silver.read(), silver_df)
    (content,) = read_data_files(lake.silver.folder).values()
    cities = [row["city"] for row in csv.DictReader(io.StringIO(content, newline=""))]
    assert sorted(cities) == sorted(texts)


def test_date_filter_prunes_partitions(spark, lake, capsys):
    lake.silver.write(
        silver(spark, {}, {"batch_date": date(2026, 1, 4), "batch_id": 0})
    )
    assert len(lake.silver.read_day(DAY).inputFiles()) == 1
    lake.silver.read().filter(f"batch_date = DATE '{DAY}'").explain("formatted")
    assert "PartitionFilters" in capsys.readouterr().out
