from datetime import datetime

from airstrata.operators import cleaning
from airstrata.plans.transform import clean_flat
from airstrata.schemas import FLATTENED_SCHEMA
from airstrata.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import make_df, make_observations


def make_flattened_df(spark, *overrides):
    defaults = {"temperature_c": "20", "processed_timestamp": "2026-01-20 12:00:00"}
    return make_df(
        spark,
        make_observations(*(defaults | override for override in overrides)),
        FLATTENED_SCHEMA,
    )


def test_normalizes_strings_and_casts_numbers_and_timestamps(spark):
    dirty = {"city": "  Alba  ", "country": None, "weather_desc": "heavy rain"}
    measures = {"temperature_c": "15.5", "humidity_pct": "80", "wind_speed_ms": "x"}
    df = make_flattened_df(spark, dirty | measures)
    cleaned_df = cleaning.clean(df)
    row = cleaned_df.first()
    dtypes = dict(cleaned_df.dtypes)
    assert (row.city, row.country, row.weather_desc) == (
        "Alba",
        "Unknown",
        "Heavy rain",
    )
    assert (row.temperature_c, row.humidity_pct, row.wind_speed_ms) == (15.5, 80, None)
    assert row.processed_timestamp == datetime(2026, 1, 20, 12)
    assert (dtypes["temperature_c"], dtypes["processed_timestamp"]) == (
        "double",
        "timestamp_ntz",
    )


def test_trims_blanks_to_empty_strings_and_preserves_nulls(spark):
    row = cleaning.clean(
        make_flattened_df(spark, {"city": " ", "country": "  "})
    ).first()
    assert (row.city, row.country, row.weather_desc) == ("", "", None)


def test_rejected_rows_report_first_matching_reason(spark):
    df = make_flattened_df(
        spark,
        {"city": " Lomo", "temperature_c": "99"},
        {"city": "Lomo"},
        {"city": "lomo", "temperature_c": "59.99"},
        {"city": None},
        {"city": "Cold", "temperature_c": "-90"},
        {"city": "Hot", "temperature_c": "60"},
        {"city": "Junk", "temperature_c": "15f"},
    )
    assert [row.record_id for row in cleaning.clean(df).collect()] == [3]
    assert_same_rows(
        cleaning.get_rejected_rows(df).select("record_id", "reason", "first_record_id"),
        [
            (1, "out_of_range", None),
            (2, "duplicate", 1),
            (4, "no_city", None),
            (5, "out_of_range", None),
            (6, "out_of_range", None),
            (7, "no_temperature", None),
        ],
    )


def test_unparseable_timestamp_quarantines_only_its_batch(spark, lake):
    df = make_flattened_df(
        spark, {}, {"city": "Lomo", "processed_timestamp": "junk"}, {"batch_id": 2}
    )
    assert [row.record_id for row in clean_flat(df, lake.quarantine).collect()] == [3]
    assert_same_rows(lake.quarantine.read("failed_batches"), [(1, 1, 2)])


def test_cleaning_is_idempotent_and_accounts_for_every_row(spark, data_dir):
    df = read_table(spark, data_dir, "flat_observations")
    cleaned_df = cleaning.clean(df)
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)
    assert_same_rows(cleaning.clean(df.repartition(7)), cleaned_df)
    rejected_df = cleaning.get_rejected_rows(df).select("record_id")
    assert_same_rows(
        cleaned_df.select("record_id").union(rejected_df), df.select("record_id")
    )
