import sys
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstrata.functions import clock, documents, labels, numbers, text
from tests.samples import NAN, make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = make_df(spark, [(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(column_fn("value")).collect()]

    return evaluate


def test_to_number_parses_only_finite_decimal_literals(apply):
    valid = {"15.5": 15.5, "80": 80.0, " +1e2\t": 100.0, "-.5": -0.5, "7.": 7.0}
    invalid = [
        None,
        "",
        "abc",
        "15f",
        "1d",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1,5",
        "\xa01",
        "١",
    ]
    assert apply(numbers.to_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_rounding_is_half_even_on_the_scaled_double(apply):
    values = [
        0.125,
        1.015,
        0.545,
        10.125,
        *np.random.default_rng(0).normal(0, 9, 500).round(3),
    ]
    rounded = apply(numbers.round_scaled, values, "double")
    assert rounded[:4] == [0.12, 1.01, 0.55, 10.12]
    assert rounded == np.round(values, 2).tolist()


def test_strip_matches_python_for_unicode_whitespace(apply):
    whitespace = [c for c in map(chr, range(sys.maxunicode)) if c.isspace()]
    assert sorted(text.WHITE_SPACE) == whitespace
    values = [f"{c}a{c}b{c}" for c in (*whitespace, "\u200b", "\ufeff")]
    assert apply(text.strip, values) == [value.strip() for value in values]


def test_capitalize_lowercases_all_but_first_character(apply):
    values = ["heavy RAIN", "ñUBLO bajo", "", None]
    assert apply(text.capitalize, values) == ["Heavy rain", "Ñublo bajo", "", None]


@pytest.mark.parametrize(
    ("scale", "values"),
    [
        (labels.PM25, [-1, 11.99, 12, 35, 35.01, 55, 55.01]),
        (labels.CO, [0, 4399.99, 4400, 9400, 9400.01, 12400, 12400.01]),
        (labels.NO2, [0, 39.99, 40, 90, 90.01, 120, 120.01]),
        (labels.O3, [0, 59.99, 60, 120, 120.01, 180, 180.01]),
    ],
)
def test_air_quality_label_boundaries(apply, scale, values):
    expected = ["Buena"] * 2 + ["Moderada"] * 2 + ["Dañina"] * 2 + ["Peligrosa"]
    assert (
        apply(scale.label, [*values, None, NAN], "double")
        == expected + ["Desconocido"] * 2
    )


def test_temperature_label_upper_bounds_are_exclusive(apply):
    results = apply(
        labels.TEMPERATURE.label, [9.99, 10, 19.99, 20, 29.99, 30, NAN], "double"
    )
    assert results == [
        "Frío",
        *["Fresco"] * 2,
        *["Agradable"] * 2,
        "Caluroso",
        "Desconocido",
    ]


def test_batch_ids_stay_unique_across_dst_overlap(apply):
    run_times = [datetime(2026, 4, 5, 2), datetime(2026, 4, 5, 3)]
    assert (
        apply(clock.to_local_time, run_times, "timestamp_ntz")
        == [datetime(2026, 4, 4, 23)] * 2
    )
    assert [clock.to_batch_id(run_utc) for run_utc in run_times] == [
        20260405020000,
        20260405030000,
    ]


def test_timestamp_ntz_functions_ignore_session_time_zone(apply):
    in_dst_gap = datetime(2026, 3, 8, 2, 30, 5)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500)

    def derive_time_fields(timestamp):
        file_timestamps = clock.format_file_timestamps(timestamp).values()
        hour = clock.hour_start(clock.to_epoch_hour(timestamp))
        second = clock.from_epoch_seconds(clock.to_epoch_seconds(timestamp))
        return F.struct(
            hour, second, clock.date_partition_path(timestamp), *file_timestamps
        )

    dst_gap_row, pre_epoch_row = apply(
        derive_time_fields, [in_dst_gap, pre_epoch], "timestamp_ntz"
    )
    assert dst_gap_row[:3] == (
        datetime(2026, 3, 8, 2),
        in_dst_gap,
        "year=2026/month=03/day=08",
    )
    assert dst_gap_row[3:] == ("2026_03_08_023005", "02_30_05", "2026_03_08")
    assert pre_epoch_row[:2] == (
        datetime(1969, 12, 31, 23),
        pre_epoch.replace(microsecond=0),
    )


def test_parse_document_requires_exactly_one_json_value(apply):
    valid = ["{}", " 1 ", "null", '"a"', '{"a":1,"a":2}']
    # Synthetic malformed JSON.
    invalid = [None, "", "NaN", "{} x", "1,2", "[1,]", "{}]", "{'a':1}", '"a\tb"']
    results = apply(
        lambda v: documents.is_valid(documents.parse_document(v)), valid + invalid
    )
    assert results == [True] * len(valid) + [False] * len(invalid)
