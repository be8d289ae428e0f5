from airstrata.operators import flatten
from tests.samples import ABSENT, NAN, bronze, envelope

POLLUTION_LIST_PATH = "pollution_raw_data.list"


def inspect_envelopes(spark, *envelopes):
    return (
        flatten.parse_envelopes(bronze(spark, *envelopes))
        .orderBy("record_id")
        .collect()
    )


def test_extracts_each_column_from_its_json_path(spark):
    expected = (-33.5, -70.5, "Alba", "XA", 25.0, 24.5, 60.0, 1013.0, 5.0, "open sky")
    expected += (2, 230.5, 12.0, 61.0, 44.25, 50.0)
    # The quoted number makes the second record fall back to variant parsing.
    for row in inspect_envelopes(spark, envelope(), envelope(temp="25")):
        assert tuple(row[name] for name in flatten.FIELDS) == expected
        assert (row.reason, row.envelope) == (None, None)


def test_missing_sections_produce_nulls(spark):
    overrides = [
        {"pollution_raw_data": ABSENT},
        {POLLUTION_LIST_PATH: ABSENT},
        {POLLUTION_LIST_PATH: [{}]},
    ]
    for row in inspect_envelopes(spark, *map(envelope, overrides)):
        assert (row.reason, row.temperature_c, row.aqi, row.pm2_5_level) == (
            None,
            25.0,
            None,
            None,
        )


def test_uses_only_first_pollution_reading(spark):
    (row,) = inspect_envelopes(
        spark,
        envelope(
            {POLLUTION_LIST_PATH: [{"main": {"aqi": 4.0}}, {"main": {"aqi": 1}}, None]}
        ),
    )
    assert (row.reason, row.aqi) == (None, 4)


def test_reports_first_error_and_preserves_raw_envelope(spark):
    # Synthetic malformed envelopes, mapped to their expected rejection reasons.
    reasons = {
        None: "not_json",
        envelope(temp=NAN): "not_json",
        envelope() + "x": "not_json",
        "null": "not_object",
        "3": "not_object",
        **{
            envelope({POLLUTION_LIST_PATH: value}): POLLUTION_LIST_PATH
            for value in ([], [None], {}, None)
        },
        envelope({"weather_raw_data.weather": []}): "weather_raw_data.weather",
        envelope(
            {"weather_raw_data.wind": 7, POLLUTION_LIST_PATH: []}
        ): "weather_raw_data.wind",
        envelope({"weather_raw_data.sys": None}): "weather_raw_data.sys",
        envelope(
            {f"{POLLUTION_LIST_PATH}.0.components": None}
        ): f"{POLLUTION_LIST_PATH}[0].components",
    }
    assert [
        (row.envelope, row.reason) for row in inspect_envelopes(spark, *reasons)
    ] == list(reasons.items())


def test_type_mismatch_affects_only_its_own_column(spark):
    (row,) = inspect_envelopes(
        spark, envelope({f"{POLLUTION_LIST_PATH}.0.main.aqi": 2.5}, city=[1], temp=True)
    )
    assert (row.city, row.temperature_c, row.aqi, row.co_level) == (
        "[1]",
        None,
        None,
        230.5,
    )


def test_filters_do_not_duplicate_json_parsing(spark, capsys):
    flatten.flatten(bronze(spark, envelope())).filter("lat < 0 AND aqi > 1").explain()
    plan = capsys.readouterr().out
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)
