"""Fuzz tests comparing each JSON reader with Python's parser on randomly corrupted synthetic envelopes."""

import json
import random
from collections import Counter

import pytest

from airstrata.analytics.payloads import build_schema_inventory
from airstrata.functions.documents import split_json_array, matches_json_grammar
from airstrata.operators import flatten
from airstrata.operators.responses import classify
from tests.compare import assert_same_rows
from tests.samples import ABSENT, bronze, envelope, responses

INVALID = object()
DEEPLY_NESTED_JSON = "[" * 1_200 + "]" * 1_200
JSON_FRAGMENTS = [
    *'{}[],:"\\ \t\n0.-e',
    "",
    "",
    "null",
    "1.5",
    '"k":1,',
    "\\u12",
    "\f",
    "é",
]
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    valid_json = envelope(city='Al "7", \\ ba')

    def corrupt(text):
        start = rng.choice([0, len(text), *rng.choices(range(len(text)), k=8)])
        return (
            text[:start] + rng.choice(JSON_FRAGMENTS) + text[start + rng.randrange(3) :]
        )

    return [corrupt(valid_json) for _ in range(2000)] + [
        corrupt(corrupt(valid_json)) for _ in range(2000)
    ]


def parse(text, parse_float=float):
    try:
        return json.loads(text, parse_float=parse_float)
    except ValueError:
        return INVALID


def test_flatten_flags_exactly_the_malformed_json(spark, texts):
    rejected_df = flatten.parse_envelopes(bronze(spark, *texts)).filter(
        "reason = 'not_json'"
    )
    expected = [(i,) for i, text in enumerate(texts, 1) if parse(text) is INVALID]
    assert 500 < len(expected) < len(texts) - 500
    assert_same_rows(rejected_df.select("record_id"), expected)


def test_flatten_fast_path_matches_variant_fallback(spark, texts, monkeypatch):
    baseline_df = flatten.parse_envelopes(bronze(spark, *texts))
    fits_exactly = flatten._fits_exactly
    monkeypatch.setattr(flatten, "_fits_exactly", lambda: fits_exactly() & False)
    assert_same_rows(flatten.parse_envelopes(bronze(spark, *texts)), baseline_df)


def test_grammar_check_matches_python_parser(spark, texts):
    texts = [
        *texts,
        "",
        "0",
        "01",
        "1 2",
        '"\n"',
        "\x01",
        "[]]",
        "[,]",
        "{0:0}",
        "-",
        "nulltrue",
    ]
    results = bronze(spark, *texts).select(matches_json_grammar("envelope")).collect()
    assert [is_valid for (is_valid,) in results] == [
        parse(text) is not INVALID for text in texts
    ]


def test_split_json_array_matches_python_parser(spark, texts):
    arrays = [f"[{text}]" for text in texts]
    results = bronze(spark, *arrays).select(split_json_array("envelope")).collect()
    for text, (elements,) in zip(arrays, results):
        parsed = (
            INVALID
            if elements is None
            else [parse(element, str) for element in elements]
        )
        assert parsed == parse(text, str)


def test_split_json_array_preserves_raw_element_text(plain_session):
    raw_elements = [
        "1e999",
        '{"k":1e-999,"k":12345678901234567.25}',
        "null",
        '"], ["',
        DEEPLY_NESTED_JSON,
        "[]",
        "-0",
    ]
    arrays_df = bronze(
        plain_session, f" [{' , '.join(raw_elements)}]\n", "[ ]", '{"a": []}', None
    )
    results = arrays_df.select(split_json_array("envelope")).collect()
    assert [elements for (elements,) in results] == [raw_elements, [], None, None]


def test_body_validation_follows_json_spec_regardless_of_parser_limits(plain_session):
    valid = ['{"a":1,"a":2}', DEEPLY_NESTED_JSON, f'"{"x" * 21_000_000}"', "1" * 2_000]
    invalid = [
        '{"a":1},{"_end_of_text":1}] junk',
        "[" * 100_000,
        DEEPLY_NESTED_JSON + "]",
    ]
    responses_df = responses(
        plain_session, *({"body": body} for body in valid + invalid)
    )
    outcomes = ["accepted"] * len(valid) + ["invalid_body"] * len(invalid)
    assert_same_rows(classify(responses_df), list(enumerate(outcomes, 1)))


def test_flatten_accepts_duplicate_keys_and_reports_exceeded_parser_limits(
    plain_session,
):
    duplicate_key_json = (
        '{"k":1,"k":2,' + envelope({"weather_raw_data.wind": ABSENT})[1:]
    )
    parsed_df = flatten.parse_envelopes(
        bronze(plain_session, duplicate_key_json, f'{{"k":{DEEPLY_NESTED_JSON}}}')
    )
    reasons_df = parsed_df.select("record_id", "reason")
    assert_same_rows(reasons_df, [(1, None), (2, "beyond_parser_limits")])


def test_schema_inventory_matches_recursive_traversal(spark, texts):
    def walk(path, value):
        yield path, JSON_TYPE_NAMES.get(type(value), "number")
        if isinstance(value, dict):
            for key, member in value.items():
                yield from walk(f"{path}.{key}", member)
        elif isinstance(value, list):
            for element in value:
                yield from walk(f"{path}[]", element)

    objects = [value for value in map(parse, texts) if isinstance(value, dict)]
    counts = Counter(
        path_and_type for value in objects for path_and_type in set(walk("$", value))
    )
    del counts["$", "object"]
    inventory_df = build_schema_inventory(bronze(spark, *texts)).select(
        "json_path", "json_kind", "records"
    )
    assert_same_rows(
        inventory_df,
        [(*path_and_type, count) for path_and_type, count in counts.items()],
    )
