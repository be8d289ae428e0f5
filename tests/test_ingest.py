import io
import json
import urllib.error
from urllib.parse import parse_qsl, urlsplit

import pytest
import yaml

from airstrata.plans import ingest
from airstrata.queries.ingestion import locations_from_config
from airstrata.schemas import LOCATION_CONFIGS_SCHEMA, LOCATIONS_SCHEMA
from airstrata.sources.locations import read_configs
from airstrata.sources.service import ServiceConfig, http_get
from airstrata.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import (
    INF,
    NAN,
    NOON_UTC,
    make_endpoint_overrides,
    read_data_files,
    make_df,
    responses,
)

# Dummy URL and API key: neither belongs to a real service.
URL = "https://weather.invalid/data"
KEY = "made up/key"


@pytest.fixture
def locations(spark):
    rows = [(1, "Alba", 1.5, 2.0), (2, None, 3.0, 4.0), (3, "Cima", 5.0, 6.0)]
    return make_df(spark, rows, LOCATIONS_SCHEMA)


def test_invalid_configs_are_quarantined_without_affecting_other_sites(spark, lake):
    yaml_by_site = {
        "good": "cities: [{name: Alba, lat: 1, lon: 2.5}, plain, {name: no, lat: '1', lon: on}]",
        "absent": None,
        "comment": "# nothing yet",
        "cut": "cities: [{name: ",
        "bad date": "cities: [2026-13-45]",
        "deep": "cities: " + "[" * 100_000,
        "other": "towns: []",
    }
    configs_df = make_df(spark, list(yaml_by_site.items()), LOCATION_CONFIGS_SCHEMA)
    locations_df = ingest.build_locations(configs_df, lake.quarantine).drop(
        "location_id", "metadata"
    )
    assert_same_rows(
        locations_df, [("good", 0, "Alba", 1.0, 2.5), ("good", 2, None, None, None)]
    )
    reasons = ["missing", "missing", "invalid", "invalid", "invalid", "no_cities_list"]
    assert_same_rows(
        lake.quarantine.read("faulty_sites"), zip(list(yaml_by_site)[1:], reasons)
    )


def test_missing_config_produces_no_locations(spark, lake, tmp_path):
    path = str(tmp_path / "cities.yaml")
    assert ingest.build_locations(read_configs(spark, path), lake.quarantine).isEmpty()
    assert_same_rows(lake.quarantine.read("faulty_sites"), [(path, "missing")])


def test_sample_configs_match_pyyaml_and_location_ids_are_stable(spark, data_dir):
    expected = []
    for site, content in read_table(spark, data_dir, "location_configs").collect():
        try:
            entries = list(enumerate(yaml.safe_load(content)["cities"]))
        except (yaml.YAMLError, AttributeError, TypeError, KeyError):
            continue
        expected += [
            (site, i, item.get("name")) for i, item in entries if isinstance(item, dict)
        ]
    locations_df = locations_from_config(spark, data_dir)
    assert_same_rows(locations_df.select("site", "entry_pos", "name"), expected)
    assert locations_df.select("location_id").dropna().distinct().count() == len(
        expected
    )
    assert_same_rows(locations_from_config(spark, data_dir), locations_df)


def test_fetch_calls_each_endpoint_once_and_never_stores_api_key(locations, tmp_path):
    request_log = tmp_path / "calls.txt"

    def fake_transport(url, timeout):
        with request_log.open("a") as log_file:
            log_file.write(f"{timeout} {url}\n")
        if "lat=3.0" in url:
            raise TimeoutError(f"no answer from {url}")
        return (401, f"unknown key {KEY}") if "lat=5.0" in url else (200, '{"a": 1}')

    service = ServiceConfig(URL, KEY, transport=fake_transport)
    responses_df = ingest.fetch(locations, service, str(tmp_path / "log"), NOON_UTC)
    outcomes = [(1, 200, False), (2, None, True), (3, 401, False)]
    assert_same_rows(
        responses_df.selectExpr("location_id", "status", "error IS NOT NULL"),
        outcomes * 2,
    )
    assert "made" not in str(responses_df.collect()) + repr(service)
    assert responses_df.first().batch_id == 20260105150000

    requests = [line.split() for line in request_log.read_text().splitlines()]
    assert [timeout for timeout, _ in requests] == ["10"] * 6
    first_location_urls = [urlsplit(url) for _, url in requests if "lat=1.5" in url]
    expected_params = {"lat": "1.5", "lon": "2.0", "appid": KEY}
    assert {url.path: dict(parse_qsl(url.query)) for url in first_location_urls} == {
        "/data/weather": expected_params | {"units": "metric"},
        "/data/air_pollution": expected_params,
    }


@pytest.mark.parametrize(("url", "key"), [(URL, ""), ("http://weather.invalid", KEY)])
def test_service_config_requires_api_key_and_https(url, key):
    with pytest.raises(ValueError):
        ServiceConfig(url, key)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get(URL, 10) == (429, "later")


def test_writes_only_complete_response_pairs_and_reports_skipped_locations(
    spark, lake, locations
):
    responses_df = responses(
        spark,
        {"status": 500},
        {"body": '{"unread": null,\n "n": 1.50}'},
        {"body": '{"too": "late"}'},
        {"endpoint": "air_pollution", "body": '{"list": []}'},
        *make_endpoint_overrides(location_id=2, status=201),
        {"location_id": 2, "body": "{ }"},
        *make_endpoint_overrides(location_id=99),
    )
    ingest.ingest(responses_df, locations, lake)
    ((path, line),) = read_data_files(lake.bronze.folder).items()
    assert path.startswith("batch_id=1/")
    assert '"n": 1.50' in line
    assert json.loads(line)["envelope"] == {
        "city_metadata": {"name": "Alba", "lat": 1.5, "lon": 2.0},
        "ingestion_timestamp": "2026-01-05T12:00:04.000000",
        "weather_raw_data": {"unread": None, "n": 1.5},
        "pollution_raw_data": {"list": []},
    }
    assert_same_rows(
        lake.quarantine.read("skipped_locations"),
        [
            (1, 2, None, "empty_body", "bad_status"),
            (1, 3, "Cima", "no_call", "no_call"),
        ],
    )


def test_batch_without_envelopes_is_not_written_to_bronze(spark, lake, locations):
    ingest.ingest(responses(spark, {"status": None}), locations, lake)
    assert lake.bronze.batch_ids() == []


def test_non_finite_coordinates_round_trip_through_bronze(spark, lake):
    locations_df = make_df(spark, [(1, "Alba", NAN, -INF)], LOCATIONS_SCHEMA)
    ingest.ingest(responses(spark, *make_endpoint_overrides()), locations_df, lake)
    row = lake.bronze.read_envelopes().first()
    assert (str(row.lat), row.lon) == ("nan", -INF)
