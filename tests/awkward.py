"""Small edge-case tables. All data is synthetic, and much of it is intentionally malformed."""

import json
import random
from datetime import datetime, timedelta

from airstrata.schemas import OBSERVATION_FIELDS, POLLUTANTS
from tests.samples import ABSENT, HOUR, INF, NAN, make_responses, envelope

# The data spans New York's DST gap on 8 March 2026; timestamps in that hour must not shift.
START = datetime(2026, 3, 7, 20)

CITIES = [
    "Alba",
    "Alba",
    "alba",
    "",
    " Ñu\t",
    'Río "Sur", \\',
    "a\r\nb",
    "\U00010400",
    "\uff21",
]
COUNTRIES = ["XA", "XA", "NA", "", None, "Unknown", " x,y "]
LEVELS = [None, NAN, INF, -1.0, -0.0, 0.0, 12.0, 35.0, 55.0, 55.25, 64.0, 120.0, 9400.0]
NUMERIC_STRINGS = [
    None,
    "",
    "15f",
    "NaN",
    "1e999",
    " +1.5e1\t",
    ".5",
    "7.",
    "-90",
    "60",
    "0x1p3",
    "20",
]
RESPONSE_BODIES = [
    *(
        None,
        "",
        " ",
        "{ }",
        "[\n]",
        "null",
        "false",
        "-0.0",
        "0e5",
        '""',
        "NaN",
        "{'a':1}",
        "[1,]",
    ),
    *(
        '{"a":1} x',
        "{} {}",
        "1,2",
        '{"a":',
        "true",
        "0.5",
        "[0]",
        ' "busy"\n',
        '"{\\"a\\":1}"',
    ),
    *('{\r\n "a": null, "b": "x\\ny"\n}', '{"pollution_raw_data":"x"}'),
]
EDGE_CASE_SECTION_VALUES = [
    ABSENT,
    None,
    3,
    "x",
    True,
    [],
    {},
    [None],
    [{}],
    [{}, 3],
    [[]],
]
EDGE_CASE_LEAF_VALUES = [
    ABSENT,
    None,
    True,
    "2",
    " 2.0 ",
    "2f",
    2.5,
    0,
    22.5,
    337.5,
    360,
    361,
    [1],
    {},
    "NaN",
]
SECTION_PATHS = [
    "city_metadata",
    *(
        f"weather_raw_data{suffix}"
        for suffix in ("", ".sys", ".main", ".wind", ".weather")
    ),
    *(
        f"pollution_raw_data{suffix}"
        for suffix in ("", ".list", ".list.0.main", ".list.0.components")
    ),
]
LEAF_PATHS = [
    *("city_metadata.name", "city_metadata.lat", "weather_raw_data.sys.country"),
    *(f"weather_raw_data.{suffix}" for suffix in ("main.temp", "wind.deg", "dt")),
    *(
        f"pollution_raw_data.list.0.{suffix}"
        for suffix in ("main.aqi", "dt", "components.pm2_5")
    ),
]


def make_edge_case_tables() -> dict[str, list]:
    """Build the rows for every table except the location lists."""
    choice = random.Random(7).choice
    silver_rows = _make_silver_rows(choice)
    return {
        "ingest_runs": [
            (b, START + (b + 3) * HOUR, "scheduled", choice([None, START]))
            for b in range(2, 40)
        ],
        "locations": _make_locations(),
        "api_responses": _responses(choice),
        "bronze_records": [
            (i, i % 4, START + (i % 4 * 4 + (i % 9 == 0) * 24) * HOUR, text)
            for i, text in enumerate(
                _make_valid_envelopes() + _make_malformed_envelopes(), -5
            )
        ],
        "bronze_files": _make_bronze_files(),
        "flat_observations": _make_flattened_rows(silver_rows, choice),
        "silver_files": _make_silver_files(),
        "silver_observations": silver_rows,
        "weather_history": _make_history_rows(silver_rows, choice),
    }


def _make_silver_rows(choice) -> list[dict]:
    rows = []
    for batch_id in (*range(14), *range(22, 32)):
        for _ in range(14):
            timestamp = START + (batch_id + choice([0] * 9 + [5])) * HOUR
            rows.append(
                {
                    "record_id": len(rows) - 9,
                    "batch_id": batch_id,
                    "batch_date": timestamp.date(),
                    "city": choice(CITIES),
                    "country": choice(COUNTRIES),
                    "temperature_c": choice(
                        [NAN, INF, -60.0, 10.0, 10.0, 10.5, 11.0, 20.0, 30.0]
                    ),
                    "humidity_pct": choice([None, NAN, 50.0, 70.0]),
                    "pressure_hpa": 1013.1,
                    "wind_speed_ms": choice([None, 0.1, 1e-7, 3.0]),
                    "weather_desc": choice([None, "", "Fog", "#fog"]),
                    "aqi": choice([None, 0, 1, 5]),
                    **{name: choice(LEVELS) for name in POLLUTANTS},
                    "processed_timestamp": timestamp
                    + timedelta(microseconds=choice([0, 0, 1, 500])),
                }
            )
        signed_zero = -0.0 if batch_id % 3 else 0.0
        stuck_reading = {
            "city": "Frozen",
            "temperature_c": signed_zero,
            "humidity_pct": 2.0,
            "pm2_5_level": 60.0,
        }
        rows.append(
            rows[-1] | stuck_reading | {"record_id": len(rows) - 9, "o3_level": 64.0}
        )
    return rows


def _make_history_rows(silver_rows: list[dict], choice) -> list[dict]:
    overrides = [
        {},
        {},
        {},
        {"city": None},
        {"country": None},
        {"co_level": NAN},
        {"batch_id": 99},
    ]
    return [
        row | choice(overrides)
        for row in silver_rows[:150]
        for _ in range(choice([0, 1, 1, 2, 3]))
    ]


def _make_flattened_rows(silver_rows: list[dict], choice) -> list[dict]:
    timestamps = [
        None,
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00.000",
        "2026-03-08 02:30:00.25",
    ]
    rows = [
        row
        | {
            name: choice(NUMERIC_STRINGS)
            for name in ("temperature_c", "humidity_pct", "wind_speed_ms")
        }
        | {
            "city": choice([None, "Alba", "\x1cAlba\u3000", " "]),
            "processed_timestamp": choice(timestamps),
        }
        for row in silver_rows
    ]
    invalid_timestamps = [
        "",
        "2026-03-08",
        "2026-02-30 01:00:00",
        "2026-03-08 02:30:00Z",
        timestamps[1] + "\n",
    ]
    for row, text in zip(rows[::20], invalid_timestamps):
        row["processed_timestamp"] = text
    return rows


def _make_locations() -> list[tuple]:
    points = [(0.0, 179.999), (0.0, -179.999), (0.0, 180.0), (0.0, -180.0), (90.0, 5.0)]
    points += [
        (90.0, -70.0),
        (89.999, 0.0),
        (None, 1.0),
        (91.0, 0.0),
        (-0.0, 0.0),
        (0.0, -0.0),
    ]
    points += [(10.0, 10.0), (10.0, 10.1), (10.0, 9.9), (-40.0, 3.0)]
    names = [None, *CITIES] * 2
    return [(i, name, *point) for i, (name, point) in enumerate(zip(names, points), -2)]


def _responses(choice) -> list[dict]:
    overrides = [
        {
            "batch_id": choice([1, 2, 14]),
            "location_id": choice(range(-2, 15)),
            "endpoint": choice(["weather", "air_pollution"] * 4 + ["Weather"]),
            "status": choice([200] * 8 + [None, 203, 429]),
        }
        | choice([{}, {"body": choice(RESPONSE_BODIES)}])
        | choice([{}, {}, {"received_at": datetime(2026, 3, 8, 2, 30)}])
        for _ in range(420)
    ]
    rows = make_responses(
        *overrides, {"batch_id": 3, "status": 500, "run_utc": START + HOUR / 7000}
    )
    return rows + rows[::7]


def _make_valid_envelopes() -> list[str]:
    overrides = [
        {path: value} for path in SECTION_PATHS for value in EDGE_CASE_SECTION_VALUES
    ]
    overrides += [
        {path: value} for path in LEAF_PATHS for value in EDGE_CASE_LEAF_VALUES
    ]
    overrides += [
        {"city_metadata.lon": lon}
        for lon in (180, 179.9, -179.4, 181)
        for _ in range(4)
    ]
    envelopes = [
        envelope(override, city=f"Place {i // 2}")
        for i, override in enumerate(overrides)
    ]
    envelopes += [
        envelope(city=city, temp=temp)
        for temp in (99, 20, 21, -90)
        for city in CITIES[:8]
    ]
    envelopes += [
        "null",
        "3",
        '"text"',
        "{}",
        "[]",
        json.dumps(envelope()),
        '{"City_metadata":3}',
    ]
    return envelopes


def _make_malformed_envelopes() -> list[str | None]:
    text = envelope()
    truncated_or_padded = [
        text[:-1],
        text + "}",
        text + text,
        f"{text},{text}",
        text + "]",
    ]
    return [None, "", *truncated_or_padded, text.replace('"', "'"), envelope(temp=NAN)]


def _make_bronze_files() -> list[tuple]:
    valid_json = f"[\n{envelope()},\n{envelope(city=CITIES[5])}\n]"
    edge_case_json = f"[{','.join(_make_valid_envelopes())}]"
    contents = [
        edge_case_json,
        valid_json,
        "[]",
        envelope(),
        valid_json[:-1],
        "",
        "null",
    ]
    contents += [
        valid_json + valid_json,
        f'{valid_json},"a":[]',
        f"[{envelope(temp=NAN)}]",
        '["", "{}"]',
        "[[]]",
    ]
    files = []
    for i, content in enumerate(contents):
        site = f"site {i}"
        files += [
            (f"{site}/bronze/b.json", site, START, content),
            (f"{site}/bronze/a.json", site, START, valid_json),
            (f"{site}/bronze/z.json", site, START - HOUR, valid_json),
            (f"{site}/bronze/c.json.tmp", site, START + HOUR, valid_json),
        ]
    return files


def _make_silver_files() -> list[tuple]:
    lines = [
        ",".join(OBSERVATION_FIELDS),
        '"Río ""Sur"", \\",NA,1,2,3,4,5,"a\r\nb",2.0,6,7,8,9,10,2026-03-08 02:30:00.5,extra',
        "",
        ',"",15f, 2 ,NaN,1e999,, x ,2.5,,,,9,,2026-03-08T02:30:00',
        "#1,XA,1,,,,,,1e0,,,,9,,2026-02-30 00:00:00",
        ",,,,",
        "Cut,XA,3",
    ]
    contents = [
        "\n".join(lines),
        "\r\n\r\n" + "\r\n".join(lines) + "\r\n",
        lines[0],
        "",
    ]
    files = []
    for i, content in enumerate(contents):
        site = f"site,{i}"
        month_path = f"{site}/silver/year=2026/month=02"
        files += [
            (f"{month_path}/day=02/clean_weather_data_2.csv", site, START, content),
            (f"{month_path}/day=02/clean_weather_data_1.csv", site, START, contents[0]),
            (
                f"{month_path}/day=01/clean_weather_data_.csv",
                site,
                START + HOUR,
                contents[0],
            ),
            (f"{month_path}/day=30/clean_weather_data_1.csv", site, START, contents[0]),
            (
                f"{month_path}/day=03/clean_weather_data_1.csv.tmp",
                site,
                START,
                contents[0],
            ),
        ]
    return files
