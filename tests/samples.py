"""Builders for small test datasets. All locations, readings and payloads are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airstrata.schemas import (
    BRONZE_SCHEMA,
    POLLUTANTS,
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
    TABLE_SCHEMAS,
)
from airstrata.sources.tables import stream_table

DAY = date(2026, 1, 5)
NOON = datetime(2026, 1, 5, 12)
NOON_UTC = datetime(2026, 1, 5, 15)
HOUR = timedelta(hours=1)
NAN, INF = float("nan"), float("inf")
ABSENT = object()


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from rows given as dicts or tuples."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from rows given as dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_observations(*overrides: dict) -> list[dict]:
    """Build one silver row per dict of overrides, with record IDs starting at 1."""
    defaults = {
        "batch_id": 1,
        "batch_date": DAY,
        "city": "Alba",
        "country": "XA",
        "temperature_c": 15.0,
        "processed_timestamp": NOON,
    }
    return [
        defaults | {"record_id": record_id} | override
        for record_id, override in enumerate(overrides, 1)
    ]


def silver(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, make_observations(*overrides), SILVER_SCHEMA)


def make_pollution_series(num_cities: int = 50, num_days: int = 5) -> list[dict]:
    """Generate hourly silver rows with a per-city baseline, a daily cycle and autoregressive drift."""
    rng, rows = random.Random(0), []
    for city in range(num_cities):
        log_baseline = rng.gauss(2.7, 0.8)
        mean_temp = rng.uniform(0, 25)
        drift = 0.0
        for hour in range(num_days * 24):
            timestamp = datetime(2026, 2, 1) + hour * HOUR
            cycle = math.sin(hour * math.pi / 12)
            drift = 0.9 * drift + rng.gauss(0, 0.1)
            level = math.exp(log_baseline + drift + cycle / 2)
            base_levels = (level * 40, level, 60 - 20 * cycle, level, level * 1.5)
            row = {
                "batch_id": hour,
                "batch_date": timestamp.date(),
                "processed_timestamp": timestamp,
                "city": f"City {city}",
                "country": f"X{city % 4}",
                "temperature_c": rng.gauss(mean_temp - 4 * cycle, 1),
                "humidity_pct": rng.gauss(80 - mean_temp, 5),
                "wind_speed_ms": rng.expovariate(0.3),
                "aqi": 1 + sum(level > bound for bound in (10, 25, 50, 75)),
                **dict(
                    zip(
                        POLLUTANTS,
                        (x * rng.lognormvariate(0, 0.07) for x in base_levels),
                    )
                ),
            }
            null_overrides = {
                name: None for name in ("aqi", *POLLUTANTS) if rng.random() < 0.03
            }
            rows += [row | null_overrides] * rng.choices([0, 1, 2], [3, 95, 2])[0]
    return make_observations(*rows)


def envelope(
    overrides: dict | None = None, city: object = "Alba", temp: object = 25.0
) -> str:
    """Build a JSON envelope from valid defaults and dotted-path overrides. `ABSENT` removes a field."""
    record = {
        "city_metadata": {"name": city, "lat": -33.5, "lon": -70.5},
        "ingestion_timestamp": "2026-01-05T12:00:01.250000",
        "weather_raw_data": {
            "sys": {"country": "XA"},
            "main": {
                "temp": temp,
                "feels_like": 24.5,
                "humidity": 60,
                "pressure": 1013,
            },
            "wind": {"speed": 5.0, "deg": 90},
            "weather": [{"description": "open sky"}],
            "dt": 1767625000,
        },
        "pollution_raw_data": {
            "list": [
                {
                    "main": {"aqi": 2},
                    "components": {
                        "co": 230.5,
                        "no2": 12,
                        "o3": 61,
                        "pm2_5": 44.25,
                        "pm10": 50,
                    },
                    "dt": 1767621600,
                }
            ]
        },
    }
    for path, value in (overrides or {}).items():
        *parents, key = (
            int(segment) if segment.isdigit() else segment
            for segment in path.split(".")
        )
        container = record
        for segment in parents:
            container = container[segment]
        if value is ABSENT:
            del container[key]
        else:
            container[key] = value
    return json.dumps(record)


def make_bronze_records(
    *envelopes: str | None, batch_id: int = 1, first_id: int = 1
) -> list[tuple]:
    """Build bronze records for one batch. Batches run hourly, starting with batch 1 at local noon."""
    run_utc = NOON_UTC + (batch_id - 1) * HOUR
    return [(i, batch_id, run_utc, text) for i, text in enumerate(envelopes, first_id)]


def bronze(
    spark: SparkSession, *envelopes: str | None, **batch_kwargs: int
) -> DataFrame:
    return make_df(
        spark, make_bronze_records(*envelopes, **batch_kwargs), BRONZE_SCHEMA
    )


def make_responses(*overrides: dict) -> list[dict]:
    """Build response log rows by overriding a successful weather response, with IDs starting at 1."""
    payloads = json.loads(envelope())
    rows = []
    for response_id, override in enumerate(overrides, 1):
        row = {
            "batch_id": 1,
            "location_id": 1,
            "endpoint": "weather",
            "status": 200,
        } | override
        payload_type = "pollution" if row["endpoint"] == "air_pollution" else "weather"
        defaults = {
            "response_id": response_id,
            "run_utc": NOON_UTC + (row["batch_id"] - 1) * HOUR,
            "received_at": NOON + timedelta(seconds=response_id),
            "elapsed_ms": 10 * response_id,
            "body": json.dumps(payloads[f"{payload_type}_raw_data"]),
        }
        rows.append(defaults | row)
    return rows


def make_endpoint_overrides(**overrides: object) -> list[dict]:
    """Return `make_responses` overrides for one call to each endpoint, successful by default."""
    return [overrides, overrides | {"endpoint": "air_pollution"}]


def responses(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, make_responses(*overrides), RESPONSES_SCHEMA)


def read_data_files(folder: str) -> dict[str, str]:
    """Return the contents of each part file under `folder`, keyed by relative path."""
    files = sorted(Path(folder).rglob("part-*"))
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in files}


class StreamFeeder:
    """Feeds batches of rows to a table's file source, restarting the streaming query for each batch."""

    def __init__(self, spark, folder, table):
        self.table = table
        self.state = str(folder / "state")
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()
        self.stream = stream_table(spark, str(folder), table)

    def deliver(self, rows, start_query):
        rows = (
            make_arrow_table(rows, TABLE_SCHEMAS[self.table])
            if isinstance(rows, list)
            else rows
        )
        pq.write_table(rows, self.files / f"{len(list(self.files.iterdir()))}.parquet")
        start_query().awaitTermination()
