"""Client for the weather and air pollution API, called from Spark tasks."""

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airstrata.functions.clock import DEFAULT_ZONE, to_batch_id
from airstrata.operators.responses import POLLUTION, WEATHER
from airstrata.schemas import RESPONSES_SCHEMA

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Query parameters for each endpoint, in addition to the coordinates and the access key.
ENDPOINT_PARAMS = {WEATHER: {"units": "metric"}, POLLUTION: {}}

# Takes a URL and a timeout in seconds, and returns the status and the body.
Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body. HTTP error statuses do not raise."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class ServiceConfig:
    """API connection settings. At most `tasks * calls_per_task` requests run concurrently."""

    base_url: str
    access_key: str = field(repr=False)
    endpoints: Sequence[str] = tuple(ENDPOINT_PARAMS)
    timeout_seconds: float = 10
    tasks: int | None = None
    calls_per_task: int = 8
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if not self.access_key:
            raise ValueError("The service needs an access key.")
        if not self.base_url.startswith("https://"):
            raise ValueError(
                "The access key travels in the URL, so the service must use HTTPS."
            )

    def call(self, endpoint: str, lat: float | None, lon: float | None) -> dict:
        """Send one request, capturing exceptions in `error` and redacting the access key."""
        query = {
            "lat": lat,
            "lon": lon,
            "appid": self.access_key,
            **ENDPOINT_PARAMS[endpoint],
        }
        url = f"{self.base_url.rstrip('/')}/{endpoint}?{urllib.parse.urlencode(query)}"
        start_time = time.monotonic()
        try:
            status, body = self.transport(url, self.timeout_seconds)
            response = {"status": status, "body": self._redact(body)}
        except Exception as exc:
            response = {"error": self._redact(f"{type(exc).__name__}: {exc}")}
        return response | {"elapsed_ms": int((time.monotonic() - start_time) * 1000)}

    def _redact(self, text: str) -> str:
        for key_variant in (urllib.parse.quote_plus(self.access_key), self.access_key):
            text = text.replace(key_variant, "[redacted]")
        return text


def fetch_responses(
    locations: DataFrame,
    service: ServiceConfig,
    run_utc: datetime,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Fetch one response per location and endpoint.

    Every action on the result calls the API again, so materialize it before use. Requests are
    not retried, so `response_id` does not need to encode attempt order and is just a hash.
    """
    batch_id = to_batch_id(run_utc)
    arrow_schema = to_arrow_schema(RESPONSES_SCHEMA)

    def fetch_response(request: dict) -> dict:
        response = service.call(request["endpoint"], request["lat"], request["lon"])
        received_at = datetime.now(ZoneInfo(zone)).replace(tzinfo=None)
        return dict(
            request | response,
            batch_id=batch_id,
            run_utc=run_utc,
            received_at=received_at,
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(service.calls_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(fetch_response, batch.to_pylist()))
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    num_tasks = service.tasks or locations.sparkSession.sparkContext.defaultParallelism
    return (
        locations.repartition(num_tasks, "location_id")
        .select("location_id", "lat", "lon")
        .withColumn("endpoint", F.explode(F.lit(list(service.endpoints))))
        .withColumn(
            "response_id", F.xxhash64(F.lit(batch_id), "location_id", "endpoint")
        )
        .mapInArrow(fetch_partition, RESPONSES_SCHEMA)
    )
