"""Weather service client. Requests run on the executors and every attempt is recorded."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostcast.operators.polls import MAX_ATTEMPTS, RETRY_STATUSES
from roostcast.schemas import RESPONSE_SCHEMA, SERVICE_FIELDS, STATION_ZONE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERVICE_URL = "https://api.open-meteo.com/v1/forecast"

# Sends one request: (station row, attempt number) -> (status, body). Both are None if there is no response.
Transport = Callable[[Mapping, int], tuple[int | None, str | None]]

RESPONSE_BATCH = pa.schema(
    {
        "poll_id": pa.int64(),
        "attempt": pa.int32(),
        "city": pa.string(),
        "requested_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "response_body": pa.string(),
    }
)


@dataclass(frozen=True)
class HttpTransport:
    """Requests the current weather measures for a station's coordinates over HTTP."""

    url: str = SERVICE_URL
    timeout_seconds: float = 10

    def __call__(self, station: Mapping, attempt: int) -> tuple[int | None, str | None]:
        query = {
            "latitude": station["lat"],
            "longitude": station["lon"],
            "current": ",".join(SERVICE_FIELDS.values()),
            "timezone": STATION_ZONE,
        }
        try:
            with self._open(f"{self.url}?{urlencode(query, safe=',/')}") as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except (OSError, HTTPException):
            return None, None

    def _open(self, url: str):
        try:
            return urlopen(url, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


@dataclass(frozen=True)
class WeatherService:
    """Weather service client with a pluggable transport. Retry backoff starts at ``backoff_seconds`` and doubles."""

    transport: Transport
    max_attempts: int = MAX_ATTEMPTS
    backoff_seconds: float = 1
    calls_per_task: int = 16

    def poll(self, stations: DataFrame, label: str) -> DataFrame:
        """Poll every station once and return one ``schemas.RESPONSE_SCHEMA`` row per attempt.

        Every action on the result calls the service again, so write it once and use the stored copy.
        """
        num_partitions = stations.sparkSession.sparkContext.defaultParallelism
        polls_df = stations.withColumn(
            "poll_id", F.xxhash64(F.lit(label), "city")
        ).repartition(num_partitions, "city")
        return polls_df.mapInArrow(self._poll_batches, RESPONSE_SCHEMA)

    def attempts(self, station: Mapping) -> list[dict]:
        """Call the service until a non-retryable response or ``max_attempts``, and return one record per attempt."""
        records = []
        for attempt in range(1, self.max_attempts + 1):
            if records:
                time.sleep(self.backoff_seconds * 2 ** (len(records) - 1))
            requested_at = datetime.now(UTC)
            start_time = time.monotonic()
            status, body = self.transport(station, attempt)
            elapsed_ms = int((time.monotonic() - start_time) * 1000)
            values = (
                station["poll_id"],
                attempt,
                station["city"],
                requested_at,
                status,
                elapsed_ms,
                body,
            )
            records.append(dict(zip(RESPONSE_BATCH.names, values, strict=True)))
            if status is not None and status not in RETRY_STATUSES:
                break
        return records

    def _poll_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for batch in batches:
                records = [
                    record
                    for attempts in pool.map(self.attempts, batch.to_pylist())
                    for record in attempts
                ]
                yield pa.RecordBatch.from_pylist(records, RESPONSE_BATCH)
