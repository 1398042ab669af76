"""Execute a DataFrame of HTTP requests on the executors."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.model.schemas import API_RESPONSES

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request row, the attempt number and a timeout; returns the HTTP status and response body.
Transport = Callable[[dict[str, Any], int, float], tuple[int, str | None]]

_ATTEMPTS_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "endpoint": pa.string(),
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "received_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)
_REQUESTS_PER_CONNECTION = 16


@dataclass(frozen=True)
class RetryPolicy:
    """Retry until HTTP 200 with linear backoff: after failed attempt n, wait n times ``delay_seconds``."""

    attempts: int = 3
    delay_seconds: float = 2
    timeout_seconds: float = 30


def build_endpoint_requests(
    spark: SparkSession, base_url: str, endpoints: Iterable[str]
) -> DataFrame:
    """Build one request row per endpoint path."""
    paths = spark.range(1).select(
        F.posexplode(F.lit(list(endpoints))).alias("place", "endpoint")
    )
    url = F.concat(F.lit(base_url.rstrip("/")), "endpoint")
    return paths.select(
        F.expr("bigint(place + 1) AS request_id"), "endpoint", url.alias("url")
    )


def http_get(
    request: dict[str, Any], attempt: int, timeout: float
) -> tuple[int, str | None]:
    """GET the request's ``url`` (the default transport). The timeout also applies to slowly streamed responses."""
    deadline = time.monotonic() + timeout
    body = bytearray()
    http_request = urllib.request.Request(
        request["url"], headers={"Accept": "application/json"}
    )
    try:
        with urllib.request.urlopen(http_request, timeout=timeout) as response:
            while chunk := response.read1(2**16):
                body += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"{request['url']} took more than {timeout} seconds"
                    )
            return response.status, body.decode("utf-8-sig", errors="replace")
    except urllib.error.HTTPError as error:
        with error:
            return error.code, None


def fetch(
    requests: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
    transport: Transport = http_get,
    tasks: int | None = None,
    connections: int = 16,
    wait: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Send every request (``request_id``, ``endpoint``, ``url``) and return one row per attempt.

    Concurrency is capped at ``tasks`` times ``connections`` requests. Network errors and timeouts are recorded
    as attempts with a null status. Responses are materialized because the API may not be deterministic:
    reusing the result, or losing an executor afterwards, does not resend any requests.
    """

    def fetch_with_retries(request: dict[str, Any]) -> list[dict[str, Any]]:
        attempts = []
        for attempt in range(1, policy.attempts + 1):
            if attempts:
                wait(policy.delay_seconds * len(attempts))
            try:
                status, body = transport(request, attempt, policy.timeout_seconds)
            except (OSError, ValueError, http.client.HTTPException):
                status, body = None, None
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            attempts.append(
                {
                    **request,
                    "attempt": attempt,
                    "http_status": status,
                    "received_at": now,
                    "body": body,
                }
            )
            if status == 200:
                break
        return attempts

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Yield small batches, since responses are much larger than their requests.
        chunk_size = connections * _REQUESTS_PER_CONNECTION
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    results = pool.map(
                        fetch_with_retries, batch.slice(start, chunk_size).to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(
                        [row for rows in results for row in rows], _ATTEMPTS_SCHEMA
                    )

    repartitioned = requests.repartition(
        tasks or requests.sparkSession.sparkContext.defaultParallelism, "request_id"
    )
    return materialize(repartitioned.mapInArrow(fetch_partition, API_RESPONSES))
