"""Clients for the external title search API: HTTP calls from executors, or recorded responses."""

import math
import time
import urllib.parse
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

OK = int(HTTPStatus.OK)
AUTH_ERROR_STATUSES = (int(HTTPStatus.UNAUTHORIZED), int(HTTPStatus.FORBIDDEN))

# Takes a search query and returns the response body, or raises the same errors as ``urlopen``.
TitleSearch = Callable[[str], str]

# Sends a request for each ``search_key, attempt`` row and adds ``fetched_at, status, body``. The
# status is null if no response was received. Every evaluation of the result resends the requests,
# so it must be materialized before use.
SearchService = Callable[[DataFrame], DataFrame]

_REPLY_SCHEMA = pa.schema(
    {
        "search_key": pa.string(),
        "attempt": pa.int64(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit and retry settings. The rate limit is shared by all connections.

    Responses are committed to the log roughly every ``calls_per_commit`` calls.
    """

    connections: int = 8
    calls_per_second: float = 40.0
    attempts: int = 3
    first_retry_seconds: float = 1.0
    calls_per_commit: int = 10_000


UNTHROTTLED = CallPolicy(calls_per_second=math.inf, first_retry_seconds=0.0)


def http_search(
    endpoint: str,
    token: str | None = None,
    language: str = "es-ES",
    timeout: float = 10.0,
) -> TitleSearch:
    """Return a function that sends ``GET endpoint?query=...&language=...`` with a bearer token."""

    def search(title: str) -> str:
        query = urllib.parse.urlencode({"query": title, "language": language})
        request = urllib.request.Request(f"{endpoint}?{query}")
        request.add_header("Accept", "application/json")
        if token:
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read().decode(errors="replace")

    return search


def live_service(
    search: TitleSearch, policy: CallPolicy = CallPolicy()
) -> SearchService:
    """Return a rate-limited service that calls ``search``. A task stops on its first auth error."""
    min_interval = policy.connections / policy.calls_per_second

    def fetch(search_key: str) -> dict:
        next_call_at = time.monotonic() + min_interval
        response = {"fetched_at": datetime.now(UTC)}
        try:
            return response | {"status": OK, "body": search(search_key)}
        except HTTPError as error:
            return response | {"status": error.code}
        except (OSError, HTTPException):
            return response | {"status": None}
        finally:
            time.sleep(max(0.0, next_call_at - time.monotonic()))

    def fetch_partition(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            response = row | fetch(row["search_key"])
            yield pa.RecordBatch.from_pylist([response], _REPLY_SCHEMA)
            if response["status"] in AUTH_ERROR_STATUSES:
                return

    def service(requests: DataFrame) -> DataFrame:
        # Running one task per connection enforces the rate limit across the cluster.
        partitioned = requests.repartition(policy.connections, "search_key")
        return partitioned.mapInArrow(fetch_partition, from_arrow_schema(_REPLY_SCHEMA))

    return service


def recorded_service(responses: DataFrame) -> SearchService:
    """Return a service that replays recorded ``search_key, attempt, status, body`` rows.

    Requests without a recorded response are treated as timeouts.
    """

    def service(requests: DataFrame) -> DataFrame:
        timestamped = requests.withColumn("fetched_at", F.current_timestamp())
        return timestamped.join(responses, ["search_key", "attempt"], "left")

    return service
