"""Order feed client that runs inside Spark tasks, with pagination, rate limiting and retries.

This module is shipped to the executors with the tasks, so it imports nothing else from the package.
"""

import itertools
import json
import random
import time
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa

# Status code recorded for an attempt that received no HTTP response.
NO_RESPONSE_STATUS = 599

_PAGES_PER_BATCH = 64

# Takes an endpoint and its parameters; returns the status, the body and the trace id.
Transport = Callable[[str, dict], tuple[int, str | None, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for a live feed. ``headers`` contain the credentials and are never persisted or displayed."""

    base_url: str
    headers: dict[str, str] = field(default_factory=dict, repr=False)
    trace_header: str = "x-request-id"
    timeout_seconds: float = 30.0

    def __call__(
        self, endpoint: str, params: dict
    ) -> tuple[int, str | None, str | None]:
        request = urllib.request.Request(
            f"{self.base_url}{endpoint}?{urlencode(params)}".removesuffix("?")
        )
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return (
                response.status,
                response.read().decode(errors="replace"),
                response.headers.get(self.trace_header),
            )


@dataclass(frozen=True)
class FeedLimits:
    """Rate limit, pagination and retry settings. The rate limit is job-wide and shared across connections."""

    requests_per_second: float = 50.0
    connections: int = 8
    page_size: int = 100
    max_attempts: int = 4
    first_wait_seconds: float = 2.0
    longest_wait_seconds: float = 60.0


class RateLimitedClient:
    """Client for a single connection, throttled to its share of the rate limit."""

    def __init__(self, transport: Transport, limits: FeedLimits):
        self._transport, self._limits = transport, limits
        self._free_at = time.monotonic()

    def attempts(self, endpoint: str, params: dict) -> list[dict]:
        """Send a request and return all attempts. Only HTTP 429, server errors and network errors are retried."""
        responses = []
        for attempt in range(self._limits.max_attempts):
            if attempt:
                backoff = self._limits.first_wait_seconds * (
                    2 ** (attempt - 1) + random.random() / 2
                )
                time.sleep(min(backoff, self._limits.longest_wait_seconds))
            responses.append(self._call(endpoint, params))
            if (
                responses[-1]["http_status"] != 429
                and responses[-1]["http_status"] < 500
            ):
                break
        return responses

    def _call(self, endpoint: str, params: dict) -> dict:
        time.sleep(max(0.0, self._free_at - time.monotonic()))
        self._free_at = (
            time.monotonic()
            + self._limits.connections / self._limits.requests_per_second
        )
        try:
            status, body, event_id = self._transport(endpoint, params)
        except (OSError, HTTPException) as error:
            status, body, event_id = NO_RESPONSE_STATUS, str(error), None
        return {
            "request_params": json.dumps(params, separators=(",", ":")),
            "response_body": body,
            "http_status": status,
            "event_id": event_id,
            "landed_at": datetime.now(UTC).replace(tzinfo=None),
        }


def call_feed(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    limits: FeedLimits,
    list_paths: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Send requests and emit one row per attempt. Requests with a ``page`` parameter are paginated to the end."""
    client = RateLimitedClient(transport, limits)

    def fetch_pages(request: dict) -> Iterator[dict]:
        params = json.loads(request["request_params"])
        while True:
            attempts = client.attempts(request["endpoint"], params)
            yield from (request | attempt for attempt in attempts)
            if "page" not in params or not _has_next_page(
                attempts[-1], params["page"], list_paths
            ):
                return
            params = params | {"page": params["page"] + 1}

    rows = (
        row
        for batch in batches
        for request in batch.to_pylist()
        for row in fetch_pages(request)
    )
    for chunk in itertools.batched(rows, _PAGES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _has_next_page(response: dict, page: int, list_paths: Sequence[str]) -> bool:
    try:
        body = (
            json.loads(response["response_body"] or "")
            if response["http_status"] == 200
            else None
        )
    except ValueError:
        return False

    def get_field(path: str):
        value = body
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value

    orders = next(
        (
            candidate
            for candidate in map(get_field, list_paths)
            if isinstance(candidate, list)
        ),
        [],
    )
    prefix = "success." if isinstance(get_field("success"), dict) else ""
    total_pages = get_field(prefix + "totalPages")
    is_last_page = type(total_pages) in (int, float) and 0 < total_pages <= page
    return (
        bool(orders) and get_field(prefix + "hasNext") is not False and not is_last_page
    )
