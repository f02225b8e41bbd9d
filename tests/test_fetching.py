"""Tests for fetching from the feed API. Transports are stubbed, so no network requests are made."""

import io
import json
import time
import urllib.request
from datetime import date
from urllib.error import HTTPError

import pytest

from tests.support import shop
from tests.support.compare import collect_rows
from tests.support.tables import write_tables
from tillbook.plans import feed, fetching
from tillbook.sources.feed_tasks import (
    NO_RESPONSE_STATUS,
    FeedLimits,
    HttpTransport,
    RateLimitedClient,
)

FAST_FEED_LIMITS = FeedLimits(
    requests_per_second=10_000, connections=2, page_size=1, first_wait_seconds=0.001
)


@pytest.mark.parametrize(
    ("answers", "recorded"),
    [
        ([200], [200]),
        ([429, OSError("timed out"), 200], [429, NO_RESPONSE_STATUS, 200]),
        ([503] * 9, [503] * 4),
        ([401, 200], [401]),
        ([404, 200], [404]),
    ],
)
def test_only_transient_failures_are_retried(answers, recorded):
    responses = iter(answers)

    def transport(endpoint, params):
        response = next(responses)
        if isinstance(response, Exception):
            raise response
        return response, "{}", None

    assert [
        attempt["http_status"]
        for attempt in RateLimitedClient(transport, FAST_FEED_LIMITS).attempts("/", {})
    ] == recorded


def test_rate_limit_is_split_across_connections():
    client = RateLimitedClient(
        lambda *_: (200, "{}", None), FeedLimits(requests_per_second=100, connections=5)
    )
    start = time.monotonic()
    for _ in range(5):
        client.attempts("/", {})
    assert time.monotonic() - start >= 4 * 0.05


def test_http_errors_are_returned_as_responses(monkeypatch):
    def raise_http_error(request, timeout):
        assert request.full_url == "https://feed.invalid/orders?from=09%3A00%2B09%3A00"
        assert request.get_header("X-key") == "made-up"
        raise HTTPError(
            request.full_url,
            429,
            "",
            {"x-request-id": "trace"},
            io.BytesIO(b"slow down"),
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    transport = HttpTransport("https://feed.invalid", {"x-key": "made-up"})
    assert transport("/orders", {"from": "09:00+09:00"}) == (429, "slow down", "trace")


def test_failed_monthly_fetch_falls_back_to_daily_fetches(spark, tmp_path):
    previous_run = {"run_id": "r", "business_date": date(2025, 3, 27)}
    data_dir = write_tables(
        tmp_path / "data", merchants=[shop.merchant()], batch_runs=[previous_run]
    )

    def transport(endpoint, params):
        return (
            (200, "{}", None)
            if params["from"][:10] == params["to"][:10]
            else (400, "range too long", None)
        )

    pages = collect_rows(
        fetching.fetch_order_pages(spark, data_dir, transport, limits=FAST_FEED_LIMITS)
    )
    responses = sorted(
        (page["http_status"], page["business_date"].day) for page in pages
    )
    assert responses == [
        (200, 1),
        (200, 28),
        (200, 29),
        (200, 30),
        (200, 31),
        (400, 28),
    ]
    assert (
        len({page["page_id"] for page in pages})
        == len({page["fetch_id"] for page in pages})
        == 6
    )
