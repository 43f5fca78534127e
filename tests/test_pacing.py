"""Test the harvester's rate limiting and backoff using a fake service and clock."""

import time
from collections import deque
from itertools import pairwise

import pytest

from bestiary.sources.fetcher import (
    Clock,
    Fetcher,
    Reply,
    TokenBucket,
    parse_retry_after,
)
from bestiary.sources.service import LiveService
from tests.builders import START_TIME


class FakeClock(Clock):
    def __init__(self):
        self.seconds = 0.0

    def now(self) -> float:
        return self.seconds

    def sleep(self, seconds: float) -> None:
        self.seconds += seconds


def test_token_bucket_allows_burst_then_enforces_rate():
    clock, request_times = FakeClock(), []
    bucket = TokenBucket(4, burst=3, clock=clock)
    for i in range(10):
        clock.sleep(100 if i == 5 else 0)
        bucket.take()
        request_times.append(clock.now())
    assert request_times == pytest.approx(
        [0, 0, 0, 0.25, 0.5, 100.5, 100.5, 100.5, 100.75, 101]
    )


def test_http_429_pauses_requests_and_halves_rate_until_recovery():
    clock, request_times = FakeClock(), []

    def fake_transport(url: str, timeout: float) -> Reply:
        request_times.append(clock.now())
        return Reply(429, None, 30) if url == "2" else Reply(200, "{}")

    fetcher = Fetcher(max_tries=1, transport=fake_transport, clock=clock)
    bucket = TokenBucket(10, clock=clock)
    for id in range(50):
        fetcher.fetch(str(id), bucket)
    gaps = [later - earlier for earlier, later in pairwise(request_times)]
    assert gaps[:3] == pytest.approx([0.1, 0.1, 30.2]) and gaps[3] > gaps[20] > gaps[
        -1
    ] == pytest.approx(0.1)


def test_request_rate_converges_near_server_limit():
    clock = FakeClock()
    accepted = deque(maxlen=20)
    throttled = []

    def fake_transport(url: str, timeout: float) -> Reply:
        """Allow at most 20 requests in a sliding one-second window."""
        at_limit = len(accepted) == 20 and clock.now() - accepted[0] < 1
        (throttled if at_limit else accepted).append(clock.now())
        return Reply(429) if at_limit else Reply(200, "{}")

    fetcher = Fetcher(first_wait_seconds=0.2, transport=fake_transport, clock=clock)
    bucket = TokenBucket(40, clock=clock)
    assert {fetcher.fetch(str(id), bucket)["status"] for id in range(2_000)} == {200}
    assert len(throttled) < 100 and 2_000 / clock.now() > 14


def test_rate_limit_applies_across_all_tasks_and_threads(spark):
    fetcher = Fetcher(transport=lambda url, timeout: Reply(200, str(time.time())))
    service = LiveService(
        "made-up:", concurrency=32, fetcher=fetcher, requests_per_second=80
    )
    responses = service.answer(
        spark.range(240).selectExpr("1L AS snapshot_epoch", "id")
    ).collect()
    times = sorted(float(response.body) for response in responses)
    num_tasks = min(32, spark.sparkContext.defaultParallelism)
    # Allow some slack: each task may send its first request immediately, and threads may record timestamps late.
    assert len(times) == 240 and all(
        later - earlier > 1
        for earlier, later in zip(times, times[80 + 3 * num_tasks :])
    )


@pytest.mark.parametrize(
    "header, seconds",
    [
        ("7", 7),
        (" 007\t", 7),
        ("Mon, 01 Jan 2024 00:01:30 GMT", 90),
        ("Sun, 31 Dec 2023 00:00:00 GMT", 0),
    ]
    + [
        (invalid_header, 0)
        for invalid_header in ("", "-5", "1.5", "٣", "soon GMT", "2024-01-02T00:00:00Z")
    ],
)
def test_parse_retry_after_accepts_seconds_or_http_date(header, seconds):
    assert parse_retry_after(header, START_TIME.timestamp()) == seconds
