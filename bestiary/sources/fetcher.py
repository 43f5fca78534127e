"""HTTP fetching with timeouts, retries and rate limiting. Runs inside the harvester's tasks.

This module is pickled by value and shipped with each task, so executors do not need the package installed.
It must therefore import only plain values from other modules in the package.
"""

import sys
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from typing import NamedTuple

from pyspark import cloudpickle

from bestiary.functions.http import OK, SERVER_ERRORS, THROTTLED

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_CHUNK_BYTES = 1 << 16
# Fraction of the full rate used as both the minimum rate and the increase after each response that needs no retry.
_RATE_STEP = 1 / 64


class Reply(NamedTuple):
    status: int
    body: str | None = None
    retry_after: float = 0.0


class Clock:
    """A monotonic clock that can be replaced in tests."""

    def now(self) -> float:
        return time.monotonic()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


class TokenBucket:
    """Rate limiter shared by a task's threads: `rate` requests per second, in bursts of up to `burst`.

    A 429 halves the rate and blocks all threads for the Retry-After delay. Responses that need no retry raise
    the rate again in small steps, so the task converges on the service's rate limit.
    """

    def __init__(self, rate: float, burst: int = 1, clock: Clock = Clock()):
        self.rate = self._full_rate = rate
        self._tokens = self._burst = burst
        self._clock, self._lock = clock, threading.Lock()
        self._counted_at = clock.now()

    def take(self) -> None:
        """Block until a token is available, then consume it."""
        while wait_seconds := self._time_to_token():
            self._clock.sleep(wait_seconds)

    def slow_down(self, pause_seconds: float) -> None:
        with self._lock:
            self.rate = max(self.rate / 2, self._full_rate * _RATE_STEP)
            self._tokens, self._counted_at = 0, max(
                self._counted_at, self._clock.now() + pause_seconds
            )

    def speed_up(self) -> None:
        with self._lock:
            self.rate = min(self.rate + self._full_rate * _RATE_STEP, self._full_rate)

    def _time_to_token(self) -> float:
        """Consume a token and return 0, or return the seconds until one may be available."""
        with self._lock:
            now = self._clock.now()
            tokens = min(
                self._tokens + (now - self._counted_at) * self.rate, self._burst
            )
            if round(tokens, 6) < 1:
                return (1 - tokens) / self.rate
            self._tokens, self._counted_at = tokens - 1, now
            return 0.0


def parse_retry_after(retry_after: str, now: float) -> float:
    """Parse a Retry-After header into a delay in seconds from epoch time `now`. Return 0 if it is invalid."""
    text = retry_after.strip(" \t")
    if text.isascii() and text.isdecimal():
        return float(text)
    try:
        return (
            max(parsedate_to_datetime(text).timestamp() - now, 0.0)
            if text.endswith(" GMT")
            else 0.0
        )
    except ValueError:
        return 0.0


def http_get(url: str, timeout: float) -> Reply:
    """Send a single GET request. `timeout` applies to each socket operation and to the download as a whole."""
    deadline = time.monotonic() + timeout
    request = urllib.request.Request(
        url, headers={"Accept": "application/json", "User-Agent": "bestiary"}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            body = bytearray()
            while chunk := response.read1(_READ_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete answer within {timeout} seconds")
                body += chunk
            # Responses from a mirror at a file: URL have no status code.
            return Reply(response.status or OK, body.decode(errors="replace"))
    except urllib.error.HTTPError as http_error:
        with http_error:
            return Reply(
                http_error.code,
                None,
                parse_retry_after(
                    http_error.headers.get("Retry-After", ""), time.time()
                ),
            )


@dataclass(frozen=True)
class Fetcher:
    """Fetches URLs with a timeout and retry policy, using `transport` for each attempt."""

    timeout_seconds: float = 10.0
    max_tries: int = 3
    first_wait_seconds: float = 1.0
    longest_wait_seconds: float = 60.0
    transport: Callable[[str, float], Reply] = http_get
    clock: Clock = Clock()

    def __post_init__(self) -> None:
        if self.max_tries < 1:
            raise ValueError("max_tries must be at least 1")

    def fetch(self, url: str, bucket: TokenBucket | None = None) -> dict:
        """Fetch a URL, retrying with exponential backoff or after the Retry-After delay, whichever is longer.

        If `bucket` is given, each attempt also acquires a token and adjusts the rate based on the response.
        """
        for attempt in range(1, self.max_tries + 1):
            if bucket:
                bucket.take()
            try:
                (status, body, retry_after), error = (
                    self.transport(url, self.timeout_seconds),
                    None,
                )
            except (OSError, HTTPException) as exc:
                status, body, retry_after, error = (
                    None,
                    None,
                    0.0,
                    f"{type(exc).__name__}: {exc}",
                )
            is_retryable = (
                status is None or status == THROTTLED or status in SERVER_ERRORS
            )
            if bucket and status == THROTTLED:
                bucket.slow_down(min(retry_after, self.longest_wait_seconds))
            elif bucket and not is_retryable:
                bucket.speed_up()
            if not is_retryable or attempt == self.max_tries:
                break
            self.clock.sleep(
                min(
                    max(self.first_wait_seconds * 2 ** (attempt - 1), retry_after),
                    self.longest_wait_seconds,
                )
            )
        return {"tries": attempt, "status": status, "body": body, "error": error}
