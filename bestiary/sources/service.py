"""HTTP response sources: the live web service, or a log of its responses.

Both take requests (`snapshot_epoch`, `id`) and return one row per request, with the attempt count (`tries`)
and the `status` and `body` of the last attempt. Failures are retried, up to `max_tries` attempts in total.
"""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions import http
from bestiary.sources.fetcher import Fetcher, TokenBucket

_REQUEST_KEY = ["snapshot_epoch", "id"]
_RESPONSE_SCHEMA = pa.schema(
    {
        "tries": pa.int32(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
# Limit memory use: Spark passes a task 10,000 requests per batch, and their response bodies could take gigabytes.
_BODIES_PER_THREAD = 64


class Service(Protocol):
    def answer(self, requests_df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class RecordedService:
    """Replays logged responses. Those for the same snapshot and id count as successive attempts, in time order."""

    responses: DataFrame
    max_tries: int = 1

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return each request's final response, identified by `response_id`. Unmatched requests have 0 `tries`."""
        time_order = F.struct("fetched_at", "response_id")
        response = F.struct(F.lit(1).alias("tries"), "response_id", "status", "body")
        if self.max_tries == 1:
            final_df = self.responses.groupBy(*_REQUEST_KEY).agg(
                F.min_by(response, time_order).alias("final")
            )
        else:
            # Spark applies the row number limit before the shuffle, which limits skew from hot keys.
            attempt_window = Window.partitionBy(*_REQUEST_KEY).orderBy(
                "fetched_at", "response_id"
            )
            attempts_df = self.responses.dropDuplicates(["response_id"]).withColumn(
                "tries", F.row_number().over(attempt_window)
            )
            tries = F.col("tries")
            # Pick the first response that is not a retryable failure, falling back to the last attempt.
            priority = F.struct(
                http.is_retryable_failure(),
                F.when(http.is_retryable_failure(), -tries).otherwise(tries),
            )
            final_df = (
                attempts_df.where(tries <= self.max_tries)
                .groupBy(*_REQUEST_KEY)
                .agg(
                    F.min_by(response.withField("tries", tries), priority).alias(
                        "final"
                    )
                )
            )
        return (
            requests_df.join(final_df, _REQUEST_KEY, "left")
            .select(*_REQUEST_KEY, "final.*")
            .fillna(0, ["tries"])
        )


@dataclass(frozen=True)
class LiveService:
    """Fetches `base_url` followed by the id, with at most `concurrency` requests in flight across the cluster.

    If `requests_per_second` is set, the rate limit is split evenly across tasks, and each task slows down on HTTP 429.
    A recomputed task repeats its requests, so materialize the responses before reusing them.
    """

    base_url: str
    concurrency: int = 8
    fetcher: Fetcher = Fetcher()
    requests_per_second: float | None = None

    def __post_init__(self) -> None:
        if self.concurrency < 1:
            raise ValueError("concurrency must be at least 1")
        if self.requests_per_second is not None and self.requests_per_second <= 0:
            raise ValueError("requests_per_second must be positive")

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the response for each request. If none is received, `status` is null and `error` gives the reason."""
        num_tasks = min(
            self.concurrency, requests_df.sparkSession.sparkContext.defaultParallelism
        )
        threads_per_task = self.concurrency // num_tasks
        fetcher = self.fetcher
        rate_limit = self.requests_per_second
        chunk_size = threads_per_task * _BODIES_PER_THREAD

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fetch = partial(
                fetcher.fetch,
                bucket=rate_limit
                and TokenBucket(rate_limit / num_tasks, clock=fetcher.clock),
            )
            with ThreadPoolExecutor(threads_per_task) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, chunk_size):
                        chunk = batch.slice(start, chunk_size)
                        responses = pa.RecordBatch.from_pylist(
                            list(pool.map(fetch, chunk["url"].to_pylist())),
                            _RESPONSE_SCHEMA,
                        )
                        columns = [
                            *chunk.select(_REQUEST_KEY).columns,
                            *responses.columns,
                        ]
                        yield pa.RecordBatch.from_arrays(
                            columns, [*_REQUEST_KEY, *_RESPONSE_SCHEMA.names]
                        )

        urls_df = requests_df.repartition(num_tasks, *_REQUEST_KEY).select(
            *_REQUEST_KEY, http.build_document_url(self.base_url).alias("url")
        )
        return urls_df.mapInArrow(
            fetch_partition,
            "snapshot_epoch long, id long, tries int, status int, body string, error string",
        )
