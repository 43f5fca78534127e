"""Check whether the harvester respected the service's Retry-After delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions import http
from bestiary.functions.instants import MICROS_PER_SECOND
from bestiary.operators.ordered import assign_range_chunks, prefix_scan

_REQUEST = ["snapshot_epoch", "id"]
_TRY_ORDER = ["fetched_at", "response_id"]


def compute_retry_after_waits(
    responses: DataFrame, headers: DataFrame, num_chunks: int | None = None
) -> DataFrame:
    """Return the requested and actual retry delay for each distinct response with a `retry_after` header.

    `asked_seconds` is null if the header cannot be parsed. `waited_seconds` is the time until the next attempt for
    that id in the same harvest, or null if there was none. `too_early` flags a retry made before the delay elapsed.
    """
    attempts = responses.select(*_REQUEST, *_TRY_ORDER, "status").distinct()
    with_next_attempt = prefix_scan(
        assign_range_chunks(attempts, [*_REQUEST, *_TRY_ORDER], num_chunks),
        _REQUEST,
        _TRY_ORDER,
        ["fetched_at"],
    )
    requested_delay = http.asked_seconds(F.col("retry_after"), F.col("fetched_at"))
    actual_delay = (
        F.unix_micros("next.fetched_at") - F.unix_micros("fetched_at")
    ) / MICROS_PER_SECOND
    return with_next_attempt.join(
        headers.select("response_id", "retry_after").distinct(), "response_id"
    ).select(
        "response_id",
        *_REQUEST,
        "status",
        requested_delay.alias("asked_seconds"),
        actual_delay.alias("waited_seconds"),
        F.coalesce(actual_delay < requested_delay, F.lit(False)).alias("too_early"),
    )
