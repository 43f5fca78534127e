"""Column expressions for building request URLs and classifying HTTP responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bestiary.functions.instants import MICROS_PER_SECOND

OK = 200
NOT_FOUND = 404
THROTTLED = 429
SERVER_ERRORS = range(500, 600)

# The two Retry-After formats (RFC 9110), allowing optional whitespace around the header value.
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_DELAY_SECONDS_PATTERN = r"\A[ \t]*([0-9]+)[ \t]*\z"
_HTTP_DATE_PATTERN = r"\A[ \t]*(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d) (\w{3}) (\d{4}) (\d\d):(\d\d):([0-5]\d) GMT[ \t]*\z"


def build_document_url(base_url: str) -> Column:
    """Build the document URL from the `id` column."""
    return F.concat(F.lit(base_url), F.col("id").cast("string"))


def asked_seconds(retry_after: Column, responded_at: Column) -> Column:
    """Parse a Retry-After header into a delay in seconds: 0 for a past date, null for an unrecognised format."""
    day, month, year, *time = (
        F.regexp_extract(retry_after, _HTTP_DATE_PATTERN, group)
        for group in range(1, 7)
    )
    parts = (
        part.try_cast("int")
        for part in (year, F.array_position(F.lit(MONTHS), month), day, *time)
    )
    date_delay = (
        F.unix_micros(F.try_make_timestamp(*parts, F.lit("UTC")))
        - F.unix_micros(responded_at)
    ) / MICROS_PER_SECOND
    numeric_delay = F.regexp_extract(retry_after, _DELAY_SECONDS_PATTERN, 1).try_cast(
        "long"
    )
    return F.coalesce(
        numeric_delay.cast("double"), F.when(date_delay < 0, 0.0).otherwise(date_delay)
    )


def is_server_error() -> Column:
    return F.col("status").between(SERVER_ERRORS[0], SERVER_ERRORS[-1])


def is_retryable_failure() -> Column:
    """Check for a transient failure: no response, 429 or 5xx. A 404 is final and not retryable."""
    return F.col("status").isNull() | (F.col("status") == THROTTLED) | is_server_error()


def response_outcome() -> Column:
    """Classify a single response by its status code."""
    status = F.col("status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status == OK, "ok")
        .when(status == NOT_FOUND, "not_found")
        .when(status == THROTTLED, "throttled")
        .when(is_server_error(), "server_error")
        .otherwise("other")
    )


def fetch_outcome() -> Column:
    """Classify the final outcome of fetching an id from its `tries` count and last `status`."""
    return (
        F.when(F.col("tries") == 0, "unanswered")
        .when(F.col("status") == OK, "ok")
        .when(is_retryable_failure(), "gave_up")
        .otherwise("rejected")
    )
