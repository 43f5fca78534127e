"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def from_epoch(seconds: Column | int) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(F.lit(seconds))


def time_bucket_index(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    return F.expr(
        f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {bucket_micros})) div {bucket_micros}"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket_index(timestamp_col, SECONDS_PER_DAY).cast("int")
    )
