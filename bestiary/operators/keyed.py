"""Deduplication by key. Uses aggregations, so a hot key is reduced to one row per task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.functions.quoting import quoted
from bestiary.operators.sieve import KeyPrefilter


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key."""
    values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(F.max_by(values, F.struct(*order_by)).alias("_row"))
    return _unpack_row_struct(latest, df.columns, keys)


def prefilter_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    latest_keys: DataFrame | None = None,
) -> DataFrame:
    """Keep each key's latest row, plus a few false positives, without shuffling full rows.

    Use this on wide input to `latest_per_key`. If the key and ordering columns of the latest rows
    are already available, pass them as `latest_keys` to save a scan.
    """
    if latest_keys is None:
        latest_keys = latest_per_key(df.select(*keys, *order_by), keys, order_by)
    return KeyPrefilter(latest_keys, [*keys, *order_by]).passed(df)


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy uniqueness check: the job that reads them fails on a duplicate key."""
    values = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    error_message = F.concat(F.lit("repeated key "), F.to_json(F.struct(*keys)))
    unique_row = F.when(F.count("*") == 1, F.first(values)).otherwise(
        F.raise_error(error_message)
    )
    return _unpack_row_struct(
        df.groupBy(*keys).agg(unique_row.alias("_row")), df.columns, keys
    )


def filter_newer_rows(
    df: DataFrame, current: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return rows whose key is missing from `current` or has lower `order_by` values there. Nulls sort first.

    Both inputs must have one row per key. Only the key and ordering columns of `current` are read.
    """
    current_order = current.select(*keys, F.struct(*order_by).alias("_held"))
    is_newer = F.col("_held").isNull() | (F.struct(*order_by) > F.col("_held"))
    return (
        df.join(current_order, list(keys), "left")
        .where(is_newer)
        .select(*map(quoted, df.columns))
    )


def _unpack_row_struct(
    grouped: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return grouped.selectExpr(
        *(quoted(name) if name in keys else f"_row.{quoted(name)}" for name in columns)
    )
