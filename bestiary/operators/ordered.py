"""Ordered scans over skewed keys that have too many rows for one task.

A window partitioned by a key sends all of the key's rows to one task. These operators instead
range-partition the rows into chunks and run a window over each chunk. Offsets and boundary values
are passed between chunks through a summary with one row per key and chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.sources.workspace import materialize

CHUNK_COLUMN = "_chunk"


def assign_range_chunks(
    df: DataFrame, order_by: Sequence[str], chunks: int | None = None
) -> DataFrame:
    """Range-partition rows into chunks of roughly equal size and add a chunk number that increases with `order_by`.

    Range boundaries come from a random sample, so the result is materialized: a retried task
    must not assign a row to a different chunk.
    """
    partitioned = (
        df.repartitionByRange(chunks, *order_by)
        if chunks
        else df.repartitionByRange(*order_by)
    )
    return materialize(
        partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id()), "chunks"
    )


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    neighbour_columns: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Compute a running sum over each key's chunked rows. `order_by` must have no ties.

    Adds `running`, the inclusive cumulative sum of `weight` (by default the 1-based row number),
    and `total`, the sum for the whole key. With `neighbour_columns`, also adds `previous` and `next`:
    structs of those columns from the adjacent rows, null for a key's first and last row respectively.
    """
    weight = F.lit(1).cast("long") if weight is None else weight
    values = F.struct(*(neighbour_columns or order_by))
    sort_key = F.struct(*order_by)
    chunk_summary = df.groupBy(*keys, CHUNK_COLUMN).agg(
        F.sum(weight).alias("weight"),
        F.min_by(values, sort_key).alias("first"),
        F.max_by(values, sort_key).alias("last"),
    )
    key_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    boundaries = chunk_summary.select(
        *keys,
        CHUNK_COLUMN,
        (F.sum("weight").over(key_window) - F.col("weight")).alias("_before"),
        F.sum("weight")
        .over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        .alias("total"),
        F.lag("last").over(key_window).alias("_last_before"),
        F.lead("first").over(key_window).alias("_first_after"),
    )
    chunk_window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(*order_by)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_columns = {"running": F.col("_before") + F.sum(weight).over(running_window)}
    if neighbour_columns:
        new_columns["previous"] = F.coalesce(
            F.lag(values).over(chunk_window), "_last_before"
        )
        new_columns["next"] = F.coalesce(
            F.lead(values).over(chunk_window), "_first_after"
        )
    return (
        df.join(boundaries, [*keys, CHUNK_COLUMN])
        .withColumns(new_columns)
        .drop("_before", "_last_before", "_first_after")
    )
