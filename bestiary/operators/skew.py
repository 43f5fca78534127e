"""Join strategies for skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side is aggregated on the join key. These operators do not rely on AQE.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS_PER_TASK = 4
TILE_SIZE = 512
# With a few numeric columns per row, this amounts to tens of MB.
MAX_BROADCAST_ROWS = 500_000


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all cores, for expensive work on a small input.

    The explicit partition count prevents AQE from coalescing the partitions.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join of `df` to a `lookup` that has few rows per key.

    The salt is hashed from `salt_columns`, which should vary within a key. Lookup rows are replicated only
    for the salts their key uses: once for a rare key, and a few times per shuffle partition for a hot key.
    """
    num_salts = SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(num_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def frequency_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency_column: str,
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Perform an inner or left join of `df` to a materialized `lookup` that holds each key's frequency in `df`.

    `lookup` has one fixed-width row per key. Up to `broadcast_rows` of the most frequent keys are
    broadcast to avoid shuffling their rows. Only rows with the remaining keys are shuffled, and none of
    those keys accounts for more than 1 / `broadcast_rows` of the total.
    """
    keys = list(keys)
    num_keys, total_rows = lookup.agg(F.count("*"), F.sum(frequency_column)).first()
    if num_keys <= broadcast_rows:
        return df.join(F.broadcast(lookup), keys, how)
    is_hot_key = F.col(frequency_column) > total_rows // broadcast_rows
    hot_lookup = F.broadcast(lookup.where(is_hot_key))
    cold_joined = df.join(hot_lookup, keys, "left_anti").join(
        lookup.where(~is_hot_key), keys, how
    )
    return df.join(hot_lookup, keys).unionByName(cold_joined)


def tiled_self_join(
    df: DataFrame,
    key: str,
    member_column: str,
    tile_size: int = TILE_SIZE,
    left_filter: Column | None = None,
) -> DataFrame:
    """Return member pairs (`left` < `right`) that share a key. Input (key, member) rows must be distinct.

    A hot key is split into tiles of about `tile_size` members per side, which run in separate tasks.
    If `left_filter` is given, only matching rows appear on the left side.
    """
    left_filter = F.lit(True) if left_filter is None else left_filter
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("members"), F.count_if(left_filter).alias("lefts")
    )
    grids = key_counts.where((F.col("members") > 1) & (F.col("lefts") > 0)).select(
        key,
        F.ceil(F.col("lefts") / tile_size).alias("rows"),
        F.ceil(F.col("members") / tile_size).alias("columns"),
    )
    with_grid = salted_join(df, grids, [key], [member_column])

    def hash_to_tile_index(dimension: str) -> Column:
        return F.pmod(F.xxhash64(member_column), F.col(dimension))

    def explode_tile_indices(dimension: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(dimension) - 1))

    tile_keys = [key, "row", "column"]
    left = (
        with_grid.where(left_filter)
        .select(
            key,
            hash_to_tile_index("rows"),
            explode_tile_indices("columns"),
            member_column,
        )
        .toDF(*tile_keys, "left")
    )
    right = with_grid.select(
        key, explode_tile_indices("rows"), hash_to_tile_index("columns"), member_column
    ).toDF(*tile_keys, "right")
    pairs = repartition_by_key(left, *tile_keys).join(
        repartition_by_key(right, *tile_keys), tile_keys
    )
    return pairs.where(F.col("left") < F.col("right")).select(key, "left", "right")
