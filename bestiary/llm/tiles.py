"""Compare group members pairwise in tiles of bounded size, so that a skewed group is spread over many tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import counts_to_offsets, parent_indices, ranges

TILE_ROWS = 512
_PAIRS_PER_BATCH = 1 << 18


def replicate_to_tiles(
    members: DataFrame, group_column: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Replicate members so that each `left` member is paired with each member of its group in exactly one tile.

    `members` must have `node`, `left`, and the group sizes `n_left` and `n_all`. The result has `tile`, plus `left`
    and `right` flags marking which sides of the tile a replica is on. A group that fits in one tile is not replicated.
    """
    n_rows, n_columns = (
        F.greatest(F.ceil(F.col(n) / tile_rows), F.lit(1)) for n in ("n_left", "n_all")
    )
    row, column = (F.pmod(F.xxhash64("node"), n) for n in (n_rows, n_columns))
    last_replica = n_rows - 1 + F.when(F.col("left"), n_columns - 1).otherwise(0)
    # Each member is on the right side of every tile in its column. Left members also go to the rest of their row.
    replica = F.col("copy")
    column_tile = replica * n_columns + column
    row_tile = row * n_columns + (column + 1 + replica - n_rows) % n_columns
    tile_assignment = {
        "tile": F.when(replica < n_rows, column_tile).otherwise(row_tile),
        "left": F.col("left") & ((replica == row) | (replica >= n_rows)),
        "right": replica < n_rows,
    }
    replicas = members.withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), last_replica))
    )
    return partition_by_tile(
        replicas.withColumns(tile_assignment).drop("copy", "n_left", "n_all"),
        group_column,
    )


def partition_by_tile(replicas: DataFrame, group_column: str) -> DataFrame:
    """Repartition and sort by group and tile, so that each tile's rows are contiguous."""
    return replicas.repartition(group_column, "tile").sortWithinPartitions(
        group_column, "tile"
    )


def iter_tile_pairs(
    batch: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all (left, right) pairs within each tile, in bounded chunks of left rows."""
    left, right = (
        np.flatnonzero(batch[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )
    tile_indices = parent_indices(np.diff(tile_offsets))[left]
    right_offsets = np.searchsorted(right, tile_offsets)
    counts = np.diff(right_offsets)[tile_indices]
    split_points = np.searchsorted(
        counts_to_offsets(counts),
        np.arange(_PAIRS_PER_BATCH, counts.sum(), _PAIRS_PER_BATCH),
    )
    for chunk in np.split(np.arange(len(left)), split_points):
        yield np.repeat(left[chunk], counts[chunk]), right[
            ranges(right_offsets[tile_indices[chunk]], counts[chunk])
        ]


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def hamming_distances(
    bits: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the Hamming distances between `left_rows` and `right_rows` of a matrix of 64-bit words."""
    return np.bitwise_count((bits[left_rows] ^ bits[right_rows]).view(np.uint64)).sum(
        1, dtype=np.int64
    )
