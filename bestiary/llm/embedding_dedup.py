"""Near-duplicate detection for embeddings using lattice-based locality-sensitive hashing (LSH).

Identical vectors are deduplicated into one node. In each of several hash tables, a node is assigned to its
E8 cell and some neighbouring cells. These entries carry only a short signature. Full vectors are joined in
only for nodes in a candidate pair, and cosine similarity is verified in double precision. Oversized cells
are split into tiles, and each tile emits link counts and a spanning forest instead of individual pairs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import to_list_array, rebatch_by_group
from bestiary.llm.components import find_roots, find_local_roots, with_component_ids
from bestiary.llm.frames import stored
from bestiary.llm.lattice import LatticeHash
from bestiary.llm.tiles import (
    TILE_ROWS,
    hamming_distances,
    partition_by_tile,
    to_matrix,
    iter_tile_pairs,
    replicate_to_tiles,
)
from bestiary.operators.skew import salted_join

COSINE_THRESHOLD = 0.93
_VECTOR_BATCH_SIZE = 256


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = 0.995,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`, `label`) row.

    Vectors with the same label and dimension are linked if their cosine similarity is at least `threshold`.
    There are no false positives. A pair exactly at the threshold is found with probability `recall`, and more
    similar pairs with higher probability. `component_id` is the smallest id in the connected component, and
    `kept` is true if it equals the row's own id.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite value. Duplicate rows count as separate vectors that link to each other and get the same result.
    Rows with a null id are never kept. Empty input gives empty output, and other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    # Identify exact duplicates by a 128-bit hash so results can be joined back without the vectors.
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    )
    with_digest = vectors.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("digest")
    )
    max_label_count = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = LatticeHash.for_corpus(max_label_count, threshold, recall)

    distinct = (
        with_digest.where(F.col("digest").isNotNull())
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    nodes = stored(
        _with_lsh_hashes(
            distinct.withColumn("node", F.monotonically_increasing_id()), lsh
        ),
        "vectors",
    )
    candidates = _filter_candidates(nodes, lsh, tile_rows).join(
        nodes.select("node", "copies", "embedding", "cells"), "node"
    )
    verified = stored(
        _verify_candidates(partition_by_tile(candidates, "cell"), lsh), "vector-links"
    )

    degrees = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(
        nodes.select("node", "first_id"), find_roots(verified.select("node", "root"))
    )
    results = nodes.join(
        components.select("node", "component_id").join(degrees, "node", "left"), "node"
    ).select(
        "digest",
        "component_id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        with_digest.select("vec_id", "digest"), results, ["digest"], ["vec_id"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """Scale vectors of equal dimension to unit length in double precision, avoiding overflow."""
    values = to_matrix(embeddings).astype(np.float64)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _with_lsh_hashes(nodes: DataFrame, lsh: LatticeHash) -> DataFrame:
    """Add each node's `cells` across all hash tables and its sign-bit signature, `signs`."""

    def hash_batch(embeddings: pa.Array, salts: pa.Array) -> pa.Array:
        cells = np.empty((len(salts), lsh.tables * (1 + lsh.probes)), np.int64)
        signs = np.empty((len(salts), 2), np.int64)
        dims = embeddings.value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_rows = np.flatnonzero(dims == dim)
            for rows in np.array_split(
                dim_rows, -(-len(dim_rows) // _VECTOR_BATCH_SIZE)
            ):
                unit_vectors = _l2_normalize(embeddings.take(rows))
                cells[rows] = lsh.cells(unit_vectors, salts.to_numpy()[rows]).reshape(
                    len(rows), -1
                )
                signs[rows] = lsh.signs(unit_vectors)
        columns = [
            to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
            for values in (cells, signs)
        ]
        return pa.StructArray.from_arrays(columns, ["cells", "signs"])

    hash_udf = F.arrow_udf(hash_batch, "cells array<long>, signs array<long>")
    salt = F.xxhash64("label", F.size("embedding"))
    return nodes.withColumn("hashes", hash_udf("embedding", salt)).select(
        *nodes.columns, "hashes.*"
    )


def _filter_candidates(nodes: DataFrame, lsh: LatticeHash, tile_rows: int) -> DataFrame:
    """Keep nodes with a similar signature to another in their tile. A pair's smaller node must be in its primary cell."""
    cells_per_table = 1 + lsh.probes
    cell_entries = nodes.select(
        "node", "signs", F.posexplode("cells").alias("place", "cell")
    ).select(
        "cell",
        "node",
        "signs",
        F.floor(F.col("place") / cells_per_table).alias("table"),
        (F.col("place") % cells_per_table == 0).alias("left"),
    )
    cell_sizes = cell_entries.groupBy("cell").agg(
        F.count_if("left").alias("n_left"), F.count("*").alias("n_all")
    )
    oversized_cells = stored(
        cell_sizes.where(F.col("n_all") > tile_rows), "crowded-cells"
    )

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "cell", "tile"):
            node = batch["node"].to_numpy()
            signs = to_matrix(batch["signs"])
            left, right = np.zeros((2, batch.num_rows), bool)
            for a, b in iter_tile_pairs(batch, offsets):
                a, b = a[node[a] < node[b]], b[node[a] < node[b]]
                is_candidate = hamming_distances(signs, a, b) <= lsh.max_sign_distance()
                left[a[is_candidate]] = right[b[is_candidate]] = True
            output = batch.select(["cell", "tile", "table", "node"]).append_column(
                "left", pa.array(left)
            )
            yield output.append_column("right", pa.array(right)).filter(left | right)

    schema = "cell long, tile long, table long, node long, left boolean, right boolean"
    return replicate_to_tiles(
        cell_entries.join(oversized_cells, "cell", "left"), "cell", tile_rows
    ).mapInArrow(filter_partition, schema)


def _verify_candidates(tiles: DataFrame, lsh: LatticeHash) -> DataFrame:
    """Return each linked node's link count and root per tile. A pair counts only in the first table where it collides."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "cell", "tile"):
            node, copies, table = (
                batch[name].to_numpy() for name in ("node", "copies", "table")
            )
            left, right = (
                batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
            )
            cells = to_matrix(batch["cells"]).reshape(batch.num_rows, lsh.tables, -1)
            n_links = np.zeros(batch.num_rows)
            root = node.copy()
            for start, size in zip(offsets[:-1].tolist(), np.diff(offsets).tolist()):
                rows = slice(start, start + size)
                a, b = start + np.flatnonzero(left[rows]), start + np.flatnonzero(
                    right[rows]
                )
                pair_mask = node[a, None] < node[b]
                for earlier_table in range(table[start]):
                    pair_mask &= (
                        cells[a, earlier_table, 0, None, None]
                        != cells[b, earlier_table]
                    ).all(-1)
                if pair_mask.any():
                    unit_vectors = _l2_normalize(batch["embedding"][rows])
                    pair_mask &= (
                        unit_vectors[a - start] @ unit_vectors[b - start].T
                        >= lsh.threshold
                    )
                    n_links[a] += pair_mask @ copies[b]
                    n_links[b] += copies[a] @ pair_mask
                    members, roots = find_local_roots(
                        *(
                            side[matches]
                            for side, matches in zip((a, b), pair_mask.nonzero())
                        )
                    )
                    root[members] = node[roots]
            columns = {"node": node, "root": root, "n_links": n_links.astype(np.int64)}
            yield pa.record_batch(columns).filter(n_links > 0)

    return tiles.mapInArrow(verify_partition, "node long, root long, n_links long")
