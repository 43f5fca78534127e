"""Connected components using alternating star operations (Kiveris et al., 2014) and per-partition union-find."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.frames import stored
from bestiary.operators.skew import salted_join

# Number of new edges a task buffers before contracting them into a spanning forest.
_EDGE_BATCH_SIZE = 1 << 20


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and, for each one, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    root, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        src, dst = root[src], root[dst]
    return nodes, nodes[root]


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest node in its component.

    The edge count never grows, and the number of iterations is logarithmic in the component size. Edges of
    high-degree nodes are contracted map-side before any shuffle. Each iteration is materialized to shared storage.
    """
    contracted = _contract_edges(edges.toDF("node", "root"))
    while True:
        stars = stored(_contract_edges(contracted.repartition("node")), "components")
        endpoints = stars.select(
            F.stack(F.lit(2), "node", F.lit(1), "root", F.lit(0)).alias("node", "child")
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("child").alias("parents"), F.count("*").alias("links")
        )
        if degrees.where((F.col("parents") > 0) & (F.col("links") > 1)).count() == 0:
            return stars
        parents = (
            stars.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        with_grandparents = salted_join(stars, parents, ["root"], ["node"], "left")
        contracted = with_grandparents.select(
            "node", F.coalesce("above", "root").alias("root")
        )


def with_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `root` and `component_id` (the component's minimum `first_id`) to a DataFrame with one row per `node`."""
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return salted_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
        ["node"],
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with one edge from every non-root node to its partition-local root."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = [(np.zeros(0, np.int64),) * 2]
        num_pending = 0
        for batch in batches:
            buffered.append((batch["node"].to_numpy(), batch["root"].to_numpy()))
            if (num_pending := num_pending + batch.num_rows) > _EDGE_BATCH_SIZE:
                buffered = [find_local_roots(*map(np.concatenate, zip(*buffered)))]
                num_pending = 0
        nodes, roots = find_local_roots(*map(np.concatenate, zip(*buffered)))
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    return edges.mapInArrow(contract_partition, "node long, root long")
