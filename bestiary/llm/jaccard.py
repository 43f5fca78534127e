"""Exact n-gram Jaccard self-join using vertical partitioning (after Rong et al., 2017), output as connected components.

1. Deduplicate documents with identical shingle sets into a single node.
2. Keep only a count of the shingles unique to a node, and prune nodes with too many to reach the threshold.
3. Sort the shared shingles in a global order, rarest first, and partition that order into fragments. A pair's
   overlap is computed per fragment and summed.
4. Apply prefix filtering: two similar sets share a shingle in their prefixes. Each node is first compared with
   the most central node that shares a prefix shingle, which merges large near-duplicate clusters in linear work.
5. Filter the pairs that are still in different components tile by tile, using bounds that have no false
   negatives, and verify the remaining candidates exactly.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import counts_to_offsets, ranges, run_starts, rebatch_by_group
from bestiary.llm.components import find_roots, with_component_ids
from bestiary.llm.frames import (
    apply_text_kernel,
    stored,
    text_or_empty,
    unique_column_name,
)
from bestiary.llm.shared_hashes import find_shared_hashes
from bestiary.llm.shingles import SHINGLE_WORDS, shingle_sets
from bestiary.llm.tiles import (
    TILE_ROWS,
    hamming_distances,
    to_matrix,
    iter_tile_pairs,
    replicate_to_tiles,
)
from bestiary.operators.skew import frequency_join, salted_join

SIMILARITY_PERCENT = 80
_BITMAP_WORDS = 8
# How many of the most frequent shingles are broadcast in skew joins.
_HOT_SHINGLE_THRESHOLD = 20_000


def jaccard_components(
    documents: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    shingle_size: int = SHINGLE_WORDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_shingles` and `component_id` for each (`doc_id`, `text`) input row.

    Two documents are connected when their sets of `shingle_size`-word shingles have a Jaccard similarity of at
    least `threshold_pct` percent (inclusive). `component_id` is the minimum id in the connected component.

    A text shorter than `shingle_size` words is a single shingle. A null text or one without words has no
    shingles and matches nothing. Texts are never truncated. Rows with a duplicate or null id are each evaluated
    on their own text, and `text_hash` distinguishes them. Empty input gives empty output, and other columns
    are ignored.
    """

    def hash_shingles(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        hashes, counts = shingle_sets(texts, shingle_size)
        return (
            [
                xxhash.xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1])
            ],
            hashes,
            counts,
        )

    def summarize_shingles(texts: pa.Array) -> pa.Array:
        digests, _, counts = hash_shingles(texts)
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(counts)], ["digest", "size"]
        )

    set_summary = apply_text_kernel(
        summarize_shingles, "digest binary, size long", "text"
    ).alias("set")
    doc_sets = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), set_summary
    )
    doc_sets = stored(doc_sets.select("doc_id", "text_hash", "set.*"), "shingle-sets")
    distinct_sets = (
        doc_sets.where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("first_id"))
    )
    nodes = stored(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()),
        "shingle-nodes",
    )

    texts = documents.select(text_or_empty("text").alias("text"))
    shared = find_shared_hashes(
        texts, hash_shingles, nodes.agg(F.sum("size")).first()[0] or 0
    ).join(nodes, "digest")
    candidates = shared.where(
        100 * F.size("shared").cast("long") >= threshold_pct * F.col("size")
    )
    sets = stored(
        _order_shingles_by_frequency(
            stored(candidates.select("node", "size", "shared"), "shared"), threshold_pct
        ),
        "segments",
    )

    roots = _find_similarity_components(sets, threshold_pct, tile_rows)
    components = with_component_ids(
        nodes.select("node", "digest", "first_id"), roots
    ).select("digest", "component_id")
    joined = salted_join(doc_sets, components, ["digest"], ["doc_id"], "left")
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return joined.select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), component_id
    )


def drop_near_duplicates(
    documents: DataFrame, threshold_pct: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the document with the minimum id in each component, with all of its columns.

    A text without words forms its own component. Rows with the same id and text are deduplicated,
    and rows with a null id are dropped.
    """
    components = jaccard_components(documents, threshold_pct)
    key_col, hash_col, count_col = (
        unique_column_name(documents, name) for name in ("key", "text_hash", "copies")
    )
    canonical = components.where(F.col("doc_id") == F.col("component_id"))
    canonical = stored(
        canonical.groupBy("doc_id", "text_hash")
        .count()
        .toDF(key_col, hash_col, count_col),
        "kept-documents",
    )
    is_canonical = (F.col("doc_id") == F.col(key_col)) & (
        F.xxhash64("text") == F.col(hash_col)
    )
    unique_docs = documents.join(
        canonical.where(F.col(count_col) == 1), is_canonical, "left_semi"
    )
    duplicate_keys = canonical.where(F.col(count_col) > 1)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        documents.join(duplicate_keys, is_canonical, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _skew_join_on_shingle(
    df: DataFrame, shingle_stats: DataFrame, frequency_col: str
) -> DataFrame:
    """Join rows to per-shingle statistics without shuffling all rows of a hot shingle to one task."""
    return frequency_join(
        df,
        stored(shingle_stats, "shingle-summary"),
        ["gram"],
        frequency_col,
        broadcast_rows=_HOT_SHINGLE_THRESHOLD,
    )


def _order_shingles_by_frequency(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return `size` and the shared shingles' `segments` and `bitmap` for each node that can still match.

    Shingles are ordered by frequency band, then by hash. Each band is split into two fragments.
    """
    shingles = sets.select("node", "size", F.explode("shared").alias("gram"))
    shared_counts = shingles.groupBy("gram").count().where(F.col("count") > 1)
    fragment = 2 * F.floor(2 * F.log2("count")) + (F.col("gram") >= 0).cast("int")
    bit_mask = F.expr("shiftleft(1L, int(gram & 63))")
    word_idx = F.pmod(F.shiftright("gram", 6), F.lit(_BITMAP_WORDS))
    word_cols = [f"word{i}" for i in range(_BITMAP_WORDS)]
    segments = (
        _skew_join_on_shingle(shingles, shared_counts, "count")
        .groupBy("node", "size", fragment.cast("int").alias("fragment"))
        .agg(
            F.sort_array(F.collect_list("gram")).alias("grams"),
            *(
                F.bit_xor(F.when(word_idx == i, bit_mask).otherwise(0)).alias(name)
                for i, name in enumerate(word_cols)
            ),
        )
    )
    ordered = segments.groupBy("node", "size").agg(
        F.sum(F.size("grams")).alias("n_shared"),
        F.sort_array(F.collect_list(F.struct("fragment", "grams"))).alias("segments"),
        F.array(*map(F.bit_xor, word_cols)).alias("bitmap"),
    )
    return ordered.where(100 * F.col("n_shared") >= threshold_pct * F.col("size"))


def _find_similarity_components(
    sets: DataFrame, threshold_pct: int, tile_rows: int
) -> DataFrame:
    """Return the node-to-root mapping for the connected components of the similarity graph."""
    # Unshared shingles sort first. `rest` is the suffix length, including the current shingle.
    prefix_length = (
        F.col("n_shared") - F.expr(f"({threshold_pct} * size + 99) div 100") + 1
    )
    prefixes = sets.select(
        "*",
        F.posexplode(
            F.slice(F.flatten("segments.grams"), 1, prefix_length.cast("int"))
        ).alias("place", "gram"),
    ).select(
        "gram",
        "node",
        "size",
        "bitmap",
        (F.col("size") - F.col("n_shared")).alias("own"),
        (F.col("n_shared") - F.col("place")).alias("rest"),
    )
    centres = prefixes.groupBy("gram").agg(
        F.min(F.struct("own", "node")).alias("centre"), F.count("*").alias("n")
    )
    centre_pairs = _skew_join_on_shingle(
        prefixes, centres.where(F.col("n") > 1), "n"
    ).where(F.col("centre.node") != F.col("node"))
    roots = find_roots(
        _links(
            centre_pairs.groupBy("node").agg(F.min("centre")["node"]),
            sets,
            threshold_pct,
        )
    )

    # Start with a few candidates per node and tile, and repeat with a higher limit while any list is truncated.
    max_candidates = 2
    while True:
        pairs = stored(
            _select_candidate_pairs(
                _build_candidate_tiles(prefixes, roots, threshold_pct, tile_rows),
                threshold_pct,
                max_candidates,
            ),
            "candidates",
        )
        n_pairs, truncated = pairs.agg(F.count("*"), F.bool_or("held_back")).first()
        if n_pairs:
            roots = find_roots(
                roots.union(
                    _links(pairs.select("a", "b").distinct(), sets, threshold_pct)
                )
            )
        if not truncated:
            return roots
        max_candidates *= 16


def _links(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the node pairs that meet the Jaccard threshold, summing their overlap across fragments."""
    segments = sets.select("node", "size", F.inline("segments"))
    fragment_overlaps = (
        pairs.toDF("a", "b")
        .join(segments.toDF("a", "size_a", "fragment", "grams_a"), "a")
        .join(segments.toDF("b", "size_b", "fragment", "grams_b"), ["b", "fragment"])
        .withColumn("overlap", F.size(F.array_intersect("grams_a", "grams_b")))
    )
    pair_overlaps = fragment_overlaps.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum("overlap").alias("overlap")
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
    return pair_overlaps.where(
        100 * F.col("overlap") >= threshold_pct * union_size
    ).select("a", "b")


def _build_candidate_tiles(
    prefixes: DataFrame, roots: DataFrame, threshold_pct: int, tile_rows: int
) -> DataFrame:
    """Tile the posting lists of prefix shingles that may contain an edge between two components.

    Such an edge has an endpoint outside the posting list's largest component, and an endpoint with the shingle
    in its short prefix (early enough to match a set of the same size). The smaller of these two groups of nodes
    becomes the left side of the tiles.
    """
    in_short_prefix = (100 + threshold_pct) * F.col(
        "rest"
    ) >= 2 * threshold_pct * F.col("size")
    with_roots = prefixes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    postings = with_roots.withColumn("very_early", in_short_prefix)
    root_counts = postings.groupBy("gram", "root").agg(
        F.count("*").alias("n"), F.count_if("very_early").alias("n_early")
    )
    posting_stats = root_counts.groupBy("gram").agg(
        F.sum("n").alias("n_all"),
        F.sum("n_early").alias("n_early"),
        F.max(F.struct("n", "root")).alias("largest"),
    )
    n_outside = F.col("n_all") - F.col("largest.n")
    posting_stats = posting_stats.withColumn(
        "n_left", F.least("n_early", n_outside)
    ).where(F.col("n_left") > 0)
    is_left = F.when(F.col("n_early") < n_outside, F.col("very_early")).otherwise(
        F.col("root") != F.col("largest.root")
    )
    candidates = _skew_join_on_shingle(postings, posting_stats, "n_all").withColumn(
        "left", is_left
    )
    return replicate_to_tiles(
        candidates.drop("very_early", "n_early", "largest"), "gram", tile_rows
    )


def _select_candidate_pairs(
    tiles: DataFrame, threshold_pct: int, max_candidates: int
) -> DataFrame:
    """Return each left node's top `max_candidates` pairs among those that pass the positional and bitmap filters."""

    def filter_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "gram", "tile"):
            node, root, size, n_unshared, suffix_len = (
                batch[name].to_numpy()
                for name in ("node", "root", "size", "own", "rest")
            )
            bitmap = to_matrix(batch["bitmap"])
            for a, b in iter_tile_pairs(batch, offsets):
                # Positional filter: at a pair's first shared shingle, the shorter suffix bounds its overlap.
                can_match = (100 + threshold_pct) * np.minimum(
                    suffix_len[a], suffix_len[b]
                ) >= threshold_pct * (size[a] + size[b])
                a, b = (side[can_match & (root[a] != root[b])] for side in (a, b))
                # Bitmap filter: unshared shingles plus differing bits are a lower bound on the symmetric difference.
                min_distance = (
                    n_unshared[a] + n_unshared[b] + hamming_distances(bitmap, a, b)
                )
                candidates = np.flatnonzero(
                    (100 + threshold_pct) * min_distance
                    <= (100 - threshold_pct) * (size[a] + size[b])
                )
                candidates = candidates[
                    np.lexsort(
                        (node[b[candidates]], min_distance[candidates], a[candidates])
                    )
                ]
                group_starts = run_starts(a[candidates])
                counts = np.diff(group_starts, append=len(candidates))
                selected = candidates[
                    ranges(group_starts, np.minimum(counts, max_candidates))
                ]
                pairs = np.unique(
                    np.sort(np.column_stack((node[a[selected]], node[b[selected]]))),
                    axis=0,
                )
                truncated = np.full(len(pairs), len(selected) < len(candidates))
                yield pa.record_batch(
                    {"a": pairs[:, 0], "b": pairs[:, 1], "held_back": truncated}
                )

    return tiles.mapInArrow(filter_pairs, "a long, b long, held_back boolean")
