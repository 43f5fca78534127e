"""Find creatures with similar move sets using MinHash LSH, followed by exact verification."""

from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.functions.documents import move_names
from bestiary.operators.skew import (
    TILE_SIZE,
    salted_join,
    repartition_by_key,
    tiled_self_join,
)
from bestiary.sources.workspace import materialize

HASHES_PER_BAND = 8
# False negative rate for a pair exactly at the threshold; it is lower for more similar pairs.
MISS_RATE = 0.001
# Larger buckets use prefix filtering on their rarest moves instead of an all-pairs comparison.
SMALL_BUCKET_SIZE = 32
_SEED = 20240408


def find_similar_pairs(
    documents: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    min_moves: int = 10,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs (`id_a` < `id_b`) whose move sets have a Jaccard similarity of at least `threshold`.

    There are no false positives, and `shared` and `jaccard` are exact. Identical sets are deduplicated
    under their lowest id for the search, and expanded back to creature ids only in the final result.
    """
    size = F.array_size("moves")
    creatures = documents.select("id", move_names().alias("moves")).where(
        size >= min_moves
    )
    move_sets = materialize(
        creatures.groupBy("moves").agg(
            F.min("id").alias("set"), F.count("*").alias("holders")
        ),
        "sets",
    )
    duplicates = salted_join(
        creatures, move_sets.where(F.col("holders") > 1), ["moves"], ["id"]
    )
    shard = F.pmod(F.xxhash64("id"), F.ceil(F.col("holders") / tile_size)).alias(
        "strip"
    )
    duplicate_members = materialize(
        duplicates.select("set", size.alias("size"), shard, "id"), "copies"
    )

    moves = move_sets.select("set", "moves")
    pairs = _find_candidate_pairs(moves, threshold, tile_size)
    pairs = salted_join(pairs, moves.toDF("left", "left_moves"), ["left"], ["right"])
    pairs = salted_join(pairs, moves.toDF("right", "right_moves"), ["right"], ["left"])
    union_size = (
        F.array_size("left_moves") + F.array_size("right_moves") - F.col("shared")
    )
    similar_sets = (
        pairs.withColumn(
            "shared", F.array_size(F.array_intersect("left_moves", "right_moves"))
        )
        .where(
            F.col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            "left", "right", "shared", (F.col("shared") / union_size).alias("jaccard")
        )
    )

    cross_set_pairs = materialize(similar_sets, "near-sets")
    for side, other_side in (("left", "right"), ("right", "left")):
        cross_set_pairs = expand_pairs_to_ids(
            cross_set_pairs, duplicate_members, side, other_side
        )
    ids_by_set = duplicate_members.select(F.struct("set", "size").alias("set"), "id")
    same_set_pairs = tiled_self_join(ids_by_set, "set", "id", tile_size).select(
        "left", "right", "set.size", F.lit(1.0)
    )
    ids = F.least("left", "right").alias("id_a"), F.greatest("left", "right").alias(
        "id_b"
    )
    return cross_set_pairs.select(*ids, "shared", "jaccard").union(same_set_pairs)


def expand_pairs_to_ids(
    pairs: DataFrame, duplicate_members: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Expand one side of each pair to every `id` with that `set`; a set without duplicates keeps its own id.

    Pairs are first replicated to each shard (`strip`) of the set's ids, so many tasks expand a hot set.
    """
    shards = duplicate_members.select(F.col("set").alias(side), "strip").distinct()
    sharded_pairs = salted_join(pairs, shards, [side], [other_side], "left").fillna(
        0, "strip"
    )
    member_ids = duplicate_members.select(
        F.col("set").alias(side), "strip", F.col("id").alias("holder")
    )
    expanded = salted_join(
        sharded_pairs, member_ids, [side, "strip"], [other_side], "left"
    )
    return expanded.withColumn(side, F.coalesce("holder", side)).drop("strip", "holder")


def _find_candidate_pairs(
    move_sets: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return distinct (`left`, `right`) set pairs that share an LSH bucket and may reach the threshold."""
    num_bands = (
        ceil(log(MISS_RATE) / log(1 - float(threshold) ** HASHES_PER_BAND))
        if threshold < 1
        else 1
    )
    band_keys = _minhash_band_keys(
        F.transform("moves", lambda move: F.xxhash64(move)), num_bands
    )
    member = F.struct(F.array_size("moves").alias("size"), "set").alias("member")
    buckets = materialize(
        repartition_by_key(move_sets, "set").select(
            member, F.explode(band_keys).alias("bucket")
        ),
        "buckets",
    )
    bucket_sizes = buckets.groupBy("bucket").count().where(F.col("count") > 1)
    shared_buckets = materialize(
        salted_join(buckets, bucket_sizes, ["bucket"], ["member"]), "shared-buckets"
    )

    small_buckets = shared_buckets.where(F.col("count") <= SMALL_BUCKET_SIZE).select(
        "bucket", "member"
    )
    pairs = (
        small_buckets.toDF("bucket", "left")
        .join(small_buckets.toDF("bucket", "right"), "bucket")
        .drop("bucket")
    )
    large_buckets = shared_buckets.where(F.col("count") > SMALL_BUCKET_SIZE)
    if not large_buckets.isEmpty():
        prefix_buckets = materialize(
            _split_buckets_by_prefix(large_buckets, move_sets, threshold), "rare-moves"
        )
        pairs = pairs.union(
            tiled_self_join(
                prefix_buckets, "key", "member", tile_size, F.col("among_first")
            ).drop("key")
        )
    size_filter = (
        F.col("left.size") * threshold.denominator
        >= F.col("right.size") * threshold.numerator
    )
    candidates = pairs.where((F.col("left") < F.col("right")) & size_filter)
    return candidates.select(
        F.col("left.set").alias("left"), F.col("right.set").alias("right")
    ).distinct()


def _split_buckets_by_prefix(
    buckets: DataFrame, move_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split each bucket by its least frequent moves without losing any similar pair.

    Similar sets differ in only a few moves, so with moves sorted by frequency their prefixes must
    overlap. For the smaller set, a shorter prefix (`among_first`) is enough. Moves common to the whole
    bucket sort last and so generate no pairs. This is the prefix filter of Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    with_moves = buckets.join(move_sets, F.col("member.set") == F.col("set"))
    exploded = with_moves.select("bucket", "member", F.explode("moves").alias("move"))
    with_counts = salted_join(
        exploded,
        exploded.groupBy("bucket", "move").count(),
        ["bucket", "move"],
        ["member"],
    )
    frequency_window = Window.partitionBy("bucket", "member").orderBy("count", "move")
    ranked = with_counts.withColumn("place", F.row_number().over(frequency_window))

    def is_in_prefix(min_overlap: Fraction) -> Column:
        size = F.col("member.size")
        return (
            size - F.col("place") + 1
        ) * min_overlap.denominator >= size * min_overlap.numerator

    in_short_prefix = is_in_prefix(2 * threshold / (1 + threshold)).alias("among_first")
    prefix_moves = ranked.where(is_in_prefix(threshold) & (F.col("count") > 1))
    return prefix_moves.select(
        F.struct("bucket", "move").alias("key"), "member", in_short_prefix
    )


def _minhash_band_keys(tokens: Column, num_bands: int) -> Column:
    """Return one key per band for a non-empty array of hashes. Keys match if all of the band's MinHash values do."""
    shape = (2, num_bands, HASHES_PER_BAND)
    masks, multipliers = np.random.default_rng(_SEED).integers(
        0, 2**64, shape, dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<long>")
    def compute_band_keys(token_lists: pa.Array) -> pa.Array:
        values = token_lists.flatten().to_numpy().view(np.uint64)
        starts = token_lists.offsets.to_numpy()[:-1] - token_lists.offsets[0].as_py()
        result = np.empty((len(token_lists), num_bands), np.uint64)
        for band in range(num_bands):
            permuted = (values ^ masks[band, :, None]) * multipliers[band, :, None]
            result[:, band] = np.minimum.reduceat(permuted, starts, axis=1).sum(axis=0)
        offsets = np.arange(0, result.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.view(np.int64).ravel())

    return compute_band_keys(tokens)
