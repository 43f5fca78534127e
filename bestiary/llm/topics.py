"""Cluster an unlabeled corpus into topics and compute exact token counts in a single tokenizer pass.

Each text is represented as a bag of hashed token ids, weighted by inverse document frequency (IDF). Spherical
k-means over all texts defines the topics, and each text is assigned to the centroid with the highest cosine
similarity. Texts in different languages share few tokens, so most topics are monolingual.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm.arrays import to_binary_array, counts_to_offsets, parent_indices
from bestiary.llm.frames import (
    apply_text_kernel,
    stored,
    uniform,
    unique_column_name,
    with_struct_fields,
)
from bestiary.llm.tokens import ByteLevelEncoder, read_tokenizer

NUM_TOPICS = 8
NUM_BUCKETS = 1 << 12
# Clusters with less than this fraction of the texts represent only a few outliers and are dropped.
MIN_TOPIC_SHARE = 0.02
_KMEANS_ITERATIONS = 30
# Convergence tolerance on the mean cosine similarity, and the maximum number of full-corpus iterations.
_LEAST_GAIN, _CORPUS_ROUNDS = 1e-3, 6
_TEXTS_PER_BLOCK = 128
# Each bag entry packs a bucket and its count. Counts that overflow these bits are split across several entries.
_COUNT_BITS = 20
# Limits memory use, since every token in a slice needs one weight per topic.
_SLICE_BYTES = 1 << 18


def fit_topics(
    documents: DataFrame,
    topics: int = NUM_TOPICS,
    sample_documents: int = 2000,
    tokenizer: str | None = None,
) -> np.ndarray:
    """Return a weight matrix with one row per token bucket and one column per topic.

    IDF and centroids are fitted on all texts; a sample of about `sample_documents` is used only to initialize k-means.
    Texts are deduplicated, and null and empty texts are ignored. Small corpora yield fewer topics, but at least one.
    """
    return _fit_topic_weights(
        documents.select(
            F.xxhash64("text"), _bag_of_tokens(documents, tokenizer)["bag"]
        ),
        topics,
        sample_documents,
    )


def fit_and_assign_topics(
    documents: DataFrame,
    keep_columns: list[str] | None = None,
    topics: int = NUM_TOPICS,
    sample_documents: int = 2000,
    tokenizer: str | None = None,
) -> DataFrame:
    """Combine `fit_topics` and `with_tokens_and_topic`, tokenizing the texts only once.

    `keep_columns` (all columns by default) are materialized with the bags, so the result is cheap to read again.
    """
    hash_column, counts_column = (
        unique_column_name(documents, name) for name in ("text_hash", "counted")
    )
    temp_columns = {
        hash_column: F.xxhash64("text"),
        counts_column: _bag_of_tokens(documents, tokenizer),
    }
    tokenized = documents.withColumns(temp_columns)
    tokenized = stored(
        (
            tokenized
            if keep_columns is None
            else tokenized.select(*keep_columns, *temp_columns)
        ),
        "token-bags",
    )
    weights = _fit_topic_weights(
        tokenized.select(hash_column, F.col(counts_column)["bag"]),
        topics,
        sample_documents,
    )

    def predict_topics(bags: pa.Array) -> pa.Array:
        topic_ids = np.concatenate(
            [
                (term_counts @ weights).argmax(1)
                for term_counts in _iter_dense_blocks(bags)
            ]
        )
        return pa.array(
            topic_ids, pa.int32(), mask=pc.binary_length(bags).to_numpy() == 0
        )

    topic = F.arrow_udf(predict_topics, "int").asNondeterministic()(
        F.col(counts_column)["bag"]
    )
    return tokenized.withColumns(
        {"n_tokens": F.col(counts_column)["n_tokens"], "topic": topic}
    ).drop(*temp_columns)


def fit_centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """Run spherical k-means on randomly ordered unit vectors, using the first `k` as the initial centroids."""
    centroids = vectors[:k]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(1)
        sizes = np.bincount(assignments)
        retained_clusters = np.flatnonzero(
            sizes >= min(MIN_TOPIC_SHARE * len(vectors), sizes.max())
        )
        centroids = _l2_normalize(
            (retained_clusters[:, None] == assignments).astype(np.float32) @ vectors
        )
    return centroids


def with_tokens_and_topic(
    documents: DataFrame, weights: np.ndarray, tokenizer: str | None = None
) -> DataFrame:
    """Add `n_tokens`, the token count of `text`, and `topic`, the zero-based nearest topic (lowest index on ties).

    A null or empty text has zero tokens and a null topic. Texts are never truncated. Duplicate rows are preserved,
    empty input gives empty output, and existing columns are kept, except that `n_tokens` and `topic` are overwritten.
    """

    def assign_topics(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        topic_ids = np.zeros(len(counts), np.int32)
        has_tokens = counts > 0
        token_weights = weights.take(ids % NUM_BUCKETS, axis=0)
        topic_ids[has_tokens] = np.add.reduceat(
            token_weights, counts_to_offsets(counts)[:-1][has_tokens]
        ).argmax(1)
        return pa.StructArray.from_arrays(
            [counts, pa.array(topic_ids, mask=~has_tokens)], ["n_tokens", "topic"]
        )

    return with_struct_fields(
        documents,
        _apply_token_kernel(
            documents, assign_topics, "n_tokens long, topic int", tokenizer
        ),
    )


def _bag_of_tokens(documents: DataFrame, tokenizer: str | None) -> Column:
    """Return a struct column with each text's `n_tokens` and its `bag` of packed 32-bit (bucket, count) entries."""

    def build_bags(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        keys, term_counts = np.unique(
            parent_indices(counts) * NUM_BUCKETS + ids % NUM_BUCKETS, return_counts=True
        )
        max_count = (1 << _COUNT_BITS) - 1
        n_entries = -(-term_counts // max_count)
        keys = np.repeat(keys, n_entries)
        entry_counts = np.full(n_entries.sum(), max_count)
        entry_counts[np.cumsum(n_entries) - 1] = (
            term_counts - (n_entries - 1) * max_count
        )
        packed = (keys % NUM_BUCKETS << _COUNT_BITS | entry_counts).astype("<u4")
        offsets = 4 * counts_to_offsets(
            np.bincount(keys // NUM_BUCKETS, minlength=len(counts))
        )
        bags = to_binary_array(packed.view(np.uint8), offsets).cast(pa.binary())
        return pa.StructArray.from_arrays([counts, bags], ["n_tokens", "bag"])

    return _apply_token_kernel(
        documents, build_bags, "n_tokens long, bag binary", tokenizer
    )


def _iter_dense_blocks(bags: pa.Array) -> Iterator[np.ndarray]:
    """Yield a dense count matrix for each block of bags, with one row per bag and one column per bucket."""
    for start in range(0, len(bags), _TEXTS_PER_BLOCK):
        block = bags.slice(start, _TEXTS_PER_BLOCK).to_pylist()
        entries = np.frombuffer(b"".join(block), "<u4")
        flat_indices = parent_indices(
            np.array([len(bag) // 4 for bag in block])
        ) * NUM_BUCKETS + (entries >> _COUNT_BITS)
        term_counts = np.zeros(len(block) * NUM_BUCKETS, np.float32)
        np.add.at(
            term_counts,
            flat_indices,
            (entries & (1 << _COUNT_BITS) - 1).astype(np.float32),
        )
        yield term_counts.reshape(-1, NUM_BUCKETS)


def _fit_topic_weights(
    bags: DataFrame, topics: int, sample_documents: int
) -> np.ndarray:
    """Fit the `fit_topics` weight matrix from (text hash, bag) rows."""
    bags = bags.toDF("key", "bag").where(F.length("bag") > 0)
    bags = stored(bags.groupBy("key").agg(F.first("bag").alias("bag")), "distinct-bags")
    if not (n_texts := bags.count()):
        return np.zeros((NUM_BUCKETS, 1), np.float32)
    idf = np.log(
        (n_texts + 2) / (_sum_over_blocks(bags, lambda uses: (uses > 0).sum(0)) + 1)
    ).astype(np.float32)

    sample_keys = bags.orderBy(uniform("key")).limit(sample_documents).select("key")
    sample_bags = (
        bags.join(F.broadcast(sample_keys), "key")
        .toArrow()
        .sort_by("key")["bag"]
        .combine_chunks()
    )
    centroids = fit_centroids(
        _l2_normalize(np.concatenate([*_iter_dense_blocks(sample_bags)]) * idf), topics
    )
    mean_similarity = 0.0
    for _ in range(_CORPUS_ROUNDS):
        cluster_stats = _sum_over_blocks(
            bags, partial(_members, idf, centroids)
        ).reshape(len(centroids), -1)
        sums = cluster_stats[:, :-1]
        sizes = cluster_stats[:, -1]
        centroids = _l2_normalize(
            sums[sizes >= min(MIN_TOPIC_SHARE * n_texts, sizes.max())]
        ).astype(np.float32)
        prev_similarity = mean_similarity
        mean_similarity = np.linalg.norm(sums, axis=1).sum() / n_texts
        if abs(mean_similarity - prev_similarity) < _LEAST_GAIN:
            break
    return np.ascontiguousarray((centroids * idf).T)


def _members(rarity: np.ndarray, found: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Return one row per centroid in `found`: the sum of its assigned unit TF-IDF vectors, followed by their count."""
    vectors = uses * rarity
    membership = np.arange(len(found))[:, None] == (vectors @ found.T).argmax(1)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.column_stack(((membership / norms) @ vectors, membership.sum(1)))


def _sum_over_blocks(
    bags: DataFrame, compute_stats: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size output of `compute_stats` over all blocks. Only the flattened total is collected to the driver."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            compute_stats(term_counts).astype(float)
            for batch in batches
            for term_counts in _iter_dense_blocks(batch["bag"])
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"place": np.arange(total.size), "value": total.ravel()}
            )

    totals = (
        bags.select("bag")
        .mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    return totals.toArrow().sort_by("place")[1].to_numpy()


def _apply_token_kernel(
    texts: DataFrame,
    kernel: Callable[[np.ndarray, np.ndarray], pa.Array],
    return_type: str,
    tokenizer: str | None,
) -> Column:
    """Tokenize each slice of `text` and apply `kernel` to the concatenated token ids and the per-text token counts."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer)}
    )

    def encode_and_apply(text_slice: pa.Array) -> pa.Array:
        # Store the encoder on the broadcast value so that each worker's word cache is reused across tasks.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = ByteLevelEncoder(
                broadcast_state.value["definition"]
            )
        return kernel(*broadcast_state.value["encoder"].encode(text_slice))

    return apply_text_kernel(encode_and_apply, return_type, "text", _SLICE_BYTES)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
