"""Rank documents against many query items at once, using BM25 with fixed-point integer scores.

The corpus is scanned once, keeping each document's term frequencies only for terms that may appear in a query.
Queries are split into blocks of bounded size. The term sets shared within a block are mined into a DAG (see
`sharing`), which is broadcast; each task sums every shared set once for its documents and combines the partial sums
into scores for all queries. Only each task's top-k documents are shuffled, so a frequent term or a large group of
duplicates does not cause skew: a task's cost depends only on its own rows.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestiary.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    mix64,
    parent_indices,
    ranges,
    run_starts,
    runs,
    span_hashes,
)
from bestiary.llm.frames import apply_text_kernel, stored
from bestiary.llm.sharing import SharedSumDag
from bestiary.operators.ordered import assign_range_chunks, prefix_scan

TOP_K = 10
# BM25 parameters: k1 in tenths and b in percent. IDF weights are scaled by 1e3, so scores are scaled by 1e9.
K1_TENTHS = 8
B_PERCENT = 75
# Maximum number of terms per query block, excluding those of its first query.
BLOCK_TERMS = 1 << 16

_TERM_FILTER_SLOTS = 1 << 22
_MAX_ACCUMULATORS = 1 << 22
# A term is a run of ASCII letters, digits and non-ASCII characters.
_IS_TERM_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CANDIDATE_SCHEMA = "item long, doc_id long, score long"


def search(
    documents: DataFrame,
    items: DataFrame,
    k: int = TOP_K,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top `k` documents (`doc_id`, `text`) per item (`item_id`, `text`): `item_id`, `rank`, `doc_id`, `score`.

    Only A to Z are lowercased, and each term is weighted by its frequency in the item. Documents that score 0 are
    excluded. Ties are broken by ascending `doc_id`, nulls last. `block_terms` does not affect the result.

    Null text has no terms, and documents without terms do not count towards the corpus size. Texts are never
    truncated. Duplicate documents are counted and ranked individually. Duplicate items are deduplicated, and
    different texts with the same `item_id` are ranked separately. If either input is empty, the result is empty.
    Other columns are ignored.
    """
    queries = _assign_query_blocks(items, block_terms)
    term_filter = documents.sparkSession.sparkContext.broadcast(
        _build_term_filter(queries)
    )
    term_counts = documents.select(
        F.col("doc_id").cast("long"), _count_terms(term_filter).alias("counts")
    )
    vectors = stored(
        term_counts.select("doc_id", "counts.*").where(F.col("n_terms") > 0),
        "term-counts",
    )
    n_documents, n_terms = (
        total or 0 for total in vectors.agg(F.count("*"), F.sum("n_terms")).first()
    )

    idf = F.floor(
        1000 * F.log(float(2 * n_documents + 2) / (2 * F.count("*") + 1))
    ).alias("weight")
    weights = (
        vectors.select(F.explode("terms.term").alias("term")).groupBy("term").agg(idf)
    )
    # Deduplicate to one row per block and term, regardless of how many queries contain the term.
    query_terms = queries.select(
        "block", F.explode("terms.term").alias("term")
    ).distinct()
    weights = stored(
        query_terms.join(weights, "term").where(F.col("weight") > 0), "term-weights"
    )

    relative_length = f"CAST({B_PERCENT} * n_terms AS decimal(38)) * {n_documents} div {max(n_terms, 1)}"
    vectors = vectors.select(
        "doc_id", "terms", (100 - B_PERCENT + F.expr(relative_length)).alias("norm")
    )
    block_results = [
        queries.select(
            "item", *(F.lit(0).cast("long").alias(name) for name in ("doc_id", "score"))
        ).limit(0)
    ]
    for (block,) in weights.select("block").distinct().collect():
        in_block = F.col("block") == block
        block_results.append(
            _top_k_for_block(
                vectors, queries.where(in_block), weights.where(in_block), k
            )
        )
    results = reduce(lambda a, b: a.union(b), block_results).join(
        queries.select("item", "item_id"), "item"
    )
    return results.select("item_id", _rank_by_score().alias("rank"), "doc_id", "score")


def _rank_by_score() -> Column:
    return F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )


def _assign_query_blocks(items: DataFrame, block_terms: int) -> DataFrame:
    """Deduplicate items, drop those without terms, and assign each a surrogate key `item` and a `block`."""
    term_counts = (
        items.select("item_id", "text")
        .distinct()
        .select("item_id", _count_terms()["terms"].alias("terms"))
    )
    queries = stored(
        term_counts.where(F.size("terms") > 0).withColumn(
            "item", F.monotonically_increasing_id()
        ),
        "items",
    )
    running_totals = prefix_scan(
        assign_range_chunks(queries, ["item"]), [], ["item"], weight=F.size("terms")
    )
    return stored(
        running_totals.select(
            *queries.columns, F.expr(f"running div {block_terms}").alias("block")
        ),
        "item-blocks",
    )


def _hash_to_slots(terms: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(terms)
    return (
        mix64(span_hashes(data, offsets[:-1], offsets[1:]))
        % np.uint64(_TERM_FILTER_SLOTS)
    ).astype(np.int32)


def _build_term_filter(queries: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter that matches every query term, with few false positives."""
    terms = queries.select(F.explode("terms.term").alias("term"))
    occupied_slots = terms.select(
        apply_text_kernel(
            lambda batch: pa.array(_hash_to_slots(batch)), "int", "term"
        ).alias("slot")
    ).distinct()
    term_filter = np.zeros(_TERM_FILTER_SLOTS, bool)
    term_filter[occupied_slots.toArrow()["slot"].to_numpy()] = True
    return term_filter


def _count_terms(term_filter: Broadcast | None = None) -> Column:
    """Tokenize `text` into `n_terms` (total token count) and the distinct `terms` passing the filter, counted in `uses`."""

    def count_batch(texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(texts)
        is_term_byte = _IS_TERM_BYTE.take(data)
        starts, ends = runs(is_term_byte, offsets)
        n_terms = np.diff(np.searchsorted(starts, offsets))
        encoded = to_binary_array(
            _LOWER_CASE.take(data[is_term_byte]), counts_to_offsets(ends - starts)
        ).dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.cast(pa.string())
        passes_filter = (
            slice(None)
            if term_filter is None
            else term_filter.value[_hash_to_slots(vocabulary)][term_ids]
        )
        keys, frequencies = np.unique(
            parent_indices(n_terms)[passes_filter] << 32 | term_ids[passes_filter],
            return_counts=True,
        )
        terms = pa.StructArray.from_arrays(
            [vocabulary.take(keys & 0xFFFFFFFF), frequencies], ["term", "uses"]
        )
        terms_per_text = to_list_array(
            terms, np.bincount(keys >> 32, minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [n_terms, terms_per_text], ["n_terms", "terms"]
        )

    return apply_text_kernel(
        count_batch,
        "n_terms long, terms array<struct<term: string, uses: long>>",
        "text",
    )


def _top_k_for_block(
    vectors: DataFrame, queries: DataFrame, weights: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` documents for each query in one block."""
    idf_by_term = dict(sorted(weights.select("term", "weight").collect()))
    term_ids = {term: term_id for term_id, term in enumerate(idf_by_term)}
    query_vectors = {
        item: [
            (term_ids[term], frequency * idf_by_term[term])
            for term, frequency in terms
            if term in term_ids
        ]
        for item, terms in sorted(queries.select("item", "terms").collect())
    }
    plan = (
        SharedSumDag(list(query_vectors.values()), len(term_ids)),
        pa.array(list(term_ids)),
        np.array(list(query_vectors)),
    )
    # Use cloudpickle to ship the class definition too, since it may not be importable on executors.
    broadcast_plan = vectors.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(plan)
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dag, vocabulary, items = cloudpickle.loads(broadcast_plan.value)
        chunk_size = max(_MAX_ACCUMULATORS // dag.n_nodes, 1)
        partition_top_k = []
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, batch.num_rows, chunk_size)
        ):
            scores = dag.evaluate(
                *_compute_tf_saturation(chunk, vocabulary), chunk.num_rows
            )
            cutoff_idx = max(chunk.num_rows - k, 0)
            item_idx, doc_idx = np.nonzero(
                scores
                >= np.maximum(np.partition(scores, cutoff_idx)[:, cutoff_idx, None], 1)
            )
            candidates = {
                "item": items[item_idx],
                "doc_id": chunk["doc_id"].take(doc_idx),
                "score": scores[item_idx, doc_idx],
            }
            partition_top_k = [
                _top_k_per_item(
                    pa.concat_batches([*partition_top_k, pa.record_batch(candidates)]),
                    k,
                )
            ]
        yield from partition_top_k

    ranked = vectors.mapInArrow(score_partition, _CANDIDATE_SCHEMA).withColumn(
        "rank", _rank_by_score()
    )
    top_k = stored(ranked.where(F.col("rank") <= k).drop("rank"), "best-documents")
    broadcast_plan.unpersist()
    return top_k


def _compute_tf_saturation(
    vectors: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term index, document index, saturated TF scaled by 1e6) for each block term present in a document."""
    entries = vectors["terms"].flatten()
    term_ids = pc.index_in(entries.field("term"), vocabulary).fill_null(-1).to_numpy()
    in_vocabulary = term_ids >= 0
    doc_idx = parent_indices(vectors["terms"].value_lengths().to_numpy())[in_vocabulary]
    tf = entries.field("uses").to_numpy()[in_vocabulary]
    return (
        term_ids[in_vocabulary],
        doc_idx,
        10**9 * tf // (1000 * tf + K1_TENTHS * vectors["norm"].to_numpy()[doc_idx]),
    )


def _top_k_per_item(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ranked = candidates.sort_by(
        [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    group_starts = run_starts(ranked["item"].to_numpy())
    return ranked.take(
        ranges(
            group_starts, np.minimum(np.diff(group_starts, append=ranked.num_rows), k)
        )
    )
