"""Partition the suffixes of a corpus by content, so that each partition needs only a small suffix array.

Every window of `min_length` bytes has an anchor (a minimizer): the smallest hash among its shorter substrings.
Equal windows have equal anchors, so each anchor's suffixes can be sorted independently. Consecutive windows
with the same anchor form a span, and only spans whose anchor occurs at least twice are shuffled. Spans are
deduplicated before sorting.

At the boundary of a common passage, one anchor maps to a different span in every document, causing skew. Such a
hot anchor is split: its windows are divided into three runs, each anchored at the longer substring they share.
This repeats until no anchor is hot. In the limit, the anchor is the window itself, which has a single span.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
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
    iter_slices,
    span_hashes,
    rebatch_by_group,
)
from bestiary.llm.frames import stored
from bestiary.llm.shared_hashes import find_shared_hashes
from bestiary.operators.skew import salted_join

MIN_REPEAT_BYTES = 100
# An anchor with more distinct spans than this is too large for one suffix array, and is split.
HOT_ANCHOR_THRESHOLD = 1000
# Documents are keyed by id (nulls sort last) and by a hash of the text, in case ids are duplicated.
DOCUMENT_KEY_COLUMNS = ("key", "variant")
SPAN_KEY_COLUMNS = ("anchor", "span_hash")

_SPANS_PER_BATCH = 2000
_OCCURRENCES_SCHEMA = "key long, variant long, anchor long, anchor_at long, span binary, starts array<long>"


class SpanIndex(NamedTuple):
    """An index of the spans in a corpus.

    `texts` holds the texts of at least `min_length` bytes, and `documents` flags the `original` for each
    `digest`. `occurrences` holds the spans of the originals, with their `starts`. `distinct` holds the first
    occurrence of each span, and `scanned` is the subset of those whose anchor was not split.
    """

    texts: DataFrame
    documents: DataFrame
    occurrences: DataFrame
    distinct: DataFrame
    scanned: DataFrame


class _Spans(NamedTuple):
    """Spans as offsets into a batch's concatenated bytes, with the position and hash of each span's anchor."""

    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor_at: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> "_Spans":
        return _Spans(*(column[selection] for column in self))

    def as_occurrences(
        self, batch: pa.RecordBatch, data: np.ndarray, positions: pa.Array
    ) -> pa.RecordBatch:
        sizes = self.ends - self.starts
        return pa.record_batch(
            {
                **{name: batch[name].take(self.row) for name in DOCUMENT_KEY_COLUMNS},
                "anchor": self.anchors,
                "anchor_at": self.anchor_at - self.starts,
                "span": to_binary_array(
                    data[ranges(self.starts, sizes)], counts_to_offsets(sizes)
                ),
                "starts": positions,
            }
        )


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def document_key() -> tuple[Column, Column]:
    """Return the expressions that derive DOCUMENT_KEY_COLUMNS from `doc_id` and `text`."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), F.xxhash64(
        text_bytes()
    )


def digest(content: Column) -> Column:
    return F.unhex(F.left(F.sha2(content, 256), F.lit(32)))


def build_span_index(
    documents: DataFrame,
    min_length: int,
    hot_threshold: int,
    every_occurrence: bool = False,
) -> SpanIndex:
    """Build the span index. Spans of hot anchors are split only at their first occurrence, unless `every_occurrence` is set."""
    texts = documents.select("doc_id", *document_key(), text_bytes()).toDF(
        "doc_id", *DOCUMENT_KEY_COLUMNS, "text"
    )
    texts = texts.where(F.length("text") >= min_length)
    metadata = texts.withColumns(
        {"digest": digest(F.col("text")), "size": F.length("text")}
    ).drop("text")
    metadata = stored(metadata.distinct(), "documents")
    originals = metadata.groupBy("digest").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
    )
    flagged_documents = salted_join(
        metadata, originals, ["digest"], DOCUMENT_KEY_COLUMNS
    )
    flagged_documents = flagged_documents.withColumn(
        "original", F.struct(*DOCUMENT_KEY_COLUMNS) == F.col("first")
    )

    def hash_texts(text_slice: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        text_indices, *_, anchors = _extract_spans(text_slice, min_length, anchor_bytes)
        digests = [
            hashlib.sha256(content).digest()[:16] for content in text_slice.to_pylist()
        ]
        return (
            digests,
            anchors[np.lexsort((anchors, text_indices))],
            np.bincount(text_indices, minlength=len(text_slice)),
        )

    def extract_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield _extract_shared_spans(batch[row_slice], min_length, anchor_bytes)

    anchor_bytes = max(1, min_length * 2 // 5)
    expected_anchors = (metadata.agg(F.sum("size")).first()[0] or 0) * 4 // min_length
    shared_anchors = (
        find_shared_hashes(texts, hash_texts, expected_anchors)
        .join(originals, "digest")
        .select("first.*", "shared")
    )
    occurrences = (
        texts.drop("doc_id")
        .join(stored(shared_anchors, "anchors"), list(DOCUMENT_KEY_COLUMNS))
        .mapInArrow(extract_occurrences, _OCCURRENCES_SCHEMA)
    )
    levels = zip(
        *_iter_anchor_levels(
            occurrences, min_length, anchor_bytes, hot_threshold, every_occurrence
        )
    )
    return SpanIndex(
        texts,
        flagged_documents,
        *(reduce(lambda a, b: a.unionByName(b), tables) for tables in levels),
    )


def partition_by_anchor(distinct_spans: DataFrame) -> DataFrame:
    return distinct_spans.repartition("anchor").sortWithinPartitions("anchor")


def rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], lone_spans: bool
) -> Iterator[pa.RecordBatch]:
    """Yield batches of whole anchors, sized for one suffix array. Single-span anchors are dropped unless `lone_spans` is set."""
    for batch, offsets in rebatch_by_group(batches, "anchor"):
        sizes = np.diff(offsets)
        keep_mask = sizes >= (1 if lone_spans else 2)
        batch = batch.filter(np.repeat(keep_mask, sizes))
        offsets = counts_to_offsets(sizes[keep_mask])
        split_points = np.unique(
            np.append(offsets[run_starts(offsets // _SPANS_PER_BATCH)], offsets[-1])
        ).tolist()
        for start, stop in zip(split_points, split_points[1:]):
            yield batch[start:stop]


def merge_intervals(intervals_column: str) -> Column:
    """Merge overlapping or adjacent (start, end) intervals in an array column and return them sorted."""
    return F.arrow_udf(_merge_interval_lists, "array<struct<start: long, end: long>>")(
        intervals_column
    )


def _iter_anchor_levels(
    occurrences: DataFrame,
    min_length: int,
    anchor_bytes: int,
    hot_threshold: int,
    every_occurrence: bool,
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield the occurrences, distinct spans and scanned spans for increasing anchor lengths, until no anchor is hot."""
    while True:
        occurrences = stored(
            occurrences.withColumns(
                {"span_hash": F.xxhash64("span"), "size": F.length("span")}
            ),
            "spans",
        )
        distinct_spans = occurrences.groupBy(*SPAN_KEY_COLUMNS).agg(
            F.min(
                F.struct(*DOCUMENT_KEY_COLUMNS, F.col("starts")[0].alias("start"))
            ).alias("first"),
            F.max(
                F.struct(*DOCUMENT_KEY_COLUMNS, F.array_max("starts").alias("start"))
            ).alias("last"),
            *(F.any_value(name).alias(name) for name in ("anchor_at", "span")),
        )
        is_repeated = (F.col("first") != F.col("last")).alias("recurs")
        distinct_spans = stored(
            distinct_spans.select(
                *SPAN_KEY_COLUMNS, "first.*", is_repeated, "anchor_at", "span"
            ),
            "distinct-spans",
        )
        hot_anchors = stored(
            distinct_spans.groupBy("anchor")
            .count()
            .where(F.col("count") > hot_threshold),
            "crowded-anchors",
        )
        if anchor_bytes == min_length or hot_anchors.isEmpty():
            yield occurrences, distinct_spans, distinct_spans
            return
        yield occurrences, distinct_spans, distinct_spans.join(
            hot_anchors, "anchor", "left_anti"
        )
        anchor_bytes = min_length - (min_length - anchor_bytes) // 3
        split_candidates = (
            occurrences
            if every_occurrence
            else distinct_spans.withColumn("starts", F.array("start"))
        )
        occurrences = _split_spans(
            split_candidates.join(hot_anchors, "anchor", "left_semi"),
            min_length,
            anchor_bytes,
        )


def _split_spans(
    occurrences: DataFrame, min_length: int, anchor_bytes: int
) -> DataFrame:
    """Split spans into runs of windows, bucketed by offset from the anchor. Equal windows have the same offset."""
    step = min_length - anchor_bytes + 1

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["span"])
        ):
            (data, offsets), old_anchor_at = (
                to_bytes_and_offsets(chunk["span"]),
                chunk["anchor_at"].to_numpy(),
            )
            first_run = (old_anchor_at - (np.diff(offsets) - min_length)) // step
            n_runs = old_anchor_at // step - first_run + 1
            row = parent_indices(n_runs)
            anchor_at = (offsets[:-1] + old_anchor_at)[row] - step * ranges(
                first_run, n_runs
            )
            starts = np.maximum(anchor_at - step + 1, offsets[row])
            ends = np.minimum(anchor_at + min_length, offsets[row + 1])
            spans = _Spans(
                row,
                starts,
                ends,
                anchor_at,
                _hash_anchors(
                    span_hashes(data, anchor_at, anchor_at + anchor_bytes), anchor_bytes
                ),
            )
            positions = chunk["starts"].take(row)
            counts = positions.value_lengths().to_numpy()
            shifted_positions = positions.flatten().to_numpy() + np.repeat(
                starts - offsets[row], counts
            )
            yield spans.as_occurrences(
                chunk, data, to_list_array(shifted_positions, counts)
            )

    return occurrences.select(
        *DOCUMENT_KEY_COLUMNS, "anchor_at", "span", "starts"
    ).mapInArrow(split_batches, _OCCURRENCES_SCHEMA)


def _hash_anchors(hashes: np.ndarray, anchor_bytes: int) -> np.ndarray:
    return mix64(mix64(hashes) + np.uint64(anchor_bytes)).view(np.int64)


def _extract_spans(texts: pa.Array, min_length: int, anchor_bytes: int) -> _Spans:
    """Extract the spans of each text. Every text must be at least `min_length` bytes long."""
    data, offsets = to_bytes_and_offsets(texts)
    hashes = span_hashes(
        data, slice(0, len(data) - anchor_bytes + 1), slice(anchor_bytes, len(data) + 1)
    )
    # Pack the position into the low bits so that a sliding minimum finds each window's leftmost smallest hash.
    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = hashes * np.uint64(0xD6E8FEB86659FD93) & ~position_mask | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered = 1
    n_candidates = min_length - anchor_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    within_text = np.ones(len(minimizers), bool)
    within_text[
        ranges(offsets[1:-1] - min_length + 1, np.full(len(texts) - 1, min_length - 1))
    ] = False
    starts, stops = runs(within_text, run_starts(minimizers))
    anchor_at = (minimizers[starts] & position_mask).view(np.int64)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return _Spans(
        text_indices,
        starts,
        stops + min_length - 1,
        anchor_at,
        _hash_anchors(hashes[anchor_at], anchor_bytes),
    )


def _extract_shared_spans(
    documents: pa.RecordBatch, min_length: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Extract the spans with a shared anchor. A span repeated within a document yields one row with all its starts."""
    data, offsets = to_bytes_and_offsets(documents["text"])
    spans = _extract_spans(documents["text"], min_length, anchor_bytes)
    spans = spans.take(np.isin(spans.anchors, documents["shared"].flatten().to_numpy()))
    sort_keys = (
        span_hashes(data, spans.starts, spans.ends),
        spans.ends - spans.starts,
        spans.anchors,
        spans.row,
    )
    order = np.lexsort(sort_keys)
    group_starts = run_starts(*(key[order] for key in sort_keys))
    positions = to_list_array(
        (spans.starts - offsets[spans.row])[order],
        np.diff(group_starts, append=len(order)),
    )
    return spans.take(order[group_starts]).as_occurrences(documents, data, positions)


def _merge_interval_lists(cuts: pa.Array) -> pa.Array:
    row_indices = parent_indices(cuts.value_lengths().to_numpy())
    intervals = cuts.flatten()
    starts, ends = (
        intervals.field(name).to_numpy() + (row_indices << 32)
        for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    group_starts = np.flatnonzero(np.append(True, starts[1:] > max_ends[:-1]))
    starts = starts[group_starts]
    ends = max_ends[np.append(group_starts[1:], len(max_ends)) - 1]
    merged = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return to_list_array(merged, np.bincount(starts >> 32, minlength=len(cuts)))
