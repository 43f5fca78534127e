"""Remove repeated passages using a suffix array partitioned by content (see `spans`).

A stack-based scan of each partition's longest common prefix (LCP) intervals yields the maximal repeats and all their
occurrences. The earliest occurrence is propagated up the interval tree and all others are removed, so a task emits
at most one removal range per span, however many repeats it contains. Use `repeat_groups` to list the repeats instead.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestiary.llm import spans
from bestiary.llm.frames import stored, unique_column_name, with_struct_fields
from bestiary.llm.spans import (
    HOT_ANCHOR_THRESHOLD,
    DOCUMENT_KEY_COLUMNS,
    MIN_REPEAT_BYTES,
    SPAN_KEY_COLUMNS,
    rebatch_by_anchor,
)
from bestiary.llm.suffix_array import IntervalTree


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add `kept`, the remaining UTF-8 bytes of `text`, and `removed`, the merged (start, end) ranges that were dropped.

    A byte is removed if it lies in a substring of `min_length` bytes that also starts earlier, either in a document
    with a smaller `doc_id` or in the same document. Matches never cross document boundaries, and a removed range
    may split a multi-byte character.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Different texts with the same
    id are ordered by hash; rows with the same id and text count as one document and get the same result. Empty input
    produces empty output. Other columns are preserved, except that existing `kept` and `removed` columns are replaced.
    """
    index = spans.build_span_index(documents, min_length, hot_anchor_threshold)

    def find_later_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for distinct_spans in rebatch_by_anchor(batches, lone_spans=False):
            yield compute_removal_ranges(distinct_spans, min_length)

    schema = "key long, variant long, start long, end long"
    within_span_ranges = spans.partition_by_anchor(index.scanned).mapInArrow(
        find_later_occurrences, schema
    )
    first_occurrences = index.distinct.where("recurs").select(
        *SPAN_KEY_COLUMNS, F.struct(*DOCUMENT_KEY_COLUMNS, "start").alias("first")
    )
    duplicate_span_ranges = (
        index.occurrences.select(
            *SPAN_KEY_COLUMNS, *DOCUMENT_KEY_COLUMNS, "size", "starts"
        )
        .join(first_occurrences, list(SPAN_KEY_COLUMNS))
        .withColumn("start", F.explode("starts"))
        .where(F.struct(*DOCUMENT_KEY_COLUMNS, "start") != F.col("first"))
        .select(*DOCUMENT_KEY_COLUMNS, "start", F.col("start") + F.col("size"))
    )
    duplicate_document_ranges = index.documents.where(~F.col("original")).select(
        *DOCUMENT_KEY_COLUMNS, F.lit(0), "size"
    )
    by_document = (
        within_span_ranges.union(duplicate_span_ranges)
        .union(duplicate_document_ranges)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
    )
    removal_ranges = by_document.agg(
        F.collect_list(F.struct("start", "end")).alias("cuts")
    )
    *key_columns, ranges_column = (
        unique_column_name(documents, name) for name in (*DOCUMENT_KEY_COLUMNS, "runs")
    )
    merged_ranges = stored(
        removal_ranges.select(
            *DOCUMENT_KEY_COLUMNS, spans.merge_intervals("cuts")
        ).toDF(*key_columns, ranges_column),
        "removed-runs",
    )

    joined = documents.join(
        merged_ranges,
        [
            value == F.col(name)
            for value, name in zip(spans.document_key(), key_columns)
        ],
        "left",
    )
    # Only send texts that have ranges to remove to the Python worker.
    deduplicated_text = F.arrow_udf(_remove_ranges, "binary")(
        F.when(F.col(ranges_column).isNotNull(), spans.text_bytes()), ranges_column
    )
    kept = F.coalesce(deduplicated_text, spans.text_bytes())
    removed = F.coalesce(ranges_column, F.array())
    return with_struct_fields(
        joined, F.struct(kept.alias("kept"), removed.alias("removed"))
    ).drop(*key_columns, ranges_column)


def compute_removal_ranges(
    distinct_spans: pa.RecordBatch, min_length: int
) -> pa.RecordBatch:
    """Return the byte range to remove from each span. A span is shorter than two repeats, so its ranges merge into one."""
    tree = IntervalTree(distinct_spans["span"], min_length)
    key, variant, span_start = (
        distinct_spans[name].to_numpy() for name in (*DOCUMENT_KEY_COLUMNS, "start")
    )
    starts = span_start[tree.string] + tree.offset
    lengths = tree.later_lengths(
        np.lexsort((starts, variant[tree.string], key[tree.string])).argsort()
    )
    is_duplicate = lengths > 0
    start = np.full(len(key), np.iinfo(np.int64).max)
    end = np.zeros(len(key), np.int64)
    np.minimum.at(start, tree.string[is_duplicate], starts[is_duplicate])
    np.maximum.at(end, tree.string[is_duplicate], (starts + lengths)[is_duplicate])
    return pa.record_batch(
        {"key": key, "variant": variant, "start": start, "end": end}
    ).filter(end > 0)


def _remove_ranges(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Delete the `removed` byte ranges from each text. Null texts stay null."""
    results = []
    for text, byte_ranges in zip(texts.to_pylist(), removed.to_pylist()):
        boundaries = [
            0,
            *(
                byte_range[field]
                for byte_range in byte_ranges or ()
                for field in ("start", "end")
            ),
            None,
        ]
        results.append(
            text
            and b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return pa.array(results, pa.binary())
