"""Find every maximal repeat in a corpus, with its full length and all of its occurrences.

The LCP interval scans in `repeats` are limited to a single span, but they find every position where a repeat can
start. The suffixes at those positions are then fully sorted using range partitioning, so a passage shared by a third
of all documents is spread across tasks. Repeat lengths are the longest common prefixes (LCP) of adjacent suffixes.
"""

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bestiary.llm import spans
from bestiary.llm.arrays import as_list, run_starts
from bestiary.llm.frames import stored
from bestiary.llm.spans import (
    HOT_ANCHOR_THRESHOLD,
    DOCUMENT_KEY_COLUMNS,
    MIN_REPEAT_BYTES,
    SPAN_KEY_COLUMNS,
    rebatch_by_anchor,
)
from bestiary.llm.suffix_array import maximal_repeats
from bestiary.operators.ordered import assign_range_chunks, prefix_scan
from bestiary.operators.skew import salted_join


def find_maximal_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: `repeat_id` (content digest), `length`, `doc_id`, `start`.

    A repeat is at least `min_length` bytes long, and is maximal if extending it by one byte on either side would
    lose an occurrence. Repeats can be nested, so a text that repeats one short pattern produces very many of them.
    `hot_anchor_threshold` does not affect the result. Edge cases are handled as in `repeats.remove_repeats`.
    """
    index = spans.build_span_index(
        documents, min_length, hot_anchor_threshold, every_occurrence=True
    )
    suffixes = stored(_extract_repeat_suffixes(index, min_length), "repeat-suffixes")
    distinct_suffixes = suffixes.groupBy("head", "tail_id").agg(
        F.any_value("tail").alias("tail"),
        F.sum("copies").alias("copies"),
        F.min("before").alias("least_before"),
        F.max("before").alias("before"),
    )
    lcp_udf = F.arrow_udf(_common_prefix_lengths, "int")
    sorted_suffixes = prefix_scan(
        assign_range_chunks(distinct_suffixes, ["head", "tail"]),
        ["head"],
        ["tail"],
        ["tail"],
    )
    self_match_length = F.when(F.col("copies") > 1, F.length("tail"))
    lengths = F.array_compact(
        F.array(
            self_match_length,
            lcp_udf("tail", "previous.tail"),
            lcp_udf("tail", "next.tail"),
        )
    )
    distinct_suffixes = stored(
        sorted_suffixes.select(*distinct_suffixes.columns, lengths.alias("lengths")),
        "repeat-tails",
    )

    lengths_by_head = (
        distinct_suffixes.select("head", F.explode("lengths").alias("length"))
        .groupBy("head")
        .agg(F.collect_set("length"))
    )
    candidate_lengths = F.filter(
        "of_head", lambda length: length <= F.array_max("lengths")
    )
    prefixes = salted_join(
        distinct_suffixes,
        lengths_by_head.toDF("head", "of_head"),
        ["head"],
        ["tail_id"],
    )
    prefixes = prefixes.withColumn("length", F.explode(candidate_lengths)).withColumns(
        {
            "repeat_id": spans.digest(F.substring("tail", F.lit(1), F.col("length"))),
            "after": F.substring("tail", F.col("length") + 1, 1),
        }
    )
    prefixes = stored(prefixes.drop("tail", "lengths", "of_head"), "repeat-prefixes")
    is_maximal = (
        (F.sum("copies") > 1)
        & _neighbours_differ("least_before", "before")
        & _neighbours_differ("after", "after")
    )
    maximal_ids = (
        prefixes.groupBy("repeat_id").agg(is_maximal.alias("maximal")).where("maximal")
    )
    members = salted_join(
        prefixes.select("tail_id", "repeat_id", "length"),
        maximal_ids,
        ["repeat_id"],
        ["tail_id"],
    )
    occurrences = suffixes.join(stored(members, "repeat-members"), "tail_id").join(
        index.documents, "digest"
    )
    return occurrences.select(
        "repeat_id", F.col("length").cast("long"), "doc_id", "start"
    )


def _neighbours_differ(min_column: str, max_column: str) -> Column:
    """Check whether a group's adjacent bytes differ. A text boundary is empty and counts as distinct from any value."""
    return (F.min(min_column) != F.max(max_column)) | (F.length(F.min(min_column)) == 0)


def _extract_repeat_suffixes(index: spans.SpanIndex, min_length: int) -> DataFrame:
    """Return each repeat `start` per distinct text, with the byte `before` it and the `tail` to the repeated run's end."""
    copy_counts = index.documents.groupBy("digest").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)), F.count("*"), F.max("size")
    )
    copy_counts = stored(
        copy_counts.toDF("digest", "first", "copies", "size")
        .select("*", "first.*")
        .drop("first"),
        "copies",
    )
    full_text_intervals = copy_counts.where(F.col("copies") > 1).select(
        *DOCUMENT_KEY_COLUMNS, F.lit(0), "size"
    )
    intervals = (
        _pieces(index, min_length)
        .union(full_text_intervals)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "end")))
    )
    intervals = intervals.toDF(*DOCUMENT_KEY_COLUMNS, "pieces").withColumn(
        "runs", spans.merge_intervals("pieces")
    )
    texts = (
        index.texts.join(intervals, list(DOCUMENT_KEY_COLUMNS))
        .dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
        .join(copy_counts, list(DOCUMENT_KEY_COLUMNS))
    )
    texts = stored(texts, "repeating-texts")

    def slice_text(start: Column, length: Column) -> Column:
        return F.substring("text", start.cast("int") + 1, length.cast("int"))

    def build_candidate(start: Column) -> Column:
        head = spans.digest(slice_text(start, F.lit(min_length)))
        before = slice_text(start - 1, start > 0)
        return F.struct(
            start.alias("start"), head.alias("head"), before.alias("before")
        )

    # A span's first window is only a candidate start until the bytes preceding its occurrences have been compared.
    candidates = texts.select(
        "digest",
        F.inline(F.transform(F.array_distinct("pieces.start"), build_candidate)),
    )
    left_maximal_heads = (
        candidates.groupBy("head")
        .agg(_neighbours_differ("before", "before").alias("begins"))
        .where("begins")
    )
    repeat_starts = salted_join(
        candidates, left_maximal_heads, ["head"], ["digest", "start"]
    ).groupBy("digest")
    repeat_starts = repeat_starts.agg(
        F.collect_list(F.struct("start", "head", "before")).alias("beginnings")
    )

    def add_suffix(occurrence: Column) -> Column:
        end = F.array_min(F.filter("runs.end", lambda end: end > occurrence["start"]))
        return occurrence.withField(
            "tail", slice_text(occurrence["start"], end - occurrence["start"])
        )

    suffixes = texts.join(repeat_starts, "digest").select(
        "digest", "copies", F.inline(F.transform("beginnings", add_suffix))
    )
    return suffixes.withColumn("tail_id", spans.digest(F.col("tail")))


def _pieces(index: spans.SpanIndex, min_length: int) -> DataFrame:
    """Return the byte ranges of repeats that are maximal within the spans, keeping the longest at each position."""

    def find_longest_repeats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for distinct_spans in rebatch_by_anchor(batches, lone_spans=True):
            # Include recurring spans twice so that each is detected as a repeat of itself.
            input_spans = pa.concat_arrays(
                [
                    distinct_spans["span"],
                    distinct_spans["span"].filter(distinct_spans["recurs"]),
                ]
            )
            _, span_idx, offset, length = maximal_repeats(input_spans, min_length)
            order = np.lexsort((-length, offset, span_idx))
            order = order[run_starts(span_idx[order], offset[order])]
            order = order[span_idx[order] < distinct_spans.num_rows]
            span_keys = {
                name: distinct_spans[name].take(span_idx[order])
                for name in SPAN_KEY_COLUMNS
            }
            yield pa.record_batch(
                {**span_keys, "offset": offset[order], "length": length[order]}
            )

    schema = "anchor long, span_hash long, offset long, length long"
    span_repeats = spans.partition_by_anchor(index.scanned).mapInArrow(
        find_longest_repeats, schema
    )
    start = F.col("start") + F.col("offset")
    occurrences = index.occurrences.join(
        stored(span_repeats, "span-repeats"), list(SPAN_KEY_COLUMNS)
    ).withColumn("start", F.explode("starts"))
    return occurrences.select(
        *DOCUMENT_KEY_COLUMNS,
        start.alias("start"),
        (start + F.col("length")).alias("end")
    )


def _common_prefix_lengths(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(as_list(ones), as_list(others))
    return pa.array(
        [right and len(commonprefix((left, right))) for left, right in pairs],
        pa.int32(),
    )
