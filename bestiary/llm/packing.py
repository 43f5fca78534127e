"""Pack documents into training sequences using bounded-space online best-fit bin packing.

`tokenize_and_chunk` splits documents into token chunks, `pack_chunks` assigns each chunk a sequence and
offset, and `assemble_sequences` concatenates the chunks of each sequence. Each task packs its partition
independently, and its memory use does not grow with the data.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from bestiary.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    parent_indices,
    ranges,
    iter_slices,
)
from bestiary.llm.frames import text_or_empty
from bestiary.llm.tokens import ByteLevelEncoder, read_tokenizer

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 4096


class BestFitPacker:
    """Best-fit bin packer that keeps at most `open_bins` bins open.

    Bit f of the `_free` bitmask is set when an open bin has exactly f free slots.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self.opened = 0
        self._capacity = capacity
        self._vacancies = open_bins
        self._free = 0
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, or a new one. Return the bin ID and the item's offset."""
        if candidate_mask := self._free >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.opened
            self.opened += 1
        if remaining := free_space - length:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._free))
            self._bins[remaining].append(bin_id)
            self._free |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._free ^= 1 << free_space
        self._vacancies += 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise documents and return one row per chunk: `doc_id`, `piece`, `start`, `length` and `token_ids`.

    `token_ids` holds little-endian 32-bit integers. `eos_id` is appended to every document, so a null or
    empty text yields one token. Only documents longer than `capacity` are split: the first chunk holds the
    remainder and all others are full. Rows with a duplicate or null ID are processed like any other.
    Other columns are ignored.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_path)}
    )

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = ByteLevelEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_ids, token_counts = tokenizer_broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id)
                token_counts = token_counts + 1
                n_chunks = -(-token_counts // capacity)
                doc_idx = parent_indices(n_chunks)
                chunk_idx = ranges(np.zeros_like(n_chunks), n_chunks)
                ends = (token_counts - (n_chunks - 1) * capacity)[
                    doc_idx
                ] + chunk_idx * capacity
                starts = np.maximum(ends - capacity, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": starts,
                        "length": ends - starts,
                        "token_ids": to_binary_array(
                            token_ids, counts_to_offsets(ends - starts)
                        ),
                    }
                )

    schema = StructType([documents.select("doc_id").schema[0]]).add(
        "piece", IntegerType()
    )
    schema = (
        schema.add("start", "long").add("length", "long").add("token_ids", "binary")
    )
    return documents.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(
        chunk_partition, schema
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks with `doc_id`, `piece` and `length` columns.

    Chunks are partitioned and sorted by hash so that no source or run of similar lengths clusters in one task.
    Each task reads windows of `open_bins` chunks and places them longest first, breaking ties by arrival order.
    When a new bin would exceed the limit, the fullest open bin is closed. Offsets are contiguous from 0.

    Duplicate rows are each placed, and empty input gives empty output. A length that is null or outside 1 to
    `capacity` raises an error. Existing `sequence_id` and `offset` columns are overwritten; others are preserved.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << 36
        for batch in batches:
            for start in range(0, batch.num_rows, open_bins):
                window = batch[start : start + open_bins]
                lengths = window["length"].fill_null(0).to_numpy()
                if lengths.min() < 1 or lengths.max() > capacity:
                    raise ValueError(
                        f"a piece's length must be between 1 and {capacity}"
                    )
                order = np.argsort(-lengths, kind="stable")
                placements = np.empty((len(order), 2), np.int64)
                placements[order] = [
                    packer.place(length) for length in lengths[order].tolist()
                ]
                window = window.append_column(
                    "sequence_id", pa.array(base_sequence_id + placements[:, 0])
                )
                yield window.append_column("offset", pa.array(placements[:, 1]))

    shuffle_key = F.xxhash64("doc_id", "piece", "length")
    schema = (
        StructType(chunks_df.schema.fields[:])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        chunks_df.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, concatenated `token_ids`, and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
