"""Find the small fraction of hashes that occur more than once across all texts.

The hash space is range-partitioned into fragments, each sorted by one task. The hashes that a slice of texts sends
to a fragment are shuffled as a single packed row, at about ten bytes per hash. A hash that is already duplicated
within the slice is known to be shared and is sent once as a marker, so hot hashes do not skew their fragment.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from bestiary.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    parent_indices,
    ranges,
    run_starts,
    iter_slices,
)

HASHES_PER_FRAGMENT = 1_500_000

# Returns a 16-byte digest per text (equal for duplicates), each text's sorted hashes concatenated, and their counts.
Hasher = Callable[[pa.Array], tuple[list[bytes], np.ndarray, np.ndarray]]

_PACKED_SCHEMA = "part int, known boolean, digests binary, counts binary, hashes binary"


class _Segments(NamedTuple):
    """Concatenated hash segments, each with a count and its text's digest as two int64s. Markers have a zero digest."""

    digests: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def read(cls, batches: list[pa.RecordBatch]) -> "_Segments":
        def concat_column(column: str, dtype: type) -> np.ndarray:
            buffers = (to_bytes_and_offsets(batch[column])[0] for batch in batches)
            return np.concatenate([np.zeros(0, np.uint8), *buffers]).view(dtype)

        return cls(
            concat_column("digests", np.int64).reshape(-1, 2),
            concat_column("counts", np.int32),
            concat_column("hashes", np.int64),
        )

    def where(self, mask: np.ndarray) -> "_Segments":
        """Filter the hashes by a boolean mask and drop empty segments."""
        counts = np.diff(counts_to_offsets(mask)[counts_to_offsets(self.counts)])
        return _Segments(
            self.digests[counts > 0], counts[counts > 0], self.hashes[mask]
        )

    def texts(self) -> pa.DictionaryArray:
        """Return the dictionary-encoded digests of the segments."""
        return to_binary_array(
            self.digests.ravel(), 2 * np.arange(len(self.counts) + 1)
        ).dictionary_encode()

    def by_fragment(self, n_partitions: int) -> pa.RecordBatch:
        """Pack the segments into rows partitioned by hash range, for the tasks that sort the fragments."""
        fragment_ids = ((self.hashes >> 32) + (1 << 31)) * n_partitions >> 32
        segment_ids = parent_indices(self.counts)
        starts = run_starts(segment_ids, fragment_ids)
        split_segments = _Segments(
            self.digests[segment_ids[starts]],
            np.diff(starts, append=len(segment_ids)),
            self.hashes,
        )
        return split_segments._packed(fragment_ids[starts], known=False)

    def by_text(self, n_partitions: int) -> pa.RecordBatch:
        """Pack the segments as known shared hashes, partitioned by digest for per-text aggregation."""
        return self._packed(self.digests[:, 0] % n_partitions, known=True)

    def _packed(self, partition_ids: np.ndarray, known: bool) -> pa.RecordBatch:
        order = np.argsort(partition_ids)
        counts = self.counts[order]
        row_offsets = np.append(run_starts(partition_ids[order]), len(partition_ids))
        hashes = self.hashes[ranges(counts_to_offsets(self.counts)[order], counts)]
        return pa.record_batch(
            {
                "part": partition_ids[order[row_offsets[:-1]]].astype(np.int32),
                "known": np.full(len(row_offsets) - 1, known),
                "digests": to_binary_array(
                    self.digests[order].ravel(), 2 * row_offsets
                ),
                "counts": to_binary_array(counts.astype(np.int32), row_offsets),
                "hashes": to_binary_array(
                    hashes, counts_to_offsets(counts)[row_offsets]
                ),
            }
        )


def find_shared_hashes(
    texts: DataFrame, hasher: Hasher, expected_hashes: int
) -> DataFrame:
    """Return `shared` per text `digest`: the distinct hashes that repeat within the text or also occur in another.

    Exact duplicates count as a single text. `texts` must have a `text` column without nulls.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(shuffle_partitions, -(-expected_hashes // HASHES_PER_FRAGMENT))

    def hash_and_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_digests: set[bytes] = set()
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                digests, hashes, counts = hasher(batch["text"][row_slice])
                is_new = np.array(
                    [
                        digest not in seen_digests and not seen_digests.add(digest)
                        for digest in digests
                    ]
                )
                segments = _Segments(
                    np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2),
                    counts,
                    hashes,
                )
                segments = segments.where(np.repeat(is_new, counts))
                duplicate_hashes = _find_duplicate_hashes(segments.hashes)
                known = pd.Index(segments.hashes).isin(duplicate_hashes)
                yield segments.where(~known).by_fragment(n_partitions)
                yield segments.where(known).by_text(n_partitions)
                yield _Segments(
                    np.zeros((1, 2), np.int64),
                    np.array([len(duplicate_hashes)]),
                    duplicate_hashes,
                ).by_fragment(n_partitions)

    def filter_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            known = batch["known"].to_numpy(zero_copy_only=False)
            pending.append(batch.filter(~known))
            yield batch.filter(known)
        segments = _Segments.read(pending)
        pending.clear()
        # Deduplicate identical texts that were read by different tasks.
        keep_mask = (
            ~segments.digests.any(1)
            | ~pd.Index(segments.texts().indices.to_numpy()).duplicated()
        )
        segments = segments.where(np.repeat(keep_mask, segments.counts))
        is_shared = pd.Index(segments.hashes).isin(
            _find_duplicate_hashes(segments.hashes)
        )
        yield segments.where(
            is_shared & np.repeat(segments.digests.any(1), segments.counts)
        ).by_text(n_partitions)

    shared_hashes = (
        texts.select("text")
        .mapInArrow(hash_and_partition, _PACKED_SCHEMA)
        .repartitionById(n_partitions, "part")
        .mapInArrow(filter_shared, _PACKED_SCHEMA)
    )
    return shared_hashes.repartitionById(n_partitions, "part").mapInArrow(
        _collect_hashes_by_digest, "digest binary, shared array<long>"
    )


def _find_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    return duplicates[run_starts(duplicates)]


def _collect_hashes_by_digest(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = _Segments.read(list(batches))
    encoded_digests = segments.texts()
    text_ids = np.repeat(encoded_digests.indices.to_numpy(), segments.counts)
    order = np.lexsort((segments.hashes, text_ids))
    order = order[run_starts(text_ids[order], segments.hashes[order])]
    counts = np.bincount(text_ids[order], minlength=len(encoded_digests.dictionary))
    yield pa.record_batch(
        {
            "digest": encoded_digests.dictionary,
            "shared": to_list_array(segments.hashes[order], counts),
        }
    )
