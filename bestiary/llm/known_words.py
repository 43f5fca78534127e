"""Per-worker cache that maps words to their token ids.

Flat arrays use a third of the memory of a dict keyed by bytes. Unlike small Python objects, they also return their
memory to the OS when freed, which matters because a worker outlives the job that populated the cache.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bestiary.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    mix64,
    ranges,
    span_hashes,
)

# Words with more bytes or token ids than this are too rare to be worth caching.
MAX_WORD_LENGTH = 32
_SLOTS_PER_WORD = 3


class _RaggedBuffer:
    """Variable-length sequences stored contiguously. Unwritten capacity uses no physical memory."""

    def __init__(self, capacity: int, kind: str) -> None:
        self._values = np.empty(capacity * MAX_WORD_LENGTH, kind)
        self._borders = np.zeros(capacity + 1, np.int64)
        self.count = 0

    def append(self, values: np.ndarray, sizes: np.ndarray) -> None:
        end = self._borders[self.count]
        self._values[end : end + len(values)] = values
        self._borders[self.count + 1 :][: len(sizes)] = end + np.cumsum(sizes)
        self.count += len(sizes)

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._borders[indices]
        sizes = self._borders[indices + 1] - starts
        return self._values[ranges(starts, sizes)], sizes

    def as_binaries(self) -> pa.Array:
        return to_binary_array(self._values, self._borders[: self.count + 1])


class WordCache:
    """Cache of token ids for the first `capacity` short words. There is no eviction, as frequent words appear early.

    Lookups use linear probing and compare words byte by byte, so a hash collision cannot return the wrong ids.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._words = _RaggedBuffer(capacity, "u1")
        self._ids = _RaggedBuffer(capacity, "<u4")
        self._numbers = np.full(_SLOTS_PER_WORD * capacity + 1, -1, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index for use with `ids_of`, or -1 on a cache miss."""
        indices = np.full(len(words), -1)
        cached_words = self._words.as_binaries()
        pending, slots = np.arange(len(words)), self._first_slots(words)
        while len(pending):
            entries = self._numbers[slots]
            pending, slots, entries = (
                column[entries >= 0] for column in (pending, slots, entries)
            )
            is_match = pc.equal(
                cached_words.take(entries), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[is_match]] = entries[is_match]
            pending, slots = pending[~is_match], (slots[~is_match] + 1) % len(
                self._numbers
            )
        return indices

    def ids_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the cached words at `indices`, and the token count of each word."""
        return self._ids.take(indices)

    def add(
        self, words: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Insert distinct, uncached words up to capacity. `token_ids` is flat, with `token_counts` ids per word."""
        data, offsets = to_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        cacheable = np.maximum(lengths, token_counts) <= MAX_WORD_LENGTH
        cacheable &= np.cumsum(cacheable) <= self._capacity - self._words.count
        indices = self._words.count + np.arange(cacheable.sum())
        slots = self._first_slots(words)[cacheable]
        self._words.append(data[np.repeat(cacheable, lengths)], lengths[cacheable])
        self._ids.append(
            token_ids[np.repeat(cacheable, token_counts)], token_counts[cacheable]
        )
        while len(indices):
            is_free = self._numbers[slots] < 0
            self._numbers[slots[is_free]] = indices[is_free]
            collided = self._numbers[slots] != indices
            indices = indices[collided]
            slots = (slots[collided] + 1) % len(self._numbers)

    def _first_slots(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(words)
        return (
            mix64(span_hashes(data, offsets[:-1], offsets[1:]))
            % np.uint64(len(self._numbers))
        ).astype(np.int64)
