"""Compute 64-bit hashes of words and word shingles."""

import numpy as np
import pyarrow as pa
import xxhash

from bestiary.llm.arrays import (
    counts_to_offsets,
    to_bytes_and_offsets,
    mix64,
    parent_indices,
    ranges,
    run_starts,
    runs,
    span_hashes,
)

SHINGLE_WORDS = 5

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_HASH_STEP = np.uint64(0xD6E8FEB86659FD93)
# Polynomial hash collisions are easy to construct for strings of about a thousand bytes, so long words use xxHash.
_LONG_WORD_BYTES = 64


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    return runs((data != 0x20) & (data - np.uint8(0x09) > 4), offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word, ignoring ASCII case."""
    lowercased = _LOWERCASE_TABLE.take(data)
    hashes = mix64(
        mix64(span_hashes(lowercased, starts, ends)) + (ends - starts).astype(np.uint64)
    )
    for word_index in np.flatnonzero(ends - starts > _LONG_WORD_BYTES):
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            lowercased[starts[word_index] : ends[word_index]]
        )
    return hashes


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the count per text.

    A shingle is `width` consecutive words. A shorter text yields one shingle, and a text without words yields none.
    """
    data, offsets = to_bytes_and_offsets(texts)
    starts, ends = find_word_spans(data, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded_offsets = counts_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = hash_words(data, starts, ends)
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * _HASH_STEP + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    hashes = mix64(rolling_hashes[ranges(padded_offsets[:-1], counts)]).view(np.int64)
    for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    text_indices = parent_indices(counts)
    distinct_indices = run_starts(text_indices, hashes)
    return hashes[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(texts)
    )
